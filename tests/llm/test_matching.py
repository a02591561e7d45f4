"""Operators that compare rows, against brute force over small made-up tables."""

from __future__ import annotations

import random
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from swaplens.llm import components, page_text, similarity_join
from swaplens.llm.decontaminate import find_contamination
from swaplens.llm.repeated import repeated_hashes
from swaplens.llm.repeated_text import _repeat_starts, maximal_repeats, remove_repeats
from swaplens.llm.similarity_join import near_duplicates
from swaplens.llm.vector_search import PrefixForest, nearest
from swaplens.operators.frames import materialize


def corpus() -> list[tuple]:
    """Random texts with exact and near copies, a shared passage, periodic text and odd rows."""
    rng = random.Random(3)
    words = ["".join(rng.choices("abcdeé", k=rng.randint(1, 6))) for _ in range(300)]
    texts = [" ".join(rng.choices(words, k=rng.randint(1, 120))) for _ in range(60)]
    passage = " ".join(rng.choices(words, k=25))
    texts += texts[:5] * 2 + [f"{t} {passage} end" for t in texts[5:25]] + ["ab " * 200, "xab " + "ab " * 90, "ba " * 150]
    for t in texts[25:45]:
        w = t.split()
        w[rng.randrange(len(w))] = "changed"
        texts.append(" ".join(w))
    texts += ["", None, "one two", "One  two", " "]
    rng.shuffle(texts)
    return [(i * 3, t, "x") for i, t in enumerate(texts)]


def test_repeated_text(spark):
    rows, seen = corpus(), {}
    docs = spark.createDataFrame(rows, "doc_id long, text string, spans string").repartition(3)
    got = {r.doc_id: bytes(r.kept) for r in remove_repeats(docs, with_text=True).collect()}
    for doc_id, text, _ in rows:
        data = (text or "").encode()
        gone = set()
        for i in range(len(data) - 49):
            if seen.setdefault(data[i:i + 50], doc_id) < doc_id:
                gone.update(range(i, i + 50))
        assert got[doc_id] == bytes(b for i, b in enumerate(data) if i not in gone)


def test_texts_without_repeats_stay_whole(spark):
    docs = spark.createDataFrame([(1, "a" * 60), (2, "b" * 60), (3, None)], "doc_id long, text string")
    assert sorted((r.doc_id, r.n_bytes, r.n_removed) for r in remove_repeats(docs).collect()) == [(1, 60, 0), (2, 60, 0), (3, 0, 0)]
    assert remove_repeats(docs.limit(0)).count() == 0


def test_filter_of_repeated_hashes_stays_selective_for_small_hashes(spark):
    """Smallest hashes of windows lie close together, and must not fill one corner of the filter."""
    hashes = np.random.default_rng(5).integers(0, 1 << 58, 400_000, np.uint64)
    docs = spark.createDataFrame([("all",), ("half",)], "text string")
    found = repeated_hashes(docs, lambda t: np.unique(hashes if t == "all" else hashes[:200_000])).value
    assert found.passes(hashes[:200_000]).all()
    assert found.passes(hashes[200_000:]).mean() < 0.01


def test_filter_of_a_small_corpus_is_small_to_collect(spark, monkeypatch):
    docs = spark.createDataFrame([("one",), ("two",)], "text string")
    plain, sizes = type(docs).toLocalIterator, []

    def counted(df, *args):
        for row in plain(df, *args):
            sizes.append(len(row.bits))
            yield row

    monkeypatch.setattr(type(docs), "toLocalIterator", counted)
    found = repeated_hashes(docs, lambda t: np.arange(5000, dtype=np.uint64)).value
    assert found.passes(np.arange(5000, dtype=np.uint64)).all() and found.count() == 5000
    assert sum(sizes) < 1 << 20


def test_only_starts_of_repeats_are_sorted():
    rng = np.random.default_rng(6)
    passage, *ends = (rng.integers(97, 123, n, np.uint8).tobytes() for n in (120, 9, 9, 9, 9))
    parts = [ends[0] + passage + ends[1], ends[2] + passage + ends[3]]
    assert sorted(map(tuple, _repeat_starts(parts, np.array([1, 2])).tolist())) == [(0, 9), (1, 9)]


def test_maximal_repeats():
    found = {(n, tuple(sorted(at))) for n, at in maximal_repeats([b"xabcy", b"zabcy", b"abq"], 2)}
    assert found == {(4, ((0, 1), (1, 1))), (2, ((0, 1), (1, 1), (2, 0)))}


def test_near_duplicates(spark):
    rows = corpus()
    sets = {}
    for doc_id, text, _ in rows:
        w = (text or "").lower().split()
        sets[doc_id] = {tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))} if w else set()
    group = {i: i for i in sets}
    for a, b in combinations(sets, 2):
        if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
            low, high = sorted((group[a], group[b]))
            group = {k: low if g == high else g for k, g in group.items()}
    docs = spark.createDataFrame(rows, "doc_id long, text string, size string")
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicates(docs).collect()}
    assert got == {i: (len(s), group[i]) for i, s in sets.items()}
    assert near_duplicates(docs.limit(0)).count() == 0


def test_near_duplicates_use_small_plans(spark, monkeypatch):
    """The driver plans a step anew after each of its shuffles, so steps with many joins fill its memory."""
    joins = {}

    def counted(df, name):
        plan = df._jdf.queryExecution().optimizedPlan().toString()
        joins[name] = max(joins.get(name, 0), plan.count("Join "))
        return materialize(df, name)

    monkeypatch.setattr(similarity_join, "materialize", counted)
    near_duplicates(spark.createDataFrame(corpus(), "doc_id long, text string, spans string"))
    assert max(joins.values()) <= 6, joins


def test_components_stop_once_all_links_are_stars(spark, monkeypatch):
    steps = []
    monkeypatch.setattr(components, "materialize", lambda df, name: steps.append(name) or materialize(df, name))
    star = spark.createDataFrame([(1, 2), (1, 3), (5, 4), (3, 3)], "a long, b long")
    assert sorted(map(tuple, components.components(star).collect())) == [(1, 1), (2, 1), (3, 1), (4, 4), (5, 4)]
    assert len(steps) == 1
    chain = spark.createDataFrame([(i, i + 1) for i in range(1, 20)], "a long, b long")
    assert {tuple(r) for r in components.components(chain).collect()} == {(i, 1) for i in range(1, 21)}


def test_benchmark_passages(spark):
    item = "one two three four five six seven eight nine ten eleven"
    docs = [(1, f"So {item.upper()}, twelve"), (2, "one two three four five six seven eight nine"), (3, None),
            (4, "tiny-item here"), (5, ""), (6, f"{item} {item}")]
    items = [(10, item), (9, "Tiny item"), (8, None), (7, "..."), (11, item)]
    got = {r.doc_id: (r.n_words, r.n_hit, r["items"]) for r in find_contamination(
        spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string")).collect()}
    assert got == {1: (13, 11, ["10", "11"]), 2: (9, 0, []), 3: (0, 0, []), 4: (3, 2, ["9"]), 5: (0, 0, []),
                   6: (22, 22, ["10", "11"])}


def test_nearest_vectors(spark):
    rng = np.random.default_rng(5)
    v = rng.normal(size=(380, 16)).astype(np.float32)
    v[100:130] = v[20]
    rows = [(i, x.tolist()) for i, x in enumerate(v)] + [(600, None), (620, [0.0] * 16), (640, [float("nan")] * 16), (660, [None] * 16)]
    got = nearest(spark.createDataFrame(rows, "vec_id long, embedding array<float>"), F.col("vec_id") % 20 == 0).collect()
    v = v.astype(np.float64)
    for q in range(0, 380, 20):
        scores = (v * v[q]).sum(axis=1)
        best = [i for i in np.lexsort((np.arange(380), -scores)).tolist() if i != q][:20]
        assert [r.vec_id for r in sorted((r for r in got if r.query_id == q), key=lambda r: r.rank)] == best
    assert len(got) == 380


def test_nearest_vectors_of_many_rows(spark):
    rng = np.random.default_rng(6)
    v = rng.normal(size=(24_000, 32))  # independent directions, the hardest case
    got = nearest(spark.createDataFrame([(i, x.tolist()) for i, x in enumerate(v)], "vec_id long, embedding array<double>"),
                  F.col("vec_id") % 400 == 0).collect()
    assert len(got) == 60 * 20
    found = 0
    for q in range(0, 24_000, 400):
        scores = v @ v[q]
        scores[q] = -np.inf
        best = set(np.argsort(-scores)[:20].tolist())
        found += sum(r.vec_id in best for r in got if r.query_id == q)
    assert found >= 0.9 * len(got)


@pytest.mark.parametrize("rows", [500, 2_000, 16_000])
def test_the_forest_narrows_the_search(rows):
    v = np.random.default_rng(7).normal(size=(rows, 32))
    scored = [len(c) for c in PrefixForest(v).candidates(v[:50], max(400, rows // 2))]
    assert np.mean(scored) < 0.9 * rows


def test_page_text(spark):
    def page(i: int) -> str:
        return (f'<html><head><title>t{i}</title><script>"</p>"</script></head><body><nav><a>menu{i}</a></nav><div class="ad">buy {i}</div>'
                f"<article><h1>Head {i}</h1><p>Some <b>bold</b>&amp; text\n {i} and more of it<br>on<p>Last &lt;{i}&gt;"
                f'<div class="comments">I agree {i}</div></article><footer>foot {i}</footer>')

    rows = [(i, f"http://a.example/{i}", page(i), "x") for i in range(12)] + [(50, None, None, "x"), (51, "http://b.example", "plain &amp; text", "x")]
    got = {r.page_id: r.text for r in page_text.extract_text(spark.createDataFrame(rows, "page_id long, url string, html string, text string")).collect()}
    assert got[3] == "Head 3\nSome bold& text 3 and more of it on\nLast <3>"
    assert got[50] == "" and got[51] == "plain & text" and len(got) == 14


def page_texts(spark, pages: list[str]) -> list[str]:
    """The main texts of pages of one host, in order."""
    rows = [(i, f"http://a.example/{i}", page) for i, page in enumerate(pages)]
    found = page_text.extract_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    return [r.text for r in sorted(found, key=lambda r: r.page_id)]


def test_names_do_not_rule_out_what_encloses_the_text(spark):
    bodies = ['<div class="layout with-sidebar"><div class="sidebar">Links {0}</div>{1}</div>', '<form id="search">{1}</form>']
    article = '<article><header class="entry-header"><h1>Head {0}</h1></header><p>Text {0} and more of it</article>'
    plain = "<h1>Head {0}</h1><p>Text {0} and more of it</p>"
    for inner in (article, plain):
        for body in bodies:
            pages = [f"<html><body>{body.format(i, inner.format(i))}</body></html>" for i in range(3)]
            assert page_texts(spark, pages) == [f"Head {i}\nText {i} and more of it" for i in range(3)]


def test_repeated_text_inside_the_main_slot_stays(spark):
    page = "<html><body><div class='x'>All rights</div><article><h1>Head</h1><p>By Ann</p><p>Text {} of the article and enough more to be most of the page</p></article></body></html>"
    for n in (9, 12):
        assert page_texts(spark, [page.format(1)] * n) == ["Head\nBy Ann\nText 1 of the article and enough more to be most of the page"] * n
        assert page_texts(spark, [page.format(i) for i in range(n)]) == [f"Head\nBy Ann\nText {i} of the article and enough more to be most of the page" for i in range(n)]
    copies = ["<html><body><h1>Head</h1><p>Text of the page</p></body></html>"] * 12
    assert page_texts(spark, copies) == ["Head\nText of the page"] * 12


def test_headline_and_lead_beside_the_largest_slot_stay(spark):
    inner = "<h1>Head {0}</h1><p>Lead {0}</p><div class='entry-content'><p>" + "Long text {0} " * 20 + "</p></div>"
    for around in ("<article>{}</article>", "<div class='page'>{}</div>", "{}"):
        pages = [f"<html><body><nav>Menu</nav>{around.format(inner.format(i))}<div class='x'>All rights</div></body></html>" for i in range(12)]
        want = [f"Head {i}\nLead {i}\n" + " ".join([f"Long text {i}"] * 20) for i in range(12)]
        assert page_texts(spark, pages) == want


def test_odd_pages_do_not_switch_the_template_off(spark):
    def page(i: int, more: str = "") -> str:
        return f"<html><body><div class='x'>Unnamed box {i}</div><article><p>{f'Text {i} of the article ' * 9}</p></article>{more}</body></html>"

    pages = [page(i) for i in range(12)] + ["", None, page(14, "<article><p>Second</p></article>")]
    want = [" ".join([f"Text {i} of the article"] * 9) for i in range(12)]
    got = page_texts(spark, pages)
    assert got[:12] == want and got[12:14] == ["", ""]
    assert got[14] == " ".join(["Text 14 of the article"] * 9) + "\nSecond"


def test_names_inside_an_article_remove_no_text(spark):
    parts = ['<div class="share-price widget">ACME closed at {0}</div>', '<table class="social-stats"><tr><td>Posts {0}</td></tr></table>',
             '<div class="cookie-recipe">Bake for {0} minutes</div>']
    left_out = '<div class="share"><a href="/x">Send {0}</a></div><div class="comment-list">I agree {0}</div><div class="ad-slot">Buy {0}</div>'
    for n in (1, 12):
        pages = [f"<html><body><article><h1>Head {i}</h1><p>Text {i} and more</p>{''.join(parts).format(i)}{left_out.format(i)}</article></body></html>"
                 for i in range(n)]
        assert page_texts(spark, pages) == [f"Head {i}\nText {i} and more\nACME closed at {i}\nPosts {i}\nBake for {i} minutes" for i in range(n)]


def test_boxes_without_a_telling_name_are_found_by_their_words(spark):
    def page(i: int, text: str) -> str:
        return f"<html><body><div class='k1'><h1>Head {i}</h1><p>{text}</p></div><div class='k7'>Latest story {i}</div></body></html>"

    rng = random.Random(8)
    bodies = [" ".join("".join(rng.choices("abcdef", k=5)) for _ in range(60)) for _ in range(12)]
    assert page_texts(spark, [page(i, t) for i, t in enumerate(bodies)]) == [f"Head {i}\n{t}" for i, t in enumerate(bodies)]
    # One page alone can't tell the site's words from its own.
    assert page_texts(spark, [page(0, bodies[0])]) == [f"Head 0\n{bodies[0]}\nLatest story 0"]


def test_words_belong_to_the_template_only_with_their_element(spark):
    pages = [f"<html><body><div class='k1'><p>{f'Text {i} of the page ' * 9}</p></div><div class='k7'>{'Storm' if i % 2 else 'Sun'} in {i}</div></body></html>"
             for i in range(12)]
    known = spark.createDataFrame([("h", p) for p in pages], "host string, html string")
    fixed = set(page_text.deduce_templates(known).first()["fixed"])
    elements, blocks = page_text.read_page(pages[1])
    assert [word for _, _, word, token in page_text.word_tokens(blocks) if token in fixed] == ["in"]
