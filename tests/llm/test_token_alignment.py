"""Aligned tokens of two tokenizers against a plain count over all pairs of tokens."""

from __future__ import annotations

import random
from collections import Counter
from itertools import accumulate

from pyspark.sql import functions as F

from swaplens.llm.piece_encoder import default_piece_model
from swaplens.llm.token_alignment import align_documents, default_byte_tokenizer, text_aligner

PARTS = ["the", " the", "ing", " ", "  ", "\n", "'s", "<|endoftext|>", "<s>", "é", "中文", "\x1c", "12", " -", "☃", "Ab", "."]


def brute_force(texts):
    """Measures by text position: every A token is compared with every B token."""
    aligner = text_aligner(default_byte_tokenizer(), default_piece_model())
    found, counts = [], Counter()
    for text in texts:
        text = text or ""
        a = aligner.tokenizer.encode(" " + text, add_special_tokens=False).ids if text else []
        b = aligner.pieces.encode(text)
        spelled = [b"".join(of[i] for i in ids) for of, ids in ((aligner.bytes_a, a), (aligner.bytes_b, b))]
        if not spelled[0] == spelled[1] == (" " + text).encode():
            a, b = [], []
        ends_a, ends_b = (list(accumulate(len(of[i]) for i in ids)) for of, ids in ((aligner.bytes_a, a), (aligner.bytes_b, b)))
        links = [(x, y) for x, end in zip(a, ends_a) for y, other in zip(b, ends_b) if end == other]
        cuts = [0, *sorted(set(ends_a) & set(ends_b))]
        groups = ";".join("|".join(",".join(str(i) for i, end in zip(ids, ends) if low < end <= high)
                                   for ids, ends in ((a, ends_a), (b, ends_b))) for low, high in zip(cuts, cuts[1:]))
        counts.update(links)
        found.append((len(a), len(b), groups, links))
    best = {}
    for (_, b), n in counts.items():
        best[b] = max(best.get(b, 0), n)
    return [(n_a, n_b, groups, len(links), sum(counts[x] == best[x[1]] for x in links), sum(counts[x] for x in links))
            for n_a, n_b, groups, links in found]


def test_measures_match_brute_force(spark):
    random.seed(5)
    texts = ["".join(random.choices(PARTS, k=random.randint(0, 25))) for _ in range(120)]
    texts += [None, "", "a▁b", "x" * 3000, " the end "] + ["the same text"] * 90 + [None] * 3
    docs = spark.createDataFrame([(i, t, "x", 1) for i, t in enumerate(texts)], "doc_id long, text string, key string, copies int")
    rows = align_documents(docs.repartition(5), default_byte_tokenizer(), default_piece_model()).orderBy("doc_id").collect()
    got = [(r.n_a, r.n_b, r.groups, r.n_links, r.n_best, r.count_sum) for r in rows]
    assert [r.doc_id for r in rows] == list(range(len(texts)))
    assert got == brute_force(texts)


def test_frequent_and_rare_texts_all_come_back(spark):
    """Above 1000 rows, some texts are frequent and others are not."""
    docs = spark.range(3000).select(F.col("id").alias("doc_id"), F.when(F.col("id") % 3 > 0, F.concat(F.lit("text "), "id"))
                                    .otherwise("a copy").alias("text"))
    rows = align_documents(docs, default_byte_tokenizer(), default_piece_model()).collect()
    assert sorted(r.doc_id for r in rows) == list(range(3000)) and all(r.n_links for r in rows)
    assert align_documents(docs.limit(0), default_byte_tokenizer(), default_piece_model()).count() == 0
