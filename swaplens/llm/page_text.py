"""Main text of web pages by deducing each host's template from what its pages share.

Pages of a host share a template: the tokens that the site's software writes every time.

1. A token is an element, known by its class and id and those of all elements around it, a
   whole text block, or a word in an element, known by the element and how often it came before.
   Its occurrence vector says how often it occurs on each page of the host. Pages without text
   do not count.
2. Tokens with equal vectors form an equivalence class. A class is valid if its words nest in an
   element of the class: wherever the site writes that element, it writes those words. Classes
   on at least ``SUPPORT`` of the host's pages belong to the template.
3. Text is template text only if it stands beside different contents. Copies of one page do not
   turn its text into a template.
4. Template elements nest and enclose slots. The main slot of a page is its innermost template
   element that holds most of the text of the host's pages, or the whole article around it.
   Nothing that repeats inside the main slot is removed.
5. Without an article, the other slots stay too, unless template text fills most of the element
   around them: "Latest story 7" is a box of the site, whatever its name.

Menus, footers, sidebars, notices, adverts, forms and the like are left out where their
element or class name says so, because many sites show them on a few pages only. A name does
not count for an element that encloses the main slot or most of the page's text. Inside an
article, a name counts only if it can mean nothing else, such as "comments" or "ad-slot", or if
most of the element's text is links.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator

import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..operators.frames import materialize
from .common import map_rows, texts

MOST_TEXT = 0.8     # share of the pages' text that the main slot holds at least
SUPPORT = 0.1       # share of the host's pages that template tokens occur on at least

_TOKEN = re.compile(r"""<!--.*?(?:-->|\Z)|<[!?][^>]*>|<(/?)([a-zA-Z][a-zA-Z0-9:-]*+)((?:"[^"]*"|'[^']*'|[^'">])*+)>""", re.S)
_ATTRIBUTE = re.compile(r"""\b(class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+)""", re.I)
_RAW = ("script", "style", "textarea", "title", "noscript", "iframe", "template")
# Elements that may enclose slots, and all that open a new block.
_CONTAINERS = frozenset("""article aside body div dialog footer form header html head main menu nav ol section table ul
    button fieldset figure select svg""".split())
_BLOCKS = _CONTAINERS | frozenset("""address blockquote caption center dd details dl dt figcaption h1 h2 h3 h4 h5 h6 hr
    li p pre summary tbody td tfoot th thead tr""".split())
_NO_CONTENT = frozenset("aside button dialog footer head menu nav select svg".split())
_HEADER_NAMES = frozenset(("header", "masthead"))
_NO_CONTENT_NAMES = frozenset("""ad ads advert advertisement advertising banner breadcrumb breadcrumbs comment comments
    complementary consent contentinfo cookie cookies disqus footer menu modal nav navbar navigation
    newsletter notice notification popup promo promoted related replies search share sharing sidebar social sponsor
    sponsored subscribe toolbar widget""".split())

# Names that leave no doubt when nothing but these and the next line's words make up a class name.
_SURE_NAMES = frozenset("""ad ads advert advertisement advertising comment comments complementary consent contentinfo cookie
    cookies disqus navigation newsletter promo promoted replies sponsor sponsored subscribe""".split())
_PLAIN_WORDS = frozenset("area banner bar block box container form list notice section signup slot thread unit wrapper".split())


def _is_sure(name: str) -> bool:
    """Whether a class name such as ``comment-list`` can only mean something beside the article."""
    words = set(re.split(r"[^a-z0-9]+", name)) - {""}
    return not words.isdisjoint(_SURE_NAMES) and words <= _SURE_NAMES | _PLAIN_WORDS


class Element:
    """A container of a page, or the page itself, which has no parent.

    ``role`` identifies it among the host's pages. ``hidden`` elements never hold content,
    ``named`` ones probably not, ``hinted`` ones not if they are mostly links, and ``out`` is the
    verdict of ``rule_out``. ``chars`` counts all text inside, ``own`` that in no inner element and
    ``linked`` that of links.
    """

    __slots__ = ("parent", "tag", "role", "depth", "in_article", "in_text", "hidden", "named", "hinted", "suspect", "no_headline",
                 "chars", "own", "linked", "headed", "out")

    def __init__(self, parent: Element | None = None, tag: str = "", names: str = ""):
        self.parent, self.tag, self.headed, self.out = parent, tag, False, False
        self.chars = self.own = self.linked = 0
        if parent is None:
            self.role, self.depth = "", 0
            self.in_article = self.in_text = self.hidden = self.named = self.hinted = self.suspect = self.no_headline = False
            return
        self.role, self.depth = _digest(f"{parent.role}/{tag} {names}"), parent.depth + 1
        self.in_article = parent.in_article or tag in ("article", "main")
        self.in_text = parent.in_text or tag == "article"
        self.hidden = parent.hidden or tag in _NO_CONTENT
        words = set() if tag in ("html", "body", "article", "main") else set(re.split(r"[^a-z0-9]+", names))
        self.hinted = not words.isdisjoint(_NO_CONTENT_NAMES)
        other = tag == "form" or (self.hinted and (not parent.in_text or any(map(_is_sure, names.split()))))
        # An article's own header holds its headline.
        self.named = other or (not parent.in_article and (tag == "header" or not words.isdisjoint(_HEADER_NAMES)))
        self.suspect = parent.suspect or self.named
        self.no_headline = parent.no_headline or self.hidden or other

    def line(self) -> Iterator[Element]:
        """The element and all around it, from the inside."""
        at: Element | None = self
        while at is not None:
            yield at
            at = at.parent


Block = tuple[str, Element, bool]  # text, innermost element, whether it is a headline


def read_page(page: str) -> tuple[list[Element], list[Block]]:
    """All elements of a page, outer ones first, and all its text blocks.

    White space inside a block is one blank and character references are decoded.
    """
    elements, blocks = [Element()], []
    open_ = elements[:]
    parts: list[str] = []
    done, size, headline, link, linked = 0, len(page), False, False, 0

    def end_block() -> None:
        nonlocal linked
        text = " ".join(html.unescape("".join(parts)).split())
        parts.clear()
        if text:
            blocks.append((text, open_[-1], headline))
            open_[-1].own += len(text)
            for e in open_:
                e.chars += len(text)
                e.linked += min(linked, len(text))
                e.headed |= headline
        linked = 0

    while done < size:
        found = _TOKEN.search(page, done)
        start = found.start() if found else size
        if start > done:
            parts.append(page[done:start])
            linked += link * (start - done)
        if not found:
            break
        done = found.end()
        closing, tag = found[1], (found[2] or "").lower()
        if tag in _RAW and not closing:
            end = re.compile(rf"</{tag}\b[^>]*>", re.I).search(page, done)
            done = end.end() if end else size
        elif tag == "br":
            parts.append(" ")
        elif tag == "a":
            link = not closing
        elif tag in _BLOCKS:
            end_block()
            headline = tag == "h1" and not closing
            if tag in _CONTAINERS and closing:
                at = next((i for i in range(len(open_) - 1, 0, -1) if open_[i].tag == tag), None)
                if at is not None:
                    del open_[at:]
            elif tag in _CONTAINERS and not found[3].endswith("/"):
                names = " ".join(v.strip("\"'").lower() for _, v in _ATTRIBUTE.findall(found[3]))
                open_.append(Element(open_[-1], tag, names))
                elements.append(open_[-1])
    end_block()
    return elements, blocks


def rule_out(elements: list[Element], blocks: list[Block], around: set[Element] = frozenset()) -> None:
    """Set ``out`` for elements without content. Those in ``around`` enclose the main slot and stay."""
    total = sum(len(text) for text, e, _ in blocks if not e.hidden)
    article = any(e.in_article and not e.suspect and not e.hidden for _, e, _ in blocks)
    for e in elements[1:]:
        most = 2 * e.chars > total and (e.in_article or e.headed or not article)
        named = e.named or (e.hinted and 2 * e.linked > e.chars)
        e.out = e.parent.out or e.hidden or (named and not most and e not in around)


def word_tokens(blocks: list[Block]) -> Iterator[tuple[int, Element, str, str]]:
    """Block number, element, word and token of the words that may belong to the template.

    An element with half of the page's text of its own is no part of the template.
    """
    total, seen = sum(len(text) for text, _, _ in blocks), Counter()
    for i, (text, e, _) in enumerate(blocks):
        if 2 * e.own < total:
            for word in text.split():
                seen[e, word] += 1
                yield i, e, word, "+" + _digest(f"{e.role} {seen[e, word]} {word}")


def main_text(page: str, slots: set[str], fixed: set[str]) -> str:
    """The text of one page, given its host's slots with most text and its template texts."""
    elements, blocks = read_page(page)
    core = max((e for e in elements if e.role in slots), key=lambda e: e.depth, default=elements[0])
    line = list(core.line())
    article = next((e for tag in ("article", "main") for e in reversed(line) if e.tag == tag), None)
    main = {e for e in elements if e.role == (article or core).role}
    around = {a for e in main for a in e.line()}
    rule_out(elements, blocks, around)

    def part_of(e: Element) -> Element | None:
        """The outermost element around a block that does not enclose the main slot."""
        return next((a for a in reversed(list(e.line())) if a not in around), None)

    whole = core.tag in ("", "html", "body")  # no element below holds most of the text
    inside = [not main.isdisjoint(e.line()) and not whole for _, e, _ in blocks]
    parts = [None if i else part_of(e) for i, (_, e, _) in zip(inside, blocks)]
    repeated = ["=" + _digest(text) in fixed for text, _, _ in blocks] if fixed else [False] * len(blocks)
    template: Counter[Element] = Counter()
    if fixed and not article:
        for i, _, word, token in word_tokens(blocks):
            if parts[i] and (token in fixed or repeated[i]):
                template[parts[i]] += len(word) + 1
    headed = any(h and i and not e.out for i, (_, e, h) in zip(inside, blocks))
    kept = []
    for (text, e, headline), i, part, again in zip(blocks, inside, parts, repeated):
        if headline and not i and not headed and not again and not e.no_headline:
            kept.append(text)
        elif not e.out and (i or not article and (2 * template[part] < part.chars if part else whole or not again)):
            kept.append(text)
    return "\n".join(kept)


def _digest(text: str) -> str:
    return xxhash.xxh3_128_hexdigest(text)


def _short_digest(text: str) -> int:
    return xxhash.xxh3_64_intdigest(text) >> 1


def _host() -> Column:
    return F.coalesce(F.lower(F.regexp_extract("url", r"^[a-zA-Z][a-zA-Z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]+)", 1)), F.lit(""))


def deduce_templates(pages: DataFrame) -> DataFrame:
    """One row per host: ``slots``, its template elements with most text, and ``fixed``, the digests of template texts."""
    def tokens(batches: Iterator[tuple]) -> Iterator[dict]:
        for hosts, html_, pages_ in batches:
            out: dict[str, list] = {k: [] for k in ("host", "page", "token", "role", "n", "chars", "total", "beside")}
            for host, source, page in zip(hosts.to_pylist(), texts(html_), pages_.to_pylist()):
                elements, blocks = read_page(source)
                if not blocks:
                    continue
                rule_out(elements, blocks)
                held = dict.fromkeys((e.role for e in elements), 0)
                for text, e, _ in blocks:
                    if not e.out:
                        for role in {a.role for a in e.line()}:
                            held[role] += len(text)
                times = Counter(e.role for e in elements)
                rows = [(host, page, role, role, times[role], chars, held[""], None) for role, chars in held.items()]
                # The longest other text tells one content from another.
                longest = sorted({(text, e.role) for text, e, _ in blocks}, key=lambda t: (-len(t[0]), t))
                distinct = list(dict.fromkeys(text for text, _ in longest))
                first, second = (*map(_short_digest, distinct[:2]), 0)[:2]
                rows += [(host, page, "=" + _digest(t), None, 1, 0, 0, second if t == distinct[0] else first) for t in distinct]
                words = Counter((token, e.role) for _, e, _, token in word_tokens(blocks))
                beside = {role: next((_short_digest(t) for t, r in longest if r != role), 0) for role in {r for _, r in words}}
                # A word that some of the page's elements of this kind lack has another vector than they.
                rows += [(host, page, token, role, n, 0, 0, beside[role]) for (token, role), n in words.items() if n == times[role]]
                for column, values in zip(out.values(), zip(*rows)):
                    column.extend(values)
            yield out

    numbered = pages.select("host", "html", F.monotonically_increasing_id().alias("page"))
    found = map_rows(numbered, "host string, page long, token string, role string, n int, chars long, total long, beside long", tokens)
    counts = materialize(found.groupBy("host", "token", "role").agg(
        F.count("*").alias("pages"), F.bit_xor(F.xxhash64("page", "n")).alias("vector"), F.sum("chars").alias("chars"),
        F.sum("total").alias("total"), (F.min("beside") < F.max("beside")).alias("repeated")), "page-tokens")
    sizes = counts.where("token = ''").select("host", F.col("pages").alias("all_pages"))
    # Words in the class of the element that they stand in.
    classes = counts.where("token = role").select("host", "role", "vector")
    words = counts.where(F.col("token").startswith("+") & F.col("repeated")).join(classes, ["host", "role", "vector"])
    blocks_ = counts.where(F.col("token").startswith("=") & F.col("repeated"))
    slots = counts.where((F.col("token") == F.col("role")) & (F.col("chars") >= MOST_TEXT * F.col("total")))
    template = slots.unionByName(blocks_).unionByName(words).join(sizes, "host").where(F.col("pages") >= SUPPORT * F.col("all_pages"))
    is_slot = F.col("token") == F.col("role")
    return template.groupBy("host").agg(F.collect_list(F.when(is_slot, F.col("token"))).alias("slots"),
                                        F.collect_list(F.when(is_slot, None).otherwise(F.col("token"))).alias("fixed"))


def extract_text(pages: DataFrame) -> DataFrame:
    """One row per page: ``page_id``, ``url``, ``text`` and ``n_chars`` (code points).

    Blocks are joined by line breaks. Null or empty pages, and pages without main text,
    give an empty text. A null url counts as a host of its own.
    """
    known = pages.select(F.col("page_id").cast("long"), "url", "html", _host().alias("host"))
    templates = materialize(deduce_templates(known), "page-templates")

    def extract(batches: Iterator[tuple]) -> Iterator[dict]:
        for ids, urls, sources, slots, fixed in batches:
            out = [main_text(source, set(s or ()), set(f or ()))
                   for source, s, f in zip(texts(sources), slots.to_pylist(), fixed.to_pylist())]
            yield {"page_id": ids, "url": urls, "text": out, "n_chars": list(map(len, out))}

    return map_rows(known.join(templates, "host", "left").select("page_id", "url", "html", "slots", "fixed"),
                    "page_id long, url string, text string, n_chars long", extract)
