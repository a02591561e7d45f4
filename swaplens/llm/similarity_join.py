"""Near duplicates by an exact n-gram Jaccard join with grouped prefixes.

A document is the set of its distinct runs of five words. Two documents link when their
sets have a Jaccard similarity of 0.8 or more. All sets are sorted by one global order,
rare runs first. Linked sets then share an element within their first fifth (the prefix).

1. Documents with equal sets become one node. Nodes with the same size and prefix become
   one group, and only groups are looked up by prefix element.
2. Group pairs must fit in size and in the place of the shared element. They are expanded
   to members, which a parity sketch can rule out and which are then compared in full.
3. A shared element may belong to very many groups. So the first pass compares each group
   only with the smallest one of the element. The second pass compares what that left in
   different components. Pairs within a component need no comparison, so a large group of
   near copies costs one comparison per member, and no link between components is missed.

Hashes have 64 bits; equal hashes are taken as equal runs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import xxhash
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..operators.frames import materialize
from .common import in_slices, map_rows, texts
from .components import components
from .repeated import merged, repeated_hashes

SHINGLE = 5
# Two sets link when 9 x shared >= 4 x (size + size), which is a similarity of 0.8.
COMMON_FROM = 8           # documents from which a run counts as common
MAX_COMMON = 1 << 20      # the most frequent runs that the global order moves to the end
_HELD = 2_000_000
_SKETCH_WORDS = 16


def shingles(text: str) -> np.ndarray:
    """Sorted distinct hashes of the runs of ``SHINGLE`` words; A to Z count as lower case.

    A text with fewer words is one run, and a text without words has none.
    """
    words = text.encode().lower().split()  # on bytes, both touch ASCII only
    if 0 < len(words) < SHINGLE:
        return np.array([xxhash.xxh3_64_intdigest(b" ".join(words), 1)], np.uint64)
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    n = max(0, len(words) - SHINGLE + 1)
    total = np.zeros(n, np.uint64)
    for i in range(SHINGLE):
        total = (total ^ (total >> np.uint64(29))) * np.uint64(0x9E3779B97F4A7C15) + hashes[i:i + n]
    total = (total ^ (total >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return np.unique(total ^ (total >> np.uint64(32)))


def _common_shingles(docs: DataFrame) -> Broadcast:
    """The most frequent runs, sorted, with their counts; at most ``MAX_COMMON``.

    Tasks report runs that several of their texts have. The result only fixes an order, so
    a run that is missing here costs time and changes nothing else.
    """
    def count(batches: Iterator[tuple]) -> Iterator[dict]:
        held: list[np.ndarray] = []
        size = 0

        def frequent() -> dict:
            values = merged(held)
            again, counts = np.unique(values[1:][values[1:] == values[:-1]], return_counts=True)
            return {"run": again.view(np.int64), "n": counts + 1}

        for (text,) in in_slices(batches):
            for t in texts(text):
                held.append(shingles(t))
                size += len(held[-1])
                if size > _HELD:
                    yield frequent()
                    size = 0
        if held:
            yield frequent()

    rows = (map_rows(docs.select("text"), "run long, n long", count).groupBy("run").agg(F.sum("n").alias("n"))
            .where(F.col("n") >= COMMON_FROM).orderBy(F.desc("n"), "run").limit(MAX_COMMON).toArrow())
    runs = rows["run"].to_numpy().view(np.uint64)
    order = np.argsort(runs)
    return docs.sparkSession.sparkContext.broadcast((runs[order], rows["n"].to_numpy()[order]))


def _prefix(runs: np.ndarray, common: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
    """The first fifth of a set in the global order: rare runs by hash, then common ones by count."""
    length = len(runs) - -(-8 * len(runs) // 10) + 1 if len(runs) else 0
    values, counts = common
    if len(values) and len(runs):
        at = np.minimum(np.searchsorted(values, runs), len(values) - 1)
        n = np.where(values[at] == runs, counts[at], 0)
        runs = runs[np.lexsort((runs, n))]
    return runs[:length]


def _sketch(runs: np.ndarray) -> np.ndarray:
    """Parity of the runs per slot. Two sketches differ in no more bits than their sets in runs."""
    bits = _SKETCH_WORDS * 64
    while bits < len(runs):
        bits *= 2
    parity = np.bincount((runs & np.uint64(bits - 1)).astype(np.intp), minlength=bits) & 1
    # Halves of a sketch are halves of its slots, so that folding them gives the next smaller sketch.
    return np.packbits(parity.astype(np.uint8), bitorder="little").view(np.int64)


def _profiles(docs: DataFrame, common: Broadcast, repeated: Broadcast) -> DataFrame:
    """Per document: size, digests of set and prefix, sketch, and the repeated runs of the prefix."""
    def profile(batches: Iterator[tuple]) -> Iterator[dict]:
        for ids, text in in_slices(batches):
            out: dict[str, list] = {k: [] for k in ("size", "set_key", "prefix_key", "sketch", "runs", "places")}
            for t in texts(text):
                runs = shingles(t)
                prefix = _prefix(runs, common.value)
                places = np.flatnonzero(repeated.value.passes(prefix))
                row = (len(runs), xxhash.xxh3_128_digest(runs), xxhash.xxh3_128_digest(prefix), _sketch(runs),
                       prefix[places].view(np.int64), places)
                for column, value in zip(out.values(), row):
                    column.append(value)
            yield {"doc_id": ids, **out}

    return map_rows(docs.select(F.col("doc_id").cast("long"), "text"),
                    "doc_id long, size long, set_key binary, prefix_key binary, sketch array<long>, "
                    "runs array<long>, places array<int>", profile)


def _sketches_differ(a: str, b: str) -> Column:
    """Bits in which two sketches differ, after folding the larger one to the size of the other."""
    def fitted(x: Column, other: Column) -> Column:
        half = (F.size(x) / 2).cast("int")
        folded = F.zip_with(F.slice(x, F.lit(1), half), F.slice(x, half + 1, half), lambda p, q: p.bitwiseXOR(q))
        return F.when(F.size(x) > F.size(other), folded).otherwise(x)

    x, y = F.col(a), F.col(b)
    return F.aggregate(F.zip_with(fitted(x, y), fitted(y, x), lambda p, q: F.bit_count(p.bitwiseXOR(q))),
                       F.lit(0), lambda s, n: s + n)


def _sets(docs: DataFrame, nodes: DataFrame) -> DataFrame:
    """The full sets of ``nodes``. A bit map of fixed size tells tasks which texts to read."""
    slots = 1 << 22
    slot = F.pmod(F.xxhash64("node"), F.lit(slots))
    bits = np.zeros(slots // 64, np.int64)
    words = (nodes.select(slot.alias("slot")).groupBy((F.col("slot") / 64).cast("int").alias("word"))
             .agg(F.bit_or(F.expr("shiftleft(1L, cast(slot % 64 as int))")).alias("bits")))
    for row in words.collect():  # slots / 64 rows at most
        bits[row.word] = row.bits
    wanted = docs.sparkSession.sparkContext.broadcast(np.unpackbits(bits.view(np.uint8), bitorder="little"))

    def read(batches: Iterator[tuple]) -> Iterator[dict]:
        for ids, at, text in in_slices(batches):
            kept = np.flatnonzero(wanted.value[at.to_numpy()])
            yield {"node": ids.take(kept), "runs": [shingles(t).view(np.int64) for t in texts(text.take(kept))]}

    rows = docs.select(F.col("doc_id").cast("long").alias("node"), "text")
    return map_rows(rows.select("node", slot.alias("slot"), "text"), "node long, runs array<long>", read)


def _linked(docs: DataFrame, nodes: DataFrame, pairs: DataFrame) -> DataFrame:
    """The pairs ``a``, ``b`` of nodes whose sets are similar enough."""
    def side(table: DataFrame, name: str) -> DataFrame:
        return table.select(*[F.col(c).alias(name if c == "node" else f"{name}_{c}") for c in table.columns])

    known = nodes.select("node", "size", "sketch")
    both = pairs.join(side(known, "a"), "a").join(side(known, "b"), "b")
    sizes = F.col("a_size") + F.col("b_size")
    # shared = (sizes - difference) / 2, so 9 x shared >= 4 x sizes allows a ninth of sizes as difference
    close = materialize(both.where(9 * _sketches_differ("a_sketch", "b_sketch") <= sizes)
                        .select("a", "b", sizes.alias("sizes")), "close-pairs")
    ends = close.select(F.col("a").alias("node")).union(close.select("b")).distinct()
    sets = materialize(_sets(docs, ends).join(ends, "node", "left_semi"), "compared-sets")
    full = close.join(side(sets, "a"), "a").join(side(sets, "b"), "b")
    shared = F.size(F.array_intersect("a_runs", "b_runs"))
    return materialize(full.where(9 * shared >= 4 * F.col("sizes")).select("a", "b"), "links")


def _fits(size: str, other: str, place: str, other_place: str) -> Column:
    """Whether sets of these sizes can link if their first shared element has these places."""
    most = F.least(F.col(size) - F.col(place), F.col(other) - F.col(other_place))
    return 9 * most >= 4 * (F.col(size) + F.col(other))


def near_duplicates(docs: DataFrame) -> DataFrame:
    """One row per document: ``doc_id``, ``n_shingles`` and ``component_id``.

    ``component_id`` is the smallest ``doc_id`` that links lead to, the document itself
    included. Texts that are null or have no words link with nothing, not even each other.
    Ids must be unique; other columns are ignored.
    """
    common = _common_shingles(docs)
    repeated = repeated_hashes(docs, lambda t: _prefix(shingles(t), common.value))
    profiles = materialize(_profiles(docs, common, repeated), "profiles")
    filled = profiles.where("size > 0")

    first = filled.groupBy("set_key").agg(F.min("doc_id").alias("node"))
    copies = materialize(filled.select("doc_id", "set_key").join(first, "set_key").select("doc_id", "node"), "copies")
    unique = filled.join(copies.where("doc_id = node").select("doc_id"), "doc_id", "left_semi")
    heads = unique.groupBy("size", "prefix_key").agg(F.min("doc_id").alias("head"))
    nodes = materialize(unique.join(heads, ["size", "prefix_key"]).withColumnRenamed("doc_id", "node"), "nodes")

    # First pass: each group with the smallest group of each shared element, each member with its group's head.
    entries = materialize(nodes.where("node = head").select(
        "head", "size", F.explode(F.arrays_zip("runs", "places")).alias("e")).select("head", "size", "e.runs", "e.places"), "prefix-entries")
    leads = (entries.groupBy("runs").agg(F.min(F.struct("head", "size", "places")).alias("lead"), F.count("*").alias("n"))
             .where("n > 1").select("runs", "n", F.col("lead.head").alias("lead"), F.col("lead.size").alias("lead_size"),
                                    F.col("lead.places").alias("lead_place")))
    listed = materialize(entries.join(leads, "runs"), "shared-entries")
    pairs = materialize(listed.where("head <> lead").where(_fits("size", "lead_size", "places", "lead_place"))
                        .select(F.col("lead").alias("a"), F.col("head").alias("b"))
                        .union(nodes.where("node <> head").select("head", "node")).distinct(), "first-pairs")
    links = _linked(docs, nodes, pairs)

    # Second pass: group pairs that share an element and still have members in different components.
    found = components(links)
    placed = materialize(nodes.select("node", "head").join(found, "node", "left")
                         .select("node", "head", F.coalesce("component", "node").alias("component")), "first-components")
    spans = materialize(placed.groupBy("head").agg(F.min("component").alias("low"), F.max("component").alias("high"),
                                                   (F.count("*") > 1).alias("several")), "group-components")
    lead = spans.select(*[F.col(c).alias("lead" if c == "head" else f"lead_{c}") for c in spans.columns])
    # Stored, as are the open groups: several branches read them, and plans stay small for the driver.
    to_lead = "(several or lead_several) and (low <> high or lead_low <> lead_high or low <> lead_low)"
    rest = materialize(listed.where("head <> lead").join(spans, "head").join(lead, "lead").where(f"n > 2 or {to_lead}"), "other-entries")
    apart = (rest.where("n > 2 and (low <> lead_low or high <> lead_low)")
             .select("runs", *[F.col(c).alias(f"x_{c}") for c in ("head", "size", "places", "low", "high")]))
    two_others = (rest.where("n > 2").join(apart, "runs")
                  .where("head <> x_head and (low <> x_low or high <> x_high or low <> high)")
                  .where(_fits("size", "x_size", "places", "x_places")).select("head", "x_head"))
    # Only the heads of these groups have been compared so far.
    with_lead = (rest.where(to_lead)
                 .where(_fits("size", "lead_size", "places", "lead_place")).select("head", "lead"))
    within = spans.where("low <> high").select("head", "head")
    open_groups = materialize(two_others.union(with_lead).toDF("g", "h").select(F.least("g", "h"), F.greatest("g", "h"))
                              .union(within).toDF("one", "two").distinct(), "open-groups")
    one, two = (placed.select(F.col("head").alias(g), F.col("node").alias(n), F.col("component").alias(f"{g}_in"))
                for g, n in (("one", "a"), ("two", "b")))
    members = (open_groups.join(one, "one").join(two, "two")
               .where("one_in <> two_in").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
               .distinct().join(pairs.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")), ["a", "b"], "left_anti"))
    more = _linked(docs, nodes, members)

    # The first components stand for their links, so that these are not followed again.
    whole = components(found.select("node", "component").union(more), "node", "component")
    return (profiles.select("doc_id", F.col("size").alias("n_shingles")).join(copies, "doc_id", "left")
            .join(whole, "node", "left")
            .select("doc_id", "n_shingles", F.coalesce("component", "node", "doc_id").alias("component_id")))
