"""How two tokenizers cut the same texts: aligned groups of tokens, and how often tokens match.

Copies are common in text collections and tokenising is the costly step. So documents are
first shuffled by their full text, each distinct text is tokenised and aligned once, and its
links count as often as it has copies. The measures then go back to all documents by digest.

A byte-level tokenizer and a SentencePiece model both start a new token at a blank between two
words. So the ids of a text are those of its words, and the ids of frequent words are kept.
"""

from __future__ import annotations

import os
import re
from collections.abc import Callable, Iterator
from functools import cache
from operator import add

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..operators.frames import materialize
from .common import in_slices, map_rows
from .piece_encoder import processor
from .tokens import _byte_letters, pack_ids

CACHED_WORDS = 200_000
LONGEST_CACHED = 40
# A text with more than one in a thousand of all rows is frequent; there are under 1000 of them.
FREQUENT_SHARE = 1000
_WORD_STARTS = re.compile(r"(?<=\S)(?= \S)")
_MARKS = ".,;:!?"
_AFTER_LETTER = re.compile(rf"[^\W_]([{_MARKS}])")
_PAIR = np.dtype("<u8")  # A id in the upper half, B id in the lower


def default_byte_tokenizer(folder: str | None = None) -> str:
    """Path of the byte-level vocabulary in ``folder`` (default: ``TOKENIZER_DIR``)."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


class TextAligner(dict):
    """Aligns texts. As a dictionary, it holds the packed A and B ids of words, or None for a
    word that the tokens of one side don't spell."""

    def __init__(self, byte_tokenizer: str, piece_model: str) -> None:
        super().__init__()
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self.tokenizer, self.pieces = Tokenizer.from_file(byte_tokenizer), processor(piece_model)
        self.tokenizer.encode_special_tokens = True  # their names in a text are ordinary text
        byte_of = {letter: b for b, letter in enumerate(_byte_letters())}
        tokens = map(self.tokenizer.id_to_token, range(self.tokenizer.get_vocab_size()))
        self.bytes_a = [bytes(byte_of[c] for c in token) for token in tokens]
        pieces = list(map(self.pieces.id_to_piece, range(self.pieces.get_piece_size())))
        self.bytes_b = [bytes([int(piece[3:5], 16)]) if self.pieces.is_byte(i) else piece.replace("▁", " ").encode()
                        for i, piece in enumerate(pieces)]
        self.sizes = [np.array([len(x) for x in side]) for side in (self.bytes_a, self.bytes_b)]
        ids = range(max(map(len, self.sizes)))
        self.named = {mark: np.array([f"{i}{mark}" for i in ids], object) for mark in ",|;"}
        self.model, self.letters = self.tokenizer.model, dict(enumerate(_byte_letters()))
        # Marks that no piece joins to a letter before them have the same ids after every word.
        joined = {mark for piece in pieces for mark in _AFTER_LETTER.findall(piece)}
        self.marks = {m: (pack_ids(self.tokenizer.encode(m).ids), pack_ids(self.pieces.encode("a" + m)[1:]))
                      for m in _MARKS if m not in joined}

    def _byte_level(self, word: str) -> list[int]:
        """A blank and Latin letters are never split before merging, so the merges alone do."""
        if word[1:].isalpha() and max(word) <= "\xff":
            return [t.id for t in self.model.tokenize(word.encode().decode("latin-1").translate(self.letters))]
        return self.tokenizer.encode(word, add_special_tokens=False).ids

    def __missing__(self, word: str) -> tuple[bytes, bytes] | None:
        if word[-1] in self.marks and word[-2].isalpha():
            return (ids := self[word[:-1]]) and tuple(map(add, ids, self.marks[word[-1]]))
        a = self._byte_level(word)
        b = self.pieces.encode(word[1:])  # the model adds the first blank
        spelled = word.encode()
        whole = b"".join([self.bytes_a[i] for i in a]) == spelled == b"".join([self.bytes_b[i] for i in b])
        found = (pack_ids(a), pack_ids(b)) if whole else None
        if len(self) < CACHED_WORDS and len(word) <= LONGEST_CACHED:
            self[word] = found
        return found

    def align(self, text: str) -> tuple[int, int, str, bytes]:
        """Number of A and of B tokens of a blank and ``text``, their groups, and packed links.

        All are empty if ``text`` is, or if the tokens of one side don't spell it.
        """
        words = [self[w] for w in _WORD_STARTS.split(" " + text)] if text else []
        if not words or None in words:
            return 0, 0, "", b""
        a, b = (np.frombuffer(b"".join(side), "<u4") for side in zip(*words))
        ends_a, ends_b = (np.cumsum(size[ids]) for size, ids in zip(self.sizes, (a, b)))
        at = np.searchsorted(ends_b, ends_a)
        last_a = np.flatnonzero(ends_b[at] == ends_a)  # last tokens of each group
        last_b = at[last_a]
        # Each group is written as its A tokens, then its B tokens.
        name_a, name_b = self.named[","][a], self.named[","][b]
        name_a[last_a], name_b[last_b] = self.named["|"][a[last_a]], self.named[";"][b[last_b]]
        group_a = np.repeat(np.arange(len(last_a)), np.diff(last_a, prepend=-1))
        group_b = np.repeat(np.arange(len(last_b)), np.diff(last_b, prepend=-1))
        names = np.empty(len(a) + len(b), object)
        names[np.arange(len(a)) + np.concatenate(([0], last_b + 1))[group_a]] = name_a
        names[np.arange(len(b)) + last_a[group_b] + 1] = name_b
        links = a[last_a].astype(_PAIR) << np.uint64(32) | b[last_b]
        return len(a), len(b), "".join(names.tolist())[:-1], links.tobytes()


@cache
def text_aligner(byte_tokenizer: str, piece_model: str) -> TextAligner:
    """One aligner for each Python process, so that later tasks find its words."""
    return TextAligner(byte_tokenizer, piece_model)


def align_texts(rows: DataFrame, byte_tokenizer: str, piece_model: str) -> DataFrame:
    """Align the ``text`` of each row of ``key``, ``text`` and ``copies``.

    Returns ``key``, ``copies``, ``n_a``, ``n_b``, ``groups`` (``a1,a2|b1;a3|b2,b3``: ids of both
    sides up to each common end) and ``links``: for each group its last tokens, which end together.
    """
    def align(batches: Iterator[tuple]) -> Iterator[dict]:
        aligner = text_aligner(byte_tokenizer, piece_model)
        for key, text, copies in in_slices(batches):
            found = list(map(aligner.align, text.to_pylist()))
            yield {"key": key, "copies": copies} | dict(zip(("n_a", "n_b", "groups", "links"), zip(*found)))

    return map_rows(rows.select("key", "text", "copies"),
                    "key binary, copies long, n_a long, n_b long, groups string, links binary", align)


def count_pairs(aligned: DataFrame) -> DataFrame:
    """How many links of all documents hold each pair: ``a``, ``b``, ``n``, and ``best``, whether
    no other A token is linked more often with ``b``.

    Two linked tokens end with the same bytes, so the shorter one is an ending of the longer one.
    The two vocabularies therefore limit the number of pairs, whatever the size of the corpus.
    """
    def count(batches: Iterator[tuple]) -> Iterator[dict]:
        for copies, links in in_slices(batches, 2000):
            links = links.to_pylist()
            pairs, at = np.unique(np.frombuffer(b"".join(links), _PAIR), return_inverse=True)
            weights = np.repeat(copies.to_numpy(), [len(x) // _PAIR.itemsize for x in links])
            yield {"a": pairs >> np.uint64(32), "b": pairs & np.uint64(0xFFFFFFFF),
                   "n": np.bincount(at, weights, len(pairs)).astype(np.int64)}

    counted = map_rows(aligned.select("copies", "links"), "a long, b long, n long", count)
    counted = counted.groupBy("a", "b").agg(F.sum("n").alias("n"))
    return counted.withColumn("best", F.col("n") == F.max("n").over(Window.partitionBy("b")))


def measure_links(aligned: DataFrame, counts: DataFrame) -> DataFrame:
    """Replace ``links`` by ``n_links``, ``n_best`` (links of a best pair) and ``count_sum``.

    ``counts``, as by ``count_pairs``, is held whole by each task: the vocabularies limit it.
    """
    table = counts.select((F.shiftleft("a", 32) + F.col("b")).alias("pair"), "n", "best").orderBy("pair").toArrow()
    columns = [table["pair"].to_numpy().astype(_PAIR), table["n"].to_numpy(), table["best"].to_numpy().astype(np.int64)]
    shared = aligned.sparkSession.sparkContext.broadcast(columns)
    kept = [f for f in aligned.schema.fields if f.name != "links"]

    def measure(batches: Iterator[tuple]) -> Iterator[dict]:
        pairs, n, best = shared.value
        for links, *others in in_slices(batches, 2000):
            links = links.to_pylist()
            ends = np.cumsum([0] + [len(x) // _PAIR.itemsize for x in links])
            at = np.searchsorted(pairs, np.frombuffer(b"".join(links), _PAIR))
            sums = [np.concatenate(([0], np.cumsum(of[at])))[ends] for of in (n, best)]
            yield {f.name: c for f, c in zip(kept, others)} | {
                "n_links": np.diff(ends), "n_best": np.diff(sums[1]), "count_sum": np.diff(sums[0])}

    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in kept)
    return map_rows(aligned.select("links", *[f.name for f in kept]),
                    f"{schema}, n_links long, n_best long, count_sum long", measure)


def align_documents(docs: DataFrame, byte_tokenizer: str, piece_model: str,
                    describe: Callable[[Column], Column] = lambda groups: groups) -> DataFrame:
    """Align the tokens of both tokenizers in the whole text of each document.

    Returns ``doc_id``, ``n_a``, ``n_b``, ``groups``, ``n_links``, ``n_best`` and ``count_sum``;
    see ``align_texts`` and ``measure_links``. ``describe`` may turn ``groups`` into something
    shorter to store. Text that is null, empty, or not spelled by its tokens has counts of 0 and
    empty ``groups``. Every row gives one row, repeated ones too; other columns are ignored.
    """
    text = F.coalesce("text", F.lit(""))
    keyed = materialize(docs.select(F.col("doc_id").cast("long"), F.unhex(F.sha2(text, 256)).alias("key")), "text-keys")
    distinct = docs.groupBy(text.alias("text")).agg(F.count("*").alias("copies"))
    aligned = align_texts(distinct.withColumn("key", F.unhex(F.sha2("text", 256))), byte_tokenizer, piece_model)
    aligned = materialize(aligned.withColumn("groups", describe(F.col("groups"))), "aligned-texts")
    measured = materialize(measure_links(aligned, count_pairs(aligned)), "measured-texts")
    # Copies of a frequent text would meet in one task. Such texts are few, so they go to all tasks.
    frequent = F.col("copies") * FREQUENT_SHARE > keyed.count()
    few = measured.where(frequent).drop("copies")
    others = keyed.join(F.broadcast(few.select("key")), "key", "left_anti")
    return (keyed.join(F.broadcast(few), "key").unionByName(others.join(measured.where(~frequent).drop("copies"), "key"))
            .drop("key"))
