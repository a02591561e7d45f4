"""SentencePiece ids of whole texts, and texts of ids, in time linear in a text's length.

Byte-pair encoding merges neighbours by the score of the piece they form, best first. Its
result has two properties that spare the merging:

- Two pieces can stand side by side exactly if merging their characters leaves them apart.
  That depends on the two alone.
- So each prefix of a text has one last piece: the piece that ends there and can follow the
  last piece of the prefix before it.

``PieceEncoder`` fills a table with the last piece of each prefix. An automaton finds the
pieces that end at a character. The ids are then read from the table backwards. No piece
reaches over the start of a run of blanks, so the table starts anew there, and the ids of
frequent words are kept.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import cache
from math import inf

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from .common import in_slices, map_rows, texts
from .tokens import pack_ids

BLANK = "▁"
CACHED_WORDS = 300_000
CACHED_PAIRS = 300_000
LONGEST_CACHED = 40
_WORD = re.compile(f"{BLANK}+[^{BLANK}]*|[^{BLANK}]+")
_BETWEEN_BLANKS = re.compile(f"[^{BLANK}]{BLANK}")


def default_piece_model(folder: str | None = None) -> str:
    """Path of the SentencePiece model in ``folder`` (default: ``TOKENIZER_DIR``)."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


@cache
def processor(model: str) -> SentencePieceProcessor:
    """One library object for each Python process."""
    return SentencePieceProcessor(model_file=model)


class _Pairs(dict):
    """Whether two pieces can stand side by side, filled on demand."""

    def __init__(self, encoder: PieceEncoder) -> None:
        super().__init__()
        self.encoder = encoder

    def __missing__(self, pair: tuple[str, str]) -> bool:
        found = self.encoder.stay_apart(*pair)
        if len(self) < CACHED_PAIRS:
            self[pair] = found
        return found


class PieceEncoder:
    """Encodes texts with a byte-pair model that has byte fallback and no pieces defined by users."""

    def __init__(self, model: str) -> None:
        self.library = lib = processor(model)
        special = (lib.is_control, lib.is_unknown, lib.is_byte, lib.is_unused)
        self.ids = {lib.id_to_piece(i): i for i in range(lib.get_piece_size()) if not any(f(i) for f in special)}
        self.ranks = {piece: -lib.get_score(i) for piece, i in self.ids.items()}
        self.bytes = [lib.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        self.merges: dict[str, list[tuple[float, str, str]]] = {}
        self.automaton = ahocorasick.Automaton()
        for piece in self.ids:
            if (steps := self._merge(piece))[-1][1] == piece:  # merging never forms the others
                self.merges[piece] = steps
                self.automaton.add_word(piece, (len(piece), piece))
        self.automaton.make_automaton()
        self.by_word = not any(_BETWEEN_BLANKS.search(piece) for piece in self.ids)
        self.cached: dict[str, bytes] = {}
        self.apart = _Pairs(self)

    def _merge(self, piece: str) -> list[tuple[float, str, str]]:
        """How merging builds ``piece``: before each merge its rank and the pieces at both edges."""
        parts, steps = list(piece), []
        while True:
            rank, at = min(((self.ranks.get(a + b, inf), i) for i, (a, b) in enumerate(zip(parts, parts[1:]))),
                           default=(inf, 0))
            steps.append((rank, parts[0], parts[-1]))
            if rank == inf:
                return steps
            parts[at:at + 2] = [parts[at] + parts[at + 1]]

    def stay_apart(self, left: str, right: str) -> bool:
        """Whether merging the characters of both pieces gives these two pieces again.

        Both are built at once, lowest rank first. They fail to stay apart if a merge across
        the border comes before the next one on either side; of equal ranks the leftmost wins.
        """
        on_left, on_right = iter(self.merges[left]), iter(self.merges[right])
        (next_left, _, end), (next_right, start, _) = next(on_left), next(on_right)
        while True:
            across = self.ranks.get(end + start, inf)
            if across < next_left and across <= next_right:
                return False
            if next_left == next_right == inf:
                return True
            if next_left <= next_right:
                next_left, _, end = next(on_left)
            else:
                next_right, start, _ = next(on_right)

    def _word(self, word: str) -> bytes:
        """Packed ids of a stretch of normalised text that no piece reaches out of."""
        last: list[str | None] = [None] * (len(word) + 1)  # None after a character without a piece
        apart = self.apart
        for at, (size, piece) in self.automaton.iter(word):
            if last[at + 1] is None:
                before = last[at + 1 - size]
                if before is None or apart[before, piece]:
                    last[at + 1] = piece
        found, end = [], len(word)
        while end:
            if piece := last[end]:
                found.append(self.ids[piece])
                end -= len(piece)
            else:
                end -= 1
                found += [self.bytes[b] for b in reversed(word[end].encode())]
        return pack_ids(found[::-1])

    def encode(self, text: str) -> bytes:
        """The ids of ``text`` as little-endian 32-bit integers."""
        text, cached, out = self.library.normalize(text), self.cached, []
        for word in _WORD.findall(text) if self.by_word else [text]:
            ids = cached.get(word)
            if ids is None:
                ids = self._word(word)
                if len(word) <= LONGEST_CACHED and len(cached) < CACHED_WORDS:
                    cached[word] = ids
            out.append(ids)
        return b"".join(out)


@cache
def piece_encoder(model: str) -> PieceEncoder:
    """One encoder for each Python process, so that later tasks find its words."""
    return PieceEncoder(model)


def encode_pieces(docs: DataFrame, model: str) -> DataFrame:
    """Return ``doc_id`` and ``ids``, the SentencePiece ids of the whole ``text``.

    There are no begin or end ids. Null or empty text has no ids. Every row gives one row,
    repeated ones too; other columns are ignored.
    """
    def encode(batches: Iterator[tuple]) -> Iterator[dict]:
        encoder = piece_encoder(model)
        for doc_ids, text in in_slices(batches):
            ids = list(map(encoder.encode, texts(text)))
            ends = np.cumsum([0] + [len(i) // 4 for i in ids], dtype=np.int32)
            yield {"doc_id": doc_ids, "ids": pa.ListArray.from_arrays(ends, np.frombuffer(b"".join(ids), "<i4"))}

    return map_rows(docs.select(F.col("doc_id").cast("long"), "text"), "doc_id long, ids array<int>", encode)


def decode_pieces(encoded: DataFrame, model: str) -> DataFrame:
    """Add ``text`` to ``doc_id`` and ``ids``. Bytes that form no character become U+FFFD."""
    def decode(batches: Iterator[tuple]) -> Iterator[dict]:
        library = processor(model)
        for doc_ids, ids in in_slices(batches):
            yield {"doc_id": doc_ids, "ids": ids, "text": [
                library.decode(row.values.to_numpy().tolist() if row.is_valid else []) for row in ids]}

    return map_rows(encoded.select("doc_id", "ids"), "doc_id long, ids array<int>, text string", decode)
