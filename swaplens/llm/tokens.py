"""Token ids of whole texts, by the ``tokenizers`` library with a cache of text chunks.

Many tokenizers drop white space and never join characters across it. For those, the ids
of a text are the ids of its chunks between blanks, and most chunks recur. The encoder
keeps the packed ids of frequent chunks, so a text costs one lookup per chunk, and a column
of texts one lookup per different chunk. Whether a tokenizer works this way is tested when
it is loaded; any other one encodes whole texts.
"""

from __future__ import annotations

import os
import struct
from functools import cache

import pyarrow as pa
import pyarrow.compute as pc

CACHED_CHUNKS = 400_000
LONGEST_CACHED = 40
# Marks after a word are tokens of their own, unless they may belong to a special token or 's.
_MARKS = ".,;:!?*#$%&"
_PROBES = ("ab cd", "Ab, 12\n\n 'x's 3.4", " a  b ", "é\nß a-b c", "word\nword word")


def default_tokenizer(folder: str | None = None) -> str:
    """Path of the word-level BPE vocabulary in ``folder`` (default: ``TOKENIZER_DIR``)."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def pack_ids(ids: list[int]) -> bytes:
    """Ids as little-endian unsigned 32-bit integers."""
    return struct.pack(f"<{len(ids)}I", *ids)


def _byte_letters() -> list[str]:
    """The printable character that byte-level vocabularies use for each byte."""
    plain = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = iter(range(256, 512))
    return [chr(b if b in plain else next(others)) for b in range(256)]


class _Chunks(dict):
    """Packed ids by chunk, filled on demand up to ``CACHED_CHUNKS``."""

    def __init__(self, tokenizer) -> None:
        super().__init__({"": b""})
        self.tokenizer, self.model = tokenizer, tokenizer.model
        self.letters = dict(enumerate(_byte_letters()))
        self.words_direct = False
        words = ("ab", "Word", "été", "Übermaß", "thshere")
        self.words_direct = all(self._word(w) == self._whole(w) for w in words)

    def _whole(self, text: str) -> bytes:
        return pack_ids(self.tokenizer.encode(text, add_special_tokens=False).ids)

    def _word(self, word: str) -> bytes:
        """A word of Latin letters needs neither normalising nor splitting, only lower case."""
        spelled = word.lower()
        if not spelled.isascii():  # ASCII letters stand for themselves
            spelled = spelled.encode().decode("latin-1").translate(self.letters)
        return pack_ids([t.id for t in self.model.tokenize(spelled)])

    def __missing__(self, chunk: str) -> bytes:
        word = chunk.rstrip(_MARKS)
        if not (self.words_direct and word.isalpha() and (word.isascii() or max(word) <= "\xff")):
            ids = self._whole(chunk)
        elif word is chunk or word == chunk:
            ids = self[lower] if (lower := word.lower()) != word else self._word(word)
        else:
            return self[word] + self[chunk[len(word):]]
        if len(self) < CACHED_CHUNKS and len(chunk) <= LONGEST_CACHED:
            self[chunk] = ids
        return ids


class TextEncoder:
    """Encodes texts without special tokens. Empty text gives no ids."""

    def __init__(self, path: str) -> None:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self._chunks = _Chunks(Tokenizer.from_file(path))
        self._by_chunk = all(self._join(p) == self._chunks._whole(p) for p in _PROBES)

    def _join(self, text: str) -> bytes:
        return b"".join(map(self._chunks.__getitem__, text.replace("\n", " ").split(" ")))

    def encode(self, text: str) -> bytes:
        """The ids of ``text``, packed as by ``pack_ids``."""
        return self._join(text) if self._by_chunk else self._chunks._whole(text)

    def encode_column(self, column: pa.Array) -> pa.Array:
        """The ids of each text in an Arrow column, as by ``encode``. Null counts as empty."""
        column, binary = column.fill_null(""), pa.large_binary()
        if not self._by_chunk:
            return pa.array(map(self._chunks._whole, column.to_pylist()), binary)
        chunks = pc.split_pattern(pc.replace_substring(column, "\n", " "), " ")
        coded = chunks.flatten().dictionary_encode()
        different = coded.dictionary.to_numpy(zero_copy_only=False)
        ids = pa.array(list(map(self._chunks.__getitem__, different)), binary).take(coded.indices)
        ends = pc.cumulative_sum(pc.list_value_length(chunks))
        first = pa.array([0], ends.type)
        return pc.binary_join(type(chunks).from_arrays(pa.concat_arrays([first, ends]), ids), pa.scalar(b"", binary))


@cache
def text_encoder(path: str) -> TextEncoder:
    """One encoder for each Python process, so that later tasks find its cache filled."""
    return TextEncoder(path)
