"""Language identification with hyperdimensional letter profiles.

Every letter has a random vector of +1 and -1. A run of three letters is the product of
its letters' vectors, each rotated by its place in the run. A text is the sum of its runs
and a language the sum of its texts, each at length 1. A text gets the language whose
vector has the largest cosine with its own.

Runs are counted first, so the vector work of a text depends on its distinct runs and not
on its length.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .common import map_rows, texts

DIMENSIONS = 256
UNKNOWN = "und"

# Letters are folded into this many symbols; symbol 0 stands for everything between words.
_SYMBOLS = 64
_LETTERS = np.random.default_rng(7).choice(np.array([-1, 1], np.int8), (_SYMBOLS, DIMENSIONS))


@cache
def _symbols() -> np.ndarray:
    """Symbol of each code point: 0 for all but letters, 1 to 26 for a to z."""
    table = np.zeros(0x110000, np.uint8)
    letters = np.array([c for c in range(0x110000) if chr(c).isalpha()], np.int64)
    table[letters] = 27 + (letters * 2654435761 >> 7) % (_SYMBOLS - 27)
    table[97:123] = np.arange(1, 27)
    return table


class _RunVectors:
    """Vectors of three-letter runs, made when a run first occurs."""

    def __init__(self) -> None:
        self.place = np.full(_SYMBOLS ** 3, -1, np.int32)
        self.vectors = np.zeros((0, DIMENSIONS), np.int8)

    def of(self, runs: np.ndarray) -> np.ndarray:
        new = runs[self.place[runs] < 0]
        if len(new):
            self.place[new] = len(self.vectors) + np.arange(len(new))
            bound = (np.roll(_LETTERS, 2, axis=1)[new // _SYMBOLS ** 2]
                     * np.roll(_LETTERS, 1, axis=1)[new // _SYMBOLS % _SYMBOLS] * _LETTERS[new % _SYMBOLS])
            self.vectors = np.concatenate([self.vectors, bound])
        return self.vectors[self.place[runs]]


_run_vectors = cache(_RunVectors)


def text_vector(text: str) -> np.ndarray | None:
    """The vector of a text at length 1, or None if the text has no letter."""
    points = np.frombuffer(text.lower().encode("utf-32-le", "replace"), np.uint32)
    symbols = _symbols()[points]
    if not symbols.any():
        return None
    s = np.concatenate([[0], symbols, [0]]).astype(np.int32)
    s = s[np.concatenate([[True], (s[1:] != 0) | (s[:-1] != 0)])]
    runs, counts = np.unique((s[:-2] * _SYMBOLS + s[1:-1]) * _SYMBOLS + s[2:], return_counts=True)
    total = counts.astype(np.float32) @ _run_vectors().of(runs).astype(np.float32)
    norm = float(np.linalg.norm(total))
    return total / norm if norm else total


def train_languages(docs: DataFrame) -> dict[str, np.ndarray]:
    """A vector of length 1 for each non-null ``lang``, from all texts of ``docs``.

    Partitions add up their texts first; what reaches Spark's driver is one vector per
    language.
    """
    def add(batches: Iterator[tuple]) -> Iterator[dict]:
        sums: dict[str, np.ndarray] = {}
        for langs, text in batches:
            for lang, t in zip(langs.to_pylist(), texts(text)):
                if (v := text_vector(t)) is not None:
                    sums[lang] = sums[lang] + v if lang in sums else v.astype(np.float64)
        yield {"lang": list(sums), "v": list(sums.values())}

    parts = map_rows(docs.select("lang", "text").dropna(), "lang string, v array<double>", add)
    rows = (parts.select("lang", F.posexplode("v").alias("i", "x")).groupBy("lang", "i").agg(F.sum("x").alias("x"))
            .groupBy("lang").agg(F.sort_array(F.collect_list(F.struct("i", "x"))).alias("v")).collect())
    vectors = {r.lang: np.array([c.x for c in r.v]) for r in sorted(rows, key=lambda r: r.lang)}
    return {k: v / (np.linalg.norm(v) or 1) for k, v in vectors.items()}


def predict_languages(docs: DataFrame, languages: dict[str, np.ndarray]) -> DataFrame:
    """One row per document: ``doc_id``, ``lang_pred`` and the cosine as ``score`` (0 to 1).

    Texts that are null or have no letter get ``UNKNOWN`` and 0, as do all texts if no
    language was learnt. The first name wins a tie.
    """
    names = list(languages)
    matrix = np.array([languages[n] for n in names]).reshape(len(names), DIMENSIONS)

    def predict(batches: Iterator[tuple]) -> Iterator[dict]:
        for ids, text in batches:
            langs, scores = [], []
            for t in texts(text):
                v = text_vector(t) if names else None
                near = None if v is None else matrix @ v
                langs.append(UNKNOWN if near is None else names[int(near.argmax())])
                scores.append(0.0 if near is None else float(np.clip(near.max(), 0, 1)))
            yield {"doc_id": ids, "lang_pred": langs, "score": scores}

    return map_rows(docs.select(F.col("doc_id").cast("long"), "text"),
                    "doc_id long, lang_pred string, score double", predict)
