"""Document quality by gradient-boosted trees over document statistics.

Each text becomes a short row of statistics (character classes, repetition of words and
lines, word and line lengths). A histogram-based booster learns from a bounded sample of
labelled rows on Spark's driver. Its trees all have the same depth and are kept as flat
arrays, so executors score a whole batch against all trees with a few numpy steps.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .common import in_slices, map_rows, texts

# Labelled rows that training takes at most; they are the ones with the smallest id hashes.
MAX_TRAINING_ROWS = 20_000
KEEP_FROM = 0.7

FEATURES = ("log_chars", "upper", "lower", "digits", "blanks", "newlines", "sentence_marks",
            "other_marks", "non_ascii", "word_chars", "distinct_words", "top_word",
            "repeated_neighbours", "distinct_lines", "line_words", "marks_per_word")

_CLASSES = np.full(256, 6, np.intp)
for _i, _chars in enumerate((range(65, 91), range(97, 123), range(48, 58), (32, 9, 13), (10,),
                             (33, 44, 46, 58, 59, 63))):
    _CLASSES[list(_chars)] = _i
_CLASSES[128:] = 7


def text_statistics(text: str) -> list[float]:
    """``FEATURES`` of one text. An empty text has zeros throughout."""
    data = np.frombuffer(text.encode("utf-8", "replace"), np.uint8)
    if not len(data):
        return [0.0] * len(FEATURES)
    by_byte = np.bincount(data, minlength=256)
    shares = np.bincount(_CLASSES, by_byte, minlength=8) / len(data)
    words = text.split()
    n = max(1, len(words))
    counts = Counter(words)
    lines = [x for x in text.split("\n") if x]
    return [np.log(len(data)), *shares, (len(text) - by_byte[32]) / n, len(counts) / n,
            max(counts.values(), default=0) / n,
            sum(map(str.__eq__, words, words[1:])) / n,
            len(set(lines)) / max(1, len(lines)), n / max(1, len(lines)),
            (shares[5] + shares[6]) * len(data) / n]


@dataclass
class Trees:
    """Boosted trees of one depth. Node i of a tree has the children 2i + 1 and 2i + 2."""

    feature: np.ndarray    # trees x inner nodes
    threshold: np.ndarray  # trees x inner nodes: a larger value goes right
    leaf: np.ndarray       # trees x leaves
    start: float           # log-odds before the first tree

    def predict(self, x: np.ndarray) -> np.ndarray:
        """Probability of label 1 for each row of ``x``."""
        trees, inner = self.feature.shape
        at = np.zeros((len(x), trees), np.intp)
        tree, row = np.arange(trees), np.arange(len(x))[:, None]
        while inner and at[0, 0] < inner:
            at = 2 * at + 1 + (x[row, self.feature[tree, at]] > self.threshold[tree, at])
        return 1 / (1 + np.exp(-self.start - self.leaf[tree, at - inner].sum(axis=1)))


def fit_trees(x: np.ndarray, y: np.ndarray, trees: int = 80, depth: int = 4, rate: float = 0.15,
              bins: int = 64, least: float = 1.0) -> Trees:
    """Boost ``trees`` on the logistic loss, with splits at histogram edges.

    Without rows the model gives 0.5, with one class only (nearly) that class.
    """
    share = float(np.clip(y.mean(), 1e-3, 1 - 1e-3)) if len(y) else 0.5
    start = float(np.log(share / (1 - share)))
    inner = 2 ** depth - 1
    model = Trees(np.zeros((trees, inner), np.intp), np.full((trees, inner), np.inf),
                  np.zeros((trees, inner + 1)), start)
    if not len(y) or y.min() == y.max():
        return model
    edges = [np.unique(np.quantile(c, np.linspace(0, 1, bins)[1:-1])) for c in x.T]
    binned = np.stack([np.searchsorted(e, c) for e, c in zip(edges, x.T)])
    margin = np.full(len(y), start)
    for t in range(trees):
        p = 1 / (1 + np.exp(-margin))
        grad, hess = y - p, p * (1 - p)
        node = np.zeros(len(y), np.intp)
        for level in range(depth):
            width, first = 2 ** level, 2 ** level - 1
            gains, cuts = [], []
            for codes in binned:
                cell = node * bins + codes
                g, h = (np.cumsum(np.bincount(cell, v, width * bins).reshape(width, bins), axis=1)
                        for v in (grad, hess))
                g_all, h_all = g[:, -1:], h[:, -1:]
                gain = (g ** 2 / (h + least) + (g_all - g) ** 2 / (h_all - h + least)
                        - g_all ** 2 / (h_all + least))
                cuts.append(gain.argmax(axis=1))
                gains.append(gain.max(axis=1))
            best = np.argmax(gains, axis=0)
            cut = np.array(cuts)[best, np.arange(width)]
            for i, (f, c) in enumerate(zip(best, cut)):
                if gains[f][i] > 1e-9 and c < len(edges[f]):
                    model.feature[t, first + i], model.threshold[t, first + i] = f, edges[f][c]
            right = x[np.arange(len(y)), model.feature[t, first + node]] > model.threshold[t, first + node]
            node = 2 * node + right
        g, h = (np.bincount(node, v, inner + 1) for v in (grad, hess))
        model.leaf[t] = rate * g / (h + least)
        margin += model.leaf[t][node]
    return model


def train_quality(docs: DataFrame, labels: DataFrame, label: str = "quality",
                  max_rows: int = MAX_TRAINING_ROWS) -> Trees:
    """Learn ``label`` (0 or 1) from at most ``max_rows`` labelled documents.

    Rows with a null id or label are passed over. Callers remove held-out rows.
    """
    sample = (labels.select("doc_id", F.col(label).cast("double").alias("label")).dropna()
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_rows))
    rows = docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id").select("label", "text")

    def measure(batches: Iterator[tuple]) -> Iterator[dict]:
        for label_, text in in_slices(batches):
            yield {"label": label_, "x": [text_statistics(t) for t in texts(text)]}

    got = map_rows(rows, "label double, x array<double>", measure).collect()
    got.sort(key=lambda r: (r.label, r.x))
    return fit_trees(np.array([r.x for r in got]).reshape(len(got), len(FEATURES)),
                     np.array([r.label for r in got]))


def score_quality(docs: DataFrame, model: Trees) -> DataFrame:
    """One row per document: ``doc_id`` and ``score`` from 0 to 1. Null text counts as empty."""
    def score(batches: Iterator[tuple]) -> Iterator[dict]:
        for ids, text in in_slices(batches):
            if len(ids):
                yield {"doc_id": ids, "score": model.predict(np.array([text_statistics(t) for t in texts(text)]))}

    return map_rows(docs.select(F.col("doc_id").cast("long"), "text"), "doc_id long, score double", score)
