"""A quality classifier for texts: an additive model with pairwise interactions.

Each text is described by a dozen figures (length, letter case, symbols,
repetition, line shapes).  Every figure is cut into bins, and cyclic boosting
fits shallow trees to one figure at a time; their sum is one lookup table per
figure.  The pairs of figures that explain most of what is left get a table of
their own, boosted in the same way.  A score is the sum of the entries for the
text's bins, so it can be read off and explained.

The model is fitted on a bounded sample of labelled rows, small enough for one
machine; all texts are then scored in parallel.  NULL texts score as empty
ones.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwise.llm.labelled import add_scores, in_part, labelled_sample
from cartwise.sources.tables import read_table

FEATURES = ("words", "word_length", "upper", "digits", "symbols", "symbol_runs", "distinct", "top_word", "lines",
            "line_words", "repeated_lines", "non_ascii")
#: Labelled rows fitted on at most, and their longest text in characters.
TRAINING_ROWS, TRAINING_CHARS = 20_000, 200_000
BINS, PAIR_BINS, PAIRS = 32, 8, 6
ROUNDS, STEP, SHRINK = 150, 0.1, 5.0
#: Quality score from which a text is kept.
KEEP_AT = 0.3

_UPPER = np.isin(np.arange(256), [*range(65, 91)])
_LOWER = np.isin(np.arange(256), [*range(97, 123)])
_DIGIT = np.isin(np.arange(256), [*range(48, 58)])
_SYMBOL = np.array([33 <= b < 127 and not chr(b).isalnum() for b in range(256)])


def describe(texts: list[str | None]) -> np.ndarray:
    """One row of FEATURES for each text."""
    out = np.zeros((len(texts), len(FEATURES)))
    for k, text in enumerate(texts):
        words = (text or "").split()
        if not words:
            continue
        data = np.frombuffer(text.encode("utf-8", "surrogatepass"), dtype=np.uint8)
        counts = np.bincount(data, minlength=256)
        symbols = _SYMBOL[data]
        upper, n, lines = counts[_UPPER].sum(), len(words), [x for x in text.split("\n") if x]
        seen = Counter(words)
        out[k] = (np.log1p(n), len(text) / n, upper / max(1, upper + counts[_LOWER].sum()), counts[_DIGIT].sum() / len(data),
                  symbols.sum() / len(data), (symbols[1:] & symbols[:-1]).sum() / n, len(seen) / n, max(seen.values()) / n,
                  np.log1p(len(lines)), np.log1p(n / max(1, len(lines))), 1 - len(set(lines)) / max(1, len(lines)),
                  counts[128:].sum() / len(data))
    return out


class AdditiveModel:
    """Lookup tables over the bins of each figure and of some pairs of figures."""

    def __init__(self, x: np.ndarray, y: np.ndarray):
        self.cuts = [np.unique(np.quantile(c, np.linspace(0, 1, BINS + 1)[1:-1])) for c in x.T] if len(x) else [np.zeros(0)] * len(FEATURES)
        self.tables = [np.zeros(BINS) for _ in self.cuts]
        self.pairs: dict[tuple[int, int], np.ndarray] = {}
        rate = float(np.clip(y.mean() if len(y) else 0.5, 0.01, 0.99))
        self.base = np.log(rate / (1 - rate))
        if len(np.unique(y)) < 2:
            return
        bins = self._bins(x)
        margin = np.full(len(y), self.base)
        for _ in range(ROUNDS):
            for f, b in enumerate(bins.T):
                margin += self._boost(self.tables[f], b, y, margin)
        coarse = bins * PAIR_BINS // BINS
        cells = {p: coarse[:, p[0]] * PAIR_BINS + coarse[:, p[1]] for p in combinations(range(len(self.cuts)), 2)}
        gains = {p: self._gain(c, y, margin) for p, c in cells.items()}
        for p in sorted(gains, key=gains.get, reverse=True)[:PAIRS]:
            self.pairs[p] = np.zeros((PAIR_BINS, PAIR_BINS))
        for _ in range(ROUNDS // 3):
            for p, table in self.pairs.items():
                margin += self._boost_pair(table, cells[p], y, margin)

    def _bins(self, x: np.ndarray) -> np.ndarray:
        return np.stack([np.searchsorted(c, v, side="right") for c, v in zip(self.cuts, x.T)], axis=1)

    @staticmethod
    def _sums(at: np.ndarray, size: int, y: np.ndarray, margin: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        p = 1 / (1 + np.exp(-margin))
        return np.bincount(at, y - p, size), np.bincount(at, p * (1 - p), size)

    def _gain(self, cells: np.ndarray, y: np.ndarray, margin: np.ndarray) -> float:
        g, h = self._sums(cells, PAIR_BINS ** 2, y, margin)
        return float((g * g / (h + SHRINK)).sum())

    def _boost(self, table: np.ndarray, bins: np.ndarray, y: np.ndarray, margin: np.ndarray) -> np.ndarray:
        """Add one tree of up to four leaves on one figure to its table; its effect on each row."""
        g, h = self._sums(bins, BINS, y, margin)
        edges = [0, BINS]
        for _ in range(2):
            edges = sorted({*edges, *(self._split(g[a:b], h[a:b]) + a for a, b in zip(edges, edges[1:]))})
        step = np.zeros(BINS)
        for a, b in zip(edges, edges[1:]):
            step[a:b] = STEP * g[a:b].sum() / (h[a:b].sum() + SHRINK)
        table += step
        return step[bins]

    @staticmethod
    def _split(g: np.ndarray, h: np.ndarray) -> int:
        """The best cut of a run of bins; 0 if it has one bin."""
        if len(g) < 2:
            return 0
        left, weight = np.cumsum(g)[:-1], np.cumsum(h)[:-1]
        return 1 + int(np.argmax(left ** 2 / (weight + SHRINK) + (g.sum() - left) ** 2 / (h.sum() - weight + SHRINK)))

    def _boost_pair(self, table: np.ndarray, cells: np.ndarray, y: np.ndarray, margin: np.ndarray) -> np.ndarray:
        """The same on two figures: one cut of the first, and in each half one of the second."""
        g, h = (s.reshape(PAIR_BINS, PAIR_BINS) for s in self._sums(cells, PAIR_BINS ** 2, y, margin))
        cut, step = self._split(g.sum(1), h.sum(1)), np.zeros((PAIR_BINS, PAIR_BINS))
        for rows in (slice(0, cut), slice(cut, PAIR_BINS)):
            across = self._split(g[rows].sum(0), h[rows].sum(0))
            for columns in (slice(0, across), slice(across, PAIR_BINS)):
                step[rows, columns] = STEP * g[rows, columns].sum() / (h[rows, columns].sum() + SHRINK)
        table += step
        return step.ravel()[cells]

    def score(self, x: np.ndarray) -> np.ndarray:
        """Probability of label 1 for rows of figures."""
        bins = self._bins(x)
        margin = self.base + sum(t[b] for t, b in zip(self.tables, bins.T))
        coarse = bins * PAIR_BINS // BINS
        for (a, b), table in self.pairs.items():
            margin = margin + table[coarse[:, a], coarse[:, b]]
        return 1 / (1 + np.exp(-margin))


def fit_quality(docs: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS) -> AdditiveModel:
    """Fit on at most ``rows`` documents that ``labels`` marks with quality 0 or 1."""
    def figures(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            yield pd.DataFrame({"label": b["label"].astype("int32"), "x": list(describe(b["text"].tolist()))})

    sample = labelled_sample(docs, labels, "quality", rows, TRAINING_CHARS).select("text", "label").mapInPandas(
        figures, "label int, x array<double>").toPandas()
    x = np.array(sample["x"].tolist(), dtype=float).reshape(-1, len(FEATURES))
    order = np.lexsort((*x.T, sample["label"]))  # sums do not depend on the order in which rows arrive
    return AdditiveModel(x[order], sample["label"].to_numpy(dtype=float)[order])


def score_quality(docs: DataFrame, model: AdditiveModel) -> DataFrame:
    """``docs`` with ``score``, the probability that a text is of good quality."""
    shared = docs.sparkSession.sparkContext.broadcast(model)
    return add_scores(docs, lambda texts: shared.value.score(describe(texts)))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's quality score; a fifth of the labelled rows is never fitted on."""
    docs, labels = read_table(spark, folder, "documents").select("doc_id", "text"), read_table(spark, folder, "labels")
    held_out = in_part(F.col("doc_id"), 5, 0)
    model = fit_quality(docs, labels.where(~held_out))
    return score_quality(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= KEEP_AT).cast("int").alias("predicted"))
