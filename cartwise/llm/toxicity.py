"""A convolutional classifier of toxic texts.

Words are hashed and looked up in an embedding table; so are their beginnings,
since inflected languages write one insult in many ways.  Filters over one, two
and three adjacent words run along the text, the strongest response of each
filter is kept, and a logistic layer turns these into a score.  The network learns
from every labelled row: Spark deals the rows into parts, each part trains a copy
for an epoch, and the mean of the copies starts the next epoch.  For scoring, every
filter's response to every known word is tabulated first, so a whole text of
any length takes a few lookups and additions per word.

The score uses the text alone.  Which score flags a text is calibrated by
language, on labelled rows that the training did not see; a language without
enough of them takes the threshold of all.  NULL and empty texts have a score,
that of a text without known words.
"""

from __future__ import annotations

import copy
import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwise.llm.labelled import add_scores, in_part, labelled_rows
from cartwise.llm.shingles import NOT_ALPHANUMERIC, small_batches, text_batches, word_hashes
from cartwise.sources.tables import read_table

#: Labelled rows, and characters of their texts, that one task trains on.
PART_ROWS, PART_CHARS = 10_000, 50_000_000
#: Bytes of a word that are looked up: all of it, and two beginnings.
BEGINNINGS = (1 << 40, 6, 4)
DIMENSIONS, FILTERS, WIDTHS = 8, 8, (1, 2, 3)
#: For every word that a filter looks at: the place of the filter's width in WIDTHS, and the word's place under the filter.
OF_WIDTH, UNDER = np.array([(k, j) for k, w in enumerate(WIDTHS) for j in range(w)]).T
EPOCHS, BATCH, RATE, DECAY = 6, 32, 0.02, 1e-4
#: Training texts that must hold a word before it gets an embedding of its own: so many, and one in so many.
SEEN_IN, SEEN_ONE_IN = 4, 25_000
#: Words of a text looked at together in training: products this small are not spread over threads.
PIECE = 512
#: Steps to one when the copies' parameters are added as whole numbers, whose sum no order of rows changes.
FINE = 1 << 40
#: Score from which a text counts as toxic where no language threshold applies.
TOXIC_AT = 0.7


def hashed_words(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """A row for each word with the hashes of the word and its beginnings, and the offsets of each text's words."""
    found = [word_hashes(texts, NOT_ALPHANUMERIC, n) for n in BEGINNINGS]
    return np.stack([(h >> np.uint64(32)).astype(np.uint32) ^ np.uint32(k) for k, (h, _) in enumerate(found)], axis=1), found[0][1]


class TextNetwork:
    """Hashed embeddings, convolutions, max pooling and a logistic layer."""

    def __init__(self, words: np.ndarray, rate: float, seed: int = 3):
        """An untrained network that knows the hashes ``words`` (ascending); ``rate`` is the share of toxic texts."""
        self.rng = rng = np.random.default_rng(seed)
        self.words = words
        self.parts = {"E": rng.normal(0, 0.1, (len(self.words) + 1, DIMENSIONS))}  # row 0: any other word
        for w in WIDTHS:
            self.parts[f"W{w}"] = rng.normal(0, 0.5, (w, DIMENSIONS, FILTERS))
            self.parts[f"b{w}"] = np.zeros(FILTERS)
        self.parts["out"] = rng.normal(0, 0.3, FILTERS * len(WIDTHS))
        rate = float(np.clip(rate, 0.01, 0.99))
        self.parts["bias"] = np.array([np.log(rate / (1 - rate))])

    def part(self, known: np.ndarray) -> TextNetwork:
        """A copy that knows only the words at these places."""
        out = copy.copy(self)
        out.words, out.rng = self.words[known], copy.deepcopy(self.rng)
        out.parts = {k: v.copy() for k, v in self.parts.items() if k != "E"}
        out.parts = {"E": self.parts["E"][np.concatenate([[0], known + 1])]} | out.parts
        return out

    def table(self) -> np.ndarray:
        """All parameters in rows of DIMENSIONS numbers, the embeddings first."""
        rest = np.concatenate([v.ravel() for k, v in self.parts.items() if k != "E"])
        return np.concatenate([self.parts["E"], np.pad(rest, (0, -len(rest) % DIMENSIONS)).reshape(-1, DIMENSIONS)])

    def set_rows(self, rows: np.ndarray, values: np.ndarray) -> None:
        """Replace these rows of ``table``."""
        table, at = self.table(), self.parts["E"].size
        table[rows] = values
        self.parts["E"] = table[:len(self.words) + 1]
        for k, v in self.parts.items():
            if k != "E":
                self.parts[k] = table.ravel()[at:at + v.size].reshape(v.shape)
                at += v.size

    def _rows(self, hashes: np.ndarray) -> np.ndarray:
        if not len(self.words):
            return np.zeros(hashes.shape, dtype=np.int64)
        at = np.minimum(np.searchsorted(self.words, hashes), len(self.words) - 1)
        return np.where(self.words[at] == hashes, at + 1, 0)

    def _strongest(self, rows: np.ndarray, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each filter's strongest response along a text, and its place."""
        top, places = np.full((len(WIDTHS), FILTERS), -np.inf), np.zeros((len(WIDTHS), FILTERS), dtype=np.int64)
        flat = weights.transpose(0, 2, 1).reshape(-1, DIMENSIONS)
        for start in range(0, len(rows), PIECE):
            x = flat @ sum(self.parts["E"].take(r, axis=0) for r in rows[start:start + PIECE + max(WIDTHS) - 1].T).T
            for k, w in enumerate(WIDTHS):
                n = min(x.shape[1] - w + 1, PIECE)
                if n > 0:
                    first = w * (w - 1) // 2 * FILTERS
                    response = x[first:first + FILTERS, :n]
                    for j in range(1, w):
                        response = response + x[first + j * FILTERS:first + (j + 1) * FILTERS, j:j + n]
                    place = response.argmax(1)
                    best = response[np.arange(FILTERS), place] + self.parts[f"b{w}"]
                    places[k] = np.where(best > top[k], place + start, places[k])
                    top[k] = np.maximum(best, top[k])
        return top, places

    def train(self, texts: list[np.ndarray], labels: np.ndarray, epochs: int) -> None:
        """Adam on the logistic loss; only the places that win the pooling carry a gradient."""
        parts, texts = self.parts, [self._rows(t) for t in texts]
        first, second = ({k: np.zeros_like(v) for k, v in parts.items()} for _ in range(2))
        padding, steps = np.zeros((max(WIDTHS), len(BEGINNINGS)), dtype=np.int64), 0
        for _ in range(epochs):
            order = self.rng.permutation(len(texts))
            for at in range(0, len(order), BATCH):
                chosen = order[at:at + BATCH]
                weights, z, met = np.concatenate([parts[f"W{w}"] for w in WIDTHS]), [], []
                for i in chosen:
                    rows = np.concatenate([texts[i], padding])
                    top, places = self._strongest(rows, weights)
                    z.append(top)
                    met.append(rows[places[OF_WIDTH] + UNDER[:, None]])
                z, met = np.stack(z), np.stack(met)
                active = np.maximum(z, 0).reshape(len(chosen), -1)
                error = 1 / (1 + np.exp(-(active @ parts["out"] + parts["bias"][0]))) - labels[chosen]
                back = error[:, None, None] * parts["out"].reshape(len(WIDTHS), FILTERS) * (z > 0)
                each = back[:, OF_WIDTH]
                pulled = np.einsum("bsfd,bsf->sdf", parts["E"][met].sum(3), each)
                grads = {"out": error @ active, "bias": error.sum(keepdims=True)}
                for k, w in enumerate(WIDTHS):
                    grads |= {f"W{w}": pulled[OF_WIDTH == k], f"b{w}": back[:, k].sum(0)}
                steps += 1
                words, place = np.unique(met, return_inverse=True)
                pull = np.repeat((weights.transpose(0, 2, 1) * each[..., None]).reshape(-1, DIMENSIONS), len(BEGINNINGS), axis=0)
                grads["E"] = np.stack([np.bincount(place.ravel(), p, len(words)) for p in pull.T], axis=1)
                for k, g in grads.items():
                    own = words if k == "E" else slice(None)  # only embeddings that won a place are moved
                    g = g / len(chosen) + DECAY * parts[k][own]
                    first[k][own] += 0.1 * (g - first[k][own])
                    second[k][own] += 0.01 * (g * g - second[k][own])
                    parts[k][own] -= RATE * first[k][own] / (1 - 0.9 ** steps) / (np.sqrt(second[k][own] / (1 - 0.99 ** steps)) + 1e-8)
                parts["E"][0] = 0

    def tabulate(self) -> TextNetwork:
        """Each filter's response to each known word at each of its places."""
        self.tables = {w: [(self.parts["E"] @ m).astype(np.float32) for m in self.parts[f"W{w}"]] for w in WIDTHS}
        return self

    def score(self, hashes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Scores of texts whose word hashes lie between ``offsets``."""
        gap, n = max(WIDTHS), len(offsets) - 1
        starts = offsets[:-1] + gap * np.arange(n)
        rows = np.zeros((len(hashes) + gap * (n + 1), len(BEGINNINGS)), dtype=np.int64)
        rows[np.arange(len(hashes)) + gap * np.repeat(np.arange(n), np.diff(offsets))] = self._rows(hashes)
        pooled = []
        for w, tables in self.tables.items():
            m = len(rows) - gap
            response = sum(t[r] for j, t in enumerate(tables) for r in rows[j:j + m].T)
            pooled.append(np.maximum.reduceat(response, starts) + self.parts[f"b{w}"])
        active = np.maximum(np.concatenate(pooled, axis=1), 0)
        return 1 / (1 + np.exp(-(active @ self.parts["out"] + self.parts["bias"][0])))

    def score_texts(self, texts: list[str | None]) -> np.ndarray:
        return self.score(*hashed_words(texts))


def language_thresholds(counts: pd.DataFrame, least: int = 20) -> dict[str, float]:
    """The threshold with the best F1 for each language with at least ``least`` rows of either label.

    ``counts`` has the rows, the toxic ones and the lowest and highest score of each language and narrow range of scores.
    """
    out = {}
    for language, found in counts.groupby("lang"):
        found = found.sort_values("lowest", ascending=False)
        n, toxic = found["n"].to_numpy().cumsum(), found["toxic"].to_numpy().cumsum()
        if min(toxic[-1], n[-1] - toxic[-1]) < least:
            continue
        best = int(np.argmax(2 * toxic / (n + toxic[-1])))
        out[language] = float(found["lowest"].iloc[best] + (found["highest"].iloc[best + 1] if best + 1 < len(found) else 0)) / 2
    return out


def _hashed(rows: DataFrame) -> DataFrame:
    """The words of each labelled text; every fifth row of a partition is not ``fitted`` on but sets the thresholds."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = 0
        for batch in small_batches(batches, 2):
            texts, found = batch.column(2).to_pylist(), []
            for a, b in text_batches(texts):
                words, at = hashed_words(texts[a:b])
                found += [words[x:y].tobytes() for x, y in zip(at, at[1:])]
            fitted = np.arange(seen, seen := seen + len(texts)) % 5 > 0
            yield pa.RecordBatch.from_arrays([*batch.columns[:2], pa.array(fitted), pa.array(found, pa.binary())],
                                             ["label", "lang", "fitted", "words"])

    return rows.select(F.col("label").cast("int"), "lang", "text").mapInArrow(run, "label int, lang string, fitted boolean, words binary")


def _texts(batch: pa.RecordBatch) -> list[np.ndarray]:
    return [np.frombuffer(w, dtype=np.uint32).reshape(-1, len(BEGINNINGS)) for w in batch.column("words").to_pylist()]


def _known_words(fitted: DataFrame, least: int) -> np.ndarray:
    """The hashes that at least so many texts hold, ascending."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words, n = np.unique(np.concatenate([np.unique(t) for t in _texts(batch)] or [np.zeros(0, np.uint32)]), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(words.astype(np.int64)), pa.array(n.astype(np.int64))], ["word", "n"])

    counts = fitted.select("words").mapInArrow(run, "word long, n long").groupBy("word").agg(F.sum("n").alias("n"))
    return np.sort(counts.where(F.col("n") >= least).select("word").toPandas()["word"].to_numpy().astype(np.uint32))


def _train_parts(network: TextNetwork, fitted: DataFrame, epochs: int) -> None:
    """Train a copy of ``network`` on each partition and take the mean of the copies; a word's, of those that moved it."""
    shared = fitted.sparkSession.sparkContext.broadcast(network)
    columns = [f"v{i}" for i in range(DIMENSIONS)]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        texts, labels = [], []
        for batch in batches:
            texts += _texts(batch)
            labels += batch.column("label").to_pylist()
        if texts:
            whole = shared.value
            known = np.flatnonzero(np.isin(whole.words, np.unique(np.concatenate([np.unique(t) for t in texts]))))
            own = whole.part(known)
            before = own.table()
            own.train(texts, np.array(labels, dtype=float), epochs)
            moved = (own.table() != before).any(1)
            values = np.rint(own.table()[moved] * FINE).astype(np.int64)
            rows = np.concatenate([[0], known + 1, len(whole.words) + 1 + np.arange(len(before) - len(known) - 1)])[moved]
            yield pa.RecordBatch.from_arrays([pa.array(rows), *map(pa.array, values.T)], ["row", *columns])

    made = fitted.select("label", "words").mapInArrow(run, "row long, " + ", ".join(f"{c} long" for c in columns))
    mean = made.groupBy("row").agg(*[(F.sum(c) / F.count(c) / FINE).alias(c) for c in columns]).toPandas()
    network.set_rows(mean["row"].to_numpy(), mean[columns].to_numpy())
    network.rng.random()  # the next epoch takes the rows in another order
    shared.destroy()


def fit_toxicity(docs: DataFrame, labels: DataFrame) -> tuple[TextNetwork, dict[str, float]]:
    """The network and the thresholds by language, from all documents labelled toxic 0 or 1."""
    known, chars = labels.where(F.col("toxic").isin(0, 1)).count(), docs.agg(F.avg(F.length("text"))).first()[0] or 0
    parts = max(1, math.ceil(known / PART_ROWS), math.ceil(known * chars / PART_CHARS))
    rows = labelled_rows(docs, labels, "toxic").coalesce(parts).sortWithinPartitions("doc_id", "text")
    hashed = _hashed(rows).persist(StorageLevel.DISK_ONLY)
    fitted = hashed.where("fitted")
    n, toxic = fitted.agg(F.count("label"), F.sum("label")).first()
    network = TextNetwork(_known_words(fitted, max(SEEN_IN, math.ceil(n / SEEN_ONE_IN))), toxic / n if n else 0.5)
    if n and 0 < toxic < n:
        for _ in range(EPOCHS if parts > 1 else 1):
            _train_parts(network, fitted, 1 if parts > 1 else EPOCHS)
    shared = docs.sparkSession.sparkContext.broadcast(network.tabulate())

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, 2):
            texts = _texts(batch)
            scores = shared.value.score(np.concatenate(texts), np.cumsum([0, *map(len, texts)]))
            yield pa.RecordBatch.from_arrays([*batch.columns[:2], pa.array(scores)], ["lang", "label", "score"])

    rest = hashed.where("not fitted and lang is not null").select("lang", "label", "words").mapInArrow(
        scored, "lang string, label int, score double")
    counts = rest.groupBy("lang", F.round("score", 4)).agg(
        F.count("label").alias("n"), F.sum("label").alias("toxic"), F.min("score").alias("lowest"), F.max("score").alias("highest"))
    thresholds = language_thresholds(counts.toPandas())
    hashed.unpersist()
    return network, thresholds


def score_toxicity(docs: DataFrame, network: TextNetwork, thresholds: dict[str, float]) -> DataFrame:
    """``docs`` with ``score`` and ``flagged``: whether it reaches the threshold of the row's language."""
    shared = docs.sparkSession.sparkContext.broadcast(network)
    limit = F.lit(TOXIC_AT)
    for language, threshold in thresholds.items():
        limit = F.when(F.col("lang") == language, F.lit(threshold)).otherwise(limit)
    return add_scores(docs, lambda texts: shared.value.score_texts(texts)).withColumn("flagged", F.col("score") >= limit)


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's toxicity score; a third of the labelled rows is never fitted on."""
    docs, labels = read_table(spark, folder, "documents").select("doc_id", "lang", "text"), read_table(spark, folder, "labels")
    held_out = in_part(F.col("doc_id"), 3, 1)
    scored = score_toxicity(docs, *fit_toxicity(docs, labels.where(~held_out)))
    return scored.select("doc_id", held_out.alias("held_out"), "score",
                         (F.col("score") >= TOXIC_AT).cast("int").alias("predicted"), "flagged")
