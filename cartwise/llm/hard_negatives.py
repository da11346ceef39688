"""Hard negatives for training an embedding model, by Fagin's threshold algorithm.

For an anchor its positives are the nearest rows of its own label.  A hard
negative of a positive is a row of another label whose score lies in a window
below the positive's: close enough to teach something, not so close that it is
likely a positive without the label.  Scores are integer inner products of
components scaled and rounded down, so they are exact and ties are certain.

Rows are dealt into blocks, and every block is searched for a group of anchors
in one task.  A block keeps a list per dimension, sorted by that component.  For an
anchor the lists are read together from the end that its own component's sign
makes the better one.  Each row met is scored in full by random access.  No
row not yet met can score above the threshold, the sum of what the lists offer
at the depth reached; reading stops once that lies strictly below the last
score wanted in each window.  The best of all blocks are the result.

The stated anchors are compared with all rows, so work grows with their product;
blocks only bound what a task holds.  The lists of a label are blocks of their
own when positives are searched, so a label that holds a large share of all rows
is spread over many tasks.

Rows without id or label, with a NULL vector or with a NULL or non-finite
component take no part, nor do rows with a component too large for exact 64-bit
scores.  Of rows with one id the least by label and vector counts.  Only vectors of
equal length are compared.  Anchors without positives, and windows without rows,
have no result rows.  Other columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cartwise.functions.ranking import materialize

#: Rows in a block and anchors in a group, about.
BLOCK_ROWS, GROUP_ANCHORS = 16_384, 512
#: List entries read in the first round for each dimension; each further round reads twice as deep.
FIRST_DEPTH = 16
#: Components beyond this could overflow a 64-bit score.
LARGEST = 1 << 20


class Block:
    """Rows with their integer vectors, and for each dimension their order by that component."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray):
        by_id = np.argsort(ids)
        self.ids, self.labels = ids[by_id], labels[by_id]
        self.vectors = vectors[by_id].astype(np.float64)  # whole numbers below 2**53: sums are exact, and much faster
        self.lists = np.argsort(self.vectors, axis=0, kind="stable").astype(np.int32)

    def search(self, anchor: np.ndarray, allowed: np.ndarray, low: np.ndarray, high: np.ndarray, count: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For each window low[i]..high[i] of scores, the best ``count`` allowed rows and their scores, best first."""
        used = np.flatnonzero(anchor)
        lists = self.lists[:, used]
        lists = np.where(anchor[used] > 0, lists[::-1], lists)  # the better end first
        anchor = anchor.astype(np.float64)
        scores, met = np.zeros(len(self.ids), dtype=np.int64), np.zeros(len(self.ids), dtype=bool)
        depth, step = 0, FIRST_DEPTH
        last = np.full(len(low), np.iinfo(np.int64).min)
        while depth < len(lists) and not met.all():
            fresh = ~met
            met[lists[depth:depth + step]] = True
            rows = np.flatnonzero(fresh & met)
            scores[rows] = self.vectors[rows] @ anchor
            depth, step = min(depth + step, len(lists)), step * 2
            threshold = int(self.vectors[lists[depth - 1], used] @ anchor[used])
            own = scores[met & allowed]
            for i in range(len(low)):
                fit = own[(own >= low[i]) & (own <= high[i])]
                last[i] = np.partition(fit, -count)[-count] if len(fit) >= count else low[i]
            if (threshold < last).all():
                break
        if not len(used):
            met[:] = True  # a zero anchor scores 0 with every row
        for i in range(len(low)):
            fit = np.flatnonzero(met & allowed & (scores >= low[i]) & (scores <= high[i]))
            fit = fit[np.argsort(-scores[fit], kind="stable")[:count]]  # rows are in order of id
            yield fit, scores[fit]


def scaled_rows(vectors: DataFrame, scale: int = 256, id_col: str = "vec_id", vector_col: str = "embedding",
                label_col: str = "label") -> DataFrame:
    """(id, label, vector): the rows that take part, components times ``scale`` rounded down."""
    v = F.col(vector_col).cast("array<double>")
    scaled = F.transform(v, lambda x: F.floor(x * scale))
    usable = F.forall(v, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x * scale) < LARGEST))
    rows = vectors.where(F.col(id_col).isNotNull() & F.col(label_col).isNotNull() & v.isNotNull() & usable)
    return rows.groupBy(F.col(id_col).cast("long").alias("id")).agg(
        F.min(F.struct(F.col(label_col).alias("label"), scaled.alias("vector"))).alias("row")).select("id", "row.label", "row.vector")


def _best_in_blocks(anchors: DataFrame, rows: DataFrame, key: list[str], count: int, same_label: bool) -> DataFrame:
    """(anchor_id, positive_id, positive_score, id, score): the best rows of every block for every window of an anchor.

    ``anchors`` has id, label, vector and windows, an array of (positive_id, positive_score, low, high).  Rows
    meet the anchors that are equal in the columns ``key``.
    """
    sizes = rows.groupBy(*key).agg(F.ceil(F.count("*") / BLOCK_ROWS).alias("blocks"))
    groups = anchors.groupBy(*key).agg(F.ceil(F.count("*") / GROUP_ANCHORS).alias("groups"))
    cells = sizes.join(groups, key)

    def dealt(df: DataFrame, own: str, other: str) -> DataFrame:
        mine, every = F.pmod(F.xxhash64("id"), F.col(own)), F.explode(F.sequence(F.lit(0).cast("long"), F.col(other) - 1))
        placed = df.join(cells, key).withColumn(own, mine).withColumn(other, every)
        return placed.select(*(F.col(c).alias(c) for c in placed.columns))  # columns of its own: both sides stem from the same rows

    def search(asked: pa.Table, held: pa.Table) -> pa.Table:
        found: list[tuple] = []
        if asked.num_rows and held.num_rows:
            block = Block(held["id"].to_numpy(), np.array(held["label"].to_pylist()), _matrix(held["vector"]))
            queries = zip(asked["id"].to_pylist(), asked["label"].to_pylist(), _matrix(asked["vector"]), asked["windows"].to_pylist())
            for anchor, label, vector, windows in queries:
                allowed = (block.labels == label) == same_label
                if same_label:
                    allowed = allowed & (block.ids != anchor)
                low, high = (np.array([w[k] for w in windows], dtype=np.int64) for k in ("low", "high"))
                for w, (at, scores) in zip(windows, block.search(vector, allowed, low, high, count)):
                    found += [(anchor, w["positive_id"], w["positive_score"], i, s)
                              for i, s in zip(block.ids[at].tolist(), scores.tolist())]
        columns = list(zip(*found)) or [()] * 5
        return pa.table([pa.array(c, pa.int64()) for c in columns], names=["anchor_id", "positive_id", "positive_score", "id", "score"])

    cell = [*key, "blocks", "groups"]
    return dealt(anchors, "groups", "blocks").groupBy(*cell).cogroup(dealt(rows, "blocks", "groups").groupBy(*cell)).applyInArrow(
        search, "anchor_id long, positive_id long, positive_score long, id long, score long")


def _matrix(column: pa.ChunkedArray) -> np.ndarray:
    values = column.combine_chunks()
    return values.flatten().to_numpy(zero_copy_only=False).reshape(len(values), -1)


def _first(found: DataFrame, group: list[str], count: int) -> DataFrame:
    order = Window.partitionBy(*group).orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count)


def mine(rows: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 10, least_percent: int = 30,
         most_percent: int = 90) -> DataFrame:
    """(anchor_id, positive_id, rank, negative_id, positive_score, negative_score) for ``rows`` of ``scaled_rows``.

    ``is_anchor`` chooses the anchors by id and label.  A negative scores from ``least_percent`` to
    ``most_percent`` of its positive.
    """
    rows = materialize(rows.withColumn("length", F.size("vector")).where("length > 0"))
    anchors = rows.where(is_anchor)
    none, bound = F.lit(None).cast("long"), 1 << 62
    everything = F.array(F.struct(none.alias("positive_id"), none.alias("positive_score"), F.lit(-bound).alias("low"), F.lit(bound).alias("high")))
    near = materialize(_first(_best_in_blocks(anchors.withColumn("windows", everything), rows, ["length", "label"], positives, True),
                              ["anchor_id"], positives))
    score = F.col("score")
    # whole numbers from least_percent to most_percent of the score: the first rounded up, the last down
    low, high = -F.floor(-score * least_percent / 100), F.floor(score * most_percent / 100)
    windows = near.where(low <= high).groupBy(F.col("anchor_id").alias("id")).agg(F.collect_list(F.struct(
        F.col("id").alias("positive_id"), score.alias("positive_score"), low.alias("low"), high.alias("high"))).alias("windows"))
    found = _best_in_blocks(anchors.join(windows, "id"), rows, ["length"], negatives, False)
    return _first(found, ["anchor_id", "positive_id"], negatives).select(
        "anchor_id", "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))
