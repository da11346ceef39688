"""Groups of near-equal embedding vectors, by counting collisions of projections.

Vectors are projected on many random lines.  Close vectors lie close on every
line, so a pair is compared exactly only if it falls in each other's window on
enough lines.

1. Equal vectors are one point with a weight.
2. For routing, some tables each cut a few lines into intervals at random
   offsets.  Points in the same intervals of a table share a cell.  The number
   of lines follows the number of points, the number of tables the recall
   wanted for pairs at the threshold.
3. In a cell each line's values are sorted, a window around each point (the
   query) is a run of that order, and collisions are counted for each pair.
   The windows' width and the count needed are those that a pair at the
   threshold reaches with the recall wanted.
4. Pairs that pass are verified by their cosine in double precision.  A pair
   that shares several cells counts in the first table only, so links are
   counted in place and never written out one by one.

Large cells are compared in blocks.  Vectors of each length are searched on
their own.  A vector that is NULL, zero or holds NULL or non-finite components
links with nothing.
Rows without id are left out of the comparison.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from statistics import NormalDist

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwise.functions.ranking import materialize
from cartwise.llm.cells import compare_in_cells
from cartwise.llm.components import Forest, connected_components
from cartwise.sources.tables import read_table

#: Share of the pairs at the threshold that each of the two filters must let through.
RECALL = 0.97
#: Width of the routing intervals and half-width of the windows, where projections have variance 1.
INTERVAL, WINDOW = 2.5, 0.6
#: Lines on which collisions are counted, points a cell should hold, and points in one block.
LINES, CELL_POINTS, BLOCK_POINTS = 32, 32, 256


def routing(points: int, cosine: float) -> tuple[int, int]:
    """(lines in a table, tables): finer cells for more points, and tables enough for the recall."""
    bits = 1.1  # an interval of this width tells about so much about a point
    lines = max(1, math.ceil(math.log2(max(2, points / CELL_POINTS)) / bits))
    apart = math.sqrt(2 - 2 * cosine) * math.sqrt(2 / math.pi)  # mean distance on a line
    together = max(0.05, 1 - apart / INTERVAL) ** lines
    return lines, math.ceil(math.log(1 - RECALL) / math.log1p(-together)) if together < 1 else 1


def least_collisions(cosine: float) -> int:
    """Windows, of LINES, that a pair at the threshold shares with the recall wanted."""
    p = 2 * NormalDist().cdf(WINDOW / math.sqrt(max(1e-12, 2 - 2 * cosine))) - 1
    below = 0.0
    for k in range(LINES + 1):
        below += math.comb(LINES, k) * p ** k * (1 - p) ** (LINES - k)
        if below > 1 - RECALL:
            return k
    return LINES


def _collisions(values: np.ndarray, queries: np.ndarray, least: int) -> np.ndarray:
    """Whether each query (row) and point (column) share at least ``least`` query-centred windows."""
    counts = np.zeros((len(queries), len(values)), dtype=np.int16)
    rows = np.arange(len(queries))
    for line, centre in zip(values.T, queries.T):
        order = np.argsort(line)
        line = line[order]
        window = np.zeros((len(queries), len(line) + 1), dtype=np.int16)
        window[rows, np.searchsorted(line, centre - WINDOW)] += 1
        window[rows, np.searchsorted(line, centre + WINDOW, side="right")] -= 1
        counts[:, order] += np.cumsum(window[:, :-1], axis=1, dtype=np.int16)
    return counts >= least


def _points(vectors: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """(id, point): the vector as bytes of doubles; NULL where it cannot link."""
    v = F.col(vector_col).cast("array<double>")
    usable = F.forall(v, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists(v, lambda x: x != 0)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            made = [None if v is None else np.array(v, dtype=np.float64) + 0.0 for v in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(
                [None if v is None else v.tobytes() for v in made], pa.binary())], ["id", "point"])

    return vectors.select(F.col(id_col).cast("long").alias("id"), F.when(usable, v).alias("v")).mapInArrow(run, "id long, point binary")


def _links(points: DataFrame, size: int, count: int, cosine: float) -> DataFrame:
    """(a, b, n) among the ``count`` points of ``size`` components: n links of a where b is NULL, else a and b are in one group."""
    lines, tables = routing(count, cosine)
    rng = np.random.default_rng(23)
    routes, offsets = rng.normal(size=(size, tables * lines)), rng.uniform(0, INTERVAL, tables * lines)
    counted, least = rng.normal(size=(size, LINES)), least_collisions(cosine)
    factors = rng.integers(1, 1 << 62, lines, dtype=np.int64) | 1

    def unit(column: pa.Array) -> np.ndarray:
        v = np.stack([np.frombuffer(x.as_py(), dtype=np.float64) for x in column])
        v = v / np.abs(v).max(1, keepdims=True)
        return v / np.linalg.norm(v, axis=1, keepdims=True)

    def route(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            at = np.floor((unit(batch.column(0)) @ routes * 1.0 + offsets) / INTERVAL).astype(np.int64)
            keys = (at.reshape(-1, tables, lines) * factors).sum(2) ^ np.arange(tables)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(list(keys), pa.list_(pa.int64()))],
                                             ["point", "node", "weight", "cells"])

    routed = materialize(points.where(F.length("point") == size * 8).mapInArrow(
        route, "point binary, node long, weight long, cells array<long>"))
    placed = routed.select("*", F.posexplode("cells").alias("table", "cell"))
    blocks = placed.groupBy("table", "cell").agg(F.count("*").alias("n")).where("n > 1").select(
        "table", "cell", F.ceil(F.col("n") / BLOCK_POINTS).alias("blocks"))
    members = placed.join(blocks, ["table", "cell"])

    def compare(cell: pa.Table) -> Iterator[pa.RecordBatch]:
        v, cells = unit(cell.column("point")), np.array(cell.column("cells").to_pylist())
        nodes, weights, side = (np.array(cell.column(c)) for c in ("node", "weight", "_side"))
        left = np.flatnonzero(side == side[0])
        right = np.flatnonzero(side != side[0]) if cell.column("_other")[0].as_py() else left
        if not len(right):
            return
        projected = v @ counted
        a, b = np.nonzero(_collisions(projected[right], projected[left], least))
        a, b = left[a], right[b]
        if right is left:
            a, b = a[a < b], b[a < b]
        table = cell.column("table")[0].as_py()
        near = (np.einsum("ij,ij->i", v[a], v[b]) >= cosine) & (cells[a, :table] != cells[b, :table]).all(1)
        a, b = a[near], b[near]
        if not len(a):
            return
        links = np.bincount(a, weights[b], len(v)) + np.bincount(b, weights[a], len(v))
        forest = Forest()
        joined = [(x, y) for x, y in zip(nodes[a].tolist(), nodes[b].tolist()) if forest.join(x, y)]
        some = np.flatnonzero(links)
        x, y = zip(*joined) if joined else ((), ())
        yield pa.RecordBatch.from_arrays(
            [pa.array([*nodes[some].tolist(), *x], pa.int64()), pa.array([*[None] * len(some), *y], pa.int64()),
             pa.array([*links[some].astype(int).tolist(), *[0] * len(x)], pa.int64())], ["a", "b", "n"])

    return materialize(compare_in_cells(members, "cell", "node", "blocks", compare, "a long, b long, n long"))


def near_vectors(vectors: DataFrame, cosine: float = 0.9, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """(id, n_links, component) per row: vectors linked directly, and the smallest id reachable."""
    rows = materialize(_points(vectors, id_col, vector_col))
    points = materialize(rows.where("point is not null and id is not null").groupBy("point").agg(
        F.min("id").alias("node"), F.count("*").alias("weight")))
    found = vectors.sparkSession.createDataFrame([], "a long, b long, n long")
    for length in points.groupBy(F.length("point").alias("bytes")).count().where("count > 1").collect():
        found = found.unionByName(_links(points, length["bytes"] // 8, length["count"], cosine))
    counts = found.where("b is null").groupBy(F.col("a").alias("node")).agg(F.sum("n").alias("n"))
    groups = connected_components(found.where("b is not null").select("a", "b"))
    named = points.join(counts, "node", "left").join(groups, "node", "left").select(
        "point", (F.coalesce("n", F.lit(0)) + F.col("weight") - 1).alias("n_links"), F.coalesce("component", "node").alias("component"))
    return rows.join(named, "point", "left").select(
        "id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), F.coalesce("component", "id").alias("component"))


def embedding_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Per embedding: its near-equal vectors, its group at a cosine of 0.9, and whether it stands for the group."""
    groups = near_vectors(read_table(spark, folder, "embeddings"))
    return groups.select(F.col("id").alias("vec_id"), "n_links", F.col("component").alias("component_id"),
                         (F.col("id") == F.col("component")).alias("kept"))
