"""Distributed global ranking, running sums and equal-count buckets.

A window with no partition key sorts every row in one task.  Instead, rows
are range-partitioned on the whole sort key into as many ordered buckets as
their number asks for, and written with their bucket; any later branch or
recomputation (after a lost executor) reads the same buckets.  Each bucket is ranked by a window partitioned on the bucket; per-bucket counts
(one row per bucket) give prefix offsets, broadcast back.  A key value that
holds a large share of rows is still split across buckets as long as the key
ends with a unique column.

The keyed input is written once to a folder under ``spark.checkpoint.dir``
(shared storage on a cluster) and read back: the row count, the sample and
both branches (bucket sizes and in-bucket ranks) read those files instead of
recomputing the upstream plan, and a lost executor re-reads them.  Keys are ascending with NULLs first, like Spark's default sort;
negate a numeric key to rank it descending.
"""

from __future__ import annotations

import math
import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cartwise.session import checkpoint_dir

ROWS_PER_BUCKET = 1_000_000


def _cols(order: Sequence[Column | str]) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in order]


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` once to a new folder under the session's checkpoint folder and read it back.

    Cuts the lineage: later branches and recomputations read the written files
    instead of re-running (or re-sampling) the upstream plan.
    """
    spark = df.sparkSession
    path = f"{checkpoint_dir(spark).rstrip('/')}/cartwise-stage/{uuid.uuid4().hex}"
    df.write.parquet(path)
    return spark.read.parquet(path)


def gather(df: DataFrame, *keys: str) -> DataFrame:
    """``df`` with rows of equal keys in one partition, about ROWS_PER_BUCKET rows in each.

    Grouping on these keys, or on more columns than these, then takes one pass in tasks of bounded memory.
    Without it a task first groups all rows of its file part, which saves nothing where
    few rows share their keys.
    """
    return df.repartition(max(1, math.ceil(df.count() / ROWS_PER_BUCKET)), *keys)


def with_bucket(df: DataFrame, order: Sequence[Column | str], bucket_col: str = "_part") -> DataFrame:
    """Add an ordered bucket index: bucket i holds keys below those of bucket i + 1.

    Buckets hold about ROWS_PER_BUCKET rows each, however many rows there are.
    """
    keyed = materialize(df)
    buckets = max(1, math.ceil(keyed.count() / ROWS_PER_BUCKET))
    if buckets == 1:
        return keyed.withColumn(bucket_col, F.lit(0))
    return materialize(keyed.repartitionByRange(buckets, *_cols(order)).withColumn(bucket_col, F.spark_partition_id()))


def _offsets(sizes: DataFrame, size_col: str, total_col: str) -> DataFrame:
    """Exclusive prefix sums over one row per bucket."""
    all_rows = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    upto = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    return sizes.select("_part", F.coalesce(F.sum(size_col).over(upto), F.lit(0)).alias("_offset"),
                        F.sum(size_col).over(all_rows).alias(total_col))


def with_position(df: DataFrame, order: Sequence[Column | str], pos_col: str = "pos",
                  total_col: str = "n") -> DataFrame:
    """Add the 1-based global position under ``order`` and the row total.

    End the order with a unique key so positions are reproducible.
    """
    order_cols = _cols(order)
    b = with_bucket(df, order_cols)
    sizes = b.groupBy("_part").agg(F.count(F.lit(1)).alias("_size"))
    local = Window.partitionBy("_part").orderBy(*order_cols)
    return (b.withColumn("_local", F.row_number().over(local))
            .join(F.broadcast(_offsets(sizes, "_size", total_col)), "_part")
            .withColumn(pos_col, (F.col("_offset") + F.col("_local")).cast("long"))
            .drop("_part", "_local", "_offset"))


def with_group_position(df: DataFrame, group: str, order: Sequence[Column | str], pos_col: str = "pos",
                        total_col: str = "n") -> DataFrame:
    """1-based position under ``order`` within each value of ``group``, and the group size.

    One global ranking over (group, order) serves every group, so several
    rankings of one table (stacked under a group column) cost a single pass.
    """
    ranked = with_position(df, [F.col(group), *_cols(order)], "_gpos", "_gtot")
    starts = ranked.groupBy(group).agg(F.min("_gpos").alias("_gstart"), F.count(F.lit(1)).alias(total_col))
    return (ranked.join(F.broadcast(starts), group)
            .withColumn(pos_col, F.col("_gpos") - F.col("_gstart") + 1)
            .drop("_gpos", "_gtot", "_gstart"))


def with_cumulative(df: DataFrame, order: Sequence[Column | str], weight: str, cum_col: str = "cum",
                    total_col: str = "total") -> DataFrame:
    """Add the inclusive running sum of ``weight`` under a global ``order`` (unique keys)."""
    order_cols = _cols(order)
    b = with_bucket(df, order_cols)
    sizes = b.groupBy("_part").agg(F.sum(weight).alias("_size"))
    local = Window.partitionBy("_part").orderBy(*order_cols).rowsBetween(Window.unboundedPreceding, 0)
    return (b.withColumn("_lcum", F.sum(weight).over(local))
            .join(F.broadcast(_offsets(sizes, "_size", total_col)), "_part")
            .withColumn(cum_col, F.col("_offset") + F.col("_lcum"))
            .drop("_part", "_lcum", "_offset"))


def qcut_bucket(pos: str | Column, n: str | Column, q: int) -> Column:
    """Rank-based quantile cut: max(1, ceil((pos-1) * q / (n-1))), 1 when n = 1."""
    p = F.col(pos) if isinstance(pos, str) else pos
    m = F.col(n) if isinstance(n, str) else n
    num = (p - 1) * q
    den = m - 1
    ceil_div = F.floor((num + den - 1) / den)
    return F.when(m <= 1, F.lit(1)).otherwise(F.greatest(F.lit(1), ceil_div)).cast("int")


def ntile_bucket(pos: str | Column, n: str | Column, q: int) -> Column:
    """SQL NTILE(q): consecutive groups whose sizes differ by at most one, larger first."""
    p = F.col(pos) if isinstance(pos, str) else pos
    m = F.col(n) if isinstance(n, str) else n
    base = F.floor(m / q)
    rem = m - base * q
    big = rem * (base + 1)
    first = F.floor((p - 1) / (base + 1)) + 1
    second = rem + F.floor((p - big - 1) / F.greatest(base, F.lit(1))) + 1
    return F.when(p <= big, first).otherwise(second).cast("int")
