"""Data-quality checks: declared keys, references and column distributions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartwise.functions.ranking import materialize
from cartwise.functions.stats import percentiles


def value_counts(df: DataFrame, columns: Sequence[str]) -> dict[str, DataFrame]:
    """(_k, _c) per column: each value and its number of rows, all columns counted in one pass over ``df``."""
    long = df.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column"), F.col(c).cast("bigint").alias("_k")) for c in columns])).alias("v"))
    counts = materialize(long.groupBy("v.column", "v._k").agg(F.count(F.lit(1)).alias("_c")))
    return {c: counts.where(F.col("column") == c).select("_k", "_c") for c in columns}


def key_check(name: str, child: DataFrame, column: str, parent: DataFrame | None = None,
              parent_column: str | None = None) -> DataFrame:
    """Rows, NULL keys, distinct keys, duplicated keys and orphan rows of one key column."""
    return count_check(name, child.groupBy(F.col(column).alias("_k")).agg(F.count(F.lit(1)).alias("_c")),
                       parent, parent_column or column)


def count_check(name: str, vc: DataFrame, parent: DataFrame | None = None, parent_column: str | None = None) -> DataFrame:
    """The key check from value counts (_k, _c), so every step is at distinct-key grain."""
    stats = vc.agg(
        F.sum("_c").alias("rows"),
        F.coalesce(F.sum(F.when(F.col("_k").isNull(), F.col("_c"))), F.lit(0)).alias("null_keys"),
        F.count_if(F.col("_k").isNotNull()).alias("distinct_keys"),
        F.count_if(F.col("_k").isNotNull() & (F.col("_c") > 1)).alias("duplicate_keys"))
    if parent is None:
        orphans = stats.sparkSession.range(1).select(F.lit(None).cast("bigint").alias("orphan_rows"))
    else:
        keys = parent.select(F.col(parent_column).alias("_k")).where(F.col("_k").isNotNull()).distinct()
        orphans = (vc.where(F.col("_k").isNotNull()).join(keys, "_k", "left_anti")
                   .agg(F.coalesce(F.sum("_c"), F.lit(0)).cast("bigint").alias("orphan_rows")))
    return stats.crossJoin(orphans).select(
        F.lit(name).alias("check_name"), F.col("rows").cast("bigint").alias("rows"),
        F.col("null_keys").cast("bigint").alias("null_keys"), F.col("distinct_keys").cast("bigint").alias("distinct_keys"),
        F.col("duplicate_keys").cast("bigint").alias("duplicate_keys"), "orphan_rows")


def union_all(frames: Sequence[DataFrame]) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def describe_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """NULLs, count, mean, sample stddev, min, exact quartiles and max per numeric column."""
    stacked = df.select(*[F.col(c).cast("double").alias(c) for c in columns]).unpivot(
        [], list(columns), "column_name", "value")
    basic = stacked.groupBy("column_name").agg(
        F.count_if(F.col("value").isNull()).alias("nulls"), F.count("value").alias("n"),
        F.avg("value").alias("mean"), F.stddev_samp("value").alias("stddev"),
        F.min("value").alias("min"), F.max("value").alias("max"))
    q = percentiles(stacked, "value", [0.25, 0.5, 0.75], ["column_name"], ["p25", "p50", "p75"]).drop("n")
    return basic.join(q, "column_name", "left").select(
        "column_name", F.col("nulls").cast("bigint").alias("nulls"), F.col("n").cast("bigint").alias("n"),
        "mean", "stddev", "min", "p25", "p50", "p75", "max")
