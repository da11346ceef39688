"""Exact percentiles and winsorising without gathering a group in one task.

Spark's exact ``percentile`` keeps a map of every distinct value of a group in
one aggregation buffer.  Here equal values are counted with a distributed
aggregation, a running count over (group, value) is computed range partition
by range partition (:mod:`cartwise.functions.ranking`), and only the one or
two order statistics a percentile needs are picked out and interpolated.  Interpolation is linear
between order statistics: h = (n - 1) p, x[floor h] + (h - floor h)(x[floor h + 1] - x[floor h]).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartwise.functions.ranking import materialize, with_cumulative


def correlation(x: str | Column, y: str | Column) -> Column:
    """Pearson correlation over rows that have both values, as an aggregate; NULL when either is constant."""
    x, y = (F.col(c) if isinstance(c, str) else c for c in (x, y))
    both = x.isNotNull() & y.isNotNull()
    a, b = F.when(both, x), F.when(both, y)
    return F.try_divide(F.covar_pop(a, b), F.stddev_pop(a) * F.stddev_pop(b))


def percentiles(df: DataFrame, value: str, ps: Sequence[float], by: Sequence[str] = (),
                names: Sequence[str] | None = None) -> DataFrame:
    """Exact linear-interpolated percentiles of ``value`` per group (NULLs ignored).

    Equal values are counted first, then a running count over (group, value)
    locates each order statistic.  Returns one row per group with a column per
    percentile (``names`` or ``p<percent>``) and ``n``, the number of non-NULL
    values.
    """
    names = list(names) if names is not None else [f"p{int(round(p * 100))}" for p in ps]
    by = list(by)
    counts = (df.where(F.col(value).isNotNull())
              .groupBy(*by, F.col(value).cast("double").alias("_v"))
              .agg(F.count(F.lit(1)).alias("_w")))
    cum = with_cumulative(counts, [*[F.col(c) for c in by], F.col("_v")], "_w", "_cum", "_tot")
    groups = cum.groupBy(*by).agg(F.min(F.col("_cum") - F.col("_w")).alias("_start"),
                                  F.sum("_w").alias("n"))
    joined = cum.join(groups, by) if by else cum.crossJoin(groups)
    first = F.col("_cum") - F.col("_w") - F.col("_start")
    last = F.col("_cum") - F.col("_start")

    def covers(k: Column) -> Column:
        return (first <= k) & (k < last)

    aggs, needed = [], None
    for p, name in zip(ps, names):
        h = (F.col("n") - 1) * F.lit(float(p))
        lo = F.floor(h)
        hi = F.least(lo + 1, F.col("n") - 1)
        cond = covers(lo) | covers(hi)
        needed = cond if needed is None else needed | cond
        aggs += [F.max(F.when(covers(lo), F.col("_v"))).alias(f"_xl_{name}"),
                 F.max(F.when(covers(hi), F.col("_v"))).alias(f"_xh_{name}"),
                 F.max(h - lo).alias(f"_f_{name}")]
    picked = joined.where(needed).groupBy(*by, "n").agg(*aggs)
    out = picked.select(*by, "n", *[
        (F.col(f"_xl_{name}") + F.col(f"_f_{name}") * (F.col(f"_xh_{name}") - F.col(f"_xl_{name}"))).alias(name)
        for name in names])
    if not by:
        one = df.sparkSession.range(1).select(F.lit(1).alias("_k"))
        out = one.join(out.withColumn("_k", F.lit(1)), "_k", "left").drop("_k")
        out = out.withColumn("n", F.coalesce("n", F.lit(0)).cast("bigint"))
    return out


def multi_percentiles(df: DataFrame, spec: dict[str, dict[str, float]], by: Sequence[str] = ()) -> DataFrame:
    """Percentiles of several columns in one ranking pass.

    ``spec`` maps a value column to ``{output_name: p}``.  The columns are
    stacked into (column, value) rows and ranked once, grouped by ``by`` and
    the column name.
    """
    by = list(by)
    cols = list(spec)
    stacked = df.select(*by, *[F.col(c).cast("double").alias(c) for c in cols]).unpivot(
        by or None, cols, "_metric", "_val") if by else df.select(
        *[F.col(c).cast("double").alias(c) for c in cols]).unpivot([], cols, "_metric", "_val")
    all_ps = sorted({p for outs in spec.values() for p in outs.values()})
    names = [f"_q{i}" for i in range(len(all_ps))]
    long = percentiles(stacked, "_val", all_ps, [*by, "_metric"], names)
    aggs = []
    for c, outs in spec.items():
        for out, p in outs.items():
            aggs.append(F.max(F.when(F.col("_metric") == c, F.col(names[all_ps.index(p)]))).alias(out))
    return long.groupBy(*by).agg(*aggs) if by else long.agg(*aggs)


def clip(c: Column, lo: Column, hi: Column) -> Column:
    """c clipped to [lo, hi]; NULL stays NULL."""
    return F.when(c.isNull(), F.lit(None).cast("double")).otherwise(
        F.when(c < lo, lo).when(c > hi, hi).otherwise(c))


def winsorize(df: DataFrame, value: str, out: str, lo: float = 0.01, hi: float = 0.99,
              by: Sequence[str] = ()) -> DataFrame:
    """Add ``out`` = ``value`` clipped to its lo and hi percentiles (per group when ``by``).

    ``df`` is written once, as it is read for the percentiles and again for the result.
    """
    df = materialize(df)
    bounds = percentiles(df, value, [lo, hi], by, names=["_wlo", "_whi"]).drop("n")
    joined = df.join(bounds, list(by), "left") if by else df.crossJoin(F.broadcast(bounds))
    return joined.withColumn(out, clip(F.col(value).cast("double"), F.col("_wlo"), F.col("_whi"))).drop(
        "_wlo", "_whi")
