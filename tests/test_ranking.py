"""Distributed ranking, quantile cuts and NTILE against direct computation."""

import math
import random

from pyspark.sql import functions as F

from cartwise.functions import ranking
from cartwise.functions.ranking import ntile_bucket, qcut_bucket, with_cumulative, with_group_position, with_position


def qcut_direct(r, n, q):
    return 1 if n == 1 else max(1, math.ceil((r - 1) * q / (n - 1)))


def ntile_direct(n, q):
    base, rem = divmod(n, q)
    out = []
    for g in range(q):
        out += [g + 1] * (base + (1 if g < rem else 0))
    return out


def test_seven_rows_both_flavours(spark):
    df = spark.createDataFrame([(i, float(v)) for i, v in enumerate([5, 1, 3, 3, 9, 7, 2])], "k long, v double")
    ranked = with_position(df, ["v", "k"]).select(
        "k", "pos", qcut_bucket("pos", "n", 5).alias("q"), ntile_bucket("pos", "n", 5).alias("t"))
    rows = sorted(ranked.collect(), key=lambda r: r["pos"])
    assert [r["q"] for r in rows] == [1, 1, 2, 3, 4, 5, 5]
    assert [r["t"] for r in rows] == [1, 1, 2, 2, 3, 4, 5]


def test_buckets_match_direct_for_many_sizes(spark):
    for n in (1, 2, 4, 5, 6, 11, 23):
        df = spark.range(n).select(F.col("id").alias("k"))
        got = sorted(with_position(df, ["k"]).select("pos", qcut_bucket("pos", "n", 4).alias("q"),
                                                       ntile_bucket("pos", "n", 4).alias("t")).collect())
        assert [r["q"] for r in got] == [qcut_direct(r, n, 4) for r in range(1, n + 1)]
        assert [r["t"] for r in got] == ntile_direct(n, 4)[:n]


def test_positions_with_many_buckets_and_a_hot_key(spark, monkeypatch):
    monkeypatch.setattr(ranking, "ROWS_PER_BUCKET", 50)
    rng = random.Random(3)
    # a third of the rows share one value; NULL values and negative values are included
    rows = [(i, 7.0 if i % 3 == 0 else (None if i % 17 == 0 else rng.uniform(-100, 100))) for i in range(900)]
    df = spark.createDataFrame(rows, "k long, v double")
    got = {r["k"]: r["pos"] for r in with_position(df, ["v", "k"]).collect()}
    expected = sorted(rows, key=lambda r: (r[1] is not None, r[1] if r[1] is not None else 0, r[0]))
    assert got == {k: i + 1 for i, (k, _) in enumerate(expected)}


def test_group_positions(spark):
    df = spark.createDataFrame([("a", 3.0, 1), ("a", 1.0, 2), ("b", 2.0, 3), ("a", 2.0, 4), ("b", 1.0, 5)],
                               "g string, v double, k long")
    got = {r["k"]: (r["pos"], r["n"]) for r in with_group_position(df, "g", ["v", "k"]).collect()}
    assert got == {2: (1, 3), 4: (2, 3), 1: (3, 3), 5: (1, 2), 3: (2, 2)}


def test_cumulative_weights(spark, monkeypatch):
    monkeypatch.setattr(ranking, "ROWS_PER_BUCKET", 10)
    rows = [(i, i % 5 + 1) for i in range(100)]
    df = spark.createDataFrame(rows, "k long, w long")
    got = {r["k"]: r["cum"] for r in with_cumulative(df, ["k"], "w").collect()}
    running, expected = 0, {}
    for k, w in rows:
        running += w
        expected[k] = running
    assert got == expected


def test_gathered_rows_meet_in_tasks_of_bounded_size(spark, monkeypatch):
    monkeypatch.setattr(ranking, "ROWS_PER_BUCKET", 100)
    df = spark.range(2_000).select((F.col("id") % 500).alias("k"), "id")
    parts = ranking.gather(df, "k").select("k", F.spark_partition_id().alias("part"))
    assert parts.select("k", "part").distinct().count() == 500
    sizes = [r["count"] for r in parts.groupBy("part").count().collect()]
    assert len(sizes) == 20 and max(sizes) < 250
