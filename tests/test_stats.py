"""Exact percentiles and winsorising against numpy."""

import numpy as np

from cartwise.functions import ranking
from cartwise.functions.stats import multi_percentiles, percentiles, winsorize


def test_percentiles_match_numpy(spark, monkeypatch):
    monkeypatch.setattr(ranking, "ROWS_PER_BUCKET", 40)
    rng = np.random.default_rng(5)
    values = np.round(rng.normal(10, 4, 400), 1)
    rows = [(("x" if i % 2 else "y"), float(v)) for i, v in enumerate(values)] + [("x", None)]
    df = spark.createDataFrame(rows, "g string, v double")
    got = {r["g"]: r for r in percentiles(df, "v", [0.01, 0.25, 0.5, 0.99], ["g"]).collect()}
    for g, sub in (("x", values[1::2]), ("y", values[0::2])):
        for p, name in ((0.01, "p1"), (0.25, "p25"), (0.5, "p50"), (0.99, "p99")):
            assert abs(got[g][name] - np.quantile(sub, p)) < 1e-9
        assert got[g]["n"] == len(sub)


def test_percentiles_empty_input_gives_one_null_row(spark):
    df = spark.createDataFrame([], "v double")
    rows = percentiles(df, "v", [0.5]).collect()
    assert len(rows) == 1 and rows[0]["p50"] is None and rows[0]["n"] == 0


def test_multi_percentiles_and_winsorize(spark):
    rows = [(float(i), float(100 - i)) for i in range(101)]
    df = spark.createDataFrame(rows, "a double, b double")
    got = multi_percentiles(df, {"a": {"a_med": 0.5}, "b": {"b_q": 0.25}}).collect()[0]
    assert got["a_med"] == 50.0 and got["b_q"] == 25.0
    w = {r["a"]: r["w"] for r in winsorize(df, "a", "w").collect()}
    assert w[0.0] == 1.0 and w[100.0] == 99.0 and w[50.0] == 50.0
