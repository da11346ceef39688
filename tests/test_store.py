"""Versioned table writes, idempotent inserts and snapshot upserts."""

import tempfile

from cartwise.sources.store import TableStore


def test_insert_new_and_upsert(spark):
    store = TableStore(spark, tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    first = spark.createDataFrame([(1, "a", 10), (2, "b", 20)], "k long, v string, w long")
    store.write("t", first)
    again = store.insert_new("t", spark.createDataFrame([(2, "zz", 0), (3, "c", 30)], "k long, v string, w long"), ["k"])
    assert sorted(map(tuple, again.collect())) == [(1, "a", 10), (2, "b", 20), (3, "c", 30)]
    same = store.insert_new("t", spark.createDataFrame([(2, "zz", 0), (3, "c", 30)], "k long, v string, w long"), ["k"])
    assert sorted(map(tuple, same.collect())) == sorted(map(tuple, again.collect()))
    up = store.upsert("t", spark.createDataFrame([(1, "A"), (4, "D")], "k long, v string"), ["k"], ["v"])
    assert sorted(map(tuple, up.collect())) == [(1, "A", 10), (2, "b", 20), (3, "c", 30), (4, "D", None)]
    no_insert = store.upsert("t", spark.createDataFrame([(5, "E")], "k long, v string"), ["k"], ["v"], insert=False)
    assert sorted(r["k"] for r in no_insert.collect()) == [1, 2, 3, 4]


def test_add_columns_only_adds_missing(spark):
    from cartwise.sources.store import add_columns
    df = spark.createDataFrame([(1, "a")], "k long, v string")
    out = add_columns(df, {"v": "int", "w": "double"})
    assert out.columns == ["k", "v", "w"] and dict(out.dtypes)["v"] == "string"


def test_price_index_fallback_fills_missing_series(spark):
    import datetime as dt
    from cartwise.sources import context
    # a made-up saved response for one series and a fallback table for another
    cpi = spark.createDataFrame([("cpi_all_items", [("2023-01-01", "100"), ("2023-02-01", "101")])],
                                "series_id string, observations array<struct<date:string,value:string>>")
    fb = spark.createDataFrame([("cpi_food", dt.date(2023, 1, 1), 200.0), ("cpi_food", dt.date(2023, 2, 1), 210.0),
                                ("cpi_all_items", dt.date(2023, 2, 1), 999.0)],
                               "series_id string, month_start date, value double")
    got = {r["month_start"]: r for r in context.price_index_monthly(cpi, fallback=fb).collect()}
    feb = got[dt.date(2023, 2, 1)]
    assert abs(feb["ppd_index"] - 1.0) < 1e-9 and abs(feb["food_inflation"] - 5.0) < 1e-9
