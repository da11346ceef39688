"""Lines that arrive bit by bit give the same results as all lines at once, whatever stops in between."""

import datetime as dt

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from cartwise.operators import changes as ch
from cartwise.sources.buckets import BucketTable, newest
from cartwise.sources.store import TableStore
from cartwise.streaming import basket_feed as bf
import oracle


class Stopped(Exception):
    """Stands for a job that is killed."""


def key_table(spark, root, buckets=8):
    return BucketTable(TableStore(spark, str(root)), "t", ["k"], buckets)


def test_changing_one_key_rewrites_one_bucket(spark, tmp_path):
    table = key_table(spark, tmp_path)
    table.update(spark.range(100).select(F.col("id").alias("k"), F.lit(0).alias("v")), newest(["k"]))
    before = table._list()[0]
    touched = table.update(spark.createDataFrame([(42, 7)], "k long, v int"), newest(["k"]))
    after = table._list()[0]
    assert len(touched) == 1 and {b for b in after if after[b] != before[b]} == set(touched)
    assert {r["k"]: r["v"] for r in table.read().collect()} == {k: 7 if k == 42 else 0 for k in range(100)}


def test_stopped_and_repeated_updates_change_nothing(spark, tmp_path):
    table, rows = key_table(spark, tmp_path), spark.createDataFrame([(1, 1), (2, 1)], "k long, v int")

    def add(current, new):
        return current.unionByName(new).groupBy("k").agg(F.sum("v").cast("int").alias("v"))

    def stop(current, new):
        raise Stopped

    with pytest.raises(FileNotFoundError):
        table.read()
    table.update(rows, add, progress=0)
    with pytest.raises(Stopped):
        table.update(rows, stop, progress=1)
    assert table.update(rows, add, progress=0) == [] and table.progress == 0
    assert table.update(rows.limit(0), add, progress=1) == [] and table.progress == 1
    assert sorted(map(tuple, table.read().collect())) == [(1, 1), (2, 1)]


@pytest.mark.parametrize("stop_after_totals", [False, True])
def test_a_stopped_feed_goes_on_without_loss(spark, tmp_path, monkeypatch, stop_after_totals):
    lines = spark.read.parquet(f"{oracle.data_dir('odd')}/txn_lines.parquet")
    lines.repartition(5).write.parquet(f"{tmp_path}/in/txn_lines.parquet")
    totals = BucketTable(TableStore(spark, f"{tmp_path}/tables"), "totals", ["household_key"])
    places = totals, f"{tmp_path}/lines", f"{tmp_path}/checkpoint"
    update = BucketTable.update

    def stop_at_third(self, rows, combine, progress=None, replace=False):
        if progress == 2 and not stop_after_totals:
            raise Stopped
        update(self, rows, combine, progress, replace)
        if progress == 2:
            raise Stopped

    with monkeypatch.context() as m:
        m.setattr(BucketTable, "update", stop_at_third)
        with pytest.raises(StreamingQueryException):
            bf.start_loading(bf.line_stream(spark, f"{tmp_path}/in", max_files=1), *places).awaitTermination()
    lines.limit(3).write.mode("append").parquet(f"{tmp_path}/in/txn_lines.parquet")  # late lines
    bf.start_loading(bf.line_stream(spark, f"{tmp_path}/in", max_files=1), *places).awaitTermination()
    every = spark.read.parquet(f"{tmp_path}/in/txn_lines.parquet")
    wanted = bf.household_totals(every).select(*bf.TOTALS)
    assert sorted(totals.read().select(*bf.TOTALS).collect()) == sorted(wanted.collect())
    assert bf.loaded_lines(spark, places[1]).exceptAll(every).count() == 0
    assert bf.loaded_lines(spark, places[1]).count() == every.count()


def test_changed_households_are_listed_once(spark):
    def line(household, basket, value, day, hour):
        return household, basket, value, day, dt.datetime(2024, 1, 1, hour)

    schema = "household_key long, basket_id long, sales_value int, day int, received_at timestamp"
    old = [line(1, 1, 5, 1, 0), line(2, 2, 5, 1, 0), line(3, 3, 5, 1, 0)]
    new = [line(1, 1, 2, 1, 9), line(3, 3, 0, 1, 9), line(4, 4, 1, 2, 9)]  # a late line, one that changes nothing, a new household
    new_lines, every = spark.createDataFrame(new, schema), spark.createDataFrame(old + new, schema)
    stored = ch.running_metrics(spark.createDataFrame(old, schema))
    changes = {r["household_key"]: tuple(r)[1:] for r in ch.changed_households(stored, every, new_lines).collect()}
    assert changes == {1: ("update", 7, 1, 1, 5, 1, 1), 4: ("insert", 1, 1, 2, None, None, None)}
    assert ch.changed_households(ch.running_metrics(every), every, new_lines).count() == 0
