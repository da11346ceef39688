"""Weekly figures built delivery by delivery equal those of all lines at once, also after a stop."""

import datetime as dt
from decimal import Decimal

import pytest

from cartwise.operators import weekly_mart as wm
from cartwise.sources.store import TableStore


class Stopped(Exception):
    """Stands for a job that is killed."""


def _line(household, basket, day, received, product=1):
    return household, basket, day, product, Decimal(2), dt.datetime(2023, 1, received, 12)


LINES = "household_key long, basket_id long, day int, product_id long, sales_value decimal(10,2), received_at timestamp"
FIRST = [_line(1, 10, 1, 2), _line(1, 10, 1, 8), _line(40000, 11, 8, 8)]  # Monday and Sunday of one delivery
SECOND = [_line(1, 12, 15, 9), _line(2, 13, 2, 10), _line(1, 10, 1, 10), _line(3, 14, 15, 10, product=9)]  # late lines, an unknown product


@pytest.fixture(scope="module")
def products(spark):
    return spark.createDataFrame([(1, " ")], "product_id long, department string")


def _rows(mart):
    return sorted(map(tuple, mart.collect()))


def test_late_lines_correct_earlier_weeks(spark, products, tmp_path):
    store = TableStore(spark, str(tmp_path))
    assert _rows(wm.load_deliveries(store, spark.createDataFrame([], LINES), products)) == []
    first = wm.load_deliveries(store, spark.createDataFrame(FIRST, LINES), products)
    assert _rows(first) == [("UNKNOWN", 1, 4, 1, 1, 1), ("UNKNOWN", 2, 2, 1, 1, 2)]
    every = spark.createDataFrame(FIRST + SECOND, LINES)
    wanted = [("UNKNOWN", 1, 8, 2, 2, 2), ("UNKNOWN", 2, 2, 1, 1, 3), ("UNKNOWN", 3, 2, 1, 1, 3)]
    assert _rows(wm.load_deliveries(store, every, products)) == wanted
    assert _rows(wm.load_deliveries(store, every, products)) == wanted  # nothing left to load


def test_a_stopped_load_goes_on(spark, products, tmp_path, monkeypatch):
    store, every = TableStore(spark, str(tmp_path)), spark.createDataFrame(FIRST + SECOND, LINES)
    write, written = TableStore.write, []

    def stop_at_second(self, name, df, partition_by=()):
        written.append(name)
        if len(written) == 3:  # the empty mart, the first delivery, the second
            raise Stopped
        return write(self, name, df, partition_by)

    with monkeypatch.context() as m:
        m.setattr(TableStore, "write", stop_at_second)
        with pytest.raises(Stopped):
            wm.load_deliveries(store, every, products)
    assert store.read("weekly_mart").agg({"last_delivery": "max"}).first()[0] == 2765
    assert _rows(wm.load_deliveries(store, every, products)) == _rows(wm.weekly_figures(wm.weekly_states(every, products)))


def test_a_load_reads_few_earlier_deliveries(spark, products, tmp_path, monkeypatch):
    monkeypatch.setattr(wm, "MERGE_AFTER", 2, raising=False)
    figures, read = wm.weekly_figures, []

    def counted(states):
        read.append(len({f.rsplit("/", 2)[1] for f in states.inputFiles()}))
        return figures(states)

    store = TableStore(spark, str(tmp_path))
    lines = [_line(h, 100 * week + h, 7 * week, 7 * week + 1 - 6) for week in range(1, 5) for h in (week, week + 1)]
    lines += [(h, 100 * week + h, 7 * week, 1, Decimal(2), dt.datetime(2023, 2, 7 * week - 34, 12)) for week in (5, 6, 7) for h in (1, week)]
    late = [(9, 900, 3, 1, Decimal(2), dt.datetime(2023, 3, 1, 12)), (8, 901, 50, 1, Decimal(2), dt.datetime(2023, 3, 1, 12))]
    with monkeypatch.context() as m:
        m.setattr(wm, "weekly_figures", counted)
        wm.load_deliveries(store, spark.createDataFrame(lines, LINES), products)
        assert len(read) == 8 and max(read) <= 4  # the empty mart and seven deliveries
        every = spark.createDataFrame(lines + late, LINES)
        mart = wm.load_deliveries(store, every, products)
    assert _rows(mart) == _rows(figures(wm.weekly_states(every, products)))
