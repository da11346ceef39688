"""Parquet tables in key buckets, where an update rewrites only the buckets it touches.

A hash of its key puts a row into one of a fixed number of buckets.  The table
is a list of the newest file folder of each bucket, kept as a small versioned
table of its own.  An update reads the buckets of its incoming keys, writes
them anew, and then writes the list: this one write commits all buckets together
with the caller's progress.  So an update that is stopped leaves the table as it
was, and one that is repeated under the same progress number changes nothing.
"""

from __future__ import annotations

import math
import time
import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartwise.functions.ranking import materialize
from cartwise.sources.store import TableStore

#: Rows that a new table puts into one bucket, about, and its fewest and most buckets.
ROWS_PER_BUCKET, FEWEST, MOST = 1_000_000, 16, 4096
LIST_SCHEMA = "bucket int, path string, progress bigint"


class BucketTable:
    def __init__(self, store: TableStore, name: str, keys: Sequence[str], buckets: int | None = None):
        """``buckets`` holds for a new table; by default it follows the first update's rows."""
        self.store, self.name, self.keys, self.buckets = store, name, list(keys), buckets

    def _list(self) -> tuple[dict[int, str | None], int | None]:
        """Each bucket's folder (None while empty), and the progress of the last update."""
        if not self.store.exists(f"{self.name}_buckets"):
            return {}, None
        rows = self.store.read(f"{self.name}_buckets").collect()  # one row per bucket
        return {r["bucket"]: r["path"] for r in rows}, rows[0]["progress"]

    @property
    def progress(self) -> int | None:
        return self._list()[1]

    def read(self) -> DataFrame:
        paths = sorted(p for p in self._list()[0].values() if p)
        if not paths:
            raise FileNotFoundError(f"table {self.name} has no rows under {self.store.root}")
        return self.store.spark.read.parquet(*paths)

    def _place(self, buckets: int) -> Column:
        return F.pmod(F.xxhash64(*self.keys), F.lit(buckets)).cast("int")

    def update(self, rows: DataFrame, combine: Callable[[DataFrame, DataFrame], DataFrame], progress: int | None = None,
               replace: bool = False) -> list[int]:
        """Put ``combine(stored rows, rows)`` in place of the buckets that hold keys of ``rows``; returns these buckets.

        ``combine`` gets all stored rows of these buckets, and returns all that they
        shall hold.  With ``progress``, an update that the table has already seen is
        left out.  With ``replace`` the table starts anew.
        """
        paths, seen = ({}, None) if replace else self._list()
        if progress is not None and seen is not None and progress <= seen:
            return []
        rows = materialize(rows)
        buckets = len(paths) or self.buckets or min(MOST, max(FEWEST, math.ceil(rows.count() / ROWS_PER_BUCKET)))
        touched = sorted(r[0] for r in rows.select(self._place(buckets)).distinct().collect())
        live = {b: paths.get(b) for b in range(buckets)}
        if touched:
            stored = [live[b] for b in touched if live[b]]
            current = self.store.spark.read.parquet(*stored) if stored else rows.limit(0)
            folder = f"{self.store.root}/{self.name}_files/{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"
            made = combine(current, rows).withColumn("_bucket", self._place(buckets))
            made.repartition(len(touched), "_bucket").write.partitionBy("_bucket").parquet(folder)
            live |= {b: f"{folder}/_bucket={b}" for b in touched}
        self.store.write(f"{self.name}_buckets", self.store.spark.createDataFrame(
            [(b, p, progress) for b, p in live.items()], LIST_SCHEMA).coalesce(1))
        return touched


def newest(keys: Sequence[str]) -> Callable[[DataFrame, DataFrame], DataFrame]:
    """A way to combine that replaces stored rows by incoming ones of the same key and adds the others."""
    def combine(current: DataFrame, rows: DataFrame) -> DataFrame:
        return current.join(rows.select(*keys), list(keys), "left_anti").select(*rows.columns).unionByName(rows)

    return combine
