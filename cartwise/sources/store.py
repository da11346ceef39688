"""Versioned Parquet tables with snapshot upserts.

Plain Parquet has no MERGE, and a path cannot be overwritten while a plan is
still reading it.  Each write therefore goes to a new, time-ordered version
folder ``<root>/<table>/version=<nanoseconds>-<id>``; the live version is the
newest folder whose write committed (it carries Spark's ``_SUCCESS`` marker).
A rewrite never disturbs a running read, nothing is deleted, and old versions
are left in place for the operator to expire.

The root comes from the ``spark.cartwise.tables.dir`` setting, else a
``cartwise-tables`` folder under the session's ``spark.checkpoint.dir`` (shared
storage on a cluster).
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwise.session import checkpoint_dir

TABLES_DIR_CONF = "spark.cartwise.tables.dir"
VERSION_PREFIX = "version="


def tables_root(spark: SparkSession) -> str:
    root = spark.conf.get(TABLES_DIR_CONF, None)
    if root:
        return root.rstrip("/")
    return checkpoint_dir(spark).rstrip("/") + "/cartwise-tables"


class TableStore:
    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.root = (root or tables_root(spark)).rstrip("/")

    def _fs_path(self, path: str):
        jvm = self.spark.sparkContext._jvm
        p = jvm.org.apache.hadoop.fs.Path(path)
        return p.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()), p

    def current_path(self, name: str) -> str | None:
        """The newest committed version folder of ``name`` (one with a _SUCCESS marker)."""
        fs, table = self._fs_path(f"{self.root}/{name}")
        if not fs.exists(table):
            return None
        versions = sorted((st.getPath().getName() for st in fs.listStatus(table)
                           if st.isDirectory() and st.getPath().getName().startswith(VERSION_PREFIX)),
                          reverse=True)
        jvm = self.spark.sparkContext._jvm
        for v in versions:
            if fs.exists(jvm.org.apache.hadoop.fs.Path(f"{self.root}/{name}/{v}/_SUCCESS")):
                return f"{self.root}/{name}/{v}"
        return None

    def exists(self, name: str) -> bool:
        return self.current_path(name) is not None

    def read(self, name: str) -> DataFrame:
        path = self.current_path(name)
        if path is None:
            raise FileNotFoundError(f"table {name} has no version under {self.root}")
        return self.spark.read.parquet(path)

    def write(self, name: str, df: DataFrame, partition_by: Sequence[str] = ()) -> DataFrame:
        """Write ``df`` as the new version of ``name`` and return the written table."""
        version = f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"
        path = f"{self.root}/{name}/{VERSION_PREFIX}{version}"
        writer = df.write.mode("errorifexists")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(path)
        return self.spark.read.parquet(path)

    def insert_new(self, name: str, rows: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Idempotent insert: rows whose key already exists are left alone."""
        rows = rows.dropDuplicates(list(keys))
        if not self.exists(name):
            return self.write(name, rows)
        current = self.read(name)
        fresh = rows.join(current.select(*keys), list(keys), "left_anti")
        return self.write(name, current.unionByName(fresh.select(*current.columns)))

    def upsert(self, name: str, rows: DataFrame, keys: Sequence[str],
               update_cols: Sequence[str] | None = None, insert: bool = True) -> DataFrame:
        """Snapshot upsert on ``keys``: see :func:`merge_rows`."""
        if not self.exists(name):
            return self.write(name, rows.dropDuplicates(list(keys)) if insert else rows.limit(0))
        return self.write(name, merge_rows(self.read(name), rows, keys, update_cols, insert))


def merge_rows(current: DataFrame, rows: DataFrame, keys: Sequence[str],
               update_cols: Sequence[str] | None = None, insert: bool = True) -> DataFrame:
    """Current rows with matching keys updated from ``rows``; new keys inserted when ``insert``.

    Only ``update_cols`` (default: every non-key column of ``rows``) are
    overwritten on a match; other columns keep their values.  Incoming keys are
    made unique first.
    """
    keys = list(keys)
    rows = rows.dropDuplicates(keys)
    update_cols = list(update_cols) if update_cols is not None else [c for c in rows.columns if c not in keys]
    incoming = rows.select(*keys, *[F.col(c).alias(f"_new_{c}") for c in update_cols]).withColumn(
        "_matched", F.lit(True))
    how = "full" if insert else "left"
    j = current.withColumn("_present", F.lit(True)).join(incoming, keys, how)
    out_cols = []
    for c in current.columns:
        if c in keys:
            out_cols.append(F.col(c))
        elif c in update_cols:
            out_cols.append(F.when(F.col("_matched"), F.col(f"_new_{c}")).otherwise(F.col(c)).alias(c))
        else:
            out_cols.append(F.col(c))
    extra = [F.col(f"_new_{c}").alias(c) for c in update_cols if c not in current.columns]
    return j.select(*out_cols, *extra)


def add_columns(df: DataFrame, columns: dict[str, str]) -> DataFrame:
    """Add nullable columns (name -> Spark SQL type) that the table does not have yet."""
    out = df
    for name, dtype in columns.items():
        if name not in out.columns:
            out = out.withColumn(name, F.lit(None).cast(dtype))
    return out
