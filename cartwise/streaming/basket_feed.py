"""Continuous loading of basket lines, with running totals per household.

Each micro-batch first writes its lines to a folder of its own, then adds their
totals to the stored ones.  Lines of a batch that is run again after a stop
land in a new attempt of the same batch, and readers take the newest committed
attempt.  The totals carry the number of the last batch added to them, committed in the
same write, so a repeated batch isn't added twice.  Only the buckets of households
that received lines are rewritten.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cartwise.sources.buckets import BucketTable
from cartwise.streaming.scoring_stream import committed_attempts

TOTALS = ("household_key", "line_count", "lifetime_spend", "first_day", "last_day", "last_received_at")


def line_stream(spark: SparkSession, folder: str, file_name: str = "txn_lines.parquet", max_files: int | None = None) -> DataFrame:
    """Basket lines in order of their files' arrival; ``file_name`` is one file or a folder of part files."""
    schema = spark.read.parquet(f"{folder.rstrip('/')}/{file_name}").schema
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{folder.rstrip('/')}/{file_name}")
    reader = spark.readStream.schema(schema)
    if path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).getFileStatus(path).isDirectory():
        folder = f"{folder.rstrip('/')}/{file_name}"
    else:
        reader = reader.option("pathGlobFilter", file_name)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(folder)


def household_totals(lines: DataFrame) -> DataFrame:
    """Lines, spend, first and last day and latest arrival of each household; every row counts."""
    return lines.groupBy("household_key").agg(
        F.count(F.lit(1)).alias("line_count"), F.sum("sales_value").cast("decimal(20,2)").alias("lifetime_spend"),
        F.min("day").alias("first_day"), F.max("day").alias("last_day"), F.max("received_at").alias("last_received_at"))


def add_totals(current: DataFrame, new: DataFrame) -> DataFrame:
    """Both totals together."""
    return current.select(*TOTALS).unionByName(new.select(*TOTALS)).groupBy("household_key").agg(
        F.sum("line_count").alias("line_count"), F.sum("lifetime_spend").cast("decimal(20,2)").alias("lifetime_spend"),
        F.min("first_day").alias("first_day"), F.max("last_day").alias("last_day"), F.max("last_received_at").alias("last_received_at"))


def start_loading(lines: DataFrame, totals: BucketTable, output: str, checkpoint: str) -> StreamingQuery:
    """Load what has arrived in ``lines``; new lines go to ``output``, their totals to ``totals``.

    A restart with the same three places goes on where the last run stopped.
    """
    def load(batch: DataFrame, batch_id: int) -> None:
        attempt = f"{output}/batch={batch_id}/attempt={time.time_ns():020d}-{uuid.uuid4().hex[:8]}"
        batch.write.parquet(attempt)
        totals.update(household_totals(batch.sparkSession.read.parquet(attempt)), add_totals, progress=batch_id)

    return lines.writeStream.foreachBatch(load).option("checkpointLocation", checkpoint).trigger(availableNow=True).start()


def loaded_lines(spark: SparkSession, output: str) -> DataFrame:
    """All lines loaded so far, each once."""
    return spark.read.parquet(*committed_attempts(spark, output))
