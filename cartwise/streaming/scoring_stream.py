"""Continuous request scoring with Structured Streaming.

Requests are read with the file source, deduplicated on ``request_id`` with
bounded state (a retry repeats the id and body with a later arrival time), and
scored per micro-batch with the same stateless function as batch scoring.
Each micro-batch attempt writes its scored rows and its rejects to a new
folder under its batch id; readers take the newest committed attempt of each
batch, so a restart after a stop re-runs an unfinished batch without
duplicating or losing rows and without deleting anything; the checkpoint
records source offsets and dedup state.
"""

from __future__ import annotations

import time
import uuid

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession

from cartwise.operators.scoring import score_requests

ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
REQUEST_SCHEMA = "request_id bigint, received_at timestamp, body string"
SCORED_SCHEMA = ("request_id bigint, household_key bigint, churn_risk_score double, churn_label string, "
                 "clv_cluster int, clv_segment string, model_version string, threshold double")
REJECT_SCHEMA = "request_id bigint, household_key bigint, received_at timestamp, reject_reason string"


def request_stream(spark: SparkSession, folder: str, file_name: str = "score_requests.parquet",
                   max_files_per_trigger: int | None = None) -> DataFrame:
    """New requests in ``folder``/``file_name``, which is one file or a directory of part files."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{folder.rstrip('/')}/{file_name}")
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    reader = spark.readStream.schema(REQUEST_SCHEMA)
    if fs.exists(path) and fs.getFileStatus(path).isDirectory():
        folder = f"{folder.rstrip('/')}/{file_name}"
    else:
        reader = reader.option("pathGlobFilter", file_name)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


def start_scoring(requests: DataFrame, meta: dict, model: PipelineModel, lookup, output: str, checkpoint: str,
                  available_now: bool = True):
    """Start the scoring query; scored rows go to ``output``/scored, rejects to ``output``/rejects.

    A request is scored once however late it or its retries arrive.  The ids
    seen are therefore kept for good, on the executors' disks (RocksDB) and in
    the checkpoint, not in memory.
    """
    requests.sparkSession.conf.set("spark.sql.streaming.stateStore.providerClass", ROCKSDB)
    deduped = requests.dropDuplicates(["request_id"])

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        scored, rejected = score_requests(batch, meta, model, lookup)
        attempt = f"attempt={time.time_ns():020d}-{uuid.uuid4().hex[:8]}"
        scored.write.parquet(f"{output}/scored/batch={batch_id}/{attempt}")
        rejected.write.parquet(f"{output}/rejects/batch={batch_id}/{attempt}")

    writer = deduped.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def committed_attempts(spark: SparkSession, folder: str) -> list[str]:
    """Per batch folder, the newest attempt whose write committed (has a _SUCCESS marker)."""
    jvm = spark.sparkContext._jvm
    root = jvm.org.apache.hadoop.fs.Path(folder)
    fs = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(root):
        return []
    picked = []
    for batch in fs.listStatus(root):
        if not batch.isDirectory():
            continue
        attempts = sorted((a.getPath().toString() for a in fs.listStatus(batch.getPath())
                           if a.isDirectory() and a.getPath().getName().startswith("attempt=")), reverse=True)
        for a in attempts:
            if fs.exists(jvm.org.apache.hadoop.fs.Path(f"{a}/_SUCCESS")):
                picked.append(a)
                break
    return picked


def _read_attempts(spark: SparkSession, folder: str, schema: str) -> DataFrame:
    paths = committed_attempts(spark, folder)
    if not paths:
        return spark.createDataFrame([], schema)
    return spark.read.parquet(*paths)


def read_scored(spark: SparkSession, output: str) -> DataFrame:
    return _read_attempts(spark, f"{output}/scored", SCORED_SCHEMA)


def read_rejects(spark: SparkSession, output: str) -> DataFrame:
    return _read_attempts(spark, f"{output}/rejects", REJECT_SCHEMA)
