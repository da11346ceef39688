"""Labelled rows for fitting classifiers, and scoring of all rows with a fitted one."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartwise.llm.shingles import small_batches, text_batches


def in_part(doc_id: Column, parts: int, part: int) -> Column:
    """Whether a row falls in one of ``parts`` parts by the CRC-32 of its id as text (rows without id: never)."""
    return F.coalesce(F.pmod(F.crc32(doc_id.cast("string")), F.lit(parts)) == part, F.lit(False))


def labelled_rows(docs: DataFrame, labels: DataFrame, label: str) -> DataFrame:
    """All documents with a text and a 0/1 ``label``; of several labels of one document the highest counts."""
    known = labels.where(F.col(label).isin(0, 1)).groupBy("doc_id").agg(F.max(label).alias("label"))
    return docs.drop("label").where(F.col("text").isNotNull()).join(known, "doc_id")


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, rows: int, longest: int) -> DataFrame:
    """At most ``rows`` documents with a 0/1 ``label``, the same ones each time; texts beyond ``longest`` characters are left out.

    The ids picked are few by construction, so they are broadcast.
    """
    picked = labels.where(F.col(label).isin(0, 1)).groupBy("doc_id").agg(F.max(label).alias("label")).orderBy(
        F.xxhash64("doc_id"), "doc_id").limit(rows)
    return docs.drop("label").where(F.length("text") <= longest).join(F.broadcast(picked), "doc_id")


def add_scores(df: DataFrame, score: Callable[[list[str | None]], np.ndarray], text: str = "text", name: str = "score") -> DataFrame:
    """``df`` with double column ``name``: ``score`` of the whole texts, a few megabytes at a time."""
    kept = [c for c in df.columns if c != name]
    kinds = ", ".join(f"`{c}` {df.schema[c].dataType.simpleString()}" for c in kept)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, len(kept)):
            texts = batch.column(len(kept)).to_pylist()
            made = [score(texts[a:b]) for a, b in text_batches(texts)]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:len(kept)], pa.array(np.concatenate(made), pa.float64())], [*kept, name])

    return df.select(*kept, F.col(text).cast("string").alias("_text")).mapInArrow(run, f"{kinds}, {name} double")
