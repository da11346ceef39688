"""From raw documents to token ids: the stages that prepare a training corpus.

Every stage takes (spark, docs, folder) and returns a DataFrame; ``folder``
holds the side tables (labels, benchmark).  Each stage's result is written and
read again before the next one, so a lost executor costs one stage at most.
All stages but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cartwise.functions.ranking import materialize
from cartwise.llm import bpe, decontaminate, line_dedup, quality, similarity_join
from cartwise.sources.tables import read_table


def keep_good_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that the quality classifier rejects."""
    model = quality.fit_quality(docs, read_table(spark, folder, "labels"))
    return quality.score_quality(docs, model).where(f"score >= {quality.KEEP_AT}").select(*docs.columns)


def cut_boilerplate(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut lines that many sources repeat; every document stays."""
    return line_dedup.remove_boilerplate(docs).selectExpr(
        *["cast(length(text) as bigint) as n_chars" if c == "n_chars" else f"`{c}`" for c in docs.columns])


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return similarity_join.keep_one_of_each_group(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold an item of the benchmark."""
    return decontaminate.remove_contaminated(docs, read_table(spark, folder, "benchmark"))


def tokenize(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of every text, and the text that they decode to."""
    return bpe.encode_and_decode(docs.select("doc_id", "text"), bpe.read_vocabulary()).drop("text")


STAGES = [
    ("quality classifier", keep_good_quality),
    ("line dedup", cut_boilerplate),
    ("near duplicates", keep_one_of_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("tokens", tokenize),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the ``documents`` of ``folder``."""
    docs = read_table(spark, folder, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, folder))
    return docs
