"""Removing lines that many sites repeat.

A line counts as boilerplate when it occurs on at least ``min_sites`` sites.
Each line's sites are gathered in a HyperLogLog sketch; sketches merge under
aggregation, so a line found everywhere costs no more than any other.  Lines
whose estimate is close to the threshold get an exact distinct count.  A
boilerplate line stays in the document with the smallest id that has it and is
removed from all others; so no line leaves the corpus altogether.

Lines are compared without surrounding white space; lines shorter than
``min_chars`` are never removed.  A NULL text stays NULL, and a text that loses
all its lines becomes empty.  A NULL site counts for no site.  Rows without id
are left as they are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwise.functions.ranking import materialize
from cartwise.sources.tables import read_table

MIN_SITES, MIN_CHARS = 8, 20
#: Registers of a sketch as a power of two, and the share of the threshold taken as close to it
#: (over four standard errors of such a sketch).
SKETCH_BITS, CLOSE = 12, 0.1


def _trimmed(line: Column) -> Column:
    """The line without white space at its ends, so that a carriage return or tab makes no difference."""
    return F.trim(line, F.lit(" \t\x0b\x0c\r"))


def _key(line: Column) -> Column:
    return F.xxhash64(_trimmed(line))


def _occurrences(docs: DataFrame, site: str, min_chars: int) -> DataFrame:
    """(doc_id, site, line) once for each distinct line of a document, lines as hashes."""
    long = F.filter(F.split("text", "\n"), lambda x: F.length(_trimmed(x)) >= min_chars)
    return docs.where("doc_id is not null").select(
        "doc_id", F.col(site).cast("string").alias("site"), F.explode(F.array_distinct(F.transform(long, _key))).alias("line"))


def boilerplate_lines(occurrences: DataFrame, min_sites: int) -> DataFrame:
    """(line, keeper) for each line on at least ``min_sites`` sites; keeper is the smallest id that has it."""
    # a line of fewer documents than that has fewer sites: it needs no sketch
    counts = occurrences.groupBy("line").agg(F.count("*").alias("n"), F.min("doc_id").alias("keeper")).where(F.col("n") >= min_sites)
    spread = materialize(occurrences.join(counts, "line").groupBy("line", "keeper").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("site", SKETCH_BITS)).alias("sites")))
    close = F.abs(F.col("sites") - min_sites) <= F.ceil(F.lit(min_sites * CLOSE))
    exact = occurrences.join(spread.where(close), "line").select("line", "keeper", "site").distinct().groupBy(
        "line", "keeper").agg(F.count("site").alias("sites"))
    return spread.where(~close).unionByName(exact).where(F.col("sites") >= min_sites).select("line", "keeper")


def remove_boilerplate(docs: DataFrame, min_sites: int = MIN_SITES, min_chars: int = MIN_CHARS, site: str = "source") -> DataFrame:
    """``docs`` with boilerplate lines cut from ``text``, and their number in new column ``lines_removed``."""
    kept = [c for c in docs.columns if c != "lines_removed"]
    occurrences = materialize(_occurrences(docs, site, min_chars))
    gone = occurrences.join(boilerplate_lines(occurrences, min_sites), "line").where("doc_id <> keeper").groupBy(
        "doc_id").agg(F.collect_set("line").alias("_gone"))
    lines = F.split("text", "\n")
    left = F.filter(lines, lambda x: (F.length(_trimmed(x)) < min_chars) | ~F.array_contains("_gone", _key(x)))
    joined = docs.select(*kept).join(gone, "doc_id", "left").withColumn("_left", F.when(F.col("_gone").isNotNull(), left))
    text = F.when(F.col("_left").isNull(), F.col("text")).otherwise(F.array_join("_left", "\n"))
    removed = F.when(F.col("_left").isNull(), 0).otherwise(F.size(lines) - F.size("_left"))
    return joined.select(*[text.alias(c) if c == "text" else c for c in kept], removed.cast("long").alias("lines_removed"))


def documents_without_boilerplate(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its text after boilerplate removal and the number of lines removed."""
    docs = read_table(spark, folder, "documents").select("doc_id", "source", "text")
    return remove_boilerplate(docs).select("doc_id", "lines_removed", "text")
