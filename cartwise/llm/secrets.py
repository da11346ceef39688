"""Finding credentials in texts, and linking the parts of multipart ones.

Some spans speak for themselves: an assignment to a name like ``password``,
an access-key identifier, a long run of hexadecimal digits.  Others are weak:
a login name, a bare string of forty base-64 characters, an endpoint.  Weak
spans are reported only where a part that completes them (an identifier or
endpoint for a secret, a secret for a login or endpoint) lies within
``scope`` characters.  That is an interval join of the spans of each text, on
cells of the text as wide as the scope.

Everything runs as DataFrame functions.  Positions are code points, the end
exclusive.  A NULL text is searched as an empty one.  Repeated rows get equal
spans; columns of the input that clash with those added are replaced.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwise.functions.ranking import materialize
from cartwise.sources.tables import read_table

#: Distance in characters within which parts of one credential lie.
SCOPE = 200

#: kind: (pattern, cheap test for texts worth searching, role, whether it counts alone); the order settles ties.
KINDS = {
    "assign": (r"""(?i)(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", None, "secret", True),
    "access": (r"AKIA[A-Z0-9]{16,}", "AKIA", "identifier", True),
    "hex": (r"[0-9a-f]{24,}", None, "secret", True),
    "login": (r"""(?i)\b(?:user(?:name)?|login|client_id|account)["']?\x20*[:=]\x20*["']?[A-Za-z0-9@_.-]{3,}""", None, "identifier", False),
    "key": (r"(?<![A-Za-z0-9+/=])[A-Za-z0-9+/]{40}(?![A-Za-z0-9+/=])", None, "secret", False),
    "endpoint": (r"\b(?:https?|jdbc:\w+|postgres(?:ql)?|mysql|redis|amqps?|s3)://[^\s\"'<>]+", "://", "endpoint", False),
}
#: Shortest value that an assignment must have.
ASSIGNED = 6
_ORDER = {kind: k for k, kind in enumerate(KINDS)}


def _running_sums(steps: Column) -> Column:
    """Sums of the elements before each place, by sums of blocks so that long arrays stay cheap."""
    total = lambda a: F.aggregate(a, F.lit(0), lambda s, x: s + x)
    width = F.ceil(F.sqrt(F.size(steps))).cast("int")
    blocks = F.transform(F.sequence(F.lit(0), width - 1), lambda b: total(F.slice(steps, b * width + 1, width)))
    return F.transform(F.sequence(F.lit(0), F.size(steps) - 1), lambda i: total(
        F.slice(blocks, 1, F.floor(i / width).cast("int"))) + total(F.slice(steps, i - i % width + 1, i % width)))


def _found(df: DataFrame, kind: str) -> DataFrame:
    """Add array column ``kind`` of the spans of one kind in ``_text``, from its matches and the gaps between them."""
    pattern, hint, _, _ = KINDS[kind]
    none = F.array().cast("array<string>")
    matches = F.regexp_extract_all("_text", F.lit(pattern), F.lit(0))
    df = df.withColumn("_match", matches if hint is None else F.when(F.contains("_text", F.lit(hint)), matches).otherwise(none))
    some = F.size("_match") > 0
    df = df.withColumn("_gap", F.when(some, F.transform(F.split("_text", pattern), F.length)))
    df = df.withColumn("_long", F.when(some, F.transform("_match", F.length)))
    df = df.withColumn("_start", F.when(some, _running_sums(
        F.zip_with(F.slice("_gap", 1, F.size("_long")), "_long", lambda g, n: g + n))))
    spans = F.transform(F.arrays_zip("_start", "_gap", "_long", "_match"), lambda x: F.struct(
        (x["_start"] + x["_gap"]).cast("long").alias("start"), F.lit(_ORDER[kind]).alias("rank"),
        (x["_start"] + x["_gap"] + x["_long"]).cast("long").alias("end"), x["_match"].alias("match")))
    kept = F.filter(spans, lambda x: x["match"].isNotNull())
    if kind == "assign":
        kept = F.filter(kept, lambda x: F.length(F.regexp_extract(x["match"], pattern, 1)) >= ASSIGNED)
    bare = F.transform(kept, lambda x: F.struct(x["start"], x["rank"], x["end"]))
    empty = F.array().cast("array<struct<start:bigint,rank:int,end:bigint>>")
    return df.withColumn(kind, F.when(some, bare).otherwise(empty)).drop("_match", "_gap", "_long", "_start")


def find_secrets(df: DataFrame, text: str = "text", scope: int = SCOPE) -> DataFrame:
    """``df`` without ``text`` and with ``base`` and ``spans``: arrays of (start, rank, end), sorted.

    ``rank`` is the place of the kind in ``KINDS``.  ``base`` holds the spans
    that count alone, ``spans`` also the weak ones that others complete.
    """
    kept = [c for c in df.columns if c not in (text, "base", "spans")]
    rows = df.select(*kept, F.coalesce(F.col(text).cast("string"), F.lit("")).alias("_text"))
    for kind in KINDS:
        rows = _found(rows, kind)
    alone = [k for k in KINDS if KINDS[k][3]]
    rows = rows.withColumn("_row", F.xxhash64(F.struct(*kept, F.xxhash64("_text")))).select(
        *kept, "_row", F.array_sort(F.concat(*alone)).alias("base"), F.concat(*[k for k in KINDS if k not in alone]).alias("_weak"))
    rows = materialize(rows)

    role = F.element_at(F.array(*[F.lit(v[2]) for v in KINDS.values()]), F.col("part.rank") + 1)
    part = lambda spans: rows.where(F.size("_weak") > 0).select(
        "_row", F.explode(spans).alias("part")).distinct().withColumn("role", role)
    inside = F.sequence(F.floor(F.col("part.start") / scope), F.floor(F.col("part.end") / scope))
    weak = part(F.col("_weak")).withColumn("cell", F.explode(inside))
    near = F.sequence(F.floor((F.col("part.start") - scope) / scope), F.floor((F.col("part.end") + scope) / scope))
    other = part(F.concat("base", "_weak")).withColumn("cell", F.explode(near)).select(
        "_row", "cell", F.col("part").alias("by"), F.col("role").alias("by_role"))
    completes = ((F.col("role") == "secret") != (F.col("by_role") == "secret")) & (
        F.col("by.start") < F.col("part.end") + scope) & (F.col("by.end") > F.col("part.start") - scope) & (
        (F.col("by.end") <= F.col("part.start")) | (F.col("by.start") >= F.col("part.end")))
    linked = weak.join(other, ["_row", "cell"]).where(completes).groupBy("_row").agg(F.collect_set("part").alias("_linked"))
    return rows.join(linked, "_row", "left").select(*kept, "base", F.array_sort(
        F.when(F.col("_linked").isNull(), F.col("base")).otherwise(F.concat("base", "_linked"))).alias("spans"))


def _listed(spans: Column) -> Column:
    kinds = F.array(*[F.lit(k) for k in KINDS])
    return F.array_join(F.transform(spans, lambda x: F.concat_ws(
        ":", F.element_at(kinds, x["rank"] + 1), x["start"].cast("string"), x["end"].cast("string"))), ",")


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: counts of the spans that count alone, a digest of them, and all spans as text."""
    found = find_secrets(read_table(spark, folder, "documents").select("doc_id", "text"))
    count = lambda kind: F.size(F.filter("base", lambda x: x["rank"] == _ORDER[kind])).cast("long").alias(f"n_{kind}")
    return found.select("doc_id", count("assign"), count("access"), count("hex"),
                        F.sha2(_listed(F.col("base")), 256).alias("base_sha256"), _listed(F.col("spans")).alias("spans"))
