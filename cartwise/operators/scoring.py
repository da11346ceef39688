"""Scoring feature requests with a published churn and value model bundle.

Requests carry a JSON body ``{"household_key": n, "features": {name: value}}``.
Parsing, defaults, validation and category mapping are column expressions;
the churn pipeline runs as a Spark ML transform and the value cluster is the
nearest saved centre.  Everything is per request and stateless, so the same
function serves batches and micro-batches of a stream.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartwise.functions.columns import round_half_up
from cartwise.operators import models as md
from cartwise.operators.features import CLASSIFICATIONS

BODY_SCHEMA = "household_key bigint, features map<string,string>"
OUTPUT_COLUMNS = ("request_id", "household_key", "churn_risk_score", "churn_label", "clv_cluster", "clv_segment",
                  "model_version", "threshold")


def map_unseen(column: Column, levels: list[str]) -> Column:
    """A level seen in training stays; otherwise 'Unknown' when seen, else the first sorted level."""
    known = sorted(levels)
    fallback = "Unknown" if "Unknown" in known else known[0]
    return F.when(column.isin(*known), column).otherwise(F.lit(fallback))


def parse_requests(requests: DataFrame, meta: dict) -> DataFrame:
    """Parsed requests with each model feature as a column and a reject reason (NULL when scoreable)."""
    body = F.from_json(F.col("body"), BODY_SCHEMA)
    parsed = requests.select("request_id", "received_at", body.alias("_b"),
                             F.col("body").isNotNull().alias("_has_body"))
    feats = meta["features"]
    defaults = meta.get("defaults", {})
    cols = []
    for f in feats:
        raw = F.col("_b.features").getItem(f)
        if f in defaults:
            raw = F.coalesce(raw, F.lit(str(defaults[f])))
        cols.append(raw.alias(f"_raw_{f}"))
    out = parsed.select("request_id", "received_at", F.col("_b.household_key").alias("household_key"),
                        F.col("_b.features").alias("_features"), *cols)
    reasons = [F.when(F.col("_features").isNull(), F.lit("invalid_json"))]
    for f in feats:
        raw = F.col(f"_raw_{f}")
        reasons.append(F.when(raw.isNull(), F.lit(f"missing_feature:{f}")))
        if f not in CLASSIFICATIONS:
            reasons.append(F.when(F.trim(raw).try_cast("double").isNull(), F.lit(f"bad_number:{f}")))
    return out.withColumn("reject_reason", F.coalesce(*reasons))


def score_requests(requests: DataFrame, meta: dict, model: PipelineModel,
                   lookup: dict[str, tuple[str, dict[str, int]]]) -> tuple[DataFrame, DataFrame]:
    """Score distinct requests; returns (scored, rejected) frames."""
    parsed = parse_requests(requests.dropDuplicates(["request_id"]), meta)
    rejected = parsed.where(F.col("reject_reason").isNotNull()).select(
        "request_id", "household_key", "received_at", "reject_reason")
    ok = parsed.where(F.col("reject_reason").isNull())
    feats = meta["features"]
    cols = []
    for f in feats:
        raw = F.col(f"_raw_{f}")
        if f in CLASSIFICATIONS:
            fill, codes = lookup[f]
            level = map_unseen(F.trim(raw), list(codes))
            pairs = []
            for lv, code in sorted(codes.items()):
                pairs += [F.lit(lv), F.lit(code)]
            cols.append(F.element_at(F.create_map(*pairs), level).cast("double").alias(f))
        else:
            cols.append(F.trim(raw).try_cast("double").alias(f))
    frame = ok.select("request_id", "household_key", *cols)
    if "avg_inter_purchase_days" in feats:
        frame = frame.withColumn("avg_inter_purchase_days", F.coalesce("avg_inter_purchase_days",
                                                                      F.lit(meta.get("cadence_fill", -1.0))))
    scored = md.churn_probability(model, frame)
    scored = md.assign_value(scored, meta["value_model"])
    threshold = float(meta["threshold"])
    result = scored.select(
        "request_id", "household_key", round_half_up("probability_1", 6).alias("churn_risk_score"),
        F.when(F.col("probability_1") >= threshold, "At Risk").otherwise("Active").alias("churn_label"),
        "clv_cluster", "clv_segment", F.lit(meta["version"]).alias("model_version"),
        F.lit(threshold).alias("threshold"))
    return result, rejected
