"""Nested household profiles and their patches.

A profile is one row per known household with struct and array columns.  Every
part is first reduced to household grain (metrics, top categories, recent
lines, assignments, home store) and then joined on ``household_key``; arrays
are built with ``collect_list`` of at most k rows per household.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartwise.operators.households import METRIC_FIELDS

ETL_VERSION = "cartwise-profiles-1"
CLASSIFICATIONS = tuple(f"classification_{i}" for i in range(1, 8))

METRICS_TYPE = ("struct<lifetime_spend:double,avg_basket_value:double,total_trips:bigint,"
                "avg_inter_purchase_days:double,days_since_last_purchase:int,coupon_redemption_rate:double>")
CATEGORY_TYPE = "array<struct<department:string,commodity:string,spend_share:double>>"
RECENT_TYPE = ("array<struct<basket_id:bigint,day:int,sales_value:double,quantity:int,retail_disc:double,"
               "coupon_disc:double,store_id:bigint>>")
CAMPAIGN_TYPE = "array<struct<campaign_id:bigint,campaign_type:string,start_day:int,end_day:int>>"
SCORES_TYPE = ("struct<churn_risk_score:double,churn_label:string,clv_segment:string,model_version:string,"
               "score_threshold:double,scored_at:timestamp>")
RFM_TYPE = "struct<R:int,F:int,M:int,rfm_code:string>"
CONTEXT_TYPE = ("struct<ppd_at_last_purchase:double,food_inflation_at_last:double,avg_temp_last90d:double,"
                "rain_days_last90d:bigint,heat_days_last90d:bigint,cold_days_last90d:bigint>")

PROFILE_FIELDS = ("doc_id", "household_key", "demographics", "financial_metrics", "preferred_categories",
                  "recent_transactions", "active_campaigns", "nearest_store", "segments")


def nest(df: DataFrame, key: str, order: str, fields: Sequence[Column], name: str) -> DataFrame:
    """Rows to one ordered array per key (the order column is dropped)."""
    items = F.struct(F.col(order).alias("_o"), F.struct(*fields).alias("_v"))
    return (df.groupBy(key).agg(F.array_sort(F.collect_list(items)).alias("_a"))
            .select(key, F.transform("_a", lambda x: x["_v"]).alias(name)))


def metrics_struct(metrics: DataFrame) -> DataFrame:
    return metrics.select("household_key", F.struct(
        F.col("lifetime_spend").cast("double").alias("lifetime_spend"),
        F.col("avg_basket_value").cast("double").alias("avg_basket_value"),
        F.col("total_trips").cast("bigint").alias("total_trips"),
        F.col("avg_inter_purchase_days").cast("double").alias("avg_inter_purchase_days"),
        F.col("days_since_last_purchase").cast("int").alias("days_since_last_purchase"),
        F.col("coupon_redemption_rate").cast("double").alias("coupon_redemption_rate")).alias("financial_metrics"))


def build_profiles(universe: DataFrame, demographics: DataFrame, metrics: DataFrame, preferred: DataFrame,
                   recent: DataFrame, participation: DataFrame, home: DataFrame) -> DataFrame:
    """One nested profile per known household; households without data get zeros and empty arrays."""
    demo = demographics.select("household_key", F.struct(
        *[F.trim(F.col(c)).alias(c) for c in CLASSIFICATIONS]).alias("_demo"))
    cats = nest(preferred, "household_key", "rank",
                [F.col("department"), F.col("commodity"), F.col("spend_share")], "_cats")
    lines = nest(recent, "household_key", "rank",
                 [F.col("basket_id"), F.col("day"), F.col("sales_value").cast("double").alias("sales_value"),
                  F.col("quantity"), F.col("retail_disc").cast("double").alias("retail_disc"),
                  F.col("coupon_disc").cast("double").alias("coupon_disc"), F.col("store_id")], "_lines")
    camps = nest(participation.select("household_key", "campaign_id", "campaign_type", "start_day", "end_day"),
                 "household_key", "campaign_id",
                 [F.col("campaign_id"), F.col("campaign_type"), F.col("start_day"), F.col("end_day")], "_camps")
    store = home.select("household_key", F.struct("store_id", "location").alias("nearest_store"))
    j = (universe.join(demo, "household_key", "left")
         .join(metrics_struct(metrics), "household_key", "left")
         .join(cats, "household_key", "left").join(lines, "household_key", "left")
         .join(camps, "household_key", "left").join(store, "household_key", "left"))
    zero = F.struct(F.lit(0.0).alias("lifetime_spend"), F.lit(0.0).alias("avg_basket_value"),
                    F.lit(0).cast("bigint").alias("total_trips"), F.lit(0.0).alias("avg_inter_purchase_days"),
                    F.lit(0).alias("days_since_last_purchase"), F.lit(0.0).alias("coupon_redemption_rate"))
    empty_demo = F.struct(*[F.lit(None).cast("string").alias(c) for c in CLASSIFICATIONS])
    return j.select(
        F.concat(F.lit("HH_"), F.col("household_key").cast("string")).alias("doc_id"),
        "household_key",
        F.coalesce("_demo", empty_demo).alias("demographics"),
        F.coalesce("financial_metrics", zero).alias("financial_metrics"),
        F.coalesce("_cats", F.array().cast(CATEGORY_TYPE)).alias("preferred_categories"),
        F.coalesce("_lines", F.array().cast(RECENT_TYPE)).alias("recent_transactions"),
        F.coalesce("_camps", F.array().cast(CAMPAIGN_TYPE)).alias("active_campaigns"),
        "nearest_store",
        F.array().cast("array<string>").alias("segments"),
        F.lit(None).cast(SCORES_TYPE).alias("ml_scores"),
        F.lit(None).cast("string").alias("rfm_segment"),
        F.lit(None).cast(RFM_TYPE).alias("rfm_scores"),
        F.lit(None).cast(CONTEXT_TYPE).alias("exog_context"))


def stamp(profiles: DataFrame, created: bool = True) -> DataFrame:
    now = F.current_timestamp()
    out = profiles.withColumn("updated_at", now)
    if created:
        out = out.withColumn("created_at", now).withColumn("etl_version", F.lit(ETL_VERSION))
    return out


def patch_profiles(profiles: DataFrame, patch: DataFrame, fields: Sequence[str], upsert: bool = False,
                   key: str = "household_key") -> tuple[DataFrame, DataFrame]:
    """Replace top-level ``fields`` of profiles matched by key; optionally insert unknown keys.

    Returns the patched profiles and a one-row report of matched, modified and
    inserted counts.  A modified profile is one whose patched fields changed.
    """
    incoming = patch.select(key, *[F.col(f).alias(f"_new_{f}") for f in fields]).dropDuplicates([key])
    incoming = incoming.withColumn("_in", F.lit(True))
    how = "full" if upsert else "left"
    j = profiles.withColumn("_old", F.lit(True)).join(incoming, key, how)
    changed = None
    for f in fields:
        diff = ~F.col(f).eqNullSafe(F.col(f"_new_{f}"))
        changed = diff if changed is None else changed | diff
    j = j.withColumn("_matched", F.col("_old") & F.col("_in")).withColumn(
        "_modified", F.col("_matched") & changed).withColumn("_inserted", F.col("_in") & F.col("_old").isNull())
    cols = []
    for c in profiles.columns:
        if c in fields:
            cols.append(F.when(F.col("_in"), F.col(f"_new_{c}")).otherwise(F.col(c)).alias(c))
        elif c == "updated_at":
            cols.append(F.when(F.col("_modified") | F.col("_inserted"), F.current_timestamp())
                        .otherwise(F.col(c)).alias(c))
        elif c == "doc_id":
            cols.append(F.coalesce(F.col(c), F.concat(F.lit("HH_"), F.col(key).cast("string"))).alias(c))
        else:
            cols.append(F.col(c))
    report = j.agg(F.count_if("_matched").alias("matched"), F.count_if("_modified").alias("modified"),
                   F.count_if("_inserted").alias("inserted"))
    return j.select(*cols), report


def refresh_pending(profiles: DataFrame, metrics: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Recompute financial metrics only where lifetime spend is still 0; never insert."""
    pending = profiles.where(F.col("financial_metrics.lifetime_spend") == 0).select("household_key")
    fresh = metrics_struct(metrics.join(pending, "household_key", "left_semi"))
    return patch_profiles(profiles, fresh, ["financial_metrics"], upsert=False)


def attach_rfm(profiles: DataFrame, segments: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Set rfm_segment and rfm_scores and add the label to segments when absent."""
    patch = segments.select("household_key", "rfm_segment",
                            F.struct("R", "F", "M", "rfm_code").cast(RFM_TYPE).alias("rfm_scores"))
    merged = profiles.join(patch.withColumnRenamed("rfm_segment", "_label").withColumnRenamed(
        "rfm_scores", "_scores"), "household_key", "left")
    merged = merged.withColumn("_segments", F.when(F.col("_label").isNotNull(), F.array_union(
        F.coalesce(F.col("segments"), F.array().cast("array<string>")), F.array(F.col("_label"))))
        .otherwise(F.coalesce(F.col("segments"), F.array().cast("array<string>"))))
    patch2 = merged.select("household_key", F.col("_label").alias("rfm_segment"),
                           F.col("_scores").alias("rfm_scores"), F.col("_segments").alias("segments"))
    return patch_profiles(profiles, patch2.where(F.col("rfm_segment").isNotNull()),
                          ["rfm_segment", "rfm_scores", "segments"])


def field_presence(profiles: DataFrame, households: DataFrame, fields: Sequence[str] = PROFILE_FIELDS) -> DataFrame:
    """Per profile field: profiles, households, profiles with the field present, coverage."""
    counts = profiles.agg(F.count(F.lit(1)).alias("profiles"),
                          *[F.count(F.col(f)).alias(f"_p_{f}") for f in fields])
    hh = households.agg(F.count(F.lit(1)).alias("households"))
    wide = counts.crossJoin(hh)
    long = wide.unpivot(["profiles", "households"], [f"_p_{f}" for f in fields], "field_name", "present")
    return long.select(F.regexp_replace("field_name", "^_p_", "").alias("field_name"), "profiles", "households",
                       F.col("present").cast("bigint").alias("present"),
                       F.round((F.col("profiles") / F.col("households") * 100).cast("decimal(38,10)"), 1)
                       .cast("double").alias("coverage_pct"))


def array_stats(profiles: DataFrame) -> DataFrame:
    spend = F.col("financial_metrics.lifetime_spend")
    return profiles.agg(
        F.avg(F.size("recent_transactions").cast("double")).alias("avg_recent_txns"),
        F.avg(F.size("preferred_categories").cast("double")).alias("avg_preferred_cats"),
        F.avg(F.size("active_campaigns").cast("double")).alias("avg_active_campaigns"),
        F.count_if(F.size("recent_transactions") > 0).alias("docs_with_txns"),
        F.count_if(F.size("preferred_categories") > 0).alias("docs_with_categories"),
        F.count_if(spend > 0).alias("enriched"), F.count_if(spend == 0).alias("not_enriched"))


def health_checks() -> list[tuple[str, Column]]:
    """Named profile health conditions."""
    return [
        ("spend_positive", F.col("financial_metrics.lifetime_spend") > 0),
        ("spend_zero", F.col("financial_metrics.lifetime_spend") == 0),
        ("has_categories", F.size("preferred_categories") > 0),
        ("has_transactions", F.size("recent_transactions") > 0),
        ("has_campaigns", F.size("active_campaigns") > 0),
        ("has_location", F.col("nearest_store.location").isNotNull()),
        ("has_churn_score", F.coalesce(F.col("ml_scores.churn_risk_score"), F.lit(0.0)) > 0),
        ("has_segments", F.size("segments") > 0),
    ]


def profile_health(profiles: DataFrame) -> DataFrame:
    checks = health_checks()
    wide = profiles.agg(F.count(F.lit(1)).alias("_n"),
                        *[F.count_if(cond).alias(name) for name, cond in checks])
    long = wide.unpivot(["_n"], [n for n, _ in checks], "check_name", "households")
    return long.select("check_name", F.col("households").cast("bigint").alias("households"),
                       F.round((F.col("households") / F.col("_n") * 100).cast("decimal(38,10)"), 1)
                       .cast("double").alias("pct"))


def segment_counts(profiles: DataFrame) -> DataFrame:
    labels = profiles.select("household_key", F.explode(F.array_distinct("segments")).alias("segment_label"))
    return labels.groupBy("segment_label").agg(F.count(F.lit(1)).alias("households"))


def count_with_labels(profiles: DataFrame, labels: list[str]) -> DataFrame:
    """Profiles holding at least one of the given segment labels."""
    wanted = F.array(*[F.lit(x) for x in labels])
    return profiles.agg(F.count_if(F.arrays_overlap("segments", wanted)).alias("households"))


def lookup(profiles: DataFrame, keys: DataFrame, n: int = 3) -> DataFrame:
    """Profiles for the given keys with categories and recent lines cut to n."""
    return (profiles.join(keys.select("household_key").distinct(), "household_key", "left_semi")
            .select("household_key", "doc_id", "financial_metrics",
                    F.slice("preferred_categories", 1, n).alias("preferred_categories"),
                    F.slice("recent_transactions", 1, n).alias("recent_transactions")))


def metrics_fields(profiles: DataFrame) -> DataFrame:
    """The six financial metrics of each profile as plain columns."""
    return profiles.select("household_key", *[F.col(f"financial_metrics.{f}").alias(f) for f in METRIC_FIELDS])
