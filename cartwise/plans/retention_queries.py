"""Named jobs that bring profiles, scores and segments together for the retention team."""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cartwise.functions.ranking import with_group_position
from cartwise.operators import profiles as pf
from cartwise.plans.model_queries import ModelRun, publish_scores, publish_segments
from cartwise.plans.profile_queries import profiles, stored_profiles

#: Outreach stages: name, first and last day of absence, least lifetime spend.
STAGES = (("Reminder", 7, 13, None), ("Incentive", 14, 29, None), ("Win-back", 30, None, 3000))


def _published_scores(run: ModelRun) -> DataFrame:
    """The churn mart's rows of the published model; the model is trained first where there is none."""
    if not run.store.exists("mart_churn_scores"):
        publish_scores(run)
    meta = json.loads(run.store.read("model_bundle").first()["metadata"])
    return run.store.read("mart_churn_scores").where(F.col("model_version") == meta["version"]).withColumn(
        "score_threshold", F.lit(float(meta["threshold"])))


def _published_segments(run: ModelRun) -> DataFrame:
    """The value segment mart, written first where there is none."""
    if not run.store.exists("mart_household_segments"):
        publish_segments(run)
    return run.store.read("mart_household_segments")


PROFILE_COLUMNS = (
    "doc_id", "household_key", "is_transaction_enriched", "demographics", "financial_metrics", "preferred_categories",
    "recent_transactions", "active_campaigns", "nearest_store", "segments", "rfm_segment", "rfm_scores", "ml_scores", "exog_context")


def unified_profiles(spark: SparkSession, folder: str) -> DataFrame:
    """Patch RFM labels, published scores and outside context into the stored profiles in one write.

    Households without a profile get one.  Labels of earlier runs stay in ``segments``.
    How many profiles each part matched, modified and inserted is written as a report.
    """
    run = ModelRun(spark, folder)
    stored = stored_profiles(spark, folder, run.w).drop("is_transaction_enriched")
    missing = run.w.universe.join(stored.select("household_key"), "household_key", "left_anti")
    if not missing.isEmpty():
        fresh = pf.stamp(profiles(run.w)).join(missing, "household_key", "left_semi")
        stored = stored.unionByName(fresh, allowMissingColumns=True)
    labelled, rfm_report = pf.attach_rfm(stored, run.w.segments)
    scores = _published_scores(run).drop("clv_segment").join(
        _published_segments(run).select("household_key", "clv_segment"), "household_key").select("household_key", F.struct(
            "churn_risk_score", "churn_label", "clv_segment", "model_version", "score_threshold", "scored_at")
            .cast(pf.SCORES_TYPE).alias("ml_scores"))
    names = [field.split(":")[0] for field in pf.CONTEXT_TYPE[len("struct<"):-1].split(",")]
    context = run.features.select("household_key", F.struct(*names).cast(pf.CONTEXT_TYPE).alias("exog_context"))
    patched, score_report = pf.patch_profiles(
        labelled, scores.join(context, "household_key", "full"), ["ml_scores", "exog_context"], upsert=True)
    inserted = missing.agg(F.count(F.lit(1)).alias("inserted")).select(
        F.lit("profile").alias("part"), F.lit(0).alias("matched"), F.lit(0).alias("modified"), "inserted")
    run.store.write("unified_profiles_report", inserted.unionByName(rfm_report.withColumn("part", F.lit("rfm"))).unionByName(
        score_report.withColumn("part", F.lit("scores"))))
    shopping = run.features.select("household_key", F.lit(True).alias("_shops"))
    complete = patched.join(shopping, "household_key", "left").withColumn(
        "is_transaction_enriched", F.coalesce("_shops", F.lit(False))).drop("_shops")
    return run.store.write("household_profiles", complete).select(*PROFILE_COLUMNS)


def outreach_stage(days_absent: str = "days_absent", spend: str = "lifetime_spend") -> F.Column:
    """The stage of a household by its absence; NULL for none."""
    stage = F.lit(None).cast("string")
    for name, first, last, least in STAGES:
        fits = F.col(days_absent) >= first
        fits = fits if last is None else fits & (F.col(days_absent) <= last)
        stage = F.when(fits if least is None else fits & (F.col(spend) >= least), name).otherwise(stage)
    return stage


def favourite_commodity(lines: DataFrame, products: DataFrame) -> DataFrame:
    """The commodity each household spends most on, without coupons and miscellaneous items; ties by name."""
    goods = products.where(F.col("commodity_desc").isNotNull() & ~F.upper("commodity_desc").rlike("COUPON|MISC")).select(
        "product_id", F.col("commodity_desc").alias("offer_category"))
    bought = lines.groupBy("household_key", "product_id").agg(F.sum("sales_value").alias("spend"))
    totals = bought.join(goods, "product_id").groupBy("household_key", "offer_category").agg(F.sum("spend").alias("spend"))
    best = Window.partitionBy("household_key").orderBy(F.desc("spend"), "offer_category")
    return totals.withColumn("_rank", F.row_number().over(best)).where("_rank = 1").select("household_key", "offer_category")


def retention_outreach(spark: SparkSession, folder: str) -> DataFrame:
    """Write the retention team's contact list: stage by absence, a category for the offer, and whom to contact first."""
    run = ModelRun(spark, folder)
    absent = run.w.metrics.select("household_key", F.col("days_since_last_purchase").alias("days_absent"), "lifetime_spend")
    staged = absent.withColumn("stage", outreach_stage()).where("stage is not null").join(
        _published_scores(run).select("household_key", "churn_risk_score"), "household_key", "left")
    order = [-F.col("churn_risk_score"), -F.col("lifetime_spend"), F.col("household_key")]
    ranked = with_group_position(staged, "stage", order)
    lines = run.w.tx.join(staged.select("household_key"), "household_key", "left_semi")
    listed = ranked.join(favourite_commodity(lines, run.w.t.product_catalog), "household_key", "left")
    return run.store.write("retention_outreach", listed.select(
        "household_key", "stage", F.col("pos").cast("int").alias("priority"), "days_absent", "lifetime_spend", "offer_category",
        "churn_risk_score"))
