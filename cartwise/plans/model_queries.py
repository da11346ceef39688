"""Named modelling queries and jobs: features, splits, value clusters, churn model, scoring.

Jobs that publish (clv_segmentation, churn_training) write marts, reports and
the model bundle to the folder's TableStore; scoring loads the bundle and
trains it first when none has been published.
"""

from __future__ import annotations

import json
from concurrent.futures import ThreadPoolExecutor
from functools import cached_property

from pyspark import StorageLevel
from pyspark.ml import PipelineModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwise.functions.columns import round_half_up
from cartwise.operators import features as ft
from cartwise.operators import forward_churn as fc
from cartwise.operators import models as md
from cartwise.operators import profiles as pf
from cartwise.operators import regression as rg
from cartwise.operators.campaigns import campaign_context as event_context
from cartwise.operators.campaigns import campaign_events, daily_activity
from cartwise.functions.ranking import materialize
from cartwise.functions.stats import winsorize
from cartwise.operators.scoring import OUTPUT_COLUMNS, score_requests
from cartwise.plans.common import Workspace
from cartwise.plans.profile_queries import store_for, stored_profiles
from cartwise.sources.store import TableStore
from cartwise.streaming.scoring_stream import read_scored, request_stream, start_scoring

CHURN_THRESHOLD = 0.5
RETENTION_THRESHOLDS = (0.5, 0.6)


class ModelRun:
    """Feature table, encodings and split of one folder, shared by the modelling queries."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder
        self.w = Workspace(spark, folder)

    @cached_property
    def features(self) -> DataFrame:
        w = self.w
        return materialize(ft.household_features(w.tx, w.redemptions, w.participation, w.t.hh_demographics, w.segments,
                                                 w.macro, w.weather_by_day, activity=w.activity))

    @cached_property
    def maps(self) -> DataFrame:
        return materialize(ft.code_maps(self.features))

    @cached_property
    def encoded(self) -> DataFrame:
        return materialize(ft.encoded_features(self.features, self.maps))

    @cached_property
    def split(self) -> DataFrame:
        return materialize(md.stratified_split(self.features))

    @cached_property
    def store(self) -> TableStore:
        return store_for(self.spark, self.folder)

    def fit(self, features=ft.FINAL_FEATURES, max_iter: int = 60) -> PipelineModel:
        return md.fit_churn(self.encoded, self.split, list(features), max_iter=max_iter)

    def test_scores(self, model: PipelineModel) -> DataFrame:
        test = md.model_frame(self.encoded).join(
            self.split.where(F.col("split") == "test").select("household_key"), "household_key")
        return md.churn_probability(model, test).select(
            "household_key", F.col("probability_1").alias("score"), F.col("churned").alias("label"))

    @cached_property
    def standardized(self) -> tuple[DataFrame, dict]:
        """The cohort's value features, as they are and standardised, and the means and deviations used."""
        return md.standardize(materialize(self.w.metrics.select("household_key", *md.CLV_FEATURES)))

    @cached_property
    def value(self) -> tuple[DataFrame, dict]:
        """Value clusters of the cohort and their metadata."""
        z, params = self.standardized
        zcols = [f"z_{c}" for c in md.CLV_FEATURES]
        centres, inertia = md.fit_value_clusters(z, zcols)
        assigned = z.withColumn("clv_cluster", md.nearest_centre(centres, zcols).cast("int"))
        labels = md.value_labels(assigned)
        meta = md.value_metadata(params, centres, labels)
        meta["inertia"] = inertia
        out = assigned.withColumn("clv_segment", md.label_expr(labels, F.col("clv_cluster"))).drop(*zcols)
        return materialize(out), meta


def household_features(spark: SparkSession, folder: str) -> DataFrame:
    """The churn model's feature table with the churn label."""
    return ModelRun(spark, folder).features.select(*ft.FEATURE_COLUMNS)


def category_encoding(spark: SparkSession, folder: str) -> DataFrame:
    """Integer codes for the seven demographic classifications."""
    return ft.category_encoding(ModelRun(spark, folder).features)


def leakage_screen(spark: SparkSession, folder: str) -> DataFrame:
    """Features ranked by absolute correlation with the churn label."""
    return ft.leakage_screen(ModelRun(spark, folder).encoded)


def stratified_split(spark: SparkSession, folder: str) -> DataFrame:
    """Class-preserving train/test split with the positive-class weight."""
    return ModelRun(spark, folder).split


def clv_elbow(spark: SparkSession, folder: str) -> DataFrame:
    """K-means inertia for 2 to 7 value clusters on standardised spend, trips and basket value."""
    z, _ = ModelRun(spark, folder).standardized
    rows = md.kmeans_inertia(z, [f"z_{c}" for c in md.CLV_FEATURES])
    return spark.createDataFrame(rows, "k int, inertia double")


def _clv_mart(run: ModelRun, scored_at) -> DataFrame:
    members, meta = run.value
    return (members.join(run.w.segments.select("household_key", "rfm_segment"), "household_key", "left")
            .select("household_key", "clv_segment", "rfm_segment", F.lit(md.CLV_VERSION).alias("model_version"),
                    F.lit(scored_at).cast("timestamp").alias("scored_at")))


def clv_segmentation(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster the cohort into High, Mid and Low Value and rewrite the segment mart."""
    return publish_segments(ModelRun(spark, folder))


def publish_segments(run: ModelRun) -> DataFrame:
    """Write the value segment mart, its model and its reports."""
    spark = run.spark
    scored_at = spark.sql("SELECT current_timestamp() AS t").collect()[0]["t"]
    members, meta = run.value
    elbow = md.kmeans_inertia(run.standardized[0], [f"z_{c}" for c in md.CLV_FEATURES])
    run.store.write("clv_elbow_report", spark.createDataFrame(elbow, "k int, inertia double"))
    run.store.write("clv_segment_summary", members.groupBy("clv_segment").agg(
        F.count(F.lit(1)).alias("households"), *[F.avg(c).alias(f"avg_{c}") for c in md.CLV_FEATURES]))
    run.store.write("clv_model", spark.createDataFrame([(md.metadata_json(meta),)], "metadata string"))
    return run.store.write("mart_household_segments", _clv_mart(run, scored_at))


def _value_model(run: ModelRun) -> dict:
    """The published value model; the current clusters are published first where there is none."""
    if not run.store.exists("clv_model"):
        run.store.write("clv_model", run.spark.createDataFrame([(md.metadata_json(run.value[1]),)], "metadata string"))
    return json.loads(run.store.read("clv_model").first()["metadata"])


def _value_segments(run: ModelRun) -> DataFrame:
    """The cohort with the published model's value cluster and segment."""
    return md.assign_value(run.w.metrics.select("household_key", *md.CLV_FEATURES), _value_model(run))


def _publish(run: ModelRun) -> dict:
    """Train, evaluate, score and publish the churn model bundle; returns the bundle metadata."""
    spark = run.spark
    model = run.fit()
    test = run.test_scores(model).persist(StorageLevel.MEMORY_AND_DISK)
    metrics = md.ranking_metrics(test).select("roc_auc", "average_precision").limit(1).collect()
    roc_auc = metrics[0]["roc_auc"] if metrics else None
    ap = metrics[0]["average_precision"] if metrics else None
    run.store.write("churn_classification_report", md.classification_report(test))
    version = f"churn_gbt_{md.run_stamp()}"
    value_meta = _value_model(run)
    root = f"{run.store.root}/model_bundle/{version}"
    model.write().save(f"{root}/churn_model")
    run.maps.write.parquet(f"{root}/category_codes")
    meta = {"version": version, "threshold": CHURN_THRESHOLD, "features": list(ft.FINAL_FEATURES),
            "categorical": list(ft.CLASSIFICATIONS), "cadence_fill": md.CADENCE_FILL,
            "defaults": {"rain_days_last90d": 0, "heat_days_last90d": 0, "cold_days_last90d": 0},
            "value_model": value_meta, "roc_auc": roc_auc, "average_precision": ap, "path": root}
    run.store.write("model_bundle", spark.createDataFrame([(md.metadata_json(meta),)], "metadata string"))
    test.unpersist()
    return meta


def load_bundle(run: ModelRun) -> tuple[dict, PipelineModel, DataFrame]:
    """The published bundle: metadata, churn pipeline and category codes (trained when absent)."""
    if run.store.exists("model_bundle"):
        meta = json.loads(run.store.read("model_bundle").collect()[0]["metadata"])
    else:
        meta = _publish(run)
    model = PipelineModel.load(f"{meta['path']}/churn_model")
    maps = run.spark.read.parquet(f"{meta['path']}/category_codes")
    return meta, model, maps


def _score_cohort(run: ModelRun, meta: dict, model: PipelineModel, maps: DataFrame) -> DataFrame:
    """Scores and value segments of the cohort by a published bundle, with the category codes saved in it."""
    scored = md.churn_probability(model, md.model_frame(ft.encoded_features(run.features, maps)))
    members = md.assign_value(run.w.metrics.select("household_key", *md.CLV_FEATURES), meta["value_model"])
    return (scored.join(members.select("household_key", "clv_segment"), "household_key", "left")
            .select("household_key", round_half_up("probability_1", 6).alias("churn_risk_score"),
                    F.when(F.col("probability_1") >= meta["threshold"], "At Risk").otherwise("Active")
                    .alias("churn_label"), "clv_segment", F.lit(meta["version"]).alias("model_version")))


def churn_training(spark: SparkSession, folder: str) -> DataFrame:
    """Train and evaluate the churn model, score the cohort, publish the mart and bundle."""
    return publish_scores(ModelRun(spark, folder))


def publish_scores(run: ModelRun) -> DataFrame:
    """Train and publish the churn model and write the cohort's scores by it into the churn mart."""
    _publish(run)
    meta, model, maps = load_bundle(run)
    scored_at = run.spark.sql("SELECT current_timestamp() AS t").collect()[0]["t"]
    mart = _score_cohort(run, meta, model, maps).withColumn("scored_at", F.lit(scored_at).cast("timestamp"))
    written = run.store.upsert("mart_churn_scores", mart, ["household_key"])
    return written.where(F.col("model_version") == meta["version"])  # not rows of households that have left the data


def forward_churn(spark: SparkSession, folder: str) -> DataFrame:
    """Churn forecast for the active households of each past cutoff; ranking quality per cutoff is written as a report."""
    run = ModelRun(spark, folder)
    scored = run.store.write("forward_churn", fc.forecast(fc.household_cutoffs(daily_activity(run.w.tx))).select(
        "cutoff_day", "household_key", "days_absent", "churned", "churn_probability"))
    run.store.write("forward_churn_report", fc.ranking_quality(scored, "cutoff_day", "churn_probability", "churned"))
    return scored


def feature_importance(spark: SparkSession, folder: str, k: int = 20) -> DataFrame:
    """The published churn model's most important features, tagged internal or external."""
    run = ModelRun(spark, folder)
    meta, model, _ = load_bundle(run)
    rows = md.feature_importance(model, meta["features"], k)
    return spark.createDataFrame([(i + 1, f, v, s) for i, (f, v, s) in enumerate(rows)],
                                 "rank int, feature string, importance double, source string")


def feature_set_comparison(spark: SparkSession, folder: str) -> DataFrame:
    """Hold-out ranking metrics of models on internal, enriched and leak-free feature sets."""
    run = ModelRun(spark, folder)
    run.encoded, run.split  # written here once, not by each of the threads below

    def one(item):
        name, feats = item
        model = run.fit(feats)
        m = md.ranking_metrics(run.test_scores(model)).select("roc_auc", "average_precision").limit(1).collect()
        auc = m[0]["roc_auc"] if m else None
        ap = m[0]["average_precision"] if m else None
        return (name, len(feats), auc, ap, bool(auc is not None and ap is not None and auc >= 0.999 and ap >= 0.999))

    with ThreadPoolExecutor(max_workers=len(ft.FEATURE_SETS)) as pool:
        rows = list(pool.map(one, ft.FEATURE_SETS.items()))
    out = spark.createDataFrame(rows, "feature_set string, n_features int, roc_auc double, average_precision double, "
                                      "suspiciously_perfect boolean")
    base = {r[0]: r for r in rows}
    deltas = [(n, (base[n][2] or 0) - (base[ref][2] or 0), (base[n][3] or 0) - (base[ref][3] or 0))
              for n, ref in (("enriched", "internal"), ("enriched_clean", "internal_clean"))]
    d = spark.createDataFrame(deltas, "feature_set string, roc_auc_delta double, average_precision_delta double")
    return out.join(d, "feature_set", "left")


def _scored_profiles(run: ModelRun) -> DataFrame:
    return _score_cohort(run, *load_bundle(run))


def at_risk_high_value(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """Households the churn model flags At Risk that the value model calls High Value: count and top ten."""
    run = ModelRun(spark, folder)
    flagged = _scored_profiles(run).where((F.col("churn_label") == "At Risk")
                                         & (F.col("clv_segment") == "High Value"))
    count = flagged.agg(F.count(F.lit(1)).alias("matches"))
    order = [F.col("churn_risk_score").desc(), F.col("household_key")]
    from cartwise.operators.audiences import ranked_top
    top = ranked_top(flagged.join(run.w.metrics.select("household_key", "lifetime_spend",
                                                         "days_since_last_purchase"), "household_key"), order, k)
    return top.crossJoin(count).select("rank", "household_key", "churn_risk_score", "clv_segment",
                                       "lifetime_spend", "days_since_last_purchase", "matches")


def retention_audiences(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """Per churn threshold, flagged households by value tier and RFM group, with the top ten of the last."""
    run = ModelRun(spark, folder)
    scored = materialize(_scored_profiles(run).join(run.w.segments.select("household_key", "rfm_segment"), "household_key"))
    rows = None
    for t in RETENTION_THRESHOLDS:
        flagged = scored.where(F.col("churn_risk_score") >= t)
        loyal = flagged.where(F.col("rfm_segment").isin("Champions", "Loyal", "Potential"))
        counts = flagged.agg(F.count_if(F.col("clv_segment") == "High Value").alias("high_value"),
                             F.count_if(F.col("clv_segment") == "Mid Value").alias("mid_value"),
                             F.count_if(F.col("rfm_segment").isin("Champions", "Loyal", "Potential"))
                             .alias("champions_loyal_potential"))
        top = loyal.orderBy(F.col("churn_risk_score").desc(), F.col("household_key")).limit(k).agg(
            F.collect_list(F.struct("household_key", "churn_risk_score", "rfm_segment", "clv_segment"))
            .alias("top_households"))
        part = counts.crossJoin(top).select(F.lit(float(t)).alias("threshold"), "*")
        rows = part if rows is None else rows.unionByName(part)
    return rows


def score_enrichment(spark: SparkSession, folder: str) -> DataFrame:
    """Write churn scores, value segments and external context into the profiles, inserting missing ones."""
    run = ModelRun(spark, folder)
    meta, model, maps = load_bundle(run)
    scored = _score_cohort(run, meta, model, maps)
    scores = scored.select("household_key", F.struct(
        F.col("churn_risk_score"), F.col("churn_label"), F.col("clv_segment"), F.col("model_version"),
        F.lit(float(meta["threshold"])).alias("score_threshold"), F.current_timestamp().alias("scored_at"))
        .cast(pf.SCORES_TYPE).alias("ml_scores"))
    ctx = run.features.select("household_key", F.struct(
        round_half_up("ppd_at_last_purchase", 4).alias("ppd_at_last_purchase"),
        round_half_up("food_inflation_at_last", 4).alias("food_inflation_at_last"),
        round_half_up("avg_temp_last90d", 1).alias("avg_temp_last90d"),
        "rain_days_last90d", "heat_days_last90d", "cold_days_last90d").cast(pf.CONTEXT_TYPE).alias("exog_context"))
    patch = scores.join(ctx, "household_key", "full")
    patched, report = pf.patch_profiles(stored_profiles(spark, folder, run.w), patch, ["ml_scores", "exog_context"], upsert=True)
    run.store.write("score_enrichment_report", report)
    written = run.store.write("household_profiles", patched)
    return written.select("household_key", "doc_id", "ml_scores", "exog_context")


UPLIFT_CONTEXT_TERMS = ("avg_ppd_during_campaign", "avg_temp_campaign", "rain_days_campaign", "heat_days_campaign",
                        "cold_days_campaign", "campaign_days")


def uplift_frame(run: ModelRun) -> DataFrame:
    """Campaign events with winsorised lift, context, RFM and value segment; complete rows only."""
    w = run.w
    events = campaign_events(w.tx, w.participation)
    ctx = event_context(events, w.campaigns, w.macro, w.weather_by_day, w.segments)
    members = _value_segments(run)
    return (winsorize(ctx, "d_spend_pct", "lift_w")
            .join(members.select("household_key", "clv_segment"), "household_key", "left")
            .where(F.col("lift_w").isNotNull() & F.col("rfm_segment").isNotNull() & F.col("clv_segment").isNotNull()))


def _uplift_terms(df: DataFrame) -> list[tuple[str, Column]]:
    types = sorted(r[0] for r in df.select("campaign_type").distinct().collect() if r[0] != "TypeA")
    segs = sorted(r[0] for r in df.select("rfm_segment").distinct().collect() if r[0] != "Other")
    tiers = sorted(r[0] for r in df.select("clv_segment").distinct().collect() if r[0] != "Mid Value")
    terms = [("intercept", F.lit(1.0))]
    terms += rg.dummies("campaign_type", types, "type_")
    terms += rg.dummies("rfm_segment", segs, "rfm_")
    terms += rg.dummies("clv_segment", tiers, "clv_")
    return terms + [(c, F.col(c)) for c in UPLIFT_CONTEXT_TERMS]


def uplift_regression(spark: SparkSession, folder: str) -> DataFrame:
    """Winsorised campaign lift on type, RFM segment, value segment, context and length; clustered errors."""
    df = materialize(uplift_frame(ModelRun(spark, folder)))
    return rg.fit_table(spark, rg.ols_clustered(df, "lift_w", _uplift_terms(df), "household_key"))


def uplift_diagnostics(spark: SparkSession, folder: str) -> DataFrame:
    """Overlap of the uplift regression's context terms, and its condition number and joint test."""
    run = ModelRun(spark, folder)
    w = run.w
    context = event_context(campaign_events(w.tx, w.participation), w.campaigns, w.macro, w.weather_by_day, w.segments)
    context = materialize(context.where(F.col("campaign_type").isin("TypeA", "TypeB", "TypeC")).dropna())
    terms = [("intercept", F.lit(1.0)), *((c, F.col(c)) for c in UPLIFT_CONTEXT_TERMS)]
    inflation, count = rg.variance_inflation(rg.triangular_factor(context, terms)), context.count()
    df = materialize(uplift_frame(run))
    terms = _uplift_terms(df)
    condition = rg.condition_number(rg.triangular_factor(df, terms))
    f, p = rg.f_test(rg.ols_clustered(df, "lift_w", terms, "household_key")) if condition is not None else (None, None)
    return spark.createDataFrame([(c, count, v, condition, f, p) for c, v in zip(UPLIFT_CONTEXT_TERMS, inflation)],
                                 "term string, n_obs bigint, vif double, condition_number double, f_statistic double, f_p_value double")


def _bundle_lookup(maps: DataFrame):
    return ft.code_lookup(maps)


def batch_scoring(spark: SparkSession, folder: str) -> DataFrame:
    """Score the request batch with the published bundle; rejects are written with their reason."""
    run = ModelRun(spark, folder)
    meta, model, maps = load_bundle(run)
    scored, rejected = score_requests(run.w.t.score_requests, meta, model, _bundle_lookup(maps))
    run.store.write("score_rejects", rejected)
    return run.store.write("scored_requests", scored).select(*OUTPUT_COLUMNS)


def stream_scoring(spark: SparkSession, folder: str) -> DataFrame:
    """Score requests as a stream (processing what is available), restartable from its checkpoint."""
    run = ModelRun(spark, folder)
    meta, model, maps = load_bundle(run)
    base = f"{run.store.root}/stream_scoring/{meta['version']}"
    query = start_scoring(request_stream(spark, folder), meta, model, _bundle_lookup(maps),
                          output=f"{base}/output", checkpoint=f"{base}/checkpoint")
    query.awaitTermination()
    return read_scored(spark, f"{base}/output").select(*OUTPUT_COLUMNS)


def churn_explanations(spark: SparkSession, folder: str, top: int = 4) -> DataFrame:
    """Exact tree attributions of every cohort household's churn score; returns the per-feature ranking.

    Per-household attributions and the (value, attribution) pairs of the top
    features are written next to the bundle.
    """
    from cartwise.operators import explain as ex
    run = ModelRun(spark, folder)
    meta, model, maps = load_bundle(run)
    feats = meta["features"]
    frame = md.model_frame(ft.encoded_features(run.features, maps))
    explained = ex.explain(frame, ex.extract_trees(model), feats).persist(StorageLevel.MEMORY_AND_DISK)
    summary = ex.attribution_summary(explained, feats)
    run.store.write("churn_attributions", explained)
    leaders = [r["feature"] for r in summary.where(F.col("rank") <= top).orderBy("rank").collect()]
    run.store.write("churn_attribution_pairs", ex.top_feature_pairs(explained, frame, feats, leaders))
    out = run.store.write("churn_attribution_summary", summary)
    explained.unpersist()
    return out


def clv_segment_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Households and mean spend, trips and basket value per value segment."""
    members = _value_segments(ModelRun(spark, folder))
    return members.groupBy("clv_segment").agg(
        F.count(F.lit(1)).alias("households"), *[F.avg(c).alias(f"avg_{c}") for c in md.CLV_FEATURES])


def rfm_value_crosstab(spark: SparkSession, folder: str) -> DataFrame:
    """Households per (RFM segment, value segment) pair."""
    run = ModelRun(spark, folder)
    members = _value_segments(run)
    return (members.join(run.w.segments.select("household_key", "rfm_segment"), "household_key")
            .groupBy("rfm_segment", "clv_segment").agg(F.count(F.lit(1)).alias("households")))


# --- The same results as DuckDB SQL over the raw tables ---

def _features_sql() -> str:
    from cartwise.plans.campaign_queries import PARTICIPATION_CTE
    from cartwise.plans.context_queries import MACRO_WEEKLY_CTE, WEATHER_DAILY_CTE
    from cartwise.plans.household_queries import RFM_CTE
    return "WITH " + RFM_CTE + "," + PARTICIPATION_CTE + "," + MACRO_WEEKLY_CTE + "," + WEATHER_DAILY_CTE + """,
cp AS (SELECT household_key, count(DISTINCT campaign_id) AS n_campaigns, count(DISTINCT campaign_type) AS n_types,
              max(CASE WHEN campaign_type = 'TypeA' THEN 1 ELSE 0 END) AS a,
              max(CASE WHEN campaign_type = 'TypeB' THEN 1 ELSE 0 END) AS b,
              max(CASE WHEN campaign_type = 'TypeC' THEN 1 ELSE 0 END) AS c
       FROM part GROUP BY household_key),
hd AS (SELECT DISTINCT t.household_key, t.day FROM txn_lines t),
rd AS (SELECT hd.household_key, hd.day FROM hd JOIN act ON hd.household_key = act.household_key
       WHERE hd.day >= act.ld - 90),
cx AS (SELECT rd.household_key, avg(CAST(m.ppd_index AS DOUBLE)) AS ppd, avg(CAST(w.temp_max_f AS DOUBLE)) AS temp,
              sum(w.rain_flag) AS rain, sum(w.extreme_heat_flag) AS heat, sum(w.extreme_cold_flag) AS cold
       FROM rd LEFT JOIN macro m ON (rd.day + 6) // 7 = m.week_num
       LEFT JOIN wd w ON DATE '2023-01-01' + (rd.day - 1) = w.calendar_date
       GROUP BY rd.household_key),
hf AS (
  SELECT hm.household_key, hm.lifetime_spend, hm.total_trips, hm.avg_basket_value,
         CASE WHEN act.ddays <= 1 THEN NULL ELSE hm.avg_inter_purchase_days END AS avg_inter_purchase_days,
         hm.distinct_days, hm.days_since_last_purchase, hm.coupon_redemption_rate, r.R, r.F, r.M,
         coalesce(cp.n_campaigns, 0) AS n_campaigns, coalesce(cp.n_types, 0) AS n_campaign_types,
         CAST(coalesce(cp.a, 0) AS INTEGER) AS has_typea, CAST(coalesce(cp.b, 0) AS INTEGER) AS has_typeb,
         CAST(coalesce(cp.c, 0) AS INTEGER) AS has_typec,
         CAST(hm.n_redemptions AS BIGINT) AS n_redemptions,
         CAST(CASE WHEN hm.n_redemptions > 0 THEN 1 ELSE 0 END AS INTEGER) AS has_redeemed,
         coalesce(CAST(ml.ppd_index AS DOUBLE), 0.0) AS ppd_at_last_purchase,
         coalesce(CAST(ml.food_inflation AS DOUBLE), 0.0) AS food_inflation_at_last,
         coalesce(CAST(ml.apparel_inflation AS DOUBLE), 0.0) AS apparel_inflation_at_last,
         coalesce(CAST(round(CAST(cx.ppd AS DECIMAL(38,10)), 4) AS DOUBLE), 0.0) AS avg_ppd_last90d,
         coalesce(CAST(round(CAST(cx.temp AS DECIMAL(38,10)), 1) AS DOUBLE), 70.0) AS avg_temp_last90d,
         CAST(coalesce(cx.rain, 0) AS BIGINT) AS rain_days_last90d, CAST(coalesce(cx.heat, 0) AS BIGINT) AS heat_days_last90d,
         CAST(coalesce(cx.cold, 0) AS BIGINT) AS cold_days_last90d,
         trim(d.classification_1) AS classification_1, trim(d.classification_2) AS classification_2,
         trim(d.classification_3) AS classification_3, trim(d.classification_4) AS classification_4,
         trim(d.classification_5) AS classification_5, trim(d.classification_6) AS classification_6,
         trim(d.classification_7) AS classification_7,
         CAST(CASE WHEN hm.days_since_last_purchase >= 30 THEN 1 ELSE 0 END AS INTEGER) AS churned
  FROM hm JOIN act ON hm.household_key = act.household_key
  LEFT JOIN rfm r ON hm.household_key = r.household_key
  LEFT JOIN cp ON hm.household_key = cp.household_key
  LEFT JOIN macro ml ON (act.ld + 6) // 7 = ml.week_num
  LEFT JOIN cx ON hm.household_key = cx.household_key
  LEFT JOIN hh_demographics d ON hm.household_key = d.household_key)
"""


def _codes_cte() -> str:
    parts = []
    for i in range(1, 8):
        c = f"classification_{i}"
        parts.append(f"""
cnt{i} AS (SELECT {c} AS lv, count(*) AS n FROM hf WHERE {c} IS NOT NULL GROUP BY {c}),
fill{i} AS (SELECT coalesce((SELECT lv FROM cnt{i} ORDER BY n DESC, lv LIMIT 1), 'Unknown') AS f),
lv{i} AS (SELECT lv FROM cnt{i} UNION SELECT f FROM fill{i}),
code{i} AS (SELECT lv, CAST(row_number() OVER (ORDER BY lv) - 1 AS INTEGER) AS code FROM lv{i})""")
    return ",".join(parts)


def _category_encoding_sql() -> str:
    joins = " ".join(f"CROSS JOIN fill{i} JOIN code{i} ON coalesce(hf.classification_{i}, fill{i}.f) = code{i}.lv"
                     for i in range(1, 8))
    cols = ", ".join(f"code{i}.code AS classification_{i}_code" for i in range(1, 8))
    return _features_sql() + "," + _codes_cte() + f"\nSELECT hf.household_key, {cols} FROM hf {joins}\n"


def _leakage_screen_sql() -> str:
    joins = " ".join(f"CROSS JOIN fill{i} JOIN code{i} ON coalesce(hf.classification_{i}, fill{i}.f) = code{i}.lv"
                     for i in range(1, 8))
    feats = [c for c in ft.FEATURE_COLUMNS if c not in ("household_key", "churned")]
    sel = ", ".join(f"code{c[-1]}.code AS {c}" if c in ft.CLASSIFICATIONS else f"hf.{c}" for c in feats)
    unions = "\nUNION ALL ".join(
        f"SELECT '{c}' AS feature, corr(CAST({c} AS DOUBLE), CAST(churned AS DOUBLE)) AS r FROM enc" for c in feats)
    return (_features_sql() + "," + _codes_cte() + f",\nenc AS (SELECT {sel}, hf.churned FROM hf {joins}),\n"
            f"cr AS ({unions})\n"
            "SELECT feature, CASE WHEN isnan(r) THEN NULL ELSE r END AS corr_with_label, "
            "CAST(row_number() OVER (ORDER BY round(abs(CASE WHEN isnan(r) THEN NULL ELSE r END), 10) DESC NULLS LAST, feature) "
            "AS INTEGER) AS abs_rank FROM cr\n")


HOUSEHOLD_FEATURES_SQL = _features_sql() + " SELECT * FROM hf"
CATEGORY_ENCODING_SQL = _category_encoding_sql()
LEAKAGE_SCREEN_SQL = _leakage_screen_sql()
