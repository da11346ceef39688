"""Household lists, geography and marketing audiences.

Inputs are household-grain tables (metrics, segments, home stores).  Top-k
lists use ``orderBy(...).limit(k)``, which Spark runs as a per-partition top-k
followed by a merge of k rows per partition, never a full sort in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cartwise.functions.columns import round_half_up
from cartwise.functions.geo import FIVE_MILES_M, METRES_PER_MILE, haversine_m
from cartwise.functions.ranking import ntile_bucket, with_position
from cartwise.functions.stats import percentiles

# Left-closed recency bucket bounds (days) and their labels.
RECENCY_BOUNDS = (0, 7, 14, 30, 60, 90, 9999)
RECENCY_LABELS = ("0-6 days", "7-13 days", "14-29 days", "30-59 days", "60-89 days", "90+ days")

# Expected RFM segment shares in percent, used to flag drift.
EXPECTED_SEGMENT_SHARES = (
    ("Champions", 21.5), ("Loyal", 12.1), ("Potential", 13.2),
    ("At Risk", 7.3), ("New", 0.2), ("Other", 45.7),
)

VALUE_TIERS = ("High Value", "Mid Value", "Low Value")


def ranked_top(df: DataFrame, order: list[Column], k: int, rank_col: str = "rank") -> DataFrame:
    """The first k rows under a total order, numbered 1..k."""
    top = df.orderBy(*order).limit(k)
    return top.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)).cast("int"))


def recency_bucket(days: Column) -> Column:
    expr = None
    for lo, hi, label in zip(RECENCY_BOUNDS[:-1], RECENCY_BOUNDS[1:], RECENCY_LABELS):
        cond = (days >= lo) & (days < hi)
        expr = F.when(cond, label) if expr is None else expr.when(cond, label)
    return expr.otherwise("Unknown")


def recency_buckets(metrics: DataFrame) -> DataFrame:
    """Households, mean spend and trips and revenue share per recency bucket."""
    b = metrics.withColumn("bucket", recency_bucket(F.col("days_since_last_purchase")))
    every = Window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    per = b.groupBy("bucket").agg(
        F.count(F.lit(1)).alias("households"), F.avg("lifetime_spend").alias("avg_spend"),
        F.avg("total_trips").alias("avg_trips"), F.sum("lifetime_spend").alias("total_spend"))
    return per.withColumn("revenue_pct", F.try_divide(F.col("total_spend"), F.sum("total_spend").over(every)) * 100)


def segment_drift(segments: DataFrame, expected=EXPECTED_SEGMENT_SHARES) -> DataFrame:
    """Segment shares against expected shares; drift above 5 points is flagged."""
    spark = segments.sparkSession
    exp = spark.createDataFrame(list(expected), "rfm_segment string, expected_pct double")
    counts = segments.groupBy("rfm_segment").agg(F.count(F.lit(1)).alias("households"))
    total = segments.agg(F.count(F.lit(1)).alias("_n"))
    out = (exp.join(counts, "rfm_segment", "left").crossJoin(total)
           .select("rfm_segment", F.coalesce("households", F.lit(0)).cast("bigint").alias("households"),
                   "expected_pct", "_n"))
    share = F.coalesce(F.col("households") / F.col("_n") * 100, F.lit(0.0))
    return out.select("rfm_segment", "households", share.alias("share_pct"), "expected_pct",
                      (share - F.col("expected_pct")).alias("delta"),
                      (F.abs(share - F.col("expected_pct")) > 5).alias("flagged"))


def segment_profile(metrics: DataFrame, segments: DataFrame) -> DataFrame:
    """Size, share and mean behaviour and scores per RFM segment."""
    j = metrics.join(segments, "household_key")
    every = Window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    per = j.groupBy("rfm_segment").agg(
        F.count(F.lit(1)).alias("households"), F.avg("lifetime_spend").alias("avg_spend"),
        F.avg("total_trips").alias("avg_trips"), F.avg("days_since_last_purchase").alias("avg_days_absent"),
        F.avg("avg_basket_value").alias("avg_basket"), F.avg("R").alias("avg_R"), F.avg("F").alias("avg_F"),
        F.avg("M").alias("avg_M"))
    return per.select("rfm_segment", "households",
                      (F.col("households") / F.sum("households").over(every) * 100).alias("pct"),
                      "avg_spend", "avg_trips", "avg_days_absent", "avg_basket", "avg_R", "avg_F", "avg_M")


def universe_segment_profile(metrics: DataFrame, segments: DataFrame) -> DataFrame:
    """Segment profile over every known household: no segment is a NULL group; means at 1 place."""
    j = metrics.join(segments.select("household_key", "rfm_segment", "R", "F", "M"), "household_key", "left")
    every = Window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    per = j.groupBy("rfm_segment").agg(
        F.count(F.lit(1)).alias("households"), round_half_up(F.avg("lifetime_spend"), 1).alias("avg_spend"),
        round_half_up(F.avg("total_trips"), 1).alias("avg_trips"),
        round_half_up(F.avg("days_since_last_purchase"), 1).alias("avg_days_absent"),
        round_half_up(F.avg("avg_basket_value"), 1).alias("avg_basket"))
    return per.withColumn("pct", round_half_up(F.col("households") / F.sum("households").over(every) * 100, 1))


def value_tiers(metrics: DataFrame) -> DataFrame:
    """NTILE(3) over lifetime spend descending: High, Mid and Low Value."""
    ranked = with_position(metrics, [-F.col("lifetime_spend"), F.col("household_key")])
    tier = ntile_bucket("pos", "n", 3)
    label = F.when(tier == 1, VALUE_TIERS[0]).when(tier == 2, VALUE_TIERS[1]).otherwise(VALUE_TIERS[2])
    return ranked.withColumn("clv_tier", label).drop("pos", "n")


def value_risk_matrix(metrics: DataFrame, days: int = 30) -> DataFrame:
    tiers = value_tiers(metrics).withColumn(
        "risk_status", F.when(F.col("days_since_last_purchase") >= days, "At Risk").otherwise("Active"))
    return tiers.groupBy("clv_tier", "risk_status").agg(
        F.count(F.lit(1)).alias("n_households"),
        round_half_up(F.avg("lifetime_spend"), 0).alias("avg_lifetime_spend"),
        round_half_up(F.avg("total_trips"), 1).alias("avg_trips"),
        round_half_up(F.avg("avg_basket_value"), 2).alias("avg_basket"),
        round_half_up(F.avg("days_since_last_purchase"), 1).alias("avg_days_absent"))


def priority_retention(metrics: DataFrame, days: int = 30) -> DataFrame:
    tiers = value_tiers(metrics)
    return (tiers.where(F.col("clv_tier").isin(VALUE_TIERS[0], VALUE_TIERS[1])
                        & (F.col("days_since_last_purchase") >= days))
            .select("household_key", "clv_tier", "lifetime_spend", "total_trips",
                    F.col("avg_basket_value").alias("avg_basket"),
                    F.col("days_since_last_purchase").alias("days_since_last")))


def campaign_counts(households: DataFrame, participation: DataFrame) -> DataFrame:
    """Distinct assignments per household, 0 when none."""
    n = participation.groupBy("household_key").agg(F.countDistinct("campaign_id").alias("n_campaigns"))
    return (households.join(n, "household_key", "left")
            .withColumn("n_campaigns", F.coalesce("n_campaigns", F.lit(0)).cast("bigint")))


def target_point(stores: DataFrame) -> DataFrame:
    """The store with the smallest id that has both coordinates, as a one-row frame."""
    return (stores.where(F.col("latitude").isNotNull() & F.col("longitude").isNotNull())
            .orderBy("store_id").limit(1)
            .select(F.col("latitude").alias("t_lat"), F.col("longitude").alias("t_lon")))


def within_radius(home: DataFrame, point: DataFrame, metres: float = FIVE_MILES_M) -> DataFrame:
    """Households whose home store lies within ``metres`` of the one-row ``point``."""
    located = home.where(F.col("location").isNotNull()).select(
        "household_key", "store_id",
        F.col("location.coordinates").getItem(0).alias("lon"),
        F.col("location.coordinates").getItem(1).alias("lat"))
    d = haversine_m(F.col("t_lat"), F.col("t_lon"), F.col("lat"), F.col("lon"))
    return (located.crossJoin(F.broadcast(point)).withColumn("distance_m", d)
            .where(F.col("distance_m") <= metres)
            .select("household_key", "store_id", "distance_m"))


def miles(metres: Column) -> Column:
    return round_half_up(metres / METRES_PER_MILE, 2)


def audience_sizes(metrics: DataFrame, segments: DataFrame, local: DataFrame) -> DataFrame:
    """Four audiences in one scan of conditional aggregates."""
    j = (metrics.join(segments.select("household_key", "rfm_segment"), "household_key")
         .join(local.select("household_key", F.lit(True).alias("_local")), "household_key", "left")
         .withColumn("_local", F.coalesce("_local", F.lit(False))))
    median = percentiles(metrics, "lifetime_spend", [0.5], names=["_median"]).select("_median")
    j = j.crossJoin(F.broadcast(median))
    seg, absent = F.col("rfm_segment"), F.col("days_since_last_purchase")
    rules = (
        ("Win-back", (seg == "At Risk") & F.col("_local") & (absent >= 30)),
        ("Loyalty Reward", (seg == "Champions") & F.col("_local") & (F.col("lifetime_spend") >= F.col("_median"))),
        ("Basket Upsell", (seg == "Potential") & (absent <= 14) & (F.col("avg_basket_value") < 20)),
        ("Lapsed Loyal", (seg == "Loyal") & (absent >= 14)),
    )
    aggs = []
    for i, (_, cond) in enumerate(rules):
        aggs += [F.count_if(cond).alias(f"size_{i}"),
                 F.avg(F.when(cond, F.col("lifetime_spend"))).alias(f"spend_{i}"),
                 F.avg(F.when(cond, absent)).alias(f"absent_{i}"),
                 F.avg(F.when(cond, F.col("total_trips"))).alias(f"trips_{i}")]
    wide = j.agg(*aggs)
    parts = [wide.select(F.lit(name).alias("audience"), F.col(f"size_{i}").cast("bigint").alias("size"),
                         F.col(f"spend_{i}").alias("avg_spend"), F.col(f"absent_{i}").alias("avg_days_absent"),
                         F.col(f"trips_{i}").alias("avg_trips"))
             for i, (name, _) in enumerate(rules)]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def targeting_gap(segments: DataFrame, counts: DataFrame, segment: str = "Other") -> DataFrame:
    j = segments.select("household_key", "rfm_segment").join(counts, "household_key")
    grp = F.when(F.col("rfm_segment") == segment, F.lit(segment)).otherwise(F.lit(f"Non-{segment}"))
    j = j.withColumn("segment_group", grp)
    n = F.col("n_campaigns")
    per = j.groupBy("segment_group").agg(
        F.count(F.lit(1)).alias("households"),
        round_half_up(F.avg((n > 0).cast("double")) * 100, 1).alias("pct_any_campaign"),
        F.avg(n).alias("avg_campaigns"),
        round_half_up(F.avg((n >= 5).cast("double")) * 100, 1).alias("pct_5plus"))
    med = percentiles(j, "n_campaigns", [0.5], ["segment_group"], ["median_campaigns"]).drop("n")
    return per.join(med, "segment_group", "left").select(
        "segment_group", "households", "pct_any_campaign", "avg_campaigns", "median_campaigns", "pct_5plus")
