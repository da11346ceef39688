"""Household metrics, favourite categories, recent lines, home store and RFM.

Everything here reduces basket lines to household grain.  Lines are first
combined per basket (map-side partial aggregation), so a household that holds a
large share of all lines is split across many tasks before it is reduced.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cartwise.functions.columns import clean_text, is_steady_day, round_half_up
from cartwise.functions.ranking import gather, ntile_bucket, qcut_bucket, with_group_position, with_position

DEFAULT_STORE_ID = 367


def basket_totals(tx: DataFrame) -> DataFrame:
    """One row per (household, day, basket) with its spend and line count."""
    return (tx.groupBy("household_key", "day", "basket_id")
            .agg(F.sum("sales_value").alias("basket_spend"),
                 F.count(F.lit(1)).alias("lines")))


def max_day(tx: DataFrame) -> DataFrame:
    """One-row frame with the last day of the data."""
    return tx.agg(F.max("day").alias("max_day"))


def last_active_day(activity: DataFrame) -> DataFrame:
    """The same day as max_day's, from household_activity's result over all lines."""
    return activity.agg(F.max("last_day").alias("max_day"))


def household_activity(tx: DataFrame) -> DataFrame:
    """Exact spend (decimal), trips, distinct days and first/last day per household."""
    baskets = basket_totals(tx)
    return (baskets.groupBy("household_key")
            .agg(F.sum("basket_spend").alias("spend"),
                 F.countDistinct("basket_id").alias("total_trips"),
                 F.countDistinct("day").alias("distinct_days"),
                 F.min("day").alias("first_day"),
                 F.max("day").alias("last_day")))


def household_metrics(tx: DataFrame, redemptions: DataFrame, *, null_single_day_cadence: bool = False,
                      keep_exact: bool = False, last: DataFrame | None = None,
                      activity: DataFrame | None = None) -> DataFrame:
    """Lifetime spend, trips, basket value, cadence, absence and redemption rate.

    ``redemptions`` is the cleaned redemption table; its rows are counted per
    household.  Absence is measured from the last day over all lines; give it
    as ``last`` (see max_day) when ``tx`` holds only some households.  ``activity``
    is household_activity's result where the caller has it already.
    """
    act = household_activity(tx) if activity is None else activity
    red = redemptions.groupBy("household_key").agg(F.count(F.lit(1)).alias("n_redemptions"))
    span = F.col("last_day") - F.col("first_day")
    cadence = F.try_divide(span.cast("double"), (F.col("distinct_days") - 1).cast("double"))
    single = F.lit(None).cast("double") if null_single_day_cadence else F.lit(0.0)
    out = (act.join(red, "household_key", "left")
           .crossJoin(F.broadcast(max_day(tx) if last is None else last))
           .select(
               "household_key",
               round_half_up("spend", 2).alias("lifetime_spend"),
               F.col("total_trips"),
               round_half_up(F.col("spend") / F.col("total_trips"), 2).alias("avg_basket_value"),
               F.when(F.col("distinct_days") <= 1, single)
               .otherwise(round_half_up(cadence, 1)).alias("avg_inter_purchase_days"),
               (F.col("max_day") - F.col("last_day")).cast("int").alias("days_since_last_purchase"),
               round_half_up(F.coalesce(F.col("n_redemptions"), F.lit(0)) / F.col("total_trips"), 4)
               .alias("coupon_redemption_rate"),
               *([F.col("spend"), F.col("distinct_days"), F.col("first_day"), F.col("last_day"),
                  F.coalesce(F.col("n_redemptions"), F.lit(0)).alias("n_redemptions")]
                 if keep_exact else [])))
    return out


METRIC_FIELDS = ("lifetime_spend", "avg_basket_value", "total_trips", "avg_inter_purchase_days",
                 "days_since_last_purchase", "coupon_redemption_rate")


def zero_metrics(households: DataFrame, metrics: DataFrame) -> DataFrame:
    """Metrics for every household; a household without lines gets zeros."""
    m = households.join(metrics.select("household_key", *METRIC_FIELDS), "household_key", "left")
    zeros = {
        "lifetime_spend": F.lit(0.0), "avg_basket_value": F.lit(0.0), "total_trips": F.lit(0).cast("bigint"),
        "avg_inter_purchase_days": F.lit(0.0), "days_since_last_purchase": F.lit(0),
        "coupon_redemption_rate": F.lit(0.0),
    }
    return m.select("household_key", *[F.coalesce(F.col(c), zeros[c]).alias(c) for c in METRIC_FIELDS])


def product_hierarchy(products: DataFrame) -> DataFrame:
    """Product id with trimmed department (empty as NULL) and commodity."""
    return products.select("product_id", clean_text("department").alias("department"),
                           F.col("commodity_desc").alias("commodity"))


def preferred_categories(tx: DataFrame, products: DataFrame, k: int = 5) -> DataFrame:
    """Top-k (department, commodity) pairs per household by spend, with spend share."""
    lines = gather(tx.select("household_key", "product_id", "sales_value"), "household_key", "product_id")
    bought = lines.groupBy("household_key", "product_id").agg(F.sum("sales_value").alias("sales_value"))
    groups = bought.join(product_hierarchy(products), "product_id").groupBy("household_key", "department", "commodity").agg(
        F.sum("sales_value").alias("spend"))
    hh = Window.partitionBy("household_key")
    ordered = hh.orderBy(F.col("spend").desc(), F.col("department").asc_nulls_last(),
                         F.col("commodity").asc_nulls_last())
    ranked = (groups.withColumn("hh_spend", F.sum("spend").over(hh))
              .withColumn("rank", F.row_number().over(ordered))
              .where(F.col("rank") <= k))
    return ranked.select(
        "household_key", F.col("rank").cast("int").alias("rank"), "department", "commodity",
        F.when(F.col("hh_spend") == 0, F.lit(None).cast("double"))
        .otherwise(round_half_up(F.col("spend").cast("double") / F.col("hh_spend").cast("double"), 4))
        .alias("spend_share"))


RECENT_ORDER = ("day", "basket_id", "sales_value", "quantity", "retail_disc", "coupon_disc", "store_id")


def recent_lines(tx: DataFrame, k: int = 10) -> DataFrame:
    """Each household's k most recent lines, newest first, with a full tie-break.

    The rank filter lets Spark cut each household to k rows before the
    shuffle, so a very active household costs k rows per task.
    """
    order = Window.partitionBy("household_key").orderBy(
        *[F.col(c).desc_nulls_last() for c in RECENT_ORDER])
    return (tx.select("household_key", *RECENT_ORDER)
            .withColumn("rank", F.row_number().over(order))
            .where(F.col("rank") <= k)
            .select("household_key", F.col("rank").cast("int").alias("rank"), "basket_id", "day",
                    "sales_value", "quantity", "retail_disc", "coupon_disc", "store_id"))


def store_point(stores: DataFrame) -> DataFrame:
    """Store id with a GeoJSON-like point, NULL when a coordinate is missing."""
    point = F.when(F.col("longitude").isNotNull() & F.col("latitude").isNotNull(),
                   F.struct(F.lit("Point").alias("type"),
                            F.array(F.col("longitude"), F.col("latitude")).alias("coordinates")))
    return stores.select("store_id", point.alias("location"))


def shopping_cadence(tx: DataFrame) -> DataFrame:
    """Mean and spread of the days between a household's shopping days in the steady state."""
    days = tx.where(is_steady_day("day")).select("household_key", "day").distinct()
    gap = F.col("day") - F.lag("day").over(Window.partitionBy("household_key").orderBy("day"))
    return days.withColumn("gap", gap).groupBy("household_key").agg(
        F.count(F.lit(1)).alias("shopping_days"), F.avg("gap").alias("mean_gap_days"),
        F.stddev_samp("gap").alias("stddev_gap_days"))


def home_store(recent: DataFrame, households: DataFrame, stores: DataFrame,
               default_store: int = DEFAULT_STORE_ID) -> DataFrame:
    """The store of each household's latest line, else the default store."""
    latest = recent.where(F.col("rank") == 1).select("household_key", F.col("store_id").alias("last_store"))
    known = stores.select(F.col("store_id").alias("last_store"), F.lit(True).alias("_known"))
    picked = (households.join(latest, "household_key", "left")
              .join(F.broadcast(known), "last_store", "left")
              .select("household_key",
                      F.when(F.col("_known"), F.col("last_store"))
                      .otherwise(F.lit(default_store)).cast("bigint").alias("store_id")))
    return picked.join(F.broadcast(store_point(stores)), "store_id", "left").select(
        "household_key", "store_id", "location")


def spend_buckets(metrics: DataFrame, q: int = 5) -> DataFrame:
    """Equal-count spend buckets: rank-based quantile cut and NTILE numbering."""
    ranked = with_position(metrics.select("household_key", "lifetime_spend"),
                           [F.col("lifetime_spend"), F.col("household_key")])
    return ranked.select("household_key", "lifetime_spend",
                         qcut_bucket("pos", "n", q).alias("qcut_bucket"),
                         ntile_bucket("pos", "n", q).alias("ntile_bucket"))


def rfm_scores(metrics: DataFrame, q: int = 5) -> DataFrame:
    """R, F, M quintile scores and the three-digit code for cohort households.

    The three rankings (absence, trips, spend; ties by household key) are
    stacked under a metric name and ranked in one pass.
    """
    stacked = metrics.select(
        "household_key",
        F.explode(F.array(
            F.struct(F.lit("R").alias("metric"), F.col("days_since_last_purchase").cast("double").alias("value")),
            F.struct(F.lit("F").alias("metric"), F.col("total_trips").cast("double").alias("value")),
            F.struct(F.lit("M").alias("metric"), F.col("lifetime_spend").cast("double").alias("value")))).alias("s"))
    stacked = stacked.select("household_key", "s.metric", "s.value")
    ranked = with_group_position(stacked, "metric", [F.col("value"), F.col("household_key")])
    buckets = ranked.select("household_key", "metric", qcut_bucket("pos", "n", q).alias("b"))
    scores = buckets.groupBy("household_key").agg(
        *[F.max(F.when(F.col("metric") == m, F.col("b"))).alias(f"_{m}") for m in ("R", "F", "M")])
    scores = scores.select("household_key", (F.lit(q + 1) - F.col("_R")).cast("int").alias("R"),
                           F.col("_F").cast("int").alias("F"), F.col("_M").cast("int").alias("M"))
    return scores.withColumn("rfm_code", F.concat(F.col("R").cast("string"), F.col("F").cast("string"),
                                                  F.col("M").cast("string")))


def rfm_segment_label(r: Column, f: Column, m: Column) -> Column:
    """Segment rules, first match wins."""
    return (F.when((r >= 4) & (f >= 4) & (m >= 4), "Champions")
            .when((r >= 3) & (f >= 4), "Loyal")
            .when((r >= 3) & (f >= 2) & (m >= 3), "Potential")
            .when((r <= 2) & (f >= 3), "At Risk")
            .when((r >= 4) & (f <= 2), "New")
            .otherwise("Other"))


#: Segment names that rfm_segment gives.
RFM_SEGMENTS = ("Champions", "Loyal", "Potential", "At Risk", "New", "Other")


def rfm_segments(metrics: DataFrame) -> DataFrame:
    scores = rfm_scores(metrics)
    return scores.withColumn("rfm_segment", rfm_segment_label(F.col("R"), F.col("F"), F.col("M")))
