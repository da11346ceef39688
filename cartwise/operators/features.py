"""The churn model's household feature table, category codes and leakage screen.

Context features are computed at (household, shopping day) grain over at most
the last 91 days of each household, so a very active household contributes at
most 91 rows; the daily price-index and weather tables are small and
broadcast.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cartwise.functions.columns import round_half_up, week_num
from cartwise.functions.stats import correlation
from cartwise.operators.households import household_metrics, last_active_day

CLASSIFICATIONS = tuple(f"classification_{i}" for i in range(1, 8))
CAMPAIGN_TYPE_FLAGS = (("has_typea", "TypeA"), ("has_typeb", "TypeB"), ("has_typec", "TypeC"))

# Feature groups of the churn model: behaviour, campaign and demographics
# ("internal") and price-index and weather context ("external").
BASE_FEATURES = (
    "days_since_last_purchase", "total_trips", "lifetime_spend", "avg_basket_value", "avg_inter_purchase_days",
    "distinct_days", "R", "F", "M", "n_campaigns", "n_campaign_types", "n_redemptions", "has_redeemed",
    "has_typea", "has_typeb", "has_typec", *CLASSIFICATIONS)
EXOG_FEATURES = (
    "ppd_at_last_purchase", "avg_ppd_last90d", "food_inflation_at_last", "apparel_inflation_at_last",
    "avg_temp_last90d", "rain_days_last90d", "heat_days_last90d", "cold_days_last90d")
# Features that restate the churn definition (recency) or the position in time.
LEAKAGE_PRONE = (
    "days_since_last_purchase", "R", "ppd_at_last_purchase", "avg_ppd_last90d", "food_inflation_at_last",
    "apparel_inflation_at_last", "avg_temp_last90d")
FINAL_FEATURES = tuple(f for f in BASE_FEATURES + EXOG_FEATURES if f not in LEAKAGE_PRONE)
FEATURE_SETS = {
    "internal": BASE_FEATURES,
    "enriched": BASE_FEATURES + EXOG_FEATURES,
    "internal_clean": tuple(f for f in BASE_FEATURES if f not in LEAKAGE_PRONE),
    "enriched_clean": FINAL_FEATURES,
}

CHURN_DAYS = 30
LOOKBACK_DAYS = 90
DEFAULT_TEMP = 70.0

FEATURE_COLUMNS = (
    "household_key", "lifetime_spend", "total_trips", "avg_basket_value", "avg_inter_purchase_days",
    "distinct_days", "days_since_last_purchase", "coupon_redemption_rate", "R", "F", "M", "n_campaigns",
    "n_campaign_types", "has_typea", "has_typeb", "has_typec", "n_redemptions", "has_redeemed",
    "ppd_at_last_purchase", "food_inflation_at_last", "apparel_inflation_at_last", "avg_ppd_last90d",
    "avg_temp_last90d", "rain_days_last90d", "heat_days_last90d", "cold_days_last90d", *CLASSIFICATIONS,
    "churned")


def household_features(tx: DataFrame, redemptions: DataFrame, participation: DataFrame, demographics: DataFrame,
                       segments: DataFrame, macro: DataFrame, weather_by_day: DataFrame,
                       lookback: int = LOOKBACK_DAYS, churn_days: int = CHURN_DAYS,
                       activity: DataFrame | None = None) -> DataFrame:
    """One row per shopping household with behaviour, campaign, context and demographic features.

    ``activity`` is household_activity's result over the same lines where the caller has it already.
    """
    m = household_metrics(tx, redemptions, null_single_day_cadence=True, keep_exact=True, activity=activity,
                          last=None if activity is None else last_active_day(activity))
    camp = participation.groupBy("household_key").agg(
        F.countDistinct("campaign_id").alias("n_campaigns"), F.countDistinct("campaign_type").alias("n_campaign_types"),
        *[F.max((F.col("campaign_type") == t).cast("int")).alias(name) for name, t in CAMPAIGN_TYPE_FLAGS])
    mac = macro.select("week_num", *[F.col(c).cast("double").alias(c) for c in
                                     ("ppd_index", "food_inflation", "apparel_inflation")])
    at_last = (m.select("household_key", week_num("last_day").alias("week_num"))
               .join(F.broadcast(mac), "week_num")
               .select("household_key", F.col("ppd_index").alias("ppd_at_last_purchase"),
                       F.col("food_inflation").alias("food_inflation_at_last"),
                       F.col("apparel_inflation").alias("apparel_inflation_at_last")))
    days = tx.select("household_key", "day").distinct()
    recent = (days.join(m.select("household_key", "last_day"), "household_key")
              .where(F.col("day") >= F.col("last_day") - lookback)
              .withColumn("week_num", week_num("day")))
    wx = weather_by_day.select("day", F.col("temp_max_f").cast("double").alias("temp"), "rain_flag",
                               "extreme_heat_flag", "extreme_cold_flag")
    ctx = (recent.join(F.broadcast(mac.select("week_num", "ppd_index")), "week_num", "left")
           .join(F.broadcast(wx), "day", "left")
           .groupBy("household_key").agg(
               F.avg("ppd_index").alias("_ppd"), F.avg("temp").alias("_temp"),
               F.sum("rain_flag").alias("_rain"), F.sum("extreme_heat_flag").alias("_heat"),
               F.sum("extreme_cold_flag").alias("_cold")))
    demo = demographics.select("household_key", *[F.trim(F.col(c)).alias(c) for c in CLASSIFICATIONS])
    j = (m.join(segments.select("household_key", "R", "F", "M"), "household_key", "left")
         .join(camp, "household_key", "left").join(at_last, "household_key", "left")
         .join(ctx, "household_key", "left").join(demo, "household_key", "left"))
    zero_l = F.lit(0).cast("bigint")
    return j.select(
        "household_key", "lifetime_spend", "total_trips", "avg_basket_value", "avg_inter_purchase_days",
        F.col("distinct_days").cast("bigint").alias("distinct_days"), "days_since_last_purchase",
        "coupon_redemption_rate", "R", "F", "M",
        F.coalesce("n_campaigns", zero_l).alias("n_campaigns"),
        F.coalesce("n_campaign_types", zero_l).alias("n_campaign_types"),
        *[F.coalesce(name, F.lit(0)).alias(name) for name, _ in CAMPAIGN_TYPE_FLAGS],
        F.col("n_redemptions").cast("bigint").alias("n_redemptions"),
        (F.col("n_redemptions") > 0).cast("int").alias("has_redeemed"),
        F.coalesce("ppd_at_last_purchase", F.lit(0.0)).alias("ppd_at_last_purchase"),
        F.coalesce("food_inflation_at_last", F.lit(0.0)).alias("food_inflation_at_last"),
        F.coalesce("apparel_inflation_at_last", F.lit(0.0)).alias("apparel_inflation_at_last"),
        F.coalesce(round_half_up("_ppd", 4), F.lit(0.0)).alias("avg_ppd_last90d"),
        F.coalesce(round_half_up("_temp", 1), F.lit(DEFAULT_TEMP)).alias("avg_temp_last90d"),
        F.coalesce(F.col("_rain").cast("bigint"), zero_l).alias("rain_days_last90d"),
        F.coalesce(F.col("_heat").cast("bigint"), zero_l).alias("heat_days_last90d"),
        F.coalesce(F.col("_cold").cast("bigint"), zero_l).alias("cold_days_last90d"),
        *CLASSIFICATIONS,
        (F.col("days_since_last_purchase") >= churn_days).cast("int").alias("churned"))


def code_maps(features: DataFrame, columns=CLASSIFICATIONS) -> DataFrame:
    """Per category column: each level's code, and the fill value for NULLs.

    The fill value is the most frequent level (smallest on a tie, 'Unknown'
    when the column is all NULL); codes number the filled levels 0.. in string
    order.  The result has one row per (column, level): a few dozen rows.
    """
    long = features.select("household_key", *columns).unpivot("household_key", list(columns), "column_name", "level")
    counts = long.where(F.col("level").isNotNull()).groupBy("column_name", "level").agg(
        F.count(F.lit(1)).alias("n"))
    top = Window.partitionBy("column_name").orderBy(F.col("n").desc(), F.col("level"))
    modes = counts.withColumn("_r", F.row_number().over(top)).where(F.col("_r") == 1).select(
        "column_name", F.col("level").alias("fill"))
    names = features.sparkSession.createDataFrame([(c,) for c in columns], "column_name string")
    modes = names.join(modes, "column_name", "left").select(
        "column_name", F.coalesce("fill", F.lit("Unknown")).alias("fill"))
    levels = counts.select("column_name", "level").unionByName(
        modes.select("column_name", F.col("fill").alias("level"))).distinct()
    coded = levels.withColumn("code", (F.dense_rank().over(
        Window.partitionBy("column_name").orderBy("level")) - 1).cast("int"))
    return coded.join(modes, "column_name")


def code_lookup(maps: DataFrame) -> dict[str, tuple[str, dict[str, int]]]:
    """Collect the code maps (one row per category level, a bounded dimension)."""
    out: dict[str, tuple[str, dict[str, int]]] = {}
    for r in maps.collect():
        fill, codes = out.get(r["column_name"], (r["fill"], {}))
        codes[r["level"]] = int(r["code"])
        out[r["column_name"]] = (fill, codes)
    return out


def code_expr(column: str, lookup: dict[str, tuple[str, dict[str, int]]]) -> F.Column:
    """Code of a category column's value. A literal map, no join.

    NULL takes the fill level; a level without a code counts as 'Unknown' where
    that has one, else as the first level.
    """
    fill, codes = lookup[column]
    pairs = []
    for level, code in sorted(codes.items()):
        pairs += [F.lit(level), F.lit(code)]
    mapping = F.create_map(*pairs) if pairs else F.create_map().cast("map<string,int>")
    other = codes.get("Unknown", codes[min(codes)]) if codes else None
    return F.coalesce(F.element_at(mapping, F.coalesce(F.col(column), F.lit(fill))), F.lit(other)).cast("int")


def apply_codes(df: DataFrame, maps: DataFrame, columns=CLASSIFICATIONS, suffix: str = "_code") -> DataFrame:
    """Add ``<column><suffix>`` codes for each category column."""
    lookup = code_lookup(maps)
    return df.select("*", *[code_expr(c, lookup).alias(f"{c}{suffix}") for c in columns])


def category_encoding(features: DataFrame) -> DataFrame:
    coded = apply_codes(features.select("household_key", *CLASSIFICATIONS), code_maps(features))
    return coded.select("household_key", *[f"{c}_code" for c in CLASSIFICATIONS])


def encoded_features(features: DataFrame, maps: DataFrame | None = None) -> DataFrame:
    """Feature table with the classification columns replaced by their codes."""
    maps = code_maps(features) if maps is None else maps
    lookup = code_lookup(maps)
    return features.select(*[code_expr(c, lookup).alias(c) if c in CLASSIFICATIONS else F.col(c)
                             for c in features.columns])


def leakage_screen(encoded: DataFrame) -> DataFrame:
    """Correlation of each feature with the churn label, ranked by absolute value."""
    feats = [c for c in encoded.columns if c not in ("household_key", "churned")]
    long = encoded.select("churned", *[F.col(c).cast("double").alias(c) for c in feats]).unpivot(
        "churned", feats, "feature", "value")
    per = long.groupBy("feature").agg(correlation("value", F.col("churned").cast("double")).alias("corr_with_label"))
    # |corr| is rounded to 10 places for ranking, so equal correlations reached by different
    # floating-point paths tie and are ordered by feature name
    rank = Window.orderBy(F.round(F.abs("corr_with_label"), 10).desc_nulls_last(), F.col("feature"))
    return per.withColumn("abs_rank", F.row_number().over(rank).cast("int"))
