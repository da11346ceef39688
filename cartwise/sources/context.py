"""Calendar, price-index and weather context.

The price-index and weather inputs are saved API responses: one row per index
series with its monthly observations, and daily weather arrays per response.
They are small and fixed in size (one value per month or day), so the derived
tables are broadcast wherever they join basket lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cartwise.functions.columns import ANCHOR_DATE, LAST_DAY, RAMPUP_LAST_WEEK, TRUNCATION_FIRST_WEEK, week_num

# Price-index series and the column each one becomes.
SERIES_COLUMNS = (
    ("cpi_all_items", "ppd_index"),
    ("cpi_food", "food_inflation"),
    ("cpi_core", "core_inflation"),
    ("cpi_apparel", "apparel_inflation"),
)
INDEX_COLUMNS = tuple(c for _, c in SERIES_COLUMNS)
INDEX_BASE_MONTH = "2023-01-01"

# Weather thresholds: rain above 2.5 mm, heat above 95 F, cold below 32 F.
RAIN_MM = 2.5
HEAT_F = 95
COLD_F = 32


def calendar(spark: SparkSession, anchor: str = ANCHOR_DATE, last_day: int = LAST_DAY,
             rampup_last_week: int = RAMPUP_LAST_WEEK,
             truncation_first_week: int = TRUNCATION_FIRST_WEEK) -> DataFrame:
    """One row per dataset day with its date, ISO week and analysis window."""
    days = spark.range(1, last_day + 1).select(F.col("id").cast("int").alias("day_int"))
    date = F.date_add(F.lit(anchor).cast("date"), F.col("day_int") - 1)
    return (days.withColumn("calendar_date", date)
            .select("day_int", "calendar_date",
                    F.year("calendar_date").alias("year"),
                    F.month("calendar_date").alias("month"),
                    F.weekofyear("calendar_date").alias("week_of_year"),
                    week_num("day_int").alias("week_num"))
            .withColumn("is_rampup", F.col("week_num") <= rampup_last_week)
            .withColumn("is_truncation", F.col("week_num") >= truncation_first_week))


def index_observations(cpi_responses: DataFrame, fallback: DataFrame | None = None) -> DataFrame:
    """One row per (series, month) with the value as double; non-numbers are NULL.

    ``fallback`` (series_id, month_start date, value double) supplies the
    observations of any series that has no saved response.
    """
    obs = cpi_responses.select("series_id", F.inline("observations"))
    obs = obs.select("series_id", F.to_date("date").alias("month_start"),
                     F.col("value").try_cast("double").alias("value"))
    if fallback is not None:
        missing = fallback.join(obs.select("series_id").distinct(), "series_id", "left_anti")
        obs = obs.unionByName(missing.select("series_id", "month_start", F.col("value").cast("double")))
    return obs


def price_index_monthly(cpi_responses: DataFrame, base_month: str = INDEX_BASE_MONTH,
                        fallback: DataFrame | None = None) -> DataFrame:
    """Per month, each series as percent change from the base month."""
    obs = index_observations(cpi_responses, fallback)
    base = (obs.where(F.col("month_start") == F.lit(base_month).cast("date"))
            .groupBy("series_id").agg(F.max("value").alias("base_value")))
    pct = (obs.join(F.broadcast(base), "series_id", "left")
           .withColumn("pct", (F.col("value") / F.col("base_value") - 1) * 100))
    return pct.groupBy("month_start").agg(
        *[F.max(F.when(F.col("series_id") == s, F.col("pct"))).alias(c) for s, c in SERIES_COLUMNS])


def macro_weekly(spark: SparkSession, cpi_responses: DataFrame, anchor: str = ANCHOR_DATE,
                 last_day: int = LAST_DAY) -> DataFrame:
    """One row per dataset week, each index carried forward from its last published month."""
    monthly = price_index_monthly(cpi_responses)
    cal = calendar(spark, anchor, last_day)
    months = cal.select(F.trunc("calendar_date", "month").alias("month_start")).distinct()
    grid = (months.join(monthly, "month_start", "full"))
    upto = Window.orderBy("month_start").rowsBetween(Window.unboundedPreceding, 0)
    filled = grid.select("month_start", *[F.last(c, ignorenulls=True).over(upto).alias(c)
                                          for c in INDEX_COLUMNS])
    days = (cal.withColumn("month_start", F.trunc("calendar_date", "month"))
            .join(F.broadcast(filled), "month_start", "left"))
    first_valued = [
        F.sort_array(F.collect_list(F.when(F.col(c).isNotNull(), F.struct("day_int", c))))
        .getItem(0).getField(c).alias(c)
        for c in INDEX_COLUMNS]
    weekly = days.groupBy("week_num").agg(F.min("day_int").alias("first_day"), *first_valued)
    first_date = F.date_add(F.lit(anchor).cast("date"), F.col("first_day") - 1)
    return (weekly.where(F.col("ppd_index").isNotNull())
            .select("week_num", F.year(first_date).alias("year"), F.month(first_date).alias("month"),
                    *[F.round(F.col(c).cast("decimal(38,10)"), 4).cast("decimal(8,4)").alias(c)
                      for c in INDEX_COLUMNS]))


def weather_days(weather_responses: DataFrame) -> DataFrame:
    """Daily rows from the responses; a date in several responses takes the latest fetch."""
    zipped = weather_responses.select(
        "fetched_at",
        F.inline(F.arrays_zip(F.col("daily.time").alias("time"),
                              F.col("daily.temperature_2m_max").alias("temp"),
                              F.col("daily.precipitation_sum").alias("precip"))))
    latest = Window.partitionBy("calendar_date").orderBy(F.col("fetched_at").desc())
    return (zipped.select(F.to_date("time").alias("calendar_date"), "temp", "precip", "fetched_at")
            .withColumn("_rn", F.row_number().over(latest))
            .where(F.col("_rn") == 1).drop("_rn", "fetched_at"))


def weather_daily(weather_responses: DataFrame) -> DataFrame:
    """One row per date with rounded readings, weather flags and a condition."""
    days = weather_days(weather_responses)
    temp = F.round(F.col("temp").cast("decimal(38,10)"), 1).cast("decimal(5,1)")
    precip = F.round(F.col("precip").cast("decimal(38,10)"), 1).cast("decimal(6,1)")
    out = days.select("calendar_date", temp.alias("temp_max_f"), precip.alias("precip_mm"))
    rain = F.coalesce((F.col("precip_mm") > RAIN_MM).cast("int"), F.lit(0))
    heat = F.coalesce((F.col("temp_max_f") > HEAT_F).cast("int"), F.lit(0))
    cold = F.coalesce((F.col("temp_max_f") < COLD_F).cast("int"), F.lit(0))
    out = out.select("calendar_date", "temp_max_f", "precip_mm", rain.alias("rain_flag"),
                     heat.alias("extreme_heat_flag"), cold.alias("extreme_cold_flag"))
    condition = (F.when(F.col("extreme_cold_flag") == 1, "Extreme Cold")
                 .when(F.col("extreme_heat_flag") == 1, "Extreme Heat")
                 .when(F.col("rain_flag") == 1, "Rain").otherwise("Normal"))
    return out.withColumn("weather_condition", condition)


def weather_by_day(weather_responses: DataFrame, anchor: str = ANCHOR_DATE) -> DataFrame:
    """weather_daily keyed by the dataset's integer day, for joins to basket lines."""
    w = weather_daily(weather_responses)
    return w.withColumn("day", (F.datediff("calendar_date", F.lit(anchor).cast("date")) + 1).cast("int"))
