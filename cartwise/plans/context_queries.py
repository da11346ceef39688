"""Named context queries: calendar, monthly and weekly price indices, daily weather."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwise.sources import context
from cartwise.sources.tables import Tables


def price_index_monthly(spark: SparkSession, folder: str) -> DataFrame:
    """Four price indices per month as percent change from January 2023."""
    return context.price_index_monthly(Tables(spark, folder).cpi_responses)


def macro_weekly(spark: SparkSession, folder: str) -> DataFrame:
    """Weekly price indices carried forward from the last published month."""
    return context.macro_weekly(spark, Tables(spark, folder).cpi_responses)


def weather_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Daily weather readings, flags and condition."""
    return context.weather_daily(Tables(spark, folder).weather_responses)


def index_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Mean absolute difference between monthly-averaged weekly indices and monthly indices."""
    t = Tables(spark, folder)
    weekly = context.macro_weekly(spark, t.cpi_responses)
    monthly = context.price_index_monthly(t.cpi_responses)
    by_month = weekly.groupBy("year", "month").agg(
        *[F.avg(F.col(c).cast("double")).alias(c) for c in context.INDEX_COLUMNS])
    by_month = by_month.withColumn("month_start", F.make_date("year", "month", F.lit(1)))
    w_long = by_month.unpivot("month_start", list(context.INDEX_COLUMNS), "series", "weekly")
    m_long = monthly.unpivot("month_start", list(context.INDEX_COLUMNS), "series", "monthly")
    pairs = (w_long.join(m_long, ["month_start", "series"])
             .where(F.col("weekly").isNotNull() & F.col("monthly").isNotNull()))
    per = pairs.groupBy("series").agg(F.count(F.lit(1)).alias("months"),
                                      F.avg(F.abs(F.col("weekly") - F.col("monthly"))).alias("mean_abs_diff"))
    names = spark.createDataFrame([(c,) for c in context.INDEX_COLUMNS], "series string")
    return (names.join(per, "series", "left")
            .select("series", F.coalesce("months", F.lit(0)).cast("bigint").alias("months"), "mean_abs_diff"))


MONTHLY_CTE = """
obs0 AS (SELECT series_id, unnest(observations) AS o FROM cpi_responses),
obs AS (SELECT series_id, CAST(o.date AS DATE) AS month_start, TRY_CAST(o.value AS DOUBLE) AS value FROM obs0),
base AS (SELECT series_id, max(value) AS b FROM obs WHERE month_start = DATE '2023-01-01' GROUP BY series_id),
pct AS (SELECT o.series_id, o.month_start, (o.value / b.b - 1) * 100 AS v FROM obs o LEFT JOIN base b
        ON o.series_id = b.series_id),
monthly AS (SELECT month_start,
                   max(CASE WHEN series_id = 'cpi_all_items' THEN v END) AS ppd_index,
                   max(CASE WHEN series_id = 'cpi_food' THEN v END) AS food_inflation,
                   max(CASE WHEN series_id = 'cpi_core' THEN v END) AS core_inflation,
                   max(CASE WHEN series_id = 'cpi_apparel' THEN v END) AS apparel_inflation
            FROM pct GROUP BY month_start)
"""

PRICE_INDEX_MONTHLY_SQL = "WITH " + MONTHLY_CTE + " SELECT * FROM monthly"

CALENDAR_CTE = """
cal AS (SELECT CAST(d AS INTEGER) AS day_int, DATE '2023-01-01' + CAST(d - 1 AS INTEGER) AS dt
        FROM range(1, 712) t(d))
"""

MACRO_WEEKLY_CTE = MONTHLY_CTE + "," + CALENDAR_CTE + """,
months AS (SELECT DISTINCT CAST(date_trunc('month', dt) AS DATE) AS month_start FROM cal),
grid AS (SELECT coalesce(m.month_start, mo.month_start) AS month_start, mo.ppd_index, mo.food_inflation,
                mo.core_inflation, mo.apparel_inflation
         FROM months m FULL JOIN monthly mo ON m.month_start = mo.month_start),
filled AS (SELECT month_start,
  last_value(ppd_index IGNORE NULLS) OVER (ORDER BY month_start ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS ppd_index,
  last_value(food_inflation IGNORE NULLS) OVER (ORDER BY month_start ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS food_inflation,
  last_value(core_inflation IGNORE NULLS) OVER (ORDER BY month_start ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS core_inflation,
  last_value(apparel_inflation IGNORE NULLS) OVER (ORDER BY month_start ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS apparel_inflation
  FROM grid),
dd AS (SELECT c.day_int, (c.day_int + 6) // 7 AS week_num, f.ppd_index, f.food_inflation, f.core_inflation,
              f.apparel_inflation
       FROM cal c LEFT JOIN filled f ON CAST(date_trunc('month', c.dt) AS DATE) = f.month_start),
wk AS (SELECT week_num, min(day_int) AS first_day,
              arg_min(ppd_index, day_int) FILTER (WHERE ppd_index IS NOT NULL) AS ppd_index,
              arg_min(food_inflation, day_int) FILTER (WHERE food_inflation IS NOT NULL) AS food_inflation,
              arg_min(core_inflation, day_int) FILTER (WHERE core_inflation IS NOT NULL) AS core_inflation,
              arg_min(apparel_inflation, day_int) FILTER (WHERE apparel_inflation IS NOT NULL) AS apparel_inflation
       FROM dd GROUP BY week_num),
macro AS (SELECT CAST(week_num AS INTEGER) AS week_num,
                 CAST(year(DATE '2023-01-01' + CAST(first_day - 1 AS INTEGER)) AS INTEGER) AS year,
                 CAST(month(DATE '2023-01-01' + CAST(first_day - 1 AS INTEGER)) AS INTEGER) AS month,
                 CAST(round(CAST(ppd_index AS DECIMAL(38,10)), 4) AS DECIMAL(8,4)) AS ppd_index,
                 CAST(round(CAST(food_inflation AS DECIMAL(38,10)), 4) AS DECIMAL(8,4)) AS food_inflation,
                 CAST(round(CAST(core_inflation AS DECIMAL(38,10)), 4) AS DECIMAL(8,4)) AS core_inflation,
                 CAST(round(CAST(apparel_inflation AS DECIMAL(38,10)), 4) AS DECIMAL(8,4)) AS apparel_inflation
          FROM wk WHERE ppd_index IS NOT NULL)
"""

MACRO_WEEKLY_SQL = "WITH " + MACRO_WEEKLY_CTE + " SELECT * FROM macro"

WEATHER_DAILY_CTE = """
wz AS (SELECT fetched_at, unnest(daily.time) AS t, unnest(daily.temperature_2m_max) AS temp,
              unnest(daily.precipitation_sum) AS precip FROM weather_responses),
wr AS (SELECT CAST(t AS DATE) AS calendar_date, temp, precip,
              row_number() OVER (PARTITION BY CAST(t AS DATE) ORDER BY fetched_at DESC) AS rn FROM wz),
wd0 AS (SELECT calendar_date, CAST(round(CAST(temp AS DECIMAL(38,10)), 1) AS DECIMAL(5,1)) AS temp_max_f,
               CAST(round(CAST(precip AS DECIMAL(38,10)), 1) AS DECIMAL(6,1)) AS precip_mm
        FROM wr WHERE rn = 1),
wd AS (SELECT calendar_date, temp_max_f, precip_mm,
              CASE WHEN precip_mm > 2.5 THEN 1 ELSE 0 END AS rain_flag,
              CASE WHEN temp_max_f > 95 THEN 1 ELSE 0 END AS extreme_heat_flag,
              CASE WHEN temp_max_f < 32 THEN 1 ELSE 0 END AS extreme_cold_flag,
              CASE WHEN temp_max_f < 32 THEN 'Extreme Cold' WHEN temp_max_f > 95 THEN 'Extreme Heat'
                   WHEN precip_mm > 2.5 THEN 'Rain' ELSE 'Normal' END AS weather_condition
       FROM wd0)
"""

WEATHER_DAILY_SQL = "WITH " + WEATHER_DAILY_CTE + " SELECT * FROM wd"

INDEX_RECONCILIATION_SQL = "WITH " + MACRO_WEEKLY_CTE + """,
bm AS (SELECT make_date(year, month, 1) AS month_start,
              avg(CAST(ppd_index AS DOUBLE)) AS ppd_index, avg(CAST(food_inflation AS DOUBLE)) AS food_inflation,
              avg(CAST(core_inflation AS DOUBLE)) AS core_inflation,
              avg(CAST(apparel_inflation AS DOUBLE)) AS apparel_inflation
       FROM macro GROUP BY year, month),
p AS (
  SELECT 'ppd_index' AS series, b.ppd_index AS w, m.ppd_index AS m FROM bm b JOIN monthly m USING (month_start)
  UNION ALL SELECT 'food_inflation', b.food_inflation, m.food_inflation FROM bm b JOIN monthly m USING (month_start)
  UNION ALL SELECT 'core_inflation', b.core_inflation, m.core_inflation FROM bm b JOIN monthly m USING (month_start)
  UNION ALL SELECT 'apparel_inflation', b.apparel_inflation, m.apparel_inflation FROM bm b JOIN monthly m
    USING (month_start)),
s(series) AS (VALUES ('ppd_index'), ('food_inflation'), ('core_inflation'), ('apparel_inflation'))
SELECT s.series, count(p.w) AS months, avg(abs(p.w - p.m)) AS mean_abs_diff
FROM s LEFT JOIN p ON s.series = p.series AND p.w IS NOT NULL AND p.m IS NOT NULL
GROUP BY s.series
"""
