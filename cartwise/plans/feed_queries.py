"""Named jobs that keep results current as basket lines arrive, each with SQL of the same result."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwise.operators import changes as ch
from cartwise.operators import weekly_mart
from cartwise.plans.profile_queries import store_for
from cartwise.sources.buckets import BucketTable, newest
from cartwise.sources.tables import Tables
from cartwise.streaming import basket_feed as bf

#: Lines received before this moment (UTC) belong to the stored state; later ones are the newest deliveries.
NEWEST_SINCE = "2024-12-01 00:00:00"


def basket_feed_load(spark: SparkSession, folder: str) -> DataFrame:
    """Load the basket lines that have arrived since the last run; returns every household's running totals."""
    store = store_for(spark, folder)
    totals = BucketTable(store, "household_totals", ["household_key"])
    base = f"{store.root}/basket_feed"
    bf.start_loading(bf.line_stream(spark, folder), totals, f"{base}/lines", f"{base}/checkpoint").awaitTermination()
    return totals.read().select(*bf.TOTALS)


def profile_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Merge the newest deliveries into the stored household metrics; returns the households that changed."""
    store, lines = store_for(spark, folder), Tables(spark, folder).txn_lines
    stored = BucketTable(store, "running_metrics", ["household_key"])
    is_new = F.col("received_at") >= F.lit(NEWEST_SINCE).cast("timestamp")
    stored.update(ch.running_metrics(lines.where(~is_new)), newest(["household_key"]), replace=True)
    changes = store.write("metric_changes", ch.changed_households(stored.read(), lines, lines.where(is_new)))
    stored.update(changes.select("household_key", *ch.METRICS), newest(["household_key"]))
    store.write("metric_changes_report", changes.groupBy("change_type").count())
    return changes


def weekly_mart_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Add the deliveries that the departments' weekly figures lack, one by one; returns all weeks."""
    t = Tables(spark, folder)
    return weekly_mart.load_deliveries(store_for(spark, folder), t.txn_lines, t.product_catalog)


# --- The same results as DuckDB SQL over the raw tables ---

BASKET_FEED_LOAD_SQL = """
SELECT household_key, count(*) AS line_count, sum(sales_value) AS lifetime_spend, min(day) AS first_day, max(day) AS last_day,
       max(received_at) AS last_received_at
FROM txn_lines GROUP BY household_key
"""

PROFILE_CHANGES_SQL = f"""
WITH old AS (SELECT household_key, sum(sales_value) AS s, count(DISTINCT basket_id) AS t, max(day) AS d
             FROM txn_lines WHERE received_at < TIMESTAMP '{NEWEST_SINCE}' GROUP BY 1),
new AS (SELECT household_key, sum(sales_value) AS s, count(DISTINCT basket_id) AS t, max(day) AS d FROM txn_lines GROUP BY 1)
SELECT n.household_key, CASE WHEN o.household_key IS NULL THEN 'insert' ELSE 'update' END AS change_type,
       n.s AS lifetime_spend, n.t AS total_trips, n.d AS last_day,
       o.s AS previous_spend, o.t AS previous_trips, o.d AS previous_last_day
FROM new n LEFT JOIN old o USING (household_key)
WHERE o.household_key IS NULL OR n.s <> o.s OR n.t <> o.t OR n.d <> o.d
"""

WEEKLY_MART_REFRESH_SQL = """
WITH l AS (SELECT CASE WHEN trim(p.department) <> '' THEN trim(p.department) ELSE 'UNKNOWN' END AS department,
                  CAST((t.day + 6) // 7 AS INTEGER) AS week_num, t.sales_value, t.basket_id, t.household_key
           FROM txn_lines t JOIN product_catalog p USING (product_id)),
w AS (SELECT department, week_num, sum(sales_value) AS revenue, count(DISTINCT basket_id) AS baskets,
             count(DISTINCT household_key) AS households FROM l GROUP BY ALL),
f AS (SELECT department, household_key, min(week_num) AS first_week FROM l GROUP BY ALL)
SELECT w.*, (SELECT count(*) FROM f WHERE f.department = w.department AND f.first_week <= w.week_num) AS households_to_date
FROM w
"""
