"""Named queries on how long households stay, each with SQL of the same result."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cartwise.operators import loyalty
from cartwise.sources.tables import Tables


def cohort_retention(spark: SparkSession, folder: str) -> DataFrame:
    """Households by month of first purchase: how many still shop in each later month, and their spend so far."""
    return loyalty.cohort_retention(Tables(spark, folder).tx)


def return_chances(spark: SparkSession, folder: str) -> DataFrame:
    """The chance that a household returns after each length of absence, for setting a churn threshold."""
    return loyalty.return_chances(Tables(spark, folder).tx)


# --- The same results as DuckDB SQL over the raw tables ---

COHORT_RETENTION_SQL = """
WITH m AS (SELECT household_key, CAST(date_trunc('month', DATE '2023-01-01' + (day - 1)) AS DATE) AS month, sum(sales_value) AS spend
           FROM txn_lines GROUP BY ALL),
c AS (SELECT household_key, min(month) AS cohort_month FROM m GROUP BY ALL),
n AS (SELECT cohort_month, count(*) AS cohort_households FROM c GROUP BY ALL),
g AS (SELECT n.*, CAST(u.month AS DATE) AS month
      FROM n, (SELECT unnest(generate_series((SELECT min(month) FROM m), (SELECT max(month) FROM m), INTERVAL 1 MONTH)) AS month) u
      WHERE u.month >= n.cohort_month),
a AS (SELECT cohort_month, month, count(*) AS active, sum(spend) AS spend FROM m JOIN c USING (household_key) GROUP BY ALL)
SELECT cohort_month, month, cohort_households, coalesce(active, 0) AS active_households,
       coalesce(active, 0) / cohort_households * 100 AS retention_pct, coalesce(spend, 0) AS spend,
       CAST(sum(coalesce(spend, 0)) OVER (PARTITION BY cohort_month ORDER BY month) AS DOUBLE) / cohort_households
         AS spend_to_date_per_household
FROM g LEFT JOIN a USING (cohort_month, month)
"""

RETURN_CHANCES_SQL = """
WITH d AS (SELECT DISTINCT household_key, day FROM txn_lines),
n AS (SELECT day, lead(day) OVER (PARTITION BY household_key ORDER BY day) AS next FROM d),
a AS (SELECT coalesce(next, (SELECT max(day) FROM d)) - day AS length, next IS NOT NULL AS came_back FROM n),
k AS (SELECT CAST(unnest(range(1, (SELECT max(length) FROM a) + 1)) AS INTEGER) AS days_absent),
r AS (SELECT days_absent, (SELECT count(*) FROM a WHERE length >= days_absent) AS at_risk,
             (SELECT count(*) FROM a WHERE length = days_absent AND came_back) AS returned FROM k),
s AS (SELECT *, product(1 - returned / at_risk) OVER (ORDER BY days_absent) AS still_absent FROM r)
SELECT s.*, 1 - later.still_absent / nullif(s.still_absent, 0) AS return_chance_30d
FROM s LEFT JOIN s later ON later.days_absent = s.days_absent + 30
"""
