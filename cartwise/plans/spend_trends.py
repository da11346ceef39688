"""Named spend, demographic and department queries over a folder of raw tables.

Each function takes ``(spark, folder)`` and returns a DataFrame.  The SQL
constants state the same results for DuckDB over views named like the raw
tables; tests compare the two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cartwise.operators import trends
from cartwise.sources.tables import Tables


def weekly_spend(spark: SparkSession, folder: str) -> DataFrame:
    """Spend, baskets and active households per dataset week, with its window."""
    return trends.weekly_spend(Tables(spark, folder).tx)


def steady_state_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Distribution of weekly spend over the steady-state weeks."""
    return trends.steady_state_summary(weekly_spend(spark, folder))


def weekly_yoy(spark: SparkSession, folder: str) -> DataFrame:
    """Steady-state spend per ISO week, 2024 against 2023."""
    return trends.weekly_yoy(Tables(spark, folder).tx)


def demographic_signal(spark: SparkSession, folder: str) -> DataFrame:
    """Classifications ranked by the spread of their levels' mean lifetime spend."""
    t = Tables(spark, folder)
    return trends.demographic_signal(t.tx, t.hh_demographics)


def demographic_breakdown(spark: SparkSession, folder: str) -> DataFrame:
    """Lifetime spend by income band."""
    t = Tables(spark, folder)
    return trends.demographic_breakdown(t.tx, t.hh_demographics, "classification_3")


def demographic_share(spark: SparkSession, folder: str) -> DataFrame:
    """Spend share and premium per level of classification_2."""
    t = Tables(spark, folder)
    return trends.demographic_share(t.tx, t.hh_demographics, "classification_2")


def demographic_crosstab(spark: SparkSession, folder: str) -> DataFrame:
    """Income band by classification_2: households and mean spend."""
    t = Tables(spark, folder)
    return trends.demographic_crosstab(t.tx, t.hh_demographics, "classification_3", "classification_2")


def department_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Steady-state department revenue ranking."""
    t = Tables(spark, folder)
    return trends.department_revenue(t.tx, t.product_catalog)


def revenue_concentration(spark: SparkSession, folder: str) -> DataFrame:
    """Top-five share and the rank reaching 85% of steady-state revenue."""
    return trends.revenue_concentration(department_revenue(spark, folder))


def department_wow(spark: SparkSession, folder: str) -> DataFrame:
    """Week-over-week growth per department."""
    t = Tables(spark, folder)
    return trends.department_wow(t.tx, t.product_catalog)


def department_yoy(spark: SparkSession, folder: str) -> DataFrame:
    """Department revenue 2024 against 2023 in steady state."""
    t = Tables(spark, folder)
    return trends.department_yoy(t.tx, t.product_catalog)


def department_penetration(spark: SparkSession, folder: str) -> DataFrame:
    """Share of shopping households buying each department in steady state."""
    t = Tables(spark, folder)
    return trends.department_penetration(t.tx, t.product_catalog)


def store_region_spend(spark: SparkSession, folder: str) -> DataFrame:
    """Weekly spend, baskets and active households per store region."""
    t = Tables(spark, folder)
    return trends.store_region_spend(t.tx, t.store_locations)


def late_line_arrivals(spark: SparkSession, folder: str) -> DataFrame:
    """Per week, lines that reached the landing feed more than a day after purchase."""
    return trends.late_line_arrivals(Tables(spark, folder).txn_lines)


WEEKLY_SPEND_SQL = """
WITH l AS (SELECT (day + 6) // 7 AS week_num, day, basket_id, household_key, sales_value FROM txn_lines)
SELECT CAST(week_num AS INTEGER) AS week_num,
       DATE '2023-01-01' + CAST(min(day) - 1 AS INTEGER) AS week_start_date,
       count(DISTINCT basket_id) AS baskets,
       count(DISTINCT household_key) AS active_households,
       CAST(sum(sales_value) AS DOUBLE) AS total_spend,
       CAST(round(CAST(sum(sales_value) / count(DISTINCT household_key) AS DECIMAL(38,10)), 2) AS DOUBLE)
         AS spend_per_hh,
       CASE WHEN week_num <= 16 THEN 'Ramp-up (Wks 1-16)'
            WHEN week_num >= 102 THEN 'Truncation (Wk 102)' ELSE 'Steady state' END AS window_flag
FROM l GROUP BY week_num
"""

STEADY_STATE_SUMMARY_SQL = """
WITH w AS (""" + WEEKLY_SPEND_SQL + """)
SELECT count(*) AS steady_weeks,
       CAST(round(CAST(min(total_spend) AS DECIMAL(38,10)), 0) AS DOUBLE) AS min_weekly_spend,
       CAST(round(CAST(max(total_spend) AS DECIMAL(38,10)), 0) AS DOUBLE) AS max_weekly_spend,
       CAST(round(CAST(avg(total_spend) AS DECIMAL(38,10)), 0) AS DOUBLE) AS avg_weekly_spend,
       CAST(round(CAST(median(total_spend) AS DECIMAL(38,10)), 0) AS DOUBLE) AS median_weekly_spend,
       stddev_samp(total_spend) AS stddev_weekly_spend,
       avg(active_households) AS avg_active_households,
       avg(spend_per_hh) AS avg_spend_per_hh
FROM w WHERE window_flag = 'Steady state'
"""

WEEKLY_YOY_SQL = """
WITH l AS (
  SELECT year(DATE '2023-01-01' + (day - 1)) AS yr, weekofyear(DATE '2023-01-01' + (day - 1)) AS woy,
         household_key, sales_value
  FROM txn_lines WHERE (day + 6) // 7 BETWEEN 17 AND 101),
p AS (SELECT yr, woy, sum(sales_value) AS spend, count(DISTINCT household_key) AS hh FROM l GROUP BY yr, woy),
w AS (
  SELECT a.woy, a.spend AS s0, b.spend AS s1, a.hh AS h0, b.hh AS h1,
         CASE WHEN a.spend <> 0 THEN (CAST(b.spend AS DOUBLE) - CAST(a.spend AS DOUBLE)) / CAST(a.spend AS DOUBLE) * 100 END AS y
  FROM p a JOIN p b ON a.woy = b.woy AND a.yr = 2023 AND b.yr = 2024)
SELECT CAST(woy AS INTEGER) AS week_of_year, CAST(s0 AS DOUBLE) AS spend_2023, CAST(s1 AS DOUBLE) AS spend_2024,
       h0 AS active_hh_2023, h1 AS active_hh_2024,
       CAST(round(CAST(y AS DECIMAL(38,10)), 1) AS DOUBLE) AS yoy_pct,
       CAST(round(CAST(avg(y) OVER () AS DECIMAL(38,10)), 1) AS DOUBLE) AS avg_yoy_pct
FROM w
"""

_DEMO_SPEND_SQL = """
hs AS (SELECT household_key, sum(sales_value) AS spend FROM txn_lines GROUP BY household_key),
d AS (SELECT hs.household_key, hs.spend,
             trim(classification_1) AS classification_1, trim(classification_2) AS classification_2,
             trim(classification_3) AS classification_3, trim(classification_4) AS classification_4,
             trim(classification_5) AS classification_5, trim(classification_6) AS classification_6,
             trim(classification_7) AS classification_7
      FROM hs JOIN hh_demographics h ON hs.household_key = h.household_key)
"""

DEMOGRAPHIC_SIGNAL_SQL = """
WITH """ + _DEMO_SPEND_SQL + """,
u AS (UNPIVOT d ON classification_1, classification_2, classification_3, classification_4,
      classification_5, classification_6, classification_7 INTO NAME classification VALUE level),
lv AS (SELECT classification, level, sum(spend) / count(*) AS m FROM u WHERE level IS NOT NULL
       GROUP BY classification, level),
c AS (SELECT classification, count(*) AS n_levels, min(m) AS lo, max(m) AS hi FROM lv GROUP BY classification)
SELECT classification, n_levels,
       CAST(round(CAST(lo AS DECIMAL(38,10)), 0) AS DOUBLE) AS min_group_avg,
       CAST(round(CAST(hi AS DECIMAL(38,10)), 0) AS DOUBLE) AS max_group_avg,
       CAST(round(CAST(hi - lo AS DECIMAL(38,10)), 0) AS DOUBLE) AS spend_spread,
       CAST(row_number() OVER (ORDER BY hi - lo DESC, classification) AS INTEGER) AS signal_rank
FROM c
"""

DEMOGRAPHIC_BREAKDOWN_SQL = """
WITH """ + _DEMO_SPEND_SQL + """
SELECT classification_3 AS level_value, count(*) AS n_households,
       CAST(round(CAST(sum(spend) / count(*) AS DECIMAL(38,10)), 2) AS DOUBLE) AS avg_lifetime_spend,
       CAST(round(CAST(median(CAST(spend AS DOUBLE)) AS DECIMAL(38,10)), 2) AS DOUBLE) AS median_spend,
       CAST(round(min(spend), 2) AS DOUBLE) AS min_spend,
       CAST(round(max(spend), 2) AS DOUBLE) AS max_spend
FROM d WHERE classification_3 IS NOT NULL GROUP BY classification_3
"""

DEMOGRAPHIC_SHARE_SQL = """
WITH """ + _DEMO_SPEND_SQL + """,
g AS (SELECT classification_2 AS level_value, count(*) AS n_households, sum(spend) AS total,
             sum(spend) / count(*) AS m, median(CAST(spend AS DOUBLE)) AS med
      FROM d WHERE classification_2 IS NOT NULL GROUP BY classification_2),
r AS (SELECT *, CAST(round(CAST(m AS DECIMAL(38,10)), 2) AS DOUBLE) AS rm FROM g)
SELECT level_value, n_households, rm AS avg_lifetime_spend,
       CAST(round(CAST(med AS DECIMAL(38,10)), 2) AS DOUBLE) AS median_spend,
       CAST(round(CAST(CAST(total AS DOUBLE) / CAST(sum(total) OVER () AS DOUBLE) * 100 AS DECIMAL(38,10)), 1)
            AS DOUBLE) AS pct_of_total_spend,
       rm - lead(rm) OVER (ORDER BY m DESC, level_value) AS premium_over_next
FROM r
"""

DEMOGRAPHIC_CROSSTAB_SQL = """
WITH """ + _DEMO_SPEND_SQL + """
SELECT classification_3 AS level_a, classification_2 AS level_b, count(*) AS n_households,
       CAST(round(CAST(sum(spend) / count(*) AS DECIMAL(38,10)), 2) AS DOUBLE) AS avg_lifetime_spend
FROM d GROUP BY classification_3, classification_2
"""

_STEADY_DEPT_SQL = """
sl AS (SELECT t.household_key, t.day, t.sales_value,
              coalesce(nullif(trim(p.department), ''), 'UNKNOWN') AS department
       FROM txn_lines t JOIN product_catalog p ON t.product_id = p.product_id
       WHERE (t.day + 6) // 7 BETWEEN 17 AND 101)
"""

DEPARTMENT_REVENUE_SQL = """
WITH """ + _STEADY_DEPT_SQL + """,
g AS (SELECT department, sum(sales_value) AS rev, count(DISTINCT household_key) AS n_households
      FROM sl GROUP BY department)
SELECT department, CAST(round(rev, 2) AS DOUBLE) AS total_revenue,
       CAST(round(CAST(CAST(rev AS DOUBLE) / CAST(sum(rev) OVER () AS DOUBLE) * 100 AS DECIMAL(38,10)), 2) AS DOUBLE)
         AS revenue_share_pct,
       CAST(round(CAST(CAST(sum(rev) OVER (ORDER BY rev DESC, department ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
            AS DOUBLE) / CAST(sum(rev) OVER () AS DOUBLE) * 100 AS DECIMAL(38,10)), 1) AS DOUBLE) AS cumulative_share_pct,
       n_households,
       CAST(rank() OVER (ORDER BY rev DESC) AS INTEGER) AS revenue_rank
FROM g
"""

REVENUE_CONCENTRATION_SQL = """
WITH d AS (""" + DEPARTMENT_REVENUE_SQL + """),
o AS (SELECT *, row_number() OVER (ORDER BY total_revenue DESC, department) AS pos FROM d)
SELECT sum(CASE WHEN pos <= 5 THEN revenue_share_pct END) AS top_k_share_pct,
       count(*) AS departments,
       CAST(min(CASE WHEN cumulative_share_pct >= 85 THEN revenue_rank END) AS INTEGER) AS rank_to_reach_pct
FROM o
"""

DEPARTMENT_WOW_SQL = """
WITH l AS (SELECT trim(p.department) AS department, (t.day + 6) // 7 AS wk, t.sales_value
           FROM txn_lines t JOIN product_catalog p ON t.product_id = p.product_id
           WHERE (t.day + 6) // 7 BETWEEN 17 AND 101 AND nullif(trim(p.department), '') IS NOT NULL),
w AS (SELECT department, wk, CAST(sum(sales_value) AS DOUBLE) AS spend FROM l GROUP BY department, wk),
g AS (SELECT department, spend, lag(spend) OVER (PARTITION BY department ORDER BY wk) AS prev FROM w),
a AS (SELECT department,
             CAST(round(CAST(avg(CASE WHEN prev > 0 THEN (spend - prev) / prev * 100 END) AS DECIMAL(38,10)), 3) AS DOUBLE)
               AS avg_wow_growth_pct,
             CAST(round(CAST(stddev_samp(CASE WHEN prev > 0 THEN (spend - prev) / prev * 100 END) AS DECIMAL(38,10)), 3)
               AS DOUBLE) AS stddev_wow
      FROM g GROUP BY department HAVING count(*) FILTER (WHERE prev > 0) > 0),
r AS (""" + DEPARTMENT_REVENUE_SQL + """)
SELECT a.department, a.avg_wow_growth_pct, a.stddev_wow, r.revenue_rank, r.revenue_share_pct
FROM a LEFT JOIN r ON a.department = r.department
"""

DEPARTMENT_YOY_SQL = """
WITH """ + _STEADY_DEPT_SQL + """,
g AS (SELECT department,
             sum(CASE WHEN year(DATE '2023-01-01' + (day - 1)) = 2023 THEN sales_value END) AS r0,
             sum(CASE WHEN year(DATE '2023-01-01' + (day - 1)) = 2024 THEN sales_value END) AS r1,
             sum(sales_value) AS total
      FROM sl GROUP BY department)
SELECT department, CAST(round(r0, 2) AS DOUBLE) AS revenue_2023, CAST(round(r1, 2) AS DOUBLE) AS revenue_2024,
       CAST(round(CAST(CASE WHEN r0 <> 0 THEN (CAST(r1 AS DOUBLE) - CAST(r0 AS DOUBLE)) / CAST(r0 AS DOUBLE) * 100 END
            AS DECIMAL(38,10)), 1) AS DOUBLE) AS yoy_growth_pct,
       CAST(rank() OVER (ORDER BY total DESC) AS INTEGER) AS revenue_rank
FROM g
"""

DEPARTMENT_PENETRATION_SQL = """
WITH b AS (SELECT nullif(trim(p.department), '') AS department, count(DISTINCT t.household_key) AS n
           FROM txn_lines t JOIN product_catalog p ON t.product_id = p.product_id
           WHERE (t.day + 6) // 7 BETWEEN 17 AND 101 GROUP BY 1),
tot AS (SELECT count(DISTINCT household_key) AS total FROM txn_lines)
SELECT department, n AS n_households_purchased, total AS total_households,
       CAST(round(CAST(n / total * 100 AS DECIMAL(38,10)), 1) AS DOUBLE) AS penetration_pct
FROM b, tot
"""

STORE_REGION_SPEND_SQL = """
SELECT CAST((t.day + 6) // 7 AS INTEGER) AS week_num, s.region, CAST(sum(t.sales_value) AS DOUBLE) AS total_spend,
       count(DISTINCT t.basket_id) AS baskets, count(DISTINCT t.household_key) AS active_households
FROM txn_lines t LEFT JOIN store_locations s ON t.store_id = s.store_id
GROUP BY 1, 2
"""

LATE_LINE_ARRIVALS_SQL = """
WITH l AS (SELECT (day + 6) // 7 AS wk, sales_value,
                  (DATE '1970-01-01' + CAST(floor(epoch(received_at) / 86400) AS INTEGER))
                    - (DATE '2023-01-01' + (day - 1)) > 1 AS late FROM txn_lines)
SELECT CAST(wk AS INTEGER) AS week_num, count(*) AS lines, count(*) FILTER (WHERE late) AS late_lines,
       CAST(coalesce(sum(sales_value) FILTER (WHERE late), 0) AS DOUBLE) AS late_spend,
       CASE WHEN sum(sales_value) <> 0 THEN CAST(round(CAST(CAST(coalesce(sum(sales_value) FILTER (WHERE late), 0) AS DOUBLE)
            / CAST(sum(sales_value) AS DOUBLE) * 100 AS DECIMAL(38,10)), 2) AS DOUBLE) END AS late_spend_pct
FROM l GROUP BY wk
"""
