"""Named weather, trade-down and data-quality queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwise.functions.ranking import materialize
from cartwise.operators import quality as qa
from cartwise.operators import tradedown as td
from cartwise.operators import weather as wx
from cartwise.operators.trends import demographic_spend
from cartwise.plans.common import Workspace
from cartwise.plans.context_queries import MACRO_WEEKLY_CTE, WEATHER_DAILY_CTE
from cartwise.sources.campaign_files import universe
from cartwise.sources.tables import Tables

PROFILE_COLUMNS = ("quantity", "sales_value", "retail_disc", "coupon_disc", "coupon_match_disc", "trans_time")


def basket_weather(spark: SparkSession, folder: str) -> DataFrame:
    """Every basket with its value, breadth and the weather of its day."""
    w = Workspace(spark, folder)
    return wx.basket_weather(w.tx, w.t.product_catalog, w.weather_by_day)


def basket_weather_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Basket value and size per weather condition."""
    return wx.basket_weather_summary(basket_weather(spark, folder))


def department_weather(spark: SparkSession, folder: str) -> DataFrame:
    """Lines, units, sales and baskets per weather condition and department."""
    w = Workspace(spark, folder)
    return wx.department_weather(w.tx, w.t.product_catalog, w.weather_by_day)


def weather_lift(spark: SparkSession, folder: str) -> DataFrame:
    """Department sales under each non-normal condition against normal weather."""
    w = Workspace(spark, folder)
    dw = wx.department_weather(w.tx, w.t.product_catalog, w.weather_by_day)
    return wx.weather_lift(dw, wx.condition_days(w.tx, w.weather_by_day))


def approx_demographic_medians(spark: SparkSession, folder: str, accuracy: int = 10000) -> DataFrame:
    """Approximate median lifetime spend per income band, rank error at most n / accuracy."""
    w = Workspace(spark, folder)
    hh = demographic_spend(w.tx, w.t.hh_demographics, ["classification_3"]).where(
        F.col("classification_3").isNotNull())
    return hh.groupBy(F.col("classification_3").alias("level_value")).agg(
        F.count(F.lit(1)).alias("n_households"),
        F.percentile_approx(F.col("lifetime_spend").cast("double"), 0.5, accuracy).alias("approx_median"))


def _tiers(w: Workspace) -> DataFrame:
    return td.commodity_price_tiers(w.tx, w.t.product_catalog)


def commodity_price_tiers(spark: SparkSession, folder: str) -> DataFrame:
    """Commodity unit prices and price tiers."""
    return _tiers(Workspace(spark, folder))


def weekly_tier_share(spark: SparkSession, folder: str) -> DataFrame:
    """Weekly Budget and Premium shares against the price index."""
    w = Workspace(spark, folder)
    return td.weekly_tier_share(w.tx, w.t.product_catalog, _tiers(w), w.macro)


def household_income_group(spark: SparkSession, folder: str) -> DataFrame:
    """Income group per household with demographics."""
    return td.household_income_group(Workspace(spark, folder).t.hh_demographics)


def tier_share_by_pressure(spark: SparkSession, folder: str) -> DataFrame:
    """Budget and Premium shares by price-pressure bucket and income group."""
    w = Workspace(spark, folder)
    return td.tier_share_by_pressure(w.tx, w.t.product_catalog, _tiers(w), w.macro, w.t.hh_demographics)


def _panel(w: Workspace) -> DataFrame:
    return td.tier_panel(w.tx, w.t.product_catalog, _tiers(w))


def tier_panel(spark: SparkSession, folder: str) -> DataFrame:
    """Household x week spend per price tier."""
    return _panel(Workspace(spark, folder))


def _enriched(w: Workspace, keep_band: bool = False) -> DataFrame:
    return td.enrich_panel(materialize(_panel(w)), w.macro, w.t.hh_demographics, keep_band)


def enriched_tier_panel(spark: SparkSession, folder: str) -> DataFrame:
    """Tier panel with weekly price indices and income groups."""
    return _enriched(Workspace(spark, folder))


def panel_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Median Budget share by price-index quintile and income group."""
    return td.panel_summary(_enriched(Workspace(spark, folder)))


def weekly_budget_share(spark: SparkSession, folder: str) -> DataFrame:
    """Households' mean Budget share and the price index per week."""
    return td.weekly_budget_share(_enriched(Workspace(spark, folder)))


def macro_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Panel weeks without a weekly price-index row."""
    w = Workspace(spark, folder)
    return td.macro_gaps(_panel(w), w.macro)


def trade_down_regression(spark: SparkSession, folder: str) -> DataFrame:
    """Budget share on price index, trend and income group with clustered errors."""
    return td.trade_down_regression(spark, materialize(_enriched(Workspace(spark, folder))))


def trade_down_fit(spark: SparkSession, folder: str) -> DataFrame:
    """Fit, joint test and condition number of the trade-down regressions, to judge how far to trust them."""
    return td.trade_down_fit(spark, materialize(_enriched(Workspace(spark, folder))))


def regression_diagnostics(spark: SparkSession, folder: str) -> DataFrame:
    """Joint significance of the trade-down regressions' terms, and how close they are to collinear."""
    return td.regression_diagnostics(spark, materialize(_enriched(Workspace(spark, folder))))


def trade_down_by_level(spark: SparkSession, folder: str) -> DataFrame:
    """Price-index effect on Budget share per raw income band."""
    return td.trade_down_by_level(spark, materialize(_enriched(Workspace(spark, folder), keep_band=True)))


def key_integrity_check(spark: SparkSession, folder: str) -> DataFrame:
    """NULL, duplicate and orphan keys across the raw tables."""
    t = Tables(spark, folder)
    lines = qa.value_counts(t.txn_lines, ["product_id", "store_id", "household_key"])
    households = universe(lines["household_key"].withColumnRenamed("_k", "household_key"), t.hh_demographics)
    checks = [
        qa.count_check("txn_lines.product_id", lines["product_id"], t.product_catalog, "product_id"),
        qa.count_check("txn_lines.store_id", lines["store_id"], t.store_locations, "store_id"),
        qa.key_check("campaign_members.campaign", t.campaign_members, "campaign", t.campaign_desc, "campaign"),
        qa.key_check("campaign_members.household_key", t.campaign_members, "household_key", households,
                     "household_key"),
        qa.key_check("coupon_pool.product_id", t.coupon_pool, "product_id", t.product_catalog, "product_id"),
        qa.key_check("coupon_redemptions.campaign", t.coupon_redemptions, "campaign", t.campaign_desc, "campaign"),
        qa.key_check("coupon_redemptions.household_key", t.coupon_redemptions, "household_key", households,
                     "household_key"),
        qa.key_check("product_catalog.product_id", t.product_catalog, "product_id"),
        qa.key_check("hh_demographics.household_key", t.hh_demographics, "household_key"),
        qa.key_check("campaign_desc.campaign", t.campaign_desc, "campaign"),
        qa.key_check("store_locations.store_id", t.store_locations, "store_id"),
    ]
    return qa.union_all(checks)


def column_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Distribution of the numeric basket-line columns."""
    return qa.describe_columns(Workspace(spark, folder).t.txn_lines, PROFILE_COLUMNS)


def price_mix_split(spark: SparkSession, folder: str) -> DataFrame:
    """Yearly change in price paid per commodity, split into dearer products and a switch to cheaper ones."""
    t = Tables(spark, folder)
    return td.price_mix_split(t.tx, t.product_catalog, t.hh_demographics)


# --- The same results as DuckDB SQL over the raw tables ---

BASKET_WEATHER_CTE = WEATHER_DAILY_CTE + """,
wday AS (SELECT CAST(calendar_date - DATE '2023-01-01' + 1 AS INTEGER) AS day, * FROM wd),
bw AS (SELECT t.basket_id, t.household_key, t.day, sum(t.sales_value) AS basket_value,
              CAST(sum(t.quantity) AS BIGINT) AS total_units, count(DISTINCT t.product_id) AS distinct_products,
              count(DISTINCT nullif(trim(p.department), '')) AS distinct_departments
       FROM txn_lines t LEFT JOIN product_catalog p ON t.product_id = p.product_id
       WHERE t.day IN (SELECT day FROM wday)
       GROUP BY t.basket_id, t.household_key, t.day),
bwx AS (SELECT b.*, w.rain_flag, w.extreme_heat_flag, w.extreme_cold_flag, w.weather_condition
        FROM bw b JOIN wday w ON b.day = w.day)
"""

BASKET_WEATHER_SQL = "WITH " + BASKET_WEATHER_CTE + " SELECT * FROM bwx"

BASKET_WEATHER_SUMMARY_SQL = "WITH " + BASKET_WEATHER_CTE + """
SELECT weather_condition, count(*) AS baskets,
       CAST(round(CAST(avg(CAST(basket_value AS DOUBLE)) AS DECIMAL(38,10)), 2) AS DOUBLE) AS avg_basket_value,
       CAST(round(CAST(median(CAST(basket_value AS DOUBLE)) AS DECIMAL(38,10)), 2) AS DOUBLE) AS median_basket_value,
       CAST(round(CAST(avg(total_units) AS DECIMAL(38,10)), 2) AS DOUBLE) AS avg_units,
       CAST(round(CAST(median(CAST(total_units AS DOUBLE)) AS DECIMAL(38,10)), 2) AS DOUBLE) AS median_units,
       CAST(round(CAST(avg(distinct_products) AS DECIMAL(38,10)), 2) AS DOUBLE) AS avg_distinct_products,
       CAST(round(CAST(avg(distinct_departments) AS DECIMAL(38,10)), 2) AS DOUBLE) AS avg_distinct_departments
FROM bwx GROUP BY weather_condition
"""

DEPARTMENT_WEATHER_CTE = WEATHER_DAILY_CTE + """,
wday AS (SELECT CAST(calendar_date - DATE '2023-01-01' + 1 AS INTEGER) AS day, * FROM wd),
dw AS (SELECT w.weather_condition, trim(p.department) AS department, count(*) AS line_count,
              CAST(sum(t.quantity) AS BIGINT) AS total_units, sum(t.sales_value) AS total_sales,
              count(DISTINCT t.basket_id) AS baskets
       FROM txn_lines t JOIN wday w ON t.day = w.day JOIN product_catalog p ON t.product_id = p.product_id
       WHERE nullif(trim(p.department), '') IS NOT NULL
       GROUP BY 1, 2)
"""

DEPARTMENT_WEATHER_SQL = "WITH " + DEPARTMENT_WEATHER_CTE + " SELECT * FROM dw"

WEATHER_LIFT_SQL = "WITH " + DEPARTMENT_WEATHER_CTE + """,
cd AS (SELECT w.weather_condition, count(*) AS n_days FROM (SELECT DISTINCT day FROM txn_lines) d
       JOIN wday w ON d.day = w.day GROUP BY 1),
j AS (SELECT dw.*, cd.n_days,
             max(CASE WHEN dw.weather_condition = 'Normal' THEN CAST(dw.total_sales AS DOUBLE) END)
               OVER (PARTITION BY dw.department) AS normal_sales,
             max(CASE WHEN dw.weather_condition = 'Normal' THEN cd.n_days END)
               OVER (PARTITION BY dw.department) AS normal_days
      FROM dw LEFT JOIN cd ON dw.weather_condition = cd.weather_condition)
SELECT weather_condition, department, CAST(total_sales AS DOUBLE) AS total_sales, normal_sales,
       (CAST(total_sales AS DOUBLE) - normal_sales) / normal_sales * 100 AS sales_lift_pct,
       (CAST(total_sales AS DOUBLE) / n_days - normal_sales / normal_days) / (normal_sales / normal_days) * 100
         AS per_day_lift_pct
FROM j WHERE weather_condition <> 'Normal' AND normal_sales IS NOT NULL AND normal_sales <> 0
"""

PRICE_TIERS_CTE = """
tl AS (SELECT p.commodity_desc AS commodity, t.sales_value, t.quantity
       FROM txn_lines t JOIN product_catalog p ON t.product_id = p.product_id
       WHERE t.quantity > 0 AND p.commodity_desc IS NOT NULL AND upper(p.commodity_desc) NOT LIKE '%COUPON%'
         AND upper(p.commodity_desc) NOT LIKE '%MISC%'),
cm AS (SELECT commodity, count(*) AS n_lines, CAST(sum(quantity) AS BIGINT) AS total_quantity,
              CAST(sum(sales_value) AS DOUBLE) / CAST(sum(quantity) AS DOUBLE) AS avg_unit_price
       FROM tl GROUP BY commodity),
nt AS (SELECT commodity, ntile(4) OVER (ORDER BY avg_unit_price, commodity) AS b FROM cm WHERE total_quantity >= 50),
qr AS (SELECT commodity, row_number() OVER (ORDER BY round(CAST(avg_unit_price AS DECIMAL(38,10)), 4), commodity) AS r,
              count(*) OVER () AS n FROM cm WHERE n_lines >= 100),
qc AS (SELECT commodity, CASE WHEN n = 1 THEN 1 ELSE greatest(1, ((r - 1) * 4 + n - 2) // (n - 1)) END AS b FROM qr),
tiers AS (SELECT cm.*,
                 CASE nt.b WHEN 1 THEN 'Budget' WHEN 2 THEN 'Low-Mid' WHEN 3 THEN 'High-Mid' WHEN 4 THEN 'Premium' END
                   AS ntile_tier,
                 CASE qc.b WHEN 1 THEN 'Budget' WHEN 2 THEN 'Low-Mid' WHEN 3 THEN 'High-Mid' WHEN 4 THEN 'Premium' END
                   AS qcut_tier
          FROM cm LEFT JOIN nt ON cm.commodity = nt.commodity LEFT JOIN qc ON cm.commodity = qc.commodity)
"""

COMMODITY_PRICE_TIERS_SQL = "WITH " + PRICE_TIERS_CTE + " SELECT * FROM tiers"

_STEADY_NTILE_LINES_CTE = PRICE_TIERS_CTE + "," + MACRO_WEEKLY_CTE + """,
sl AS (SELECT t.household_key, t.day, (t.day + 6) // 7 AS week_num, t.sales_value, x.ntile_tier AS tier,
              CAST(m.ppd_index AS DOUBLE) AS ppd_index
       FROM txn_lines t JOIN product_catalog p ON t.product_id = p.product_id
       JOIN tiers x ON p.commodity_desc = x.commodity
       JOIN macro m ON (t.day + 6) // 7 = m.week_num
       WHERE x.ntile_tier IS NOT NULL AND (t.day + 6) // 7 BETWEEN 17 AND 101)
"""

WEEKLY_TIER_SHARE_SQL = "WITH " + _STEADY_NTILE_LINES_CTE + """,
g AS (SELECT CAST(week_num AS INTEGER) AS week_num, CAST(year(DATE '2023-01-01' + (day - 1)) AS INTEGER) AS year,
             min(day) AS d0, ppd_index, CAST(sum(sales_value) AS DOUBLE) AS t,
             coalesce(CAST(sum(CASE WHEN tier = 'Budget' THEN sales_value END) AS DOUBLE), 0.0) AS b,
             coalesce(CAST(sum(CASE WHEN tier = 'Premium' THEN sales_value END) AS DOUBLE), 0.0) AS p
      FROM sl GROUP BY 1, 2, ppd_index),
s AS (SELECT week_num, year, DATE '2023-01-01' + CAST(d0 - 1 AS INTEGER) AS week_start_date, ppd_index,
             CASE WHEN t <> 0 THEN CAST(round(CAST(b / t * 100 AS DECIMAL(38,10)), 2) AS DOUBLE) END AS budget_share_pct,
             CASE WHEN t <> 0 THEN CAST(round(CAST(p / t * 100 AS DECIMAL(38,10)), 2) AS DOUBLE) END AS premium_share_pct
      FROM g)
SELECT *, corr(ppd_index, budget_share_pct) OVER () AS corr_ppd_budget FROM s
"""

INCOME_GROUP_CTE = """
inc AS (SELECT household_key,
               CASE WHEN trim(classification_3) IS NULL THEN 'Unknown'
                    WHEN trim(classification_3) IN ('Level1', 'Level2', 'Level3') THEN 'Low'
                    WHEN trim(classification_3) IN ('Level10', 'Level11', 'Level12') THEN 'High'
                    ELSE 'Mid' END AS income_group, trim(classification_3) AS level_value
        FROM hh_demographics)
"""

HOUSEHOLD_INCOME_GROUP_SQL = "WITH " + INCOME_GROUP_CTE + " SELECT household_key, income_group FROM inc"

TIER_SHARE_BY_PRESSURE_SQL = "WITH " + _STEADY_NTILE_LINES_CTE + "," + INCOME_GROUP_CTE + """,
g AS (SELECT CASE WHEN ppd_index < 2 THEN 'Low PPD (< 2)' WHEN ppd_index < 4 THEN 'Mid PPD (2-4)'
                  ELSE 'High PPD (4+)' END AS ppd_bucket, i.income_group,
             count(DISTINCT sl.household_key) AS n_households, CAST(sum(sales_value) AS DOUBLE) AS t,
             coalesce(CAST(sum(CASE WHEN tier = 'Budget' THEN sales_value END) AS DOUBLE), 0.0) AS b,
             coalesce(CAST(sum(CASE WHEN tier = 'Premium' THEN sales_value END) AS DOUBLE), 0.0) AS p
      FROM sl JOIN inc i ON sl.household_key = i.household_key WHERE i.income_group <> 'Unknown'
      GROUP BY 1, 2)
SELECT ppd_bucket, income_group, n_households,
       CASE WHEN t <> 0 THEN CAST(round(CAST(b / t * 100 AS DECIMAL(38,10)), 2) AS DOUBLE) END AS budget_share_pct,
       CASE WHEN t <> 0 THEN CAST(round(CAST(p / t * 100 AS DECIMAL(38,10)), 2) AS DOUBLE) END AS premium_share_pct
FROM g
"""

TIER_PANEL_CTE = PRICE_TIERS_CTE + """,
pl AS (SELECT t.household_key, CAST((t.day + 6) // 7 AS INTEGER) AS week_num,
              CAST(year(DATE '2023-01-01' + (t.day - 1)) AS INTEGER) AS year,
              CAST(month(DATE '2023-01-01' + (t.day - 1)) AS INTEGER) AS month, t.sales_value, x.qcut_tier AS tier
       FROM txn_lines t JOIN product_catalog p ON t.product_id = p.product_id
       JOIN tiers x ON p.commodity_desc = x.commodity
       WHERE x.qcut_tier IS NOT NULL AND (t.day + 6) // 7 BETWEEN 17 AND 101),
pg AS (SELECT household_key, week_num, year, month, sum(sales_value) AS total,
              coalesce(CAST(sum(CASE WHEN tier = 'Budget' THEN sales_value END) AS DOUBLE), 0.0) AS budget_spend,
              coalesce(CAST(sum(CASE WHEN tier = 'Low-Mid' THEN sales_value END) AS DOUBLE), 0.0) AS low_mid_spend,
              coalesce(CAST(sum(CASE WHEN tier = 'High-Mid' THEN sales_value END) AS DOUBLE), 0.0) AS high_mid_spend,
              coalesce(CAST(sum(CASE WHEN tier = 'Premium' THEN sales_value END) AS DOUBLE), 0.0) AS premium_spend
       FROM pl GROUP BY 1, 2, 3, 4),
panel AS (SELECT * EXCLUDE (total), CAST(total AS DOUBLE) AS total_spend FROM pg WHERE total <> 0)
"""

TIER_PANEL_SQL = "WITH " + TIER_PANEL_CTE + """
SELECT *, budget_spend / total_spend AS budget_share, premium_spend / total_spend AS premium_share FROM panel
"""

ENRICHED_PANEL_CTE = TIER_PANEL_CTE + "," + MACRO_WEEKLY_CTE + "," + INCOME_GROUP_CTE + """,
ep0 AS (SELECT p.household_key, p.week_num, p.year, p.month, p.budget_spend / p.total_spend AS budget_share,
               p.premium_spend / p.total_spend AS premium_share, p.total_spend, CAST(m.ppd_index AS DOUBLE) AS ppd_index,
               CAST(m.food_inflation AS DOUBLE) AS food_inflation, i.income_group
        FROM panel p JOIN macro m ON p.week_num = m.week_num AND p.year = m.year
        JOIN inc i ON p.household_key = i.household_key WHERE i.income_group <> 'Unknown'),
ep AS (SELECT *, CAST((year - min(year) OVER ()) * 52 + week_num AS INTEGER) AS week_trend FROM ep0)
"""

ENRICHED_TIER_PANEL_SQL = "WITH " + ENRICHED_PANEL_CTE + " SELECT * FROM ep"

PANEL_SUMMARY_SQL = "WITH " + ENRICHED_PANEL_CTE + """,
r AS (SELECT *, row_number() OVER (ORDER BY ppd_index, year, week_num, month, household_key) AS rn,
             count(*) OVER () AS n FROM ep),
q AS (SELECT *, 'Q' || CAST(CASE WHEN n = 1 THEN 1 ELSE greatest(1, ((rn - 1) * 5 + n - 2) // (n - 1)) END AS VARCHAR)
               AS ppd_quintile FROM r)
SELECT ppd_quintile, income_group, count(*) AS n_rows, median(budget_share) AS median_budget_share,
       avg(ppd_index) AS mean_ppd_index
FROM q GROUP BY 1, 2
"""

WEEKLY_BUDGET_SHARE_SQL = "WITH " + ENRICHED_PANEL_CTE + """
SELECT year, week_num, week_trend AS time_index, count(*) AS panel_rows, avg(budget_share) AS mean_budget_share,
       avg(ppd_index) AS mean_ppd_index
FROM ep GROUP BY 1, 2, 3
"""

MACRO_GAPS_SQL = "WITH " + TIER_PANEL_CTE + "," + MACRO_WEEKLY_CTE + """
SELECT p.week_num, p.year, count(*) AS rows_lost FROM panel p
WHERE NOT EXISTS (SELECT 1 FROM macro m WHERE m.week_num = p.week_num AND m.year = p.year)
GROUP BY 1, 2
"""

_KEY_CHECK_TEMPLATE = """
SELECT '{name}' AS check_name, count(*) AS rows, count(*) FILTER (WHERE {col} IS NULL) AS null_keys,
       count(DISTINCT {col}) AS distinct_keys,
       (SELECT count(*) FROM (SELECT {col} FROM {table} WHERE {col} IS NOT NULL GROUP BY {col} HAVING count(*) > 1)) AS duplicate_keys,
       {orphans} AS orphan_rows
FROM {table}
"""


def _key_check_sql(table: str, col: str, parent: str | None, parent_col: str | None) -> str:
    if parent is None:
        orphans = "CAST(NULL AS BIGINT)"
    else:
        orphans = (f"(SELECT count(*) FROM {table} c WHERE c.{col} IS NOT NULL AND c.{col} NOT IN "
                   f"(SELECT {parent_col} FROM {parent} WHERE {parent_col} IS NOT NULL))")
    return _KEY_CHECK_TEMPLATE.format(name=f"{table}.{col}", col=col, table=table, orphans=orphans)


KEY_INTEGRITY_CHECK_SQL = ("WITH uni AS (SELECT household_key FROM txn_lines UNION SELECT household_key FROM hh_demographics)\n"
                           + "\nUNION ALL\n".join(_key_check_sql(*c) for c in (
                               ("txn_lines", "product_id", "product_catalog", "product_id"),
                               ("txn_lines", "store_id", "store_locations", "store_id"),
                               ("campaign_members", "campaign", "campaign_desc", "campaign"),
                               ("campaign_members", "household_key", "uni", "household_key"),
                               ("coupon_pool", "product_id", "product_catalog", "product_id"),
                               ("coupon_redemptions", "campaign", "campaign_desc", "campaign"),
                               ("coupon_redemptions", "household_key", "uni", "household_key"),
                               ("product_catalog", "product_id", None, None),
                               ("hh_demographics", "household_key", None, None),
                               ("campaign_desc", "campaign", None, None),
                               ("store_locations", "store_id", None, None))))

COLUMN_PROFILE_SQL = "\nUNION ALL\n".join(f"""
SELECT '{c}' AS column_name, count(*) FILTER (WHERE {c} IS NULL) AS nulls, count({c}) AS n,
       avg(CAST({c} AS DOUBLE)) AS mean, stddev_samp(CAST({c} AS DOUBLE)) AS stddev, CAST(min({c}) AS DOUBLE) AS min,
       quantile_cont(CAST({c} AS DOUBLE), 0.25) AS p25, quantile_cont(CAST({c} AS DOUBLE), 0.5) AS p50,
       quantile_cont(CAST({c} AS DOUBLE), 0.75) AS p75, CAST(max({c}) AS DOUBLE) AS max
FROM txn_lines""" for c in PROFILE_COLUMNS)

PRICE_MIX_SPLIT_SQL = "WITH " + INCOME_GROUP_CTE + """,
l AS (SELECT coalesce(i.income_group, 'Unknown') AS income_group, p.commodity_desc AS commodity, t.product_id,
             CASE WHEN (t.day + 6) // 7 BETWEEN 17 AND 49 THEN 0 WHEN (t.day + 6) // 7 BETWEEN 69 AND 101 THEN 1 END AS period,
             CAST(t.sales_value AS DOUBLE) AS s, CAST(t.quantity AS DOUBLE) AS q
      FROM txn_lines t JOIN product_catalog p USING (product_id) LEFT JOIN inc i USING (household_key)
      WHERE t.quantity > 0 AND t.sales_value > 0 AND p.commodity_desc NOT ILIKE '%COUPON%' AND p.commodity_desc NOT ILIKE '%MISC%'),
g AS (SELECT income_group, commodity, product_id, sum(s) FILTER (period = 0) AS s0, sum(q) FILTER (period = 0) AS q0,
             sum(s) FILTER (period = 1) AS s1, sum(q) FILTER (period = 1) AS q1 FROM l WHERE period IS NOT NULL GROUP BY ALL),
paid AS (SELECT income_group, commodity, (sum(s1) / sum(q1)) / (sum(s0) / sum(q0)) AS paid_ratio FROM g GROUP BY ALL
         HAVING sum(s0) IS NOT NULL AND sum(s1) IS NOT NULL),
price AS (SELECT income_group, commodity, sqrt(sum(s1 / q1 * q0) / sum(s0) * (sum(s1) / sum(s0 / q0 * q1))) AS price_ratio
          FROM g WHERE s0 IS NOT NULL AND s1 IS NOT NULL GROUP BY ALL)
SELECT income_group, commodity, paid_ratio, price_ratio, paid_ratio / price_ratio AS mix_ratio
FROM paid LEFT JOIN price USING (income_group, commodity)
"""
