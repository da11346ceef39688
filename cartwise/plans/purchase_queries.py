"""Named purchase queries: bundles, restocking dates, recency movement, coupons and recommendations.

SQL constants state the same results for DuckDB over the raw tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwise.operators import purchases, recommend, redeemed
from cartwise.plans.campaign_queries import PARTICIPATION_CTE
from cartwise.plans.common import Workspace
from cartwise.plans.household_queries import REDEMPTIONS_CTE
from cartwise.plans.profile_queries import store_for
from cartwise.sources.tables import Tables

#: Recommendations are learnt from lines up to this day and judged by later ones.
LEARN_UNTIL_DAY = 681


def bought_together(spark: SparkSession, folder: str) -> DataFrame:
    """Commodities found in the same basket more or less often than chance."""
    t = Tables(spark, folder)
    return purchases.bought_together(t.tx, t.product_catalog)


def restock_reminders(spark: SparkSession, folder: str) -> DataFrame:
    """The day on which each household is due to buy a commodity again."""
    t = Tables(spark, folder)
    return purchases.restock_reminders(t.tx, t.product_catalog)


def recency_movement(spark: SparkSession, folder: str) -> DataFrame:
    """Weekly moves of households between recency buckets."""
    return purchases.recency_movement(Tables(spark, folder).tx)


def coupon_allocation(spark: SparkSession, folder: str) -> DataFrame:
    """Write the mailing list of the targeted campaigns, a folder for each campaign, and return it."""
    w = Workspace(spark, folder)
    chosen = purchases.coupon_allocation(w.tx, w.participation.where("campaign_type = 'TypeA'"), w.coupons)
    files = chosen.hint("rebalance", F.col("campaign_id"))  # few files for a campaign, more for a very large one
    written = store_for(spark, folder).write("coupon_mailing", files, ["campaign_id"])
    return written.withColumn("campaign_id", F.col("campaign_id").cast("bigint")).select(*chosen.columns)


def redemption_purchases(spark: SparkSession, folder: str) -> DataFrame:
    """Write the redemption fact with the products and discounts of each redemption, and return it."""
    w = Workspace(spark, folder)
    return store_for(spark, folder).write("redemption_purchases", redeemed.redemption_purchases(w.tx, w.redemptions, w.coupons))


def product_recommendations(spark: SparkSession, folder: str) -> DataFrame:
    """Write ten new products for each household, and how many it bought later next to the most popular ones; returns the products."""
    t, store = Tables(spark, folder), store_for(spark, folder)
    known = F.col("day") <= LEARN_UNTIL_DAY
    chosen, popular = recommend.recommendations(t.tx.where((F.col("day") >= 1) & known), t.product_catalog)
    written = store.write("product_recommendations", chosen)
    store.write("recommendation_hits", recommend.hits(t.tx.where(~known), t.product_catalog, recommended=written, popular=popular))
    return written


# --- The same results as DuckDB SQL over the raw tables ---

_GOODS_CTE = """goods AS (
  SELECT t.household_key, t.basket_id, t.day, p.commodity_desc AS commodity
  FROM txn_lines t JOIN product_catalog p ON t.product_id = p.product_id
  WHERE t.quantity > 0 AND p.commodity_desc NOT ILIKE '%COUPON%' AND p.commodity_desc NOT ILIKE '%MISC%')
"""

BOUGHT_TOGETHER_SQL = "WITH " + _GOODS_CTE + """,
held AS (SELECT DISTINCT basket_id, commodity FROM goods WHERE basket_id IS NOT NULL),
single AS (SELECT commodity, count(*) AS n FROM held GROUP BY commodity),
pairs AS (SELECT a.commodity AS a, b.commodity AS b, count(*) AS n
          FROM held a JOIN held b ON a.basket_id = b.basket_id AND a.commodity < b.commodity GROUP BY ALL)
SELECT p.a AS commodity_a, p.b AS commodity_b, p.n AS baskets,
       p.n / (SELECT count(DISTINCT basket_id) FROM held) AS support, p.n / x.n AS confidence_ab, p.n / y.n AS confidence_ba,
       p.n * (SELECT count(DISTINCT basket_id) FROM held) / (x.n * y.n) AS lift
FROM pairs p JOIN single x ON x.commodity = p.a JOIN single y ON y.commodity = p.b
"""

RESTOCK_REMINDERS_SQL = "WITH " + _GOODS_CTE + """,
spans AS (SELECT household_key, commodity, count(DISTINCT day) AS purchase_days, min(day) AS first_day, max(day) AS last_day
          FROM goods GROUP BY ALL HAVING count(DISTINCT day) >= 2),
due AS (SELECT *, (last_day - first_day) / (purchase_days - 1) AS mean_gap_days FROM spans)
SELECT household_key, commodity, purchase_days, last_day, mean_gap_days,
       CAST(floor(last_day + mean_gap_days + 0.5) AS INTEGER) AS due_day,
       CAST(floor(last_day + mean_gap_days + 0.5) - (SELECT max(day) FROM txn_lines) AS INTEGER) AS days_until_due
FROM due
"""

COUPON_ALLOCATION_SQL = "WITH " + PARTICIPATION_CTE + """,
sent AS (SELECT household_key, campaign_id, start_day FROM part WHERE campaign_type = 'TypeA'),
covered AS (SELECT DISTINCT campaign AS campaign_id, CAST(trim(coupon_upc) AS BIGINT) AS coupon_upc, product_id FROM coupon_pool
            WHERE regexp_full_match(trim(coupon_upc), '[0-9]+') AND product_id IN (SELECT product_id FROM product_catalog)),
sold AS (SELECT c.campaign_id, c.coupon_upc, coalesce(sum(t.sales_value), 0) AS overall
         FROM covered c JOIN (SELECT DISTINCT campaign_id, start_day FROM sent) s ON s.campaign_id = c.campaign_id
         LEFT JOIN txn_lines t ON t.product_id = c.product_id AND t.day < s.start_day GROUP BY ALL),
own AS (SELECT s.household_key, s.campaign_id, c.coupon_upc, sum(t.sales_value) AS spend
        FROM sent s JOIN txn_lines t ON t.household_key = s.household_key AND t.day < s.start_day
        JOIN covered c ON c.campaign_id = s.campaign_id AND c.product_id = t.product_id GROUP BY ALL),
ranked AS (SELECT s.household_key, s.campaign_id, o.coupon_upc, coalesce(w.spend, 0) AS household_spend, o.overall AS overall_spend,
                  row_number() OVER (PARTITION BY s.household_key, s.campaign_id
                                     ORDER BY coalesce(w.spend, 0) DESC, o.overall DESC, o.coupon_upc) AS rank
           FROM sent s JOIN sold o ON o.campaign_id = s.campaign_id
           LEFT JOIN own w ON w.household_key = s.household_key AND w.campaign_id = s.campaign_id AND w.coupon_upc = o.coupon_upc)
SELECT household_key, campaign_id, rank, coupon_upc, household_spend, overall_spend FROM ranked WHERE rank <= 16
"""

RECENCY_MOVEMENT_SQL = """
WITH days AS (SELECT DISTINCT household_key, day FROM txn_lines WHERE household_key IS NOT NULL),
absent AS (SELECT w, household_key, 7 * w - max(day) AS now,
                  7 * (w - 1) - max(day) FILTER (WHERE day <= 7 * (w - 1)) AS before
           FROM range(17, 102) weeks(w) JOIN days ON day <= 7 * w GROUP BY w, household_key),
edges AS (SELECT * FROM (VALUES (0, 7, '0-6 days'), (7, 14, '7-13 days'), (14, 30, '14-29 days'), (30, 60, '30-59 days'),
                                (60, 90, '60-89 days'), (90, 9999, '90+ days')) e(low, high, label)),
moves AS (SELECT w, f.label AS from_bucket, t.label AS to_bucket, count(*) AS n
          FROM absent JOIN edges t ON now >= t.low AND now < t.high
          LEFT JOIN edges f ON before >= f.low AND before < f.high GROUP BY ALL)
SELECT w AS week_num, from_bucket, to_bucket, n AS households, n / sum(n) OVER (PARTITION BY w) * 100 AS share_pct FROM moves
"""

REDEMPTION_PURCHASES_SQL = "WITH " + REDEMPTIONS_CTE + """,
red AS (SELECT * RENAME (campaign AS campaign_id) FROM red_rows),
cpn AS (SELECT DISTINCT CAST(trim(c.coupon_upc) AS BIGINT) AS coupon_upc, c.product_id, c.campaign AS campaign_id
        FROM coupon_pool c
        WHERE regexp_full_match(trim(c.coupon_upc), '[0-9]+') AND c.product_id IN (SELECT product_id FROM product_catalog)),
used AS (SELECT r.household_key, r.day, r.coupon_upc, r.campaign_id, t.product_id, sum(t.quantity) AS quantity,
                sum(t.sales_value) AS sales_value,
                sum(abs(coalesce(t.coupon_disc, 0)) + abs(coalesce(t.coupon_match_disc, 0))) AS coupon_discount
         FROM red r JOIN cpn c USING (coupon_upc, campaign_id)
         JOIN txn_lines t ON t.household_key = r.household_key AND t.day = r.day AND t.product_id = c.product_id
         WHERE t.quantity > 0 GROUP BY ALL)
SELECT r.household_key, r.day, r.coupon_upc, r.campaign_id, u.product_id, u.quantity, u.sales_value, u.coupon_discount
FROM red r LEFT JOIN used u USING (household_key, day, coupon_upc, campaign_id)
"""
