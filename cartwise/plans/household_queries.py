"""Named household queries: metrics, favourite categories, RFM, lists and audiences.

Each function takes ``(spark, folder)``.  SQL constants state the same result
for DuckDB over views named like the raw tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwise.functions.columns import round_half_up
from cartwise.functions.geo import FIVE_MILES_M
from cartwise.functions.ranking import with_group_position
from cartwise.operators import audiences as au
from cartwise.operators import households as hh
from cartwise.plans.common import Workspace


def household_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Spend, trips, basket value, cadence, absence and redemption rate per shopping household."""
    return Workspace(spark, folder, read_once=True).metrics


def preferred_categories(spark: SparkSession, folder: str) -> DataFrame:
    """Each household's top five (department, commodity) pairs by spend."""
    return Workspace(spark, folder).preferred


def recent_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Each household's ten most recent lines."""
    return Workspace(spark, folder).recent


def home_store(spark: SparkSession, folder: str) -> DataFrame:
    """Home store of every known household with its map point."""
    return Workspace(spark, folder).home


def spend_buckets(spark: SparkSession, folder: str) -> DataFrame:
    """Spend quintiles by rank-based quantile cut and by NTILE."""
    return hh.spend_buckets(Workspace(spark, folder, read_once=True).metrics)


def rfm_segments(spark: SparkSession, folder: str) -> DataFrame:
    """R, F, M scores, code and segment per shopping household."""
    return Workspace(spark, folder, read_once=True).segments


def rfm_segment_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Size and mean behaviour per RFM segment."""
    w = Workspace(spark, folder)
    return au.segment_profile(w.metrics, w.segments)


def segment_drift(spark: SparkSession, folder: str) -> DataFrame:
    """RFM segment shares against expected shares."""
    return au.segment_drift(Workspace(spark, folder, read_once=True).segments)


def top_spenders(spark: SparkSession, folder: str) -> DataFrame:
    """Ten highest-spending households with their favourite commodity."""
    w = Workspace(spark, folder, read_once=True)
    top = au.ranked_top(w.metrics.where(F.col("lifetime_spend") > 0),
                        [F.col("lifetime_spend").desc(), F.col("household_key")], 10)
    fav = w.preferred.where(F.col("rank") == 1).select("household_key", F.col("commodity").alias("_c"))
    return (top.join(fav, "household_key", "left")
            .select("rank", "household_key", "lifetime_spend", "total_trips", "avg_basket_value",
                    F.coalesce("_c", F.lit("-")).alias("top_commodity")))


def overdue_households(spark: SparkSession, folder: str, days: int = 30) -> DataFrame:
    """Count of households absent `days` or more and the ten longest absent."""
    m = Workspace(spark, folder).universe_metrics.where(F.col("days_since_last_purchase") >= days)
    top = au.ranked_top(m, [F.col("days_since_last_purchase").desc(), F.col("household_key")], 10)
    count = m.agg(F.count(F.lit(1)).alias("overdue_count"))
    return top.crossJoin(count).select("rank", "household_key", "days_since_last_purchase", "lifetime_spend",
                                       "total_trips", "overdue_count")


def recency_buckets(spark: SparkSession, folder: str) -> DataFrame:
    """Households and revenue share per recency bucket."""
    return au.recency_buckets(Workspace(spark, folder, read_once=True).universe_metrics)


def category_popularity(spark: SparkSession, folder: str, k: int = 15) -> DataFrame:
    """Most common preferred (department, commodity) pairs."""
    pc = Workspace(spark, folder).preferred
    per = pc.groupBy("department", "commodity").agg(F.count(F.lit(1)).alias("household_count"),
                                                    F.avg("spend_share").alias("avg_spend_share"))
    top = au.ranked_top(per, [F.col("household_count").desc(), F.col("department").asc_nulls_last(),
                              F.col("commodity").asc_nulls_last()], k)
    return top.select("rank", "department", "commodity", "household_count", "avg_spend_share")


def value_risk_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Value tier by at-risk status: counts and mean behaviour."""
    return au.value_risk_matrix(Workspace(spark, folder, read_once=True).metrics)


def priority_retention(spark: SparkSession, folder: str) -> DataFrame:
    """High and Mid value households absent 30 days or more."""
    return au.priority_retention(Workspace(spark, folder, read_once=True).metrics)


def high_value_lapsed(spark: SparkSession, folder: str, days: int = 30, spend: float = 3000,
                      k: int = 20) -> DataFrame:
    """Top spenders among long-absent households, with segment and campaign count."""
    w = Workspace(spark, folder)
    m = (w.metrics.where((F.col("days_since_last_purchase") >= days) & (F.col("lifetime_spend") >= spend))
         .join(w.segments.select("household_key", "rfm_segment"), "household_key", "left"))
    m = au.campaign_counts(m, w.participation)
    top = au.ranked_top(m, [F.col("lifetime_spend").desc(), F.col("household_key")], k)
    return top.select("rank", "household_key", "rfm_segment", "lifetime_spend", "days_since_last_purchase",
                      "avg_basket_value", "n_campaigns")


def lapsed_by_segment(spark: SparkSession, folder: str, segment: str | None = None, days: int = 30,
                      spend: float = 3000) -> DataFrame:
    """Every long-absent household of high spend, ranked within its RFM segment (one segment, if asked)."""
    w = Workspace(spark, folder)
    m = (w.metrics.where((F.col("days_since_last_purchase") >= days) & (F.col("lifetime_spend") >= spend))
         .join(w.segments.select("household_key", "rfm_segment"), "household_key"))
    if segment is not None:
        m = m.where(F.col("rfm_segment") == segment)
    m = m.withColumn("_spend", -F.col("lifetime_spend"))
    ranked = with_group_position(au.campaign_counts(m, w.participation), "rfm_segment", ["_spend", "household_key"])
    first = w.preferred.where(F.col("rank") == 1).select("household_key", F.col("commodity").alias("top_commodity"))
    return ranked.join(first, "household_key", "left").select(
        "household_key", "rfm_segment", F.col("pos").cast("int").alias("rank_in_segment"), "lifetime_spend", "total_trips",
        "days_since_last_purchase", "top_commodity", "n_campaigns")


def household_weekly_cadence(spark: SparkSession, folder: str) -> DataFrame:
    """Per household, how regularly it shopped over the steady state."""
    return hh.shopping_cadence(Workspace(spark, folder).tx)


def campaigns_per_segment(spark: SparkSession, folder: str) -> DataFrame:
    """Mean campaigns and spend per RFM segment over every known household."""
    w = Workspace(spark, folder)
    u = (w.universe_metrics.select("household_key", "lifetime_spend")
         .join(w.segments.select("household_key", "rfm_segment"), "household_key", "left")
         .withColumn("rfm_segment", F.coalesce("rfm_segment", F.lit("No activity"))))
    u = au.campaign_counts(u, w.participation)
    return u.groupBy("rfm_segment").agg(F.count(F.lit(1)).alias("n"),
                                        round_half_up(F.avg("n_campaigns"), 2).alias("avg_campaigns"),
                                        round_half_up(F.avg("lifetime_spend"), 2).alias("avg_spend"))


def store_catchment(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """Home stores by households served, with mean spend and Champions."""
    w = Workspace(spark, folder)
    u = (w.home.select("household_key", "store_id")
         .join(w.universe_metrics.select("household_key", "lifetime_spend"), "household_key")
         .join(w.segments.select("household_key", "rfm_segment"), "household_key", "left"))
    per = u.groupBy("store_id").agg(F.count(F.lit(1)).alias("n_households"),
                                    round_half_up(F.avg("lifetime_spend"), 0).alias("avg_lifetime_spend"),
                                    F.count_if(F.col("rfm_segment") == "Champions").alias("champions"))
    top = au.ranked_top(per, [F.col("n_households").desc(), F.col("store_id")], k)
    return top.select("rank", "store_id", "n_households", "avg_lifetime_spend", "champions")


def targeting_gap(spark: SparkSession, folder: str) -> DataFrame:
    """Campaign reach of the Other segment against the rest of the cohort."""
    w = Workspace(spark, folder)
    counts = au.campaign_counts(w.cohort, w.participation)
    return au.targeting_gap(w.segments, counts)


def _local(w: Workspace) -> DataFrame:
    return au.within_radius(w.home, au.target_point(w.t.store_locations), FIVE_MILES_M)


def households_within_radius(spark: SparkSession, folder: str) -> DataFrame:
    """Households whose home store is within five miles of the target store."""
    return _local(Workspace(spark, folder))


def nearest_households(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """Ten households closest to the target store within five miles."""
    top = au.ranked_top(_local(Workspace(spark, folder)), [F.col("distance_m"), F.col("household_key")], k)
    return top.select("rank", "household_key", "store_id", au.miles(F.col("distance_m")).alias("distance_miles"))


def local_overdue(spark: SparkSession, folder: str, days: int = 20, spend: float = 500,
                  k: int = 10) -> DataFrame:
    """Valuable, absent households near the target store: count and the ten closest."""
    w = Workspace(spark, folder)
    kept = (_local(w).join(w.metrics, "household_key")
            .where((F.col("days_since_last_purchase") >= days) & (F.col("lifetime_spend") > spend)))
    top = au.ranked_top(kept, [F.col("distance_m"), F.col("household_key")], k)
    count = kept.agg(F.count(F.lit(1)).alias("matches"))
    return top.crossJoin(count).select(
        "rank", "household_key", "store_id", au.miles(F.col("distance_m")).alias("distance_miles"),
        "days_since_last_purchase", "lifetime_spend", "matches")


def audience_sizes(spark: SparkSession, folder: str) -> DataFrame:
    """Win-back, loyalty, upsell and lapsed-loyal audience sizes."""
    w = Workspace(spark, folder)
    return au.audience_sizes(w.metrics, w.segments, _local(w))


# --- The same results as DuckDB SQL over the raw tables ---

REDEMPTIONS_CTE = """
red_rows AS (
  SELECT DISTINCT household_key, day, CAST(trim(coupon_upc) AS BIGINT) AS coupon_upc, campaign
  FROM coupon_redemptions
  WHERE household_key IS NOT NULL AND day IS NOT NULL AND campaign IS NOT NULL
    AND regexp_full_match(trim(coupon_upc), '[0-9]+'))
"""

HOUSEHOLD_METRICS_CTE = REDEMPTIONS_CTE + """,
red AS (SELECT household_key, count(*) AS n FROM red_rows GROUP BY household_key),
mx AS (SELECT max(day) AS d FROM txn_lines),
act AS (SELECT household_key, sum(sales_value) AS spend, count(DISTINCT basket_id) AS trips,
               count(DISTINCT day) AS ddays, min(day) AS fd, max(day) AS ld
        FROM txn_lines GROUP BY household_key),
hm AS (
  SELECT a.household_key,
         CAST(round(a.spend, 2) AS DOUBLE) AS lifetime_spend,
         a.trips AS total_trips,
         CAST(round(CAST(a.spend / a.trips AS DECIMAL(38,10)), 2) AS DOUBLE) AS avg_basket_value,
         CASE WHEN a.ddays <= 1 THEN 0.0
              ELSE CAST(round(CAST((a.ld - a.fd) / (a.ddays - 1) AS DECIMAL(38,10)), 1) AS DOUBLE) END
           AS avg_inter_purchase_days,
         CAST(mx.d - a.ld AS INTEGER) AS days_since_last_purchase,
         CAST(round(CAST(coalesce(r.n, 0) / a.trips AS DECIMAL(38,10)), 4) AS DOUBLE) AS coupon_redemption_rate,
         a.ddays AS distinct_days, coalesce(r.n, 0) AS n_redemptions
  FROM act a CROSS JOIN mx LEFT JOIN red r ON a.household_key = r.household_key)
"""

RFM_CTE = HOUSEHOLD_METRICS_CTE + """,
rk AS (
  SELECT household_key, count(*) OVER () AS n,
         row_number() OVER (ORDER BY days_since_last_purchase, household_key) AS rr,
         row_number() OVER (ORDER BY total_trips, household_key) AS rf,
         row_number() OVER (ORDER BY lifetime_spend, household_key) AS rm
  FROM hm),
sc AS (
  SELECT household_key,
         CAST(6 - CASE WHEN n = 1 THEN 1 ELSE greatest(1, ((rr - 1) * 5 + n - 2) // (n - 1)) END AS INTEGER) AS R,
         CAST(CASE WHEN n = 1 THEN 1 ELSE greatest(1, ((rf - 1) * 5 + n - 2) // (n - 1)) END AS INTEGER) AS F,
         CAST(CASE WHEN n = 1 THEN 1 ELSE greatest(1, ((rm - 1) * 5 + n - 2) // (n - 1)) END AS INTEGER) AS M
  FROM rk),
rfm AS (
  SELECT household_key, R, F, M, CAST(R AS VARCHAR) || CAST(F AS VARCHAR) || CAST(M AS VARCHAR) AS rfm_code,
         CASE WHEN R >= 4 AND F >= 4 AND M >= 4 THEN 'Champions'
              WHEN R >= 3 AND F >= 4 THEN 'Loyal'
              WHEN R >= 3 AND F >= 2 AND M >= 3 THEN 'Potential'
              WHEN R <= 2 AND F >= 3 THEN 'At Risk'
              WHEN R >= 4 AND F <= 2 THEN 'New'
              ELSE 'Other' END AS rfm_segment
  FROM sc)
"""

UNIVERSE_CTE = """
uni AS (SELECT household_key FROM txn_lines UNION SELECT household_key FROM hh_demographics)
"""

ASSIGNMENTS_CTE = UNIVERSE_CTE + """,
camp AS (SELECT DISTINCT campaign AS campaign_id, description AS campaign_type, start_day, end_day FROM campaign_desc),
asg AS (SELECT DISTINCT m.household_key, m.campaign AS campaign_id FROM campaign_members m
        WHERE m.campaign IN (SELECT campaign_id FROM camp) AND m.household_key IN (SELECT household_key FROM uni)),
ncamp AS (SELECT household_key, count(DISTINCT campaign_id) AS n_campaigns FROM asg GROUP BY household_key)
"""

HOME_STORE_CTE = """
recent AS (
  SELECT household_key, store_id,
         row_number() OVER (PARTITION BY household_key ORDER BY day DESC NULLS LAST, basket_id DESC NULLS LAST,
           sales_value DESC NULLS LAST, quantity DESC NULLS LAST, retail_disc DESC NULLS LAST,
           coupon_disc DESC NULLS LAST, store_id DESC NULLS LAST) AS rk
  FROM txn_lines),
home AS (
  SELECT u.household_key,
         CAST(CASE WHEN s.store_id IS NOT NULL THEN s.store_id ELSE 367 END AS BIGINT) AS store_id
  FROM uni u LEFT JOIN recent r ON u.household_key = r.household_key AND r.rk = 1
  LEFT JOIN store_locations s ON r.store_id = s.store_id),
home_loc AS (
  SELECT h.household_key, h.store_id, s.latitude AS lat, s.longitude AS lon
  FROM home h LEFT JOIN store_locations s ON h.store_id = s.store_id),
tp AS (SELECT latitude AS t_lat, longitude AS t_lon FROM store_locations
       WHERE latitude IS NOT NULL AND longitude IS NOT NULL ORDER BY store_id LIMIT 1),
loc AS (
  SELECT household_key, store_id,
         2 * 6378137.0 * asin(sqrt(pow(sin(radians(lat - t_lat) / 2), 2)
           + cos(radians(t_lat)) * cos(radians(lat)) * pow(sin(radians(lon - t_lon) / 2), 2))) AS distance_m
  FROM home_loc, tp WHERE lat IS NOT NULL AND lon IS NOT NULL),
local_hh AS (SELECT * FROM loc WHERE distance_m <= 8046.72)
"""

HOUSEHOLD_METRICS_SQL = "WITH " + HOUSEHOLD_METRICS_CTE + """
SELECT household_key, lifetime_spend, total_trips, avg_basket_value, avg_inter_purchase_days,
       days_since_last_purchase, coupon_redemption_rate FROM hm
"""

PREFERRED_CATEGORIES_CTE = """
pl AS (SELECT t.household_key, nullif(trim(p.department), '') AS department, p.commodity_desc AS commodity,
              t.sales_value
       FROM txn_lines t JOIN product_catalog p ON t.product_id = p.product_id),
pg AS (SELECT household_key, department, commodity, sum(sales_value) AS spend FROM pl
       GROUP BY household_key, department, commodity),
pr AS (SELECT *, sum(spend) OVER (PARTITION BY household_key) AS hs,
              row_number() OVER (PARTITION BY household_key ORDER BY spend DESC, department ASC NULLS LAST,
                                 commodity ASC NULLS LAST) AS rk
       FROM pg),
pc AS (SELECT household_key, CAST(rk AS INTEGER) AS rank, department, commodity,
              CASE WHEN hs = 0 THEN NULL
                   ELSE CAST(round(CAST(CAST(spend AS DOUBLE) / CAST(hs AS DOUBLE) AS DECIMAL(38,10)), 4) AS DOUBLE)
              END AS spend_share
       FROM pr WHERE rk <= 5)
"""

PREFERRED_CATEGORIES_SQL = "WITH " + PREFERRED_CATEGORIES_CTE + " SELECT * FROM pc"

RECENT_LINES_SQL = """
WITH r AS (
  SELECT *, row_number() OVER (PARTITION BY household_key ORDER BY day DESC NULLS LAST, basket_id DESC NULLS LAST,
           sales_value DESC NULLS LAST, quantity DESC NULLS LAST, retail_disc DESC NULLS LAST,
           coupon_disc DESC NULLS LAST, store_id DESC NULLS LAST) AS rk
  FROM txn_lines)
SELECT household_key, CAST(rk AS INTEGER) AS rank, basket_id, day, sales_value, quantity, retail_disc, coupon_disc,
       store_id
FROM r WHERE rk <= 10
"""

HOME_STORE_SQL = "WITH " + UNIVERSE_CTE + "," + HOME_STORE_CTE + """
SELECT household_key, store_id,
       CASE WHEN lat IS NOT NULL AND lon IS NOT NULL
            THEN {'type': 'Point', 'coordinates': [lon, lat]} END AS location
FROM home_loc
"""

SPEND_BUCKETS_SQL = "WITH " + HOUSEHOLD_METRICS_CTE + """,
r AS (SELECT household_key, lifetime_spend,
             row_number() OVER (ORDER BY lifetime_spend, household_key) AS rn, count(*) OVER () AS n FROM hm)
SELECT household_key, lifetime_spend,
       CAST(CASE WHEN n = 1 THEN 1 ELSE greatest(1, ((rn - 1) * 5 + n - 2) // (n - 1)) END AS INTEGER) AS qcut_bucket,
       CAST(ntile(5) OVER (ORDER BY lifetime_spend, household_key) AS INTEGER) AS ntile_bucket
FROM r
"""

RFM_SEGMENTS_SQL = "WITH " + RFM_CTE + " SELECT household_key, R, F, M, rfm_code, rfm_segment FROM rfm"

RFM_SEGMENT_PROFILE_SQL = "WITH " + RFM_CTE + """
SELECT rfm_segment, count(*) AS households, count(*) / sum(count(*)) OVER () * 100 AS pct,
       avg(lifetime_spend) AS avg_spend, avg(total_trips) AS avg_trips,
       avg(days_since_last_purchase) AS avg_days_absent, avg(avg_basket_value) AS avg_basket,
       avg(R) AS avg_R, avg(F) AS avg_F, avg(M) AS avg_M
FROM hm JOIN rfm USING (household_key) GROUP BY rfm_segment
"""

SEGMENT_DRIFT_SQL = "WITH " + RFM_CTE + """,
e(rfm_segment, expected_pct) AS (VALUES ('Champions', 21.5), ('Loyal', 12.1), ('Potential', 13.2),
                                        ('At Risk', 7.3), ('New', 0.2), ('Other', 45.7)),
c AS (SELECT rfm_segment, count(*) AS households FROM rfm GROUP BY rfm_segment),
t AS (SELECT count(*) AS n FROM rfm),
j AS (SELECT e.rfm_segment, coalesce(c.households, 0) AS households,
             coalesce(coalesce(c.households, 0) / t.n * 100, 0.0) AS share_pct, CAST(e.expected_pct AS DOUBLE) AS expected_pct
      FROM e LEFT JOIN c ON e.rfm_segment = c.rfm_segment CROSS JOIN t)
SELECT rfm_segment, households, share_pct, expected_pct, share_pct - expected_pct AS delta,
       abs(share_pct - expected_pct) > 5 AS flagged
FROM j
"""

TOP_SPENDERS_SQL = "WITH " + HOUSEHOLD_METRICS_CTE + "," + PREFERRED_CATEGORIES_CTE + """,
r AS (SELECT *, row_number() OVER (ORDER BY lifetime_spend DESC, household_key) AS rk FROM hm WHERE lifetime_spend > 0)
SELECT CAST(r.rk AS INTEGER) AS rank, r.household_key, r.lifetime_spend, r.total_trips, r.avg_basket_value,
       coalesce(pc.commodity, '-') AS top_commodity
FROM r LEFT JOIN pc ON r.household_key = pc.household_key AND pc.rank = 1
WHERE r.rk <= 10
"""

_UNIVERSE_METRICS_CTE = HOUSEHOLD_METRICS_CTE + "," + UNIVERSE_CTE + """,
um AS (SELECT u.household_key, coalesce(hm.lifetime_spend, 0.0) AS lifetime_spend,
              coalesce(hm.total_trips, 0) AS total_trips,
              coalesce(hm.days_since_last_purchase, 0) AS days_since_last_purchase
       FROM uni u LEFT JOIN hm ON u.household_key = hm.household_key)
"""

OVERDUE_HOUSEHOLDS_SQL = "WITH " + _UNIVERSE_METRICS_CTE + """,
o AS (SELECT * FROM um WHERE days_since_last_purchase >= 30),
r AS (SELECT *, row_number() OVER (ORDER BY days_since_last_purchase DESC, household_key) AS rk,
             count(*) OVER () AS overdue_count FROM o)
SELECT CAST(rk AS INTEGER) AS rank, household_key, days_since_last_purchase, lifetime_spend, total_trips,
       overdue_count
FROM r WHERE rk <= 10
"""

RECENCY_BUCKETS_SQL = "WITH " + _UNIVERSE_METRICS_CTE + """,
b AS (SELECT *, CASE WHEN days_since_last_purchase >= 0 AND days_since_last_purchase < 7 THEN '0-6 days'
                     WHEN days_since_last_purchase >= 7 AND days_since_last_purchase < 14 THEN '7-13 days'
                     WHEN days_since_last_purchase >= 14 AND days_since_last_purchase < 30 THEN '14-29 days'
                     WHEN days_since_last_purchase >= 30 AND days_since_last_purchase < 60 THEN '30-59 days'
                     WHEN days_since_last_purchase >= 60 AND days_since_last_purchase < 90 THEN '60-89 days'
                     WHEN days_since_last_purchase >= 90 AND days_since_last_purchase < 9999 THEN '90+ days'
                     ELSE 'Unknown' END AS bucket FROM um)
SELECT bucket, count(*) AS households, avg(lifetime_spend) AS avg_spend, avg(total_trips) AS avg_trips,
       sum(lifetime_spend) AS total_spend, sum(lifetime_spend) / sum(sum(lifetime_spend)) OVER () * 100 AS revenue_pct
FROM b GROUP BY bucket
"""

CATEGORY_POPULARITY_SQL = "WITH " + PREFERRED_CATEGORIES_CTE + """,
g AS (SELECT department, commodity, count(*) AS household_count, avg(spend_share) AS avg_spend_share
      FROM pc GROUP BY department, commodity),
r AS (SELECT *, row_number() OVER (ORDER BY household_count DESC, department ASC NULLS LAST,
                                   commodity ASC NULLS LAST) AS rk FROM g)
SELECT CAST(rk AS INTEGER) AS rank, department, commodity, household_count, avg_spend_share FROM r WHERE rk <= 15
"""

_TIERS_CTE = HOUSEHOLD_METRICS_CTE + """,
tiers AS (SELECT *, CASE ntile(3) OVER (ORDER BY lifetime_spend DESC, household_key)
                     WHEN 1 THEN 'High Value' WHEN 2 THEN 'Mid Value' ELSE 'Low Value' END AS clv_tier FROM hm)
"""

VALUE_RISK_MATRIX_SQL = "WITH " + _TIERS_CTE + """
SELECT clv_tier, CASE WHEN days_since_last_purchase >= 30 THEN 'At Risk' ELSE 'Active' END AS risk_status,
       count(*) AS n_households,
       CAST(round(CAST(avg(lifetime_spend) AS DECIMAL(38,10)), 0) AS DOUBLE) AS avg_lifetime_spend,
       CAST(round(CAST(avg(total_trips) AS DECIMAL(38,10)), 1) AS DOUBLE) AS avg_trips,
       CAST(round(CAST(avg(avg_basket_value) AS DECIMAL(38,10)), 2) AS DOUBLE) AS avg_basket,
       CAST(round(CAST(avg(days_since_last_purchase) AS DECIMAL(38,10)), 1) AS DOUBLE) AS avg_days_absent
FROM tiers GROUP BY 1, 2
"""

PRIORITY_RETENTION_SQL = "WITH " + _TIERS_CTE + """
SELECT household_key, clv_tier, lifetime_spend, total_trips, avg_basket_value AS avg_basket,
       days_since_last_purchase AS days_since_last
FROM tiers WHERE clv_tier IN ('High Value', 'Mid Value') AND days_since_last_purchase >= 30
"""

HIGH_VALUE_LAPSED_SQL = "WITH " + RFM_CTE + "," + ASSIGNMENTS_CTE + """,
k AS (SELECT hm.*, rfm.rfm_segment, coalesce(nc.n_campaigns, 0) AS n_campaigns
      FROM hm LEFT JOIN rfm ON hm.household_key = rfm.household_key
      LEFT JOIN ncamp nc ON hm.household_key = nc.household_key
      WHERE days_since_last_purchase >= 30 AND lifetime_spend >= 3000),
r AS (SELECT *, row_number() OVER (ORDER BY lifetime_spend DESC, household_key) AS rk FROM k)
SELECT CAST(rk AS INTEGER) AS rank, household_key, rfm_segment, lifetime_spend, days_since_last_purchase,
       avg_basket_value, n_campaigns
FROM r WHERE rk <= 20
"""

CAMPAIGNS_PER_SEGMENT_SQL = "WITH " + RFM_CTE + "," + ASSIGNMENTS_CTE + """
SELECT coalesce(rfm.rfm_segment, 'No activity') AS rfm_segment, count(*) AS n,
       CAST(round(CAST(avg(coalesce(nc.n_campaigns, 0)) AS DECIMAL(38,10)), 2) AS DOUBLE) AS avg_campaigns,
       CAST(round(CAST(avg(coalesce(hm.lifetime_spend, 0.0)) AS DECIMAL(38,10)), 2) AS DOUBLE) AS avg_spend
FROM uni u LEFT JOIN hm ON u.household_key = hm.household_key
LEFT JOIN rfm ON u.household_key = rfm.household_key
LEFT JOIN ncamp nc ON u.household_key = nc.household_key
GROUP BY 1
"""

STORE_CATCHMENT_SQL = "WITH " + RFM_CTE + "," + UNIVERSE_CTE + "," + HOME_STORE_CTE + """,
g AS (SELECT h.store_id, count(*) AS n_households,
             CAST(round(CAST(avg(coalesce(hm.lifetime_spend, 0.0)) AS DECIMAL(38,10)), 0) AS DOUBLE) AS avg_lifetime_spend,
             count(*) FILTER (WHERE rfm.rfm_segment = 'Champions') AS champions
      FROM home h LEFT JOIN hm ON h.household_key = hm.household_key
      LEFT JOIN rfm ON h.household_key = rfm.household_key GROUP BY h.store_id),
r AS (SELECT *, row_number() OVER (ORDER BY n_households DESC, store_id) AS rk FROM g)
SELECT CAST(rk AS INTEGER) AS rank, store_id, n_households, avg_lifetime_spend, champions FROM r WHERE rk <= 10
"""

TARGETING_GAP_SQL = "WITH " + RFM_CTE + "," + ASSIGNMENTS_CTE + """,
j AS (SELECT CASE WHEN rfm.rfm_segment = 'Other' THEN 'Other' ELSE 'Non-Other' END AS segment_group,
             coalesce(nc.n_campaigns, 0) AS n
      FROM rfm LEFT JOIN ncamp nc ON rfm.household_key = nc.household_key)
SELECT segment_group, count(*) AS households,
       CAST(round(CAST(avg(CASE WHEN n > 0 THEN 1.0 ELSE 0.0 END) * 100 AS DECIMAL(38,10)), 1) AS DOUBLE)
         AS pct_any_campaign,
       avg(n) AS avg_campaigns, median(CAST(n AS DOUBLE)) AS median_campaigns,
       CAST(round(CAST(avg(CASE WHEN n >= 5 THEN 1.0 ELSE 0.0 END) * 100 AS DECIMAL(38,10)), 1) AS DOUBLE) AS pct_5plus
FROM j GROUP BY segment_group
"""

HOUSEHOLDS_WITHIN_RADIUS_SQL = "WITH " + UNIVERSE_CTE + "," + HOME_STORE_CTE + """
SELECT household_key, store_id, distance_m FROM local_hh
"""

NEAREST_HOUSEHOLDS_SQL = "WITH " + UNIVERSE_CTE + "," + HOME_STORE_CTE + """,
r AS (SELECT *, row_number() OVER (ORDER BY distance_m, household_key) AS rk FROM local_hh)
SELECT CAST(rk AS INTEGER) AS rank, household_key, store_id,
       CAST(round(CAST(distance_m / 1609.34 AS DECIMAL(38,10)), 2) AS DOUBLE) AS distance_miles
FROM r WHERE rk <= 10
"""

LOCAL_OVERDUE_SQL = "WITH " + HOUSEHOLD_METRICS_CTE + "," + UNIVERSE_CTE + "," + HOME_STORE_CTE + """,
k AS (SELECT l.*, hm.days_since_last_purchase, hm.lifetime_spend FROM local_hh l
      JOIN hm ON l.household_key = hm.household_key
      WHERE hm.days_since_last_purchase >= 20 AND hm.lifetime_spend > 500),
r AS (SELECT *, row_number() OVER (ORDER BY distance_m, household_key) AS rk, count(*) OVER () AS matches FROM k)
SELECT CAST(rk AS INTEGER) AS rank, household_key, store_id,
       CAST(round(CAST(distance_m / 1609.34 AS DECIMAL(38,10)), 2) AS DOUBLE) AS distance_miles,
       days_since_last_purchase, lifetime_spend, matches
FROM r WHERE rk <= 10
"""

AUDIENCE_SIZES_SQL = "WITH " + RFM_CTE + "," + UNIVERSE_CTE + "," + HOME_STORE_CTE + """,
med AS (SELECT median(lifetime_spend) AS m FROM hm),
j AS (SELECT hm.*, rfm.rfm_segment, l.household_key IS NOT NULL AS is_local, med.m
      FROM hm JOIN rfm ON hm.household_key = rfm.household_key
      LEFT JOIN local_hh l ON hm.household_key = l.household_key CROSS JOIN med),
a AS (
  SELECT 'Win-back' AS audience, * FROM j WHERE rfm_segment = 'At Risk' AND is_local AND days_since_last_purchase >= 30
  UNION ALL SELECT 'Loyalty Reward', * FROM j WHERE rfm_segment = 'Champions' AND is_local AND lifetime_spend >= m
  UNION ALL SELECT 'Basket Upsell', * FROM j
    WHERE rfm_segment = 'Potential' AND days_since_last_purchase <= 14 AND avg_basket_value < 20
  UNION ALL SELECT 'Lapsed Loyal', * FROM j WHERE rfm_segment = 'Loyal' AND days_since_last_purchase >= 14),
names(audience) AS (VALUES ('Win-back'), ('Loyalty Reward'), ('Basket Upsell'), ('Lapsed Loyal'))
SELECT n.audience, count(a.household_key) AS size, avg(a.lifetime_spend) AS avg_spend,
       avg(a.days_since_last_purchase) AS avg_days_absent, avg(a.total_trips) AS avg_trips
FROM names n LEFT JOIN a ON n.audience = a.audience GROUP BY n.audience
"""

LAPSED_BY_SEGMENT_SQL = "WITH " + RFM_CTE + "," + ASSIGNMENTS_CTE + "," + PREFERRED_CATEGORIES_CTE + """
SELECT h.household_key, r.rfm_segment,
       CAST(row_number() OVER (PARTITION BY r.rfm_segment ORDER BY h.lifetime_spend DESC, h.household_key) AS INTEGER)
         AS rank_in_segment,
       h.lifetime_spend, h.total_trips, h.days_since_last_purchase, p.commodity AS top_commodity,
       coalesce(nc.n_campaigns, 0) AS n_campaigns
FROM hm h JOIN rfm r ON h.household_key = r.household_key LEFT JOIN ncamp nc ON h.household_key = nc.household_key
LEFT JOIN (SELECT household_key, commodity FROM pc WHERE rank = 1) p ON h.household_key = p.household_key
WHERE h.days_since_last_purchase >= 30 AND h.lifetime_spend >= 3000
"""

HOUSEHOLD_WEEKLY_CADENCE_SQL = """
WITH d AS (SELECT DISTINCT household_key, day FROM txn_lines WHERE (day + 6) // 7 BETWEEN 17 AND 101),
g AS (SELECT household_key, day - lag(day) OVER (PARTITION BY household_key ORDER BY day) AS gap FROM d)
SELECT household_key, count(*) AS shopping_days, avg(gap) AS mean_gap_days, stddev_samp(gap) AS stddev_gap_days
FROM g GROUP BY 1
"""
