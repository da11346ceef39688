"""Named load jobs and profile queries.

Load jobs (campaign_ingest, star_build, context_build, profile_build,
rfm_enrichment) write versioned tables through a TableStore rooted under the
session's table folder, one namespace per input folder, and return what they
wrote.  The profile queries compute profiles in-plan.
"""

from __future__ import annotations

import hashlib
import os
import re

from pyspark.sql import DataFrame, SparkSession

from cartwise.functions.ranking import materialize
from cartwise.operators import campaigns as cp
from cartwise.operators import households as hh
from cartwise.operators import metrics_mart as mm
from cartwise.operators import profiles as pf
from cartwise.operators import trends
from cartwise.plans import spend_trends
from cartwise.plans.campaign_queries import EXPOSURE_BY_QUINTILE_SQL, PARTICIPATION_CTE
from cartwise.plans.common import Workspace
from cartwise.plans.household_queries import (
    HOME_STORE_CTE, HOUSEHOLD_METRICS_CTE, PREFERRED_CATEGORIES_CTE, RFM_CTE, UNIVERSE_CTE,
)
from cartwise.sources import campaign_files as cf
from cartwise.sources import ingest
from cartwise.sources.store import TableStore, tables_root
from cartwise.sources.tables import Tables


def store_for(spark: SparkSession, folder: str) -> TableStore:
    """The table store for results derived from one input folder, named by its whole path."""
    folder = folder.rstrip("/")
    name = re.sub(r"[^A-Za-z0-9_.-]", "_", os.path.basename(folder) or "default")
    return TableStore(spark, f"{tables_root(spark)}/{name}-{hashlib.sha256(folder.encode()).hexdigest()[:12]}")


def campaign_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Load the campaign and coupon files; one row per written table with rows read and kept."""
    return ingest.campaign_ingest(spark, Tables(spark, folder), store_for(spark, folder))


def star_build(spark: SparkSession, folder: str) -> DataFrame:
    """Write the transaction fact and its dimensions; return the fact."""
    return ingest.star_build(spark, Tables(spark, folder), store_for(spark, folder))


def context_build(spark: SparkSession, folder: str) -> DataFrame:
    """Write the calendar, weekly price indices and daily weather; return the calendar."""
    return ingest.context_build(spark, Tables(spark, folder), store_for(spark, folder))


def campaign_load_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per campaign type: what the campaign load kept."""
    w = Workspace(spark, folder)
    return ingest.campaign_load_summary(w.campaigns, w.assignments, w.coupons, w.redemptions, w.universe)


def profiles(w: Workspace, recent: DataFrame | None = None) -> DataFrame:
    """Nested profiles; ``recent`` is the workspace's recent lines where the caller has written them already."""
    home = w.home if recent is None else hh.home_store(recent, w.universe, w.t.store_locations)
    return pf.build_profiles(w.universe, w.t.hh_demographics, w.metrics, w.preferred, w.recent if recent is None else recent,
                             w.participation, home)


def profile_build(spark: SparkSession, folder: str, w: Workspace | None = None) -> DataFrame:
    """Build and write one nested profile per known household.

    Profiles are range-partitioned and sorted by household key before writing,
    so a lookup by key reads one file and skips row groups by their key range.
    They are written once before that, as finding the ranges reads all keys, and so are
    the recent lines, which also give the home store.
    ``w`` is the folder's workspace where the caller has one.
    """
    w = w or Workspace(spark, folder)
    if w.tx.limit(1).count() == 0:
        raise ValueError("the transaction table is empty; refusing to build profiles")
    built = materialize(pf.stamp(profiles(w, materialize(w.recent)))).repartitionByRange("household_key").sortWithinPartitions("household_key")
    written = store_for(spark, folder).write("household_profiles", built)
    return written.select(*pf.PROFILE_FIELDS)


def _profiles_with_rfm(w: Workspace) -> DataFrame:
    patched, _ = pf.attach_rfm(profiles(w), w.segments)
    return patched


def stored_profiles(spark: SparkSession, folder: str, w: Workspace | None = None) -> DataFrame:
    """The written profile table, built first if it is absent, from ``w`` where the caller has a workspace."""
    store = store_for(spark, folder)
    if not store.exists("household_profiles"):
        profile_build(spark, folder, w)
    return store.read("household_profiles")


def rfm_enrichment(spark: SparkSession, folder: str) -> DataFrame:
    """Write RFM segment and scores into the stored profiles, keeping older labels and all other parts."""
    store, w = store_for(spark, folder), Workspace(spark, folder)
    patched, report = pf.attach_rfm(stored_profiles(spark, folder, w), w.segments)
    store.write("rfm_enrichment_report", report)
    written = store.write("household_profiles", patched)
    return written.select("household_key", "rfm_segment", "rfm_scores", "segments")


def profile_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Profiles against known households, and presence of each profile field."""
    w = Workspace(spark, folder)
    return pf.field_presence(profiles(w), w.universe)


def profile_array_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Fill of the embedded profile arrays."""
    return pf.array_stats(profiles(Workspace(spark, folder)))


def profile_health(spark: SparkSession, folder: str) -> DataFrame:
    """Profiles passing each health check."""
    return pf.profile_health(_profiles_with_rfm(Workspace(spark, folder)))


def segment_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Households per segment label carried in the profiles."""
    return pf.segment_counts(_profiles_with_rfm(Workspace(spark, folder)))


def profile_lookup(spark: SparkSession, folder: str, keys: list[int] | None = None) -> DataFrame:
    """Chosen profiles (default: the three smallest household keys) with three categories and lines.

    The keys filter the raw tables' scans, so only the chosen profiles are built.
    """
    if keys is None:
        first = Workspace(spark, folder).universe.orderBy("household_key").limit(3)
        keys = [row["household_key"] for row in first.collect()]
    w = Workspace(spark, folder, [int(k) for k in keys])
    return pf.lookup(profiles(w), w.universe)


# --- The same results as DuckDB SQL over the raw tables ---

CAMPAIGN_LOAD_SUMMARY_SQL = "WITH " + PARTICIPATION_CTE + """,
cpn AS (SELECT DISTINCT CAST(trim(c.coupon_upc) AS BIGINT) AS coupon_upc, c.product_id, c.campaign AS campaign_id
        FROM coupon_pool c
        WHERE regexp_full_match(trim(c.coupon_upc), '[0-9]+') AND c.product_id IS NOT NULL
          AND c.product_id IN (SELECT product_id FROM product_catalog)),
red AS (SELECT DISTINCT household_key, day, CAST(trim(coupon_upc) AS BIGINT) AS coupon_upc, campaign AS campaign_id
        FROM coupon_redemptions
        WHERE household_key IS NOT NULL AND day IS NOT NULL AND campaign IS NOT NULL
          AND regexp_full_match(trim(coupon_upc), '[0-9]+')),
t AS (SELECT campaign_type, count(DISTINCT campaign_id) AS campaigns FROM camp GROUP BY 1),
h AS (SELECT c.campaign_type, count(DISTINCT a.household_key) AS households FROM asg a JOIN camp c USING (campaign_id)
      GROUP BY 1),
k AS (SELECT c.campaign_type, count(DISTINCT p.coupon_upc) AS coupons, count(DISTINCT p.product_id) AS products
      FROM cpn p JOIN camp c USING (campaign_id) GROUP BY 1),
r AS (SELECT c.campaign_type, count(*) AS redemptions, count(DISTINCT x.household_key) AS redeemers
      FROM red x JOIN camp c USING (campaign_id) GROUP BY 1),
e AS (SELECT count(DISTINCT household_key) AS ex FROM asg),
u AS (SELECT count(*) AS un FROM uni)
SELECT t.campaign_type, t.campaigns, coalesce(h.households, 0) AS households, coalesce(k.coupons, 0) AS coupons,
       coalesce(k.products, 0) AS products, coalesce(r.redemptions, 0) AS redemptions,
       coalesce(r.redeemers, 0) AS redeemers,
       CAST(round(CAST(e.ex / u.un * 100 AS DECIMAL(38,10)), 2) AS DOUBLE) AS exposed_pct
FROM t LEFT JOIN h USING (campaign_type) LEFT JOIN k USING (campaign_type) LEFT JOIN r USING (campaign_type), e, u
"""

CAMPAIGN_INGEST_SQL = "WITH " + PARTICIPATION_CTE + """,
cpn AS (SELECT DISTINCT CAST(trim(c.coupon_upc) AS BIGINT) AS coupon_upc, c.product_id, c.campaign AS campaign_id
        FROM coupon_pool c
        WHERE regexp_full_match(trim(c.coupon_upc), '[0-9]+') AND c.product_id IS NOT NULL
          AND c.product_id IN (SELECT product_id FROM product_catalog)),
red AS (SELECT DISTINCT household_key, day, CAST(trim(coupon_upc) AS BIGINT) AS coupon_upc, campaign AS campaign_id
        FROM coupon_redemptions
        WHERE household_key IS NOT NULL AND day IS NOT NULL AND campaign IS NOT NULL
          AND regexp_full_match(trim(coupon_upc), '[0-9]+')),
fact AS (SELECT r.*, p.product_id FROM red r LEFT JOIN cpn p ON r.coupon_upc = p.coupon_upc AND r.campaign_id = p.campaign_id)
SELECT 'campaigns' AS table_name, (SELECT count(*) FROM campaign_desc) AS rows_in, (SELECT count(*) FROM camp) AS rows_out
UNION ALL SELECT 'assignments', (SELECT count(*) FROM campaign_members), (SELECT count(*) FROM asg)
UNION ALL SELECT 'coupons', (SELECT count(*) FROM coupon_pool), (SELECT count(*) FROM cpn)
UNION ALL SELECT 'redemptions', (SELECT count(*) FROM coupon_redemptions), (SELECT count(*) FROM red)
UNION ALL SELECT 'redemption_fact', (SELECT count(*) FROM red), (SELECT count(*) FROM fact)
"""

CONTEXT_BUILD_SQL = """
SELECT CAST(d AS INTEGER) AS day_int, DATE '2023-01-01' + CAST(d - 1 AS INTEGER) AS calendar_date,
       CAST(year(DATE '2023-01-01' + CAST(d - 1 AS INTEGER)) AS INTEGER) AS year,
       CAST(month(DATE '2023-01-01' + CAST(d - 1 AS INTEGER)) AS INTEGER) AS month,
       CAST(weekofyear(DATE '2023-01-01' + CAST(d - 1 AS INTEGER)) AS INTEGER) AS week_of_year,
       CAST((d + 6) // 7 AS INTEGER) AS week_num, (d + 6) // 7 <= 16 AS is_rampup, (d + 6) // 7 >= 102 AS is_truncation
FROM range(1, 712) t(d)
"""

PROFILES_CTE = RFM_CTE + "," + PARTICIPATION_CTE + "," + PREFERRED_CATEGORIES_CTE + "," + HOME_STORE_CTE + """,
rl AS (SELECT household_key, list({'basket_id': basket_id, 'day': day, 'sales_value': CAST(sales_value AS DOUBLE),
                                   'quantity': quantity, 'retail_disc': CAST(retail_disc AS DOUBLE),
                                   'coupon_disc': CAST(coupon_disc AS DOUBLE), 'store_id': store_id} ORDER BY rk) AS l
       FROM (SELECT *, row_number() OVER (PARTITION BY household_key ORDER BY day DESC NULLS LAST,
               basket_id DESC NULLS LAST, sales_value DESC NULLS LAST, quantity DESC NULLS LAST,
               retail_disc DESC NULLS LAST, coupon_disc DESC NULLS LAST, store_id DESC NULLS LAST) AS rk
             FROM txn_lines) x WHERE rk <= 10 GROUP BY household_key),
pcl AS (SELECT household_key, list({'department': department, 'commodity': commodity, 'spend_share': spend_share}
                                   ORDER BY rank) AS l FROM pc GROUP BY household_key),
acl AS (SELECT household_key, list({'campaign_id': campaign_id, 'campaign_type': campaign_type,
                                    'start_day': start_day, 'end_day': end_day} ORDER BY campaign_id) AS l
        FROM part GROUP BY household_key),
prof AS (
  SELECT 'HH_' || CAST(u.household_key AS VARCHAR) AS doc_id, u.household_key,
         {'classification_1': trim(d.classification_1), 'classification_2': trim(d.classification_2),
          'classification_3': trim(d.classification_3), 'classification_4': trim(d.classification_4),
          'classification_5': trim(d.classification_5), 'classification_6': trim(d.classification_6),
          'classification_7': trim(d.classification_7)} AS demographics,
         {'lifetime_spend': coalesce(hm.lifetime_spend, 0.0), 'avg_basket_value': coalesce(hm.avg_basket_value, 0.0),
          'total_trips': coalesce(hm.total_trips, 0), 'avg_inter_purchase_days': coalesce(hm.avg_inter_purchase_days, 0.0),
          'days_since_last_purchase': coalesce(hm.days_since_last_purchase, 0),
          'coupon_redemption_rate': coalesce(hm.coupon_redemption_rate, 0.0)} AS financial_metrics,
         coalesce(pcl.l, []) AS preferred_categories, coalesce(rl.l, []) AS recent_transactions,
         coalesce(acl.l, []) AS active_campaigns,
         {'store_id': hl.store_id, 'location': CASE WHEN hl.lat IS NOT NULL AND hl.lon IS NOT NULL
                                                 THEN {'type': 'Point', 'coordinates': [hl.lon, hl.lat]} END}
           AS nearest_store,
         CAST([] AS VARCHAR[]) AS segments, rfm.rfm_segment AS new_label, rfm.R, rfm.F, rfm.M, rfm.rfm_code
  FROM uni u LEFT JOIN hh_demographics d ON u.household_key = d.household_key
  LEFT JOIN hm ON u.household_key = hm.household_key
  LEFT JOIN pcl ON u.household_key = pcl.household_key LEFT JOIN rl ON u.household_key = rl.household_key
  LEFT JOIN acl ON u.household_key = acl.household_key LEFT JOIN home_loc hl ON u.household_key = hl.household_key
  LEFT JOIN rfm ON u.household_key = rfm.household_key)
"""

PROFILE_BUILD_SQL = "WITH " + PROFILES_CTE + """
SELECT doc_id, household_key, demographics, financial_metrics, preferred_categories, recent_transactions,
       active_campaigns, nearest_store, segments FROM prof
"""

RFM_ENRICHMENT_SQL = "WITH " + PROFILES_CTE + """
SELECT household_key, new_label AS rfm_segment,
       CASE WHEN new_label IS NOT NULL THEN {'R': R, 'F': F, 'M': M, 'rfm_code': rfm_code} END AS rfm_scores,
       CASE WHEN new_label IS NOT NULL THEN [new_label] ELSE CAST([] AS VARCHAR[]) END AS segments
FROM prof
"""

PROFILE_COVERAGE_SQL = "WITH " + PROFILES_CTE + """,
c AS (SELECT count(*) AS profiles, count(doc_id) AS doc_id, count(household_key) AS household_key,
             count(demographics) AS demographics, count(financial_metrics) AS financial_metrics,
             count(preferred_categories) AS preferred_categories, count(recent_transactions) AS recent_transactions,
             count(active_campaigns) AS active_campaigns, count(nearest_store) AS nearest_store,
             count(segments) AS segments, (SELECT count(*) FROM uni) AS households FROM prof),
l AS (UNPIVOT c ON doc_id, household_key, demographics, financial_metrics, preferred_categories,
      recent_transactions, active_campaigns, nearest_store, segments INTO NAME field_name VALUE present)
SELECT field_name, profiles, households, present,
       CAST(round(CAST(profiles / households * 100 AS DECIMAL(38,10)), 1) AS DOUBLE) AS coverage_pct FROM l
"""

PROFILE_ARRAY_STATS_SQL = "WITH " + PROFILES_CTE + """
SELECT avg(len(recent_transactions)) AS avg_recent_txns, avg(len(preferred_categories)) AS avg_preferred_cats,
       avg(len(active_campaigns)) AS avg_active_campaigns,
       count(*) FILTER (WHERE len(recent_transactions) > 0) AS docs_with_txns,
       count(*) FILTER (WHERE len(preferred_categories) > 0) AS docs_with_categories,
       count(*) FILTER (WHERE financial_metrics.lifetime_spend > 0) AS enriched,
       count(*) FILTER (WHERE financial_metrics.lifetime_spend = 0) AS not_enriched
FROM prof
"""

PROFILE_HEALTH_SQL = "WITH " + PROFILES_CTE + """,
c AS (SELECT count(*) AS n,
             count(*) FILTER (WHERE financial_metrics.lifetime_spend > 0) AS spend_positive,
             count(*) FILTER (WHERE financial_metrics.lifetime_spend = 0) AS spend_zero,
             count(*) FILTER (WHERE len(preferred_categories) > 0) AS has_categories,
             count(*) FILTER (WHERE len(recent_transactions) > 0) AS has_transactions,
             count(*) FILTER (WHERE len(active_campaigns) > 0) AS has_campaigns,
             count(*) FILTER (WHERE nearest_store.location IS NOT NULL) AS has_location,
             0 AS has_churn_score,
             count(*) FILTER (WHERE new_label IS NOT NULL) AS has_segments FROM prof),
l AS (UNPIVOT c ON spend_positive, spend_zero, has_categories, has_transactions, has_campaigns, has_location,
      has_churn_score, has_segments INTO NAME check_name VALUE households)
SELECT check_name, CAST(households AS BIGINT) AS households,
       CAST(round(CAST(households / n * 100 AS DECIMAL(38,10)), 1) AS DOUBLE) AS pct FROM l
"""

SEGMENT_COUNTS_SQL = "WITH " + RFM_CTE + """
SELECT rfm_segment AS segment_label, count(*) AS households FROM rfm GROUP BY 1
"""

PROFILE_LOOKUP_SQL = "WITH " + PROFILES_CTE + """
SELECT household_key, doc_id, financial_metrics, preferred_categories[1:3] AS preferred_categories,
       recent_transactions[1:3] AS recent_transactions
FROM prof WHERE household_key IN (SELECT household_key FROM uni ORDER BY household_key LIMIT 3)
"""


def _mart(spark: SparkSession, folder: str) -> DataFrame:
    w = Workspace(spark, folder)
    t = w.t
    weekly = trends.weekly_spend(w.tx)
    departments = trends.department_revenue(w.tx, t.product_catalog)
    concentration = trends.revenue_concentration(departments)
    exposure = cp.exposure_by_quintile(w.metrics, w.assignments)
    return mm.build_mart(
        trends.steady_state_summary(weekly), trends.weekly_yoy(w.tx),
        trends.demographic_signal(w.tx, t.hh_demographics),
        trends.demographic_breakdown(w.tx, t.hh_demographics, "classification_3"), departments, concentration,
        trends.department_wow(w.tx, t.product_catalog, departments),
        trends.department_yoy(w.tx, t.product_catalog), trends.department_penetration(w.tx, t.product_catalog), exposure,
        mm.headline_rows(weekly, trends.level_spread(w.tx, t.hh_demographics), departments, concentration, exposure))


def eda_metrics_mart(spark: SparkSession, folder: str) -> DataFrame:
    """Flatten the headline analyses into the long metrics mart, upserted on section and metric name."""
    return store_for(spark, folder).upsert("mart_eda_metrics", _mart(spark, folder), ["section", "metric_name"])


def _stored_mart(spark: SparkSession, folder: str) -> DataFrame:
    """The written metrics mart, built first when absent."""
    store = store_for(spark, folder)
    return store.read("mart_eda_metrics") if store.exists("mart_eda_metrics") else eda_metrics_mart(spark, folder)


def metrics_report(spark: SparkSession, folder: str) -> DataFrame:
    """Metrics and last run per section of the metrics mart."""
    return mm.section_report(_stored_mart(spark, folder))


def metrics_lookup(spark: SparkSession, folder: str) -> DataFrame:
    """The five figures quoted in reports, read by name from the metrics mart."""
    return mm.headlines(_stored_mart(spark, folder))


def metrics_wide_view(spark: SparkSession, folder: str) -> DataFrame:
    """One row per department of the metrics mart with its revenue share and yearly growth side by side."""
    return mm.department_view(_stored_mart(spark, folder))


METRICS_LOOKUP_SQL = "\nUNION ALL\n".join(
    f"SELECT '{section}' AS section, '{name}' AS metric_name, CAST(({value}) AS DECIMAL(18,4)) AS metric_value, "
    f"CAST({label} AS VARCHAR) AS metric_label"
    for section, name, label, value in (
        ("Q1_spending_trends", "avg_weekly_spend_steady_state", "NULL",
         f"SELECT round(CAST(avg(total_spend) AS DECIMAL(38,10)), 2) FROM ({spend_trends.WEEKLY_SPEND_SQL}) w WHERE window_flag = 'Steady state'"),
        ("Q2_demographics", "classification_3_spend_spread", "NULL",
         """SELECT round(CAST(max(m) - min(m) AS DECIMAL(38,10)), 2) FROM (
            SELECT avg(s) AS m FROM (SELECT household_key, sum(sales_value) AS s FROM txn_lines GROUP BY 1) t
            JOIN hh_demographics d USING (household_key) WHERE classification_3 IS NOT NULL GROUP BY trim(classification_3)) l"""),
        ("Q3_category_growth", "grocery_revenue_share_pct", "'GROCERY'",
         f"SELECT max(revenue_share_pct) FROM ({spend_trends.DEPARTMENT_REVENUE_SQL}) d WHERE department = 'GROCERY'"),
        ("Q3_category_growth", "top5_dept_cumulative_share_pct", "NULL",
         f"SELECT round(CAST(top_k_share_pct AS DECIMAL(38,10)), 2) FROM ({spend_trends.REVENUE_CONCENTRATION_SQL}) c"),
        ("Q4_campaign_bias", "top_vs_bottom_exposure_ratio", "NULL",
         f"SELECT round(CAST(max(top_bottom_ratio) AS DECIMAL(38,10)), 1) FROM ({EXPOSURE_BY_QUINTILE_SQL}) q")))
