"""Named campaign queries: participation, redemptions, exposure and lift."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cartwise.operators import campaign_dose
from cartwise.operators import campaigns as cp
from cartwise.operators import households as hh
from cartwise.plans.common import Workspace
from cartwise.plans.context_queries import MACRO_WEEKLY_CTE, WEATHER_DAILY_CTE
from cartwise.plans.household_queries import ASSIGNMENTS_CTE, HOUSEHOLD_METRICS_CTE, REDEMPTIONS_CTE, RFM_CTE
from cartwise.sources import campaign_files as cf


def campaign_participation(spark: SparkSession, folder: str) -> DataFrame:
    """Each household's campaign assignments with type, window and length."""
    return Workspace(spark, folder).participation


def redemptions_enriched(spark: SparkSession, folder: str) -> DataFrame:
    """Every redemption with its campaign and each product its coupon covers."""
    w = Workspace(spark, folder)
    return cf.redemptions_enriched(w.redemptions, w.campaigns, cf.parse_coupons(w.t.coupon_pool),
                                   w.t.product_catalog)


def _events(w: Workspace) -> DataFrame:
    return cp.campaign_events(w.tx, w.participation)


def campaign_events(spark: SparkSession, folder: str) -> DataFrame:
    """Trips and spend 28 days before and during each assigned campaign."""
    return _events(Workspace(spark, folder))


def lift_by_type(spark: SparkSession, folder: str) -> DataFrame:
    """Average before/during lift per campaign type."""
    return cp.lift_by_type(_events(Workspace(spark, folder)))


def lift_by_segment(spark: SparkSession, folder: str) -> DataFrame:
    """Average spend lift per RFM segment and campaign type."""
    w = Workspace(spark, folder, read_once=True)
    return cp.lift_by_segment(_events(w), w.segments)


def winsorized_lift(spark: SparkSession, folder: str) -> DataFrame:
    """Percent lift clipped to its 1st and 99th percentiles."""
    return cp.winsorized_lift(_events(Workspace(spark, folder)))


def robust_lift(spark: SparkSession, folder: str) -> DataFrame:
    """Outlier-resistant lift per RFM segment and campaign type."""
    w = Workspace(spark, folder)
    return cp.robust_lift(_events(w), w.segments)


def campaign_context(spark: SparkSession, folder: str) -> DataFrame:
    """Events with price-index and weather context over the campaign days."""
    w = Workspace(spark, folder)
    return cp.campaign_context(_events(w), w.campaigns, w.macro, w.weather_by_day, w.segments)


def controlled_campaign_lift(spark: SparkSession, folder: str) -> DataFrame:
    """What each campaign added per RFM segment: the change of assigned households less that of others."""
    w = Workspace(spark, folder)
    return cp.controlled_lift(w.tx, w.campaigns, w.participation, w.segments, hh.max_day(w.t.tx))


def exposure_by_quintile(spark: SparkSession, folder: str) -> DataFrame:
    """Campaign exposure rate per lifetime-spend quintile."""
    w = Workspace(spark, folder, read_once=True)
    return cp.exposure_by_quintile(w.metrics, w.assignments)


def exposure_by_segment(spark: SparkSession, folder: str) -> DataFrame:
    """Campaign exposure rate per RFM segment."""
    w = Workspace(spark, folder)
    return cp.exposure_by_segment(w.metrics, w.segments, w.assignments)


def discount_usage(spark: SparkSession, folder: str) -> DataFrame:
    """Coupon and retail discount use per RFM segment."""
    w = Workspace(spark, folder, read_once=True)
    return cp.discount_usage(w.tx, w.segments)


def redemption_by_segment(spark: SparkSession, folder: str) -> DataFrame:
    """Coupon redemption per RFM segment."""
    w = Workspace(spark, folder)
    return cp.redemption_by_segment(w.metrics, w.segments, w.redemptions)


def within_segment_comparison(spark: SparkSession, folder: str) -> DataFrame:
    """Exposed against unexposed households within each RFM segment."""
    w = Workspace(spark, folder)
    return cp.within_segment_comparison(w.metrics, w.segments, w.assignments)


def redeemer_comparison(spark: SparkSession, folder: str) -> DataFrame:
    """Coupon redeemers against households that never redeemed, within each RFM segment."""
    w = Workspace(spark, folder)
    return cp.redeemer_comparison(w.metrics, w.segments, w.redemptions)


def coupon_product_reach(spark: SparkSession, folder: str) -> DataFrame:
    """Products covered by each campaign's coupons and the share its households bought."""
    w = Workspace(spark, folder)
    return cp.coupon_product_reach(w.tx, w.campaigns, w.coupons, w.participation)


def campaign_redemption_window(spark: SparkSession, folder: str) -> DataFrame:
    """Redemptions inside against outside their campaign's window, per campaign type."""
    w = Workspace(spark, folder)
    return cp.redemption_window(w.redemptions, w.campaigns)


def campaign_dose_response(spark: SparkSession, folder: str) -> DataFrame:
    """What each further campaign of a type adds to a household's weekly spend."""
    w = Workspace(spark, folder)
    return campaign_dose.dose_response(spark, campaign_dose.dose_panel(w.tx, w.participation))


# --- The same results as DuckDB SQL over the raw tables ---

PARTICIPATION_CTE = ASSIGNMENTS_CTE + """,
part AS (SELECT a.household_key, a.campaign_id, c.campaign_type, c.start_day, c.end_day,
                CAST(c.end_day - c.start_day + 1 AS INTEGER) AS campaign_duration_days
         FROM asg a JOIN camp c ON a.campaign_id = c.campaign_id)
"""

CAMPAIGN_PARTICIPATION_SQL = "WITH " + PARTICIPATION_CTE + " SELECT * FROM part"

REDEMPTIONS_ENRICHED_SQL = "WITH " + REDEMPTIONS_CTE + """,
camp AS (SELECT DISTINCT campaign AS campaign_id, description AS campaign_type, start_day, end_day FROM campaign_desc),
cpn AS (SELECT DISTINCT CAST(trim(coupon_upc) AS BIGINT) AS coupon_upc, CAST(trim(CAST(product_id AS VARCHAR)) AS BIGINT)
               AS product_id, CAST(trim(CAST(campaign AS VARCHAR)) AS BIGINT) AS campaign_id
        FROM coupon_pool
        WHERE regexp_full_match(trim(coupon_upc), '[0-9]+')
          AND regexp_full_match(trim(CAST(product_id AS VARCHAR)), '[0-9]+')
          AND regexp_full_match(trim(CAST(campaign AS VARCHAR)), '[0-9]+'))
SELECT r.household_key, r.day, r.coupon_upc, r.campaign AS campaign_id, c.campaign_type, c.start_day, c.end_day,
       k.product_id, nullif(trim(p.department), '') AS department, p.commodity_desc AS commodity
FROM red_rows r JOIN camp c ON r.campaign = c.campaign_id
LEFT JOIN cpn k ON r.coupon_upc = k.coupon_upc AND r.campaign = k.campaign_id
LEFT JOIN product_catalog p ON k.product_id = p.product_id
"""

EVENTS_CTE = PARTICIPATION_CTE + """,
dact AS (SELECT household_key, day, count(DISTINCT basket_id) AS baskets, sum(sales_value) AS spend
         FROM txn_lines GROUP BY household_key, day),
ev0 AS (SELECT p.household_key, p.campaign_id, p.campaign_type, p.start_day, p.end_day, p.campaign_duration_days,
               coalesce(sum(CASE WHEN d.day < p.start_day THEN d.baskets END), 0) AS pre_trips,
               coalesce(sum(CASE WHEN d.day < p.start_day THEN d.spend END), 0) AS pre_spend_d,
               coalesce(sum(CASE WHEN d.day >= p.start_day THEN d.baskets END), 0) AS dur_trips,
               coalesce(sum(CASE WHEN d.day >= p.start_day THEN d.spend END), 0) AS dur_spend_d
        FROM part p JOIN dact d ON p.household_key = d.household_key
             AND d.day >= p.start_day - 28 AND d.day <= p.end_day
        GROUP BY ALL),
ev AS (SELECT household_key, campaign_id, campaign_type, start_day, end_day,
              CAST(pre_trips AS BIGINT) AS pre_trips, CAST(pre_spend_d AS DOUBLE) AS pre_spend,
              CAST(dur_trips AS BIGINT) AS dur_trips, CAST(dur_spend_d AS DOUBLE) AS dur_spend,
              CAST(dur_trips - pre_trips AS BIGINT) AS d_trips, CAST(dur_spend_d - pre_spend_d AS DOUBLE) AS d_spend,
              CASE WHEN pre_spend_d > 0 THEN CAST(round(CAST(CAST(dur_spend_d - pre_spend_d AS DOUBLE)
                   / CAST(pre_spend_d AS DOUBLE) * 100 AS DECIMAL(38,10)), 2) AS DOUBLE) END AS d_spend_pct,
              CAST(pre_spend_d AS DOUBLE) / 28 AS pre_spend_per_day,
              CAST(dur_spend_d AS DOUBLE) / campaign_duration_days AS dur_spend_per_day
       FROM ev0 WHERE pre_trips >= 1)
"""

CAMPAIGN_EVENTS_SQL = "WITH " + EVENTS_CTE + " SELECT * FROM ev"

CONTROLLED_CAMPAIGN_LIFT_SQL = "WITH " + RFM_CTE + "," + PARTICIPATION_CTE + """,
win AS (SELECT campaign_id, campaign_type, start_day, least(end_day, (SELECT max(day) FROM txn_lines)) AS until FROM camp),
sums AS (SELECT t.household_key, w.campaign_id, w.campaign_type,
                sum(CASE WHEN t.day >= w.start_day THEN sales_value ELSE 0 END) / (w.until - w.start_day + 1)
                  - sum(CASE WHEN t.day < w.start_day THEN sales_value ELSE 0 END) / 28 AS spend,
                count(DISTINCT CASE WHEN t.day >= w.start_day THEN basket_id END) / (w.until - w.start_day + 1)
                  - count(DISTINCT CASE WHEN t.day < w.start_day THEN basket_id END) / 28 AS trips
         FROM txn_lines t JOIN win w ON t.day BETWEEN w.start_day - 28 AND w.until
         WHERE w.start_day <= w.until
         GROUP BY t.household_key, w.campaign_id, w.campaign_type, w.start_day, w.until
         HAVING count(CASE WHEN t.day < w.start_day THEN 1 END) > 0),
arms AS (SELECT s.*, rfm.rfm_segment, a.household_key IS NOT NULL AS treated
         FROM sums s JOIN rfm USING (household_key)
         LEFT JOIN asg a ON s.household_key = a.household_key AND s.campaign_id = a.campaign_id),
m AS (SELECT campaign_id, campaign_type, rfm_segment, count(*) FILTER (treated) AS n_treated, count(*) FILTER (NOT treated) AS n_control,
             avg(spend) FILTER (treated) AS ts, avg(spend) FILTER (NOT treated) AS cs,
             avg(trips) FILTER (treated) AS tt, avg(trips) FILTER (NOT treated) AS ct
      FROM arms GROUP BY 1, 2, 3)
SELECT campaign_id, campaign_type, rfm_segment, n_treated, n_control,
       CASE WHEN least(n_treated, n_control) >= 10 THEN ts END AS treated_spend_change,
       CASE WHEN least(n_treated, n_control) >= 10 THEN cs END AS control_spend_change,
       CASE WHEN least(n_treated, n_control) >= 10 THEN ts - cs END AS spend_lift,
       CASE WHEN least(n_treated, n_control) >= 10 THEN tt - ct END AS trip_lift
FROM m
"""

LIFT_BY_TYPE_SQL = "WITH " + EVENTS_CTE + """
SELECT campaign_type, count(*) AS n_events,
       CAST(round(CAST(avg(pre_spend) AS DECIMAL(38,10)), 2) AS DOUBLE) AS avg_pre_spend,
       CAST(round(CAST(avg(dur_spend) AS DECIMAL(38,10)), 2) AS DOUBLE) AS avg_dur_spend,
       CAST(round(CAST(avg(d_spend) AS DECIMAL(38,10)), 2) AS DOUBLE) AS avg_spend_lift,
       CAST(round(CAST(avg(CASE WHEN pre_spend > 0 THEN d_spend / pre_spend * 100 END) AS DECIMAL(38,10)), 1) AS DOUBLE)
         AS avg_pct_lift,
       CAST(round(CAST(avg(d_trips) AS DECIMAL(38,10)), 1) AS DOUBLE) AS avg_trip_lift
FROM ev GROUP BY campaign_type
"""

_EVENTS_RFM_CTE = RFM_CTE + "," + EVENTS_CTE

LIFT_BY_SEGMENT_SQL = "WITH " + _EVENTS_RFM_CTE + """
SELECT coalesce(r.rfm_segment, 'Unknown') AS rfm_segment, e.campaign_type, count(*) AS n_events,
       CAST(round(CAST(avg(e.d_spend) AS DECIMAL(38,10)), 2) AS DOUBLE) AS avg_spend_lift
FROM ev e LEFT JOIN rfm r ON e.household_key = r.household_key
WHERE e.pre_spend > 0 GROUP BY 1, 2
"""

WINSORIZED_LIFT_SQL = "WITH " + EVENTS_CTE + """,
b AS (SELECT quantile_cont(d_spend_pct, 0.01) AS lo, quantile_cont(d_spend_pct, 0.99) AS hi FROM ev)
SELECT household_key, campaign_id, d_spend_pct,
       CASE WHEN d_spend_pct IS NULL THEN NULL WHEN d_spend_pct < lo THEN lo WHEN d_spend_pct > hi THEN hi
            ELSE d_spend_pct END AS d_spend_pct_w
FROM ev, b
"""

ROBUST_LIFT_SQL = "WITH " + _EVENTS_RFM_CTE + """,
e AS (SELECT ev.*, r.rfm_segment FROM ev JOIN rfm r ON ev.household_key = r.household_key
      WHERE ev.pre_trips >= 1 AND ev.pre_spend >= 1),
b AS (SELECT quantile_cont(d_spend_pct, 0.01) AS lo, quantile_cont(d_spend_pct, 0.99) AS hi FROM e),
w AS (SELECT e.*, CASE WHEN d_spend_pct IS NULL THEN NULL WHEN d_spend_pct < lo THEN lo WHEN d_spend_pct > hi THEN hi
                       ELSE d_spend_pct END AS wp FROM e, b)
SELECT rfm_segment, campaign_type, count(*) AS n_events, count(DISTINCT household_key) AS n_households,
       quantile_cont(d_spend, 0.25) AS d_spend_p25, quantile_cont(d_spend, 0.5) AS d_spend_median,
       quantile_cont(d_spend, 0.75) AS d_spend_p75, quantile_cont(wp, 0.5) AS d_spend_pct_median,
       quantile_cont(CAST(d_trips AS DOUBLE), 0.5) AS d_trips_median
FROM w GROUP BY rfm_segment, campaign_type
"""

CAMPAIGN_CONTEXT_SQL = "WITH " + _EVENTS_RFM_CTE + "," + MACRO_WEEKLY_CTE + "," + WEATHER_DAILY_CTE + """,
cd AS (SELECT c.campaign_id, CAST(g.d AS INTEGER) AS d
       FROM camp c, generate_series(greatest(c.start_day, 1), least(c.end_day, 711)) g(d)),
cx AS (SELECT cd.campaign_id, avg(CAST(m.ppd_index AS DOUBLE)) AS ppd, avg(CAST(w.temp_max_f AS DOUBLE)) AS temp,
              sum(w.rain_flag) AS rain, sum(w.extreme_heat_flag) AS heat, sum(w.extreme_cold_flag) AS cold
       FROM cd LEFT JOIN macro m ON (cd.d + 6) // 7 = m.week_num
       LEFT JOIN wd w ON DATE '2023-01-01' + (cd.d - 1) = w.calendar_date
       GROUP BY cd.campaign_id),
cc AS (SELECT c.campaign_id,
              coalesce(CAST(round(CAST(cx.ppd AS DECIMAL(38,10)), 4) AS DOUBLE), 0.0) AS avg_ppd_during_campaign,
              coalesce(CAST(round(CAST(cx.temp AS DECIMAL(38,10)), 1) AS DOUBLE), 70.0) AS avg_temp_campaign,
              CAST(coalesce(cx.rain, 0) AS BIGINT) AS rain_days_campaign,
              CAST(coalesce(cx.heat, 0) AS BIGINT) AS heat_days_campaign,
              CAST(coalesce(cx.cold, 0) AS BIGINT) AS cold_days_campaign
       FROM (SELECT DISTINCT campaign_id FROM camp) c LEFT JOIN cx ON c.campaign_id = cx.campaign_id)
SELECT e.household_key, e.campaign_id, e.campaign_type, CAST(e.end_day - e.start_day + 1 AS INTEGER) AS campaign_days,
       e.d_spend_pct, cc.avg_ppd_during_campaign, cc.avg_temp_campaign, cc.rain_days_campaign, cc.heat_days_campaign,
       cc.cold_days_campaign, r.rfm_segment
FROM ev e LEFT JOIN cc ON e.campaign_id = cc.campaign_id LEFT JOIN rfm r ON e.household_key = r.household_key
"""

EXPOSURE_BY_QUINTILE_SQL = "WITH " + HOUSEHOLD_METRICS_CTE + "," + ASSIGNMENTS_CTE + """,
q AS (SELECT hm.household_key, hm.lifetime_spend, ntile(5) OVER (ORDER BY hm.lifetime_spend, hm.household_key) AS qt,
             hm.household_key IN (SELECT household_key FROM asg) AS exposed FROM hm),
g AS (SELECT CAST(qt AS INTEGER) AS spend_quintile, count(*) AS n_households,
             CAST(round(CAST(min(lifetime_spend) AS DECIMAL(38,10)), 0) AS DOUBLE) AS min_spend,
             CAST(round(CAST(max(lifetime_spend) AS DECIMAL(38,10)), 0) AS DOUBLE) AS max_spend,
             count(*) FILTER (WHERE exposed) AS n_exposed
      FROM q GROUP BY qt),
r AS (SELECT *, CAST(round(CAST(n_exposed / n_households * 100 AS DECIMAL(38,10)), 1) AS DOUBLE) AS exposure_rate_pct
      FROM g)
SELECT *, CASE WHEN max(CASE WHEN spend_quintile = 1 THEN exposure_rate_pct END) OVER () <> 0
               THEN max(CASE WHEN spend_quintile = 5 THEN exposure_rate_pct END) OVER ()
                    / max(CASE WHEN spend_quintile = 1 THEN exposure_rate_pct END) OVER () END AS top_bottom_ratio
FROM r
"""

EXPOSURE_BY_SEGMENT_SQL = "WITH " + RFM_CTE + "," + ASSIGNMENTS_CTE + """,
j AS (SELECT r.rfm_segment, hm.lifetime_spend, hm.total_trips,
             hm.household_key IN (SELECT household_key FROM asg) AS exposed
      FROM hm JOIN rfm r ON hm.household_key = r.household_key)
SELECT rfm_segment, count(*) AS n_households, count(*) FILTER (WHERE exposed) AS n_exposed,
       count(*) FILTER (WHERE exposed) / count(*) * 100 AS exposure_rate,
       avg(lifetime_spend) AS avg_spend, avg(total_trips) AS avg_trips
FROM j GROUP BY rfm_segment
"""

DISCOUNT_USAGE_SQL = "WITH " + RFM_CTE + """,
d AS (SELECT household_key, sum(abs(coalesce(coupon_disc, 0)) + abs(coalesce(coupon_match_disc, 0))) AS coupon,
             sum(abs(coalesce(retail_disc, 0))) AS retail FROM txn_lines GROUP BY household_key)
SELECT r.rfm_segment, count(*) AS n_households, count(*) FILTER (WHERE d.coupon > 0) AS n_discount_users,
       count(*) FILTER (WHERE d.coupon > 0) / count(*) * 100 AS discount_rate,
       avg(CAST(d.coupon AS DOUBLE)) AS avg_coupon_val, avg(CAST(d.retail AS DOUBLE)) AS avg_retail_disc
FROM d JOIN rfm r ON d.household_key = r.household_key GROUP BY r.rfm_segment
"""

REDEMPTION_BY_SEGMENT_SQL = "WITH " + RFM_CTE + """,
j AS (SELECT r.rfm_segment, hm.*, hm.household_key IN (SELECT household_key FROM red_rows) AS redeemer
      FROM hm JOIN rfm r ON hm.household_key = r.household_key)
SELECT rfm_segment, count(*) AS n_households, count(*) FILTER (WHERE redeemer) AS n_redeemers,
       count(*) FILTER (WHERE redeemer) / count(*) * 100 AS redemption_rate,
       avg(lifetime_spend) AS avg_spend, avg(total_trips) AS avg_trips, avg(avg_basket_value) AS avg_basket
FROM j GROUP BY rfm_segment
"""

WITHIN_SEGMENT_COMPARISON_SQL = "WITH " + RFM_CTE + "," + ASSIGNMENTS_CTE + """,
j AS (SELECT r.rfm_segment, hm.*, hm.household_key IN (SELECT household_key FROM asg) AS t
      FROM hm JOIN rfm r ON hm.household_key = r.household_key),
g AS (SELECT rfm_segment, count(*) FILTER (WHERE t) AS n_treated, count(*) FILTER (WHERE NOT t) AS n_control,
             avg(lifetime_spend) FILTER (WHERE t) AS ts, avg(lifetime_spend) FILTER (WHERE NOT t) AS cs,
             avg(total_trips) FILTER (WHERE t) AS tt, avg(total_trips) FILTER (WHERE NOT t) AS ct,
             avg(avg_basket_value) FILTER (WHERE t) AS tb, avg(avg_basket_value) FILTER (WHERE NOT t) AS cb
      FROM j GROUP BY rfm_segment),
k AS (SELECT rfm_segment, n_treated, n_control,
             CASE WHEN n_treated >= 10 AND n_control >= 10 THEN ts END AS treated_spend,
             CASE WHEN n_treated >= 10 AND n_control >= 10 THEN cs END AS control_spend,
             CASE WHEN n_treated >= 10 AND n_control >= 10 THEN tt END AS treated_trips,
             CASE WHEN n_treated >= 10 AND n_control >= 10 THEN ct END AS control_trips,
             CASE WHEN n_treated >= 10 AND n_control >= 10 THEN tb END AS treated_basket,
             CASE WHEN n_treated >= 10 AND n_control >= 10 THEN cb END AS control_basket
      FROM g)
SELECT *, CASE WHEN control_spend <> 0 THEN (treated_spend - control_spend) / control_spend * 100 END AS spend_delta_pct,
       CASE WHEN control_trips <> 0 THEN (treated_trips - control_trips) / control_trips * 100 END AS trips_delta_pct,
       CASE WHEN control_basket <> 0 THEN (treated_basket - control_basket) / control_basket * 100 END
         AS basket_delta_pct
FROM k
"""

CAMPAIGN_REDEMPTION_WINDOW_SQL = "WITH " + REDEMPTIONS_CTE + """,
camp AS (SELECT DISTINCT campaign AS campaign_id, description AS campaign_type, start_day, end_day FROM campaign_desc)
SELECT c.campaign_type, count(*) AS redemptions,
       count(*) FILTER (WHERE r.day BETWEEN c.start_day AND c.end_day) AS inside_window,
       count(*) FILTER (WHERE r.day > c.end_day) AS after_end, count(*) FILTER (WHERE r.day < c.start_day) AS before_start,
       CAST(round(CAST((count(*) - count(*) FILTER (WHERE r.day BETWEEN c.start_day AND c.end_day)) / count(*) * 100
            AS DECIMAL(38,10)), 2) AS DOUBLE) AS outside_pct
FROM red_rows r JOIN camp c ON r.campaign = c.campaign_id GROUP BY c.campaign_type
"""

REDEEMER_COMPARISON_SQL = "WITH " + RFM_CTE + """,
redeemers AS (SELECT DISTINCT household_key FROM coupon_redemptions
        WHERE household_key IS NOT NULL AND day IS NOT NULL AND campaign IS NOT NULL
          AND regexp_full_match(trim(coupon_upc), '[0-9]+')),
m AS (SELECT r.rfm_segment, h.*, h.household_key IN (SELECT household_key FROM redeemers) AS redeemed
      FROM hm h JOIN rfm r ON h.household_key = r.household_key),
g AS (SELECT rfm_segment, count(*) FILTER (WHERE redeemed) AS n1, count(*) FILTER (WHERE NOT redeemed) AS n0,
             avg(lifetime_spend) FILTER (WHERE redeemed) AS s1, avg(lifetime_spend) FILTER (WHERE NOT redeemed) AS s0,
             avg(total_trips) FILTER (WHERE redeemed) AS t1, avg(total_trips) FILTER (WHERE NOT redeemed) AS t0,
             avg(avg_basket_value) FILTER (WHERE redeemed) AS b1, avg(avg_basket_value) FILTER (WHERE NOT redeemed) AS b0
      FROM m GROUP BY 1),
names AS (SELECT unnest(['Champions', 'Loyal', 'Potential', 'At Risk', 'New', 'Other']) AS rfm_segment)
SELECT n.rfm_segment, coalesce(n1, 0) AS n_redeemers, coalesce(n0, 0) AS n_others,
       CASE WHEN n1 >= 20 AND n0 >= 20 THEN (s1 - s0) / nullif(s0, 0) * 100 END AS spend_delta_pct,
       CASE WHEN n1 >= 20 AND n0 >= 20 THEN (t1 - t0) / nullif(t0, 0) * 100 END AS trips_delta_pct,
       CASE WHEN n1 >= 20 AND n0 >= 20 THEN (b1 - b0) / nullif(b0, 0) * 100 END AS basket_delta_pct
FROM names n LEFT JOIN g ON n.rfm_segment = g.rfm_segment
"""

COUPON_PRODUCT_REACH_SQL = "WITH " + PARTICIPATION_CTE + """,
covered AS (SELECT DISTINCT c.campaign AS campaign_id, c.product_id FROM coupon_pool c
            WHERE regexp_full_match(trim(c.coupon_upc), '[0-9]+') AND c.product_id IN (SELECT product_id FROM product_catalog)),
bought AS (SELECT DISTINCT p.campaign_id, t.product_id FROM part p JOIN txn_lines t ON t.household_key = p.household_key
           WHERE t.quantity > 0 AND t.day BETWEEN p.start_day AND p.end_day),
k AS (SELECT c.campaign_id, count(*) AS covered, count(b.product_id) AS bought
      FROM covered c LEFT JOIN bought b ON c.campaign_id = b.campaign_id AND c.product_id = b.product_id GROUP BY 1)
SELECT d.campaign_id, d.campaign_type, coalesce(k.covered, 0) AS products_covered, coalesce(k.bought, 0) AS products_bought,
       k.bought / k.covered * 100 AS bought_pct
FROM (SELECT DISTINCT campaign_id, campaign_type FROM camp) d LEFT JOIN k ON d.campaign_id = k.campaign_id
"""
