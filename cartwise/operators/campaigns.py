"""Campaign reach, discount use and before/during campaign lift.

Lift joins each assignment to the household's activity in
``[start - 28, end]``.  Lines are first reduced to one row per (household,
day), which bounds every household at one row per dataset day however many
lines it has, then joined once on the household key with the day range as a
residual condition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cartwise.functions.columns import LAST_DAY, abs0, round_half_up
from cartwise.functions.ranking import ntile_bucket, with_position
from cartwise.functions.stats import multi_percentiles, winsorize
from cartwise.operators.households import RFM_SEGMENTS

PRE_DAYS = 28


def daily_activity(tx: DataFrame) -> DataFrame:
    """One row per (household, day): distinct baskets and spend."""
    return (tx.groupBy("household_key", "day")
            .agg(F.countDistinct("basket_id").alias("baskets"), F.sum("sales_value").alias("spend")))


def campaign_events(tx: DataFrame, participation: DataFrame, pre_days: int = PRE_DAYS,
                    min_pre_trips: int = 1) -> DataFrame:
    """Trips and spend in the pre window and during the campaign, per assignment."""
    days = daily_activity(tx)
    a = participation.alias("a")
    d = days.alias("d")
    cond = ((F.col("a.household_key") == F.col("d.household_key"))
            & (F.col("d.day") >= F.col("a.start_day") - pre_days) & (F.col("d.day") <= F.col("a.end_day")))
    j = a.join(d, cond).select("a.*", "d.day", "d.baskets", "d.spend")
    pre = F.col("day") < F.col("start_day")
    ev = j.groupBy("household_key", "campaign_id", "campaign_type", "start_day", "end_day",
                   "campaign_duration_days").agg(
        F.coalesce(F.sum(F.when(pre, F.col("baskets"))), F.lit(0)).alias("pre_trips"),
        F.coalesce(F.sum(F.when(pre, F.col("spend"))), F.lit(0)).alias("pre_spend_d"),
        F.coalesce(F.sum(F.when(~pre, F.col("baskets"))), F.lit(0)).alias("dur_trips"),
        F.coalesce(F.sum(F.when(~pre, F.col("spend"))), F.lit(0)).alias("dur_spend_d"))
    ev = ev.where(F.col("pre_trips") >= min_pre_trips)
    pre_s = F.col("pre_spend_d").cast("double")
    dur_s = F.col("dur_spend_d").cast("double")
    d_spend = (F.col("dur_spend_d") - F.col("pre_spend_d")).cast("double")
    return ev.select(
        "household_key", "campaign_id", "campaign_type", "start_day", "end_day",
        F.col("pre_trips").cast("bigint").alias("pre_trips"), pre_s.alias("pre_spend"),
        F.col("dur_trips").cast("bigint").alias("dur_trips"), dur_s.alias("dur_spend"),
        (F.col("dur_trips") - F.col("pre_trips")).cast("bigint").alias("d_trips"),
        d_spend.alias("d_spend"),
        F.when(pre_s > 0, round_half_up(d_spend / pre_s * 100, 2)).alias("d_spend_pct"),
        (pre_s / pre_days).alias("pre_spend_per_day"),
        (dur_s / F.col("campaign_duration_days")).alias("dur_spend_per_day"))


def controlled_lift(tx: DataFrame, campaigns: DataFrame, participation: DataFrame, segments: DataFrame, last: DataFrame,
                    pre_days: int = PRE_DAYS, least: int = 10) -> DataFrame:
    """Per campaign and segment: the change in daily spend and trips of assigned households less that of others.

    Households count that bought something in the ``pre_days`` before the campaign.
    Each day of a campaign (a small table) meets the households' days of shopping,
    so only households active around a campaign are summed for it.  Means are NULL
    where either group has fewer than ``least`` households.  ``last`` holds the last day of the data.
    """
    windows = campaigns.crossJoin(F.broadcast(last)).withColumn("until", F.least("end_day", "max_day")).where("start_day <= until")
    days = windows.select("campaign_id", "campaign_type", "start_day", "until",
                          F.explode(F.sequence(F.col("start_day") - pre_days, "until")).alias("day"))
    before = F.col("day") < F.col("start_day")
    keys = ["campaign_id", "campaign_type", "start_day", "until"]
    sums = daily_activity(tx).join(F.broadcast(days), "day").groupBy("household_key", *keys).agg(
        F.count_if(before).alias("seen"),
        *(F.coalesce(F.sum(F.when(part, F.col(c))), F.lit(0)).cast("double").alias(f"{name}_{c}")
          for name, part in (("pre", before), ("during", ~before)) for c in ("spend", "baskets"))).where("seen > 0")
    length = F.col("until") - F.col("start_day") + 1
    treated = participation.select("household_key", "campaign_id").distinct().withColumn("treated", F.lit(True))
    arms = sums.join(treated, ["household_key", "campaign_id"], "left").join(
        segments.select("household_key", "rfm_segment"), "household_key").select(
        "campaign_id", "campaign_type", "rfm_segment", F.coalesce("treated", F.lit(False)).alias("treated"),
        *((F.col(f"during_{c}") / length - F.col(f"pre_{c}") / pre_days).alias(c) for c in ("spend", "baskets")))
    own, other = F.col("treated"), ~F.col("treated")
    out = arms.groupBy("campaign_id", "campaign_type", "rfm_segment").agg(
        F.count_if(own).alias("n_treated"), F.count_if(other).alias("n_control"),
        *(F.avg(F.when(arm, F.col(c))).alias(f"{name}_{c}")
          for name, arm in (("treated", own), ("control", other)) for c in ("spend", "baskets")))
    enough = F.least("n_treated", "n_control") >= least
    return out.select(
        "campaign_id", "campaign_type", "rfm_segment", "n_treated", "n_control",
        F.when(enough, F.col("treated_spend")).alias("treated_spend_change"), F.when(enough, F.col("control_spend")).alias("control_spend_change"),
        F.when(enough, F.col("treated_spend") - F.col("control_spend")).alias("spend_lift"),
        F.when(enough, F.col("treated_baskets") - F.col("control_baskets")).alias("trip_lift"))


def lift_by_type(events: DataFrame) -> DataFrame:
    pct = F.when(F.col("pre_spend") > 0, F.col("d_spend") / F.col("pre_spend") * 100)
    return events.groupBy("campaign_type").agg(
        F.count(F.lit(1)).alias("n_events"),
        round_half_up(F.avg("pre_spend"), 2).alias("avg_pre_spend"),
        round_half_up(F.avg("dur_spend"), 2).alias("avg_dur_spend"),
        round_half_up(F.avg("d_spend"), 2).alias("avg_spend_lift"),
        round_half_up(F.avg(pct), 1).alias("avg_pct_lift"),
        round_half_up(F.avg("d_trips"), 1).alias("avg_trip_lift"))


def lift_by_segment(events: DataFrame, segments: DataFrame) -> DataFrame:
    e = (events.where(F.col("pre_spend") > 0)
         .join(segments.select("household_key", "rfm_segment"), "household_key", "left")
         .withColumn("rfm_segment", F.coalesce("rfm_segment", F.lit("Unknown"))))
    return e.groupBy("rfm_segment", "campaign_type").agg(
        F.count(F.lit(1)).alias("n_events"), round_half_up(F.avg("d_spend"), 2).alias("avg_spend_lift"))


def winsorized_lift(events: DataFrame, lo: float = 0.01, hi: float = 0.99) -> DataFrame:
    w = winsorize(events, "d_spend_pct", "d_spend_pct_w", lo, hi)
    return w.select("household_key", "campaign_id", "d_spend_pct", "d_spend_pct_w")


def robust_lift(events: DataFrame, segments: DataFrame, segment: str | None = None) -> DataFrame:
    """Quartiles of spend change and medians of winsorised lift and trip change."""
    e = (events.where((F.col("pre_trips") >= 1) & (F.col("pre_spend") >= 1))
         .join(segments.select("household_key", "rfm_segment"), "household_key"))
    if segment is not None:
        e = e.where(F.col("rfm_segment") == segment)
    e = winsorize(e, "d_spend_pct", "d_spend_pct_w")
    by = ["rfm_segment", "campaign_type"]
    counts = e.groupBy(*by).agg(F.count(F.lit(1)).alias("n_events"),
                                F.countDistinct("household_key").alias("n_households"))
    q = multi_percentiles(e, {
        "d_spend": {"d_spend_p25": 0.25, "d_spend_median": 0.5, "d_spend_p75": 0.75},
        "d_spend_pct_w": {"d_spend_pct_median": 0.5},
        "d_trips": {"d_trips_median": 0.5}}, by)
    return (counts.join(q, by, "left")
            .select(*by, "n_events", "n_households", "d_spend_p25", "d_spend_median", "d_spend_p75",
                    "d_spend_pct_median", "d_trips_median"))


def campaign_day_context(campaigns: DataFrame, macro: DataFrame, weather_by_day: DataFrame,
                         last_day: int = LAST_DAY) -> DataFrame:
    """Per campaign, price-index and weather context over its days (campaign grain)."""
    inside = (F.col("start_day") <= F.col("end_day")) & (F.col("start_day") <= last_day) & (F.col("end_day") >= 1)
    days = campaigns.where(inside).select("campaign_id", F.explode(F.sequence(
        F.greatest(F.col("start_day"), F.lit(1)), F.least(F.col("end_day"), F.lit(last_day)))).alias("day"))
    days = days.withColumn("week_num", F.floor((F.col("day") + 6) / 7).cast("int"))
    m = macro.select("week_num", F.col("ppd_index").cast("double").alias("ppd"))
    w = weather_by_day.select("day", F.col("temp_max_f").cast("double").alias("temp"), "rain_flag",
                              "extreme_heat_flag", "extreme_cold_flag")
    j = days.join(F.broadcast(m), "week_num", "left").join(F.broadcast(w), "day", "left")
    ctx = j.groupBy("campaign_id").agg(
        F.avg("ppd").alias("ppd"), F.avg("temp").alias("temp"),
        F.sum("rain_flag").alias("rain"), F.sum("extreme_heat_flag").alias("heat"),
        F.sum("extreme_cold_flag").alias("cold"))
    return campaigns.select("campaign_id").join(ctx, "campaign_id", "left").select(
        "campaign_id",
        F.coalesce(round_half_up("ppd", 4), F.lit(0.0)).alias("avg_ppd_during_campaign"),
        F.coalesce(round_half_up("temp", 1), F.lit(70.0)).alias("avg_temp_campaign"),
        F.coalesce("rain", F.lit(0)).cast("bigint").alias("rain_days_campaign"),
        F.coalesce("heat", F.lit(0)).cast("bigint").alias("heat_days_campaign"),
        F.coalesce("cold", F.lit(0)).cast("bigint").alias("cold_days_campaign"))


def campaign_context(events: DataFrame, campaigns: DataFrame, macro: DataFrame, weather_by_day: DataFrame,
                     segments: DataFrame) -> DataFrame:
    """Events with their campaign's context, length and the household's segment.

    Context is computed once per campaign and broadcast to the events.
    """
    ctx = campaign_day_context(campaigns, macro, weather_by_day)
    return (events.join(F.broadcast(ctx), "campaign_id", "left")
            .join(segments.select("household_key", "rfm_segment"), "household_key", "left")
            .select("household_key", "campaign_id", "campaign_type",
                    (F.col("end_day") - F.col("start_day") + 1).cast("int").alias("campaign_days"),
                    "d_spend_pct", "avg_ppd_during_campaign", "avg_temp_campaign", "rain_days_campaign",
                    "heat_days_campaign", "cold_days_campaign", "rfm_segment"))


def exposure_flags(households: DataFrame, assignments: DataFrame) -> DataFrame:
    exposed = assignments.select("household_key").distinct().withColumn("_exp", F.lit(True))
    return (households.join(exposed, "household_key", "left")
            .withColumn("exposed", F.coalesce("_exp", F.lit(False))).drop("_exp"))


def exposure_by_quintile(metrics: DataFrame, assignments: DataFrame, q: int = 5) -> DataFrame:
    ranked = with_position(metrics.select("household_key", "lifetime_spend"),
                           [F.col("lifetime_spend"), F.col("household_key")])
    qt = ranked.withColumn("spend_quintile", ntile_bucket("pos", "n", q))
    flagged = exposure_flags(qt, assignments)
    per = flagged.groupBy("spend_quintile").agg(
        F.count(F.lit(1)).alias("n_households"),
        round_half_up(F.min("lifetime_spend"), 0).alias("min_spend"),
        round_half_up(F.max("lifetime_spend"), 0).alias("max_spend"),
        F.count_if("exposed").alias("n_exposed"))
    per = per.withColumn("exposure_rate_pct", round_half_up(F.col("n_exposed") / F.col("n_households") * 100, 1))
    every = Window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    top = F.max(F.when(F.col("spend_quintile") == q, F.col("exposure_rate_pct"))).over(every)
    bottom = F.max(F.when(F.col("spend_quintile") == 1, F.col("exposure_rate_pct"))).over(every)
    return per.withColumn("top_bottom_ratio", F.when(bottom != 0, top / bottom)).select(
        "spend_quintile", "n_households", "min_spend", "max_spend", "n_exposed", "exposure_rate_pct",
        "top_bottom_ratio")


def exposure_by_segment(metrics: DataFrame, segments: DataFrame, assignments: DataFrame) -> DataFrame:
    j = exposure_flags(metrics.join(segments.select("household_key", "rfm_segment"), "household_key"),
                       assignments)
    return j.groupBy("rfm_segment").agg(
        F.count(F.lit(1)).alias("n_households"), F.count_if("exposed").alias("n_exposed"),
        (F.count_if("exposed") / F.count(F.lit(1)) * 100).alias("exposure_rate"),
        F.avg("lifetime_spend").alias("avg_spend"), F.avg("total_trips").alias("avg_trips"))


def redeemer_comparison(metrics: DataFrame, segments: DataFrame, redemptions: DataFrame,
                        min_group: int = 20) -> DataFrame:
    """Percent differences of redeemers' mean spend, trips and basket from the others', per RFM segment.

    Every segment has its row; differences are NULL where either group is smaller than ``min_group``.
    """
    redeemers = redemptions.select("household_key").distinct().withColumn("_r", F.lit(True))
    flagged = (metrics.join(segments.select("household_key", "rfm_segment"), "household_key")
               .join(redeemers, "household_key", "left").withColumn("redeemed", F.coalesce("_r", F.lit(False))))
    names = metrics.sparkSession.createDataFrame([(s,) for s in RFM_SEGMENTS], "rfm_segment string")
    delta = [(F.try_divide(F.col(f"treated_{x}") - F.col(f"control_{x}"), F.col(f"control_{x}")) * 100)
             .alias(f"{x}_delta_pct") for x in ("spend", "trips", "basket")]
    return names.join(compare_within_segment(flagged, "redeemed", min_group), "rfm_segment", "left").select(
        "rfm_segment", F.coalesce("n_treated", F.lit(0)).cast("bigint").alias("n_redeemers"),
        F.coalesce("n_control", F.lit(0)).cast("bigint").alias("n_others"), *delta)


def coupon_product_reach(tx: DataFrame, campaigns: DataFrame, coupons: DataFrame, participation: DataFrame) -> DataFrame:
    """Products that a campaign's coupons cover, and how many of them its households bought while it ran."""
    covered = coupons.select("campaign_id", "product_id").distinct()
    days = tx.where(F.col("quantity") > 0).select("household_key", "product_id", "day").distinct()
    bought = (days.join(participation.select("household_key", "campaign_id", "start_day", "end_day"), "household_key")
              .where(F.col("day").between(F.col("start_day"), F.col("end_day"))).select("campaign_id", "product_id").distinct()
              .withColumn("_bought", F.lit(1)))
    per = covered.join(bought, ["campaign_id", "product_id"], "left").groupBy("campaign_id").agg(
        F.count(F.lit(1)).alias("covered"), F.count("_bought").alias("bought"))
    none = F.lit(0).cast("bigint")
    return campaigns.select("campaign_id", "campaign_type").distinct().join(per, "campaign_id", "left").select(
        "campaign_id", "campaign_type", F.coalesce("covered", none).alias("products_covered"),
        F.coalesce("bought", none).alias("products_bought"), (F.try_divide("bought", "covered") * 100).alias("bought_pct"))


def discount_usage(tx: DataFrame, segments: DataFrame) -> DataFrame:
    per_hh = tx.groupBy("household_key").agg(
        F.sum(abs0("coupon_disc") + abs0("coupon_match_disc")).alias("coupon"),
        F.sum(abs0("retail_disc")).alias("retail"))
    j = per_hh.join(segments.select("household_key", "rfm_segment"), "household_key")
    user = F.col("coupon") > 0
    return j.groupBy("rfm_segment").agg(
        F.count(F.lit(1)).alias("n_households"), F.count_if(user).alias("n_discount_users"),
        (F.count_if(user) / F.count(F.lit(1)) * 100).alias("discount_rate"),
        F.avg(F.col("coupon").cast("double")).alias("avg_coupon_val"),
        F.avg(F.col("retail").cast("double")).alias("avg_retail_disc"))


def redemption_by_segment(metrics: DataFrame, segments: DataFrame, redemptions: DataFrame) -> DataFrame:
    redeemers = redemptions.select("household_key").distinct().withColumn("_r", F.lit(True))
    j = (metrics.join(segments.select("household_key", "rfm_segment"), "household_key")
         .join(redeemers, "household_key", "left"))
    r = F.coalesce(F.col("_r"), F.lit(False))
    return j.groupBy("rfm_segment").agg(
        F.count(F.lit(1)).alias("n_households"), F.count_if(r).alias("n_redeemers"),
        (F.count_if(r) / F.count(F.lit(1)) * 100).alias("redemption_rate"),
        F.avg("lifetime_spend").alias("avg_spend"), F.avg("total_trips").alias("avg_trips"),
        F.avg("avg_basket_value").alias("avg_basket"))


def compare_within_segment(df: DataFrame, treatment: str, min_group: int = 10) -> DataFrame:
    """Treated against untreated means per segment, NULL when an arm is too small."""
    t = F.col(treatment)
    aggs = [F.count_if(t).alias("n_treated"), F.count_if(~t).alias("n_control")]
    for name, c in (("spend", "lifetime_spend"), ("trips", "total_trips"), ("basket", "avg_basket_value")):
        aggs += [F.avg(F.when(t, F.col(c))).alias(f"treated_{name}"),
                 F.avg(F.when(~t, F.col(c))).alias(f"control_{name}")]
    per = df.groupBy("rfm_segment").agg(*aggs)
    ok = (F.col("n_treated") >= min_group) & (F.col("n_control") >= min_group)
    cols = ["rfm_segment", "n_treated", "n_control"]
    out = per
    for name in ("spend", "trips", "basket"):
        out = (out.withColumn(f"treated_{name}", F.when(ok, F.col(f"treated_{name}")))
               .withColumn(f"control_{name}", F.when(ok, F.col(f"control_{name}"))))
        cols += [f"treated_{name}", f"control_{name}"]
    for name in ("spend", "trips", "basket"):
        ctl = F.col(f"control_{name}")
        out = out.withColumn(f"{name}_delta_pct",
                             F.when(ctl != 0, (F.col(f"treated_{name}") - ctl) / ctl * 100))
    return out.select(*cols, "spend_delta_pct", "trips_delta_pct", "basket_delta_pct")


def within_segment_comparison(metrics: DataFrame, segments: DataFrame, assignments: DataFrame,
                              min_group: int = 10) -> DataFrame:
    j = exposure_flags(metrics.join(segments.select("household_key", "rfm_segment"), "household_key"),
                       assignments)
    return compare_within_segment(j, "exposed", min_group)


def redemption_window(redemptions: DataFrame, campaigns: DataFrame) -> DataFrame:
    """Per campaign type: redemptions inside the campaign window against before or after it."""
    j = redemptions.join(F.broadcast(campaigns), "campaign_id")
    inside = F.col("day").between(F.col("start_day"), F.col("end_day"))
    return j.groupBy("campaign_type").agg(
        F.count(F.lit(1)).alias("redemptions"), F.count_if(inside).alias("inside_window"),
        F.count_if(F.col("day") > F.col("end_day")).alias("after_end"),
        F.count_if(F.col("day") < F.col("start_day")).alias("before_start")).withColumn(
        "outside_pct", round_half_up((F.col("redemptions") - F.col("inside_window")) / F.col("redemptions") * 100, 2))
