"""Spend over time, demographics and department analytics.

Weekly and department results are small (about a hundred weeks, a few dozen
departments), so their windows run without a partition key; everything at line
or household grain is aggregated first with partial (map-side) aggregation, and
medians over households use the distributed exact percentiles.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cartwise.functions.columns import (
    STEADY_FIRST_WEEK, STEADY_LAST_WEEK, clean_text, day_to_date, is_steady_day, round_half_up, week_num,
    window_flag,
)
from cartwise.functions.stats import percentiles

CLASSIFICATIONS = tuple(f"classification_{i}" for i in range(1, 8))


def weekly_spend(tx: DataFrame) -> DataFrame:
    """Per dataset week: first date, baskets, active households, spend and window."""
    baskets = (tx.groupBy(week_num("day").alias("week_num"), "household_key", "basket_id")
               .agg(F.sum("sales_value").alias("spend"), F.min("day").alias("first_day")))
    weeks = baskets.groupBy("week_num").agg(
        F.min("first_day").alias("first_day"),
        F.countDistinct("basket_id").alias("baskets"),
        F.countDistinct("household_key").alias("active_households"),
        F.sum("spend").alias("spend"))
    return weeks.select(
        "week_num", day_to_date("first_day").alias("week_start_date"), "baskets", "active_households",
        F.col("spend").cast("double").alias("total_spend"),
        round_half_up(F.col("spend") / F.col("active_households"), 2).alias("spend_per_hh"),
        window_flag("week_num").alias("window_flag"))


def steady_state_summary(weekly: DataFrame) -> DataFrame:
    """Distribution of weekly spend over steady-state weeks."""
    s = weekly.where(F.col("window_flag") == "Steady state")
    return s.agg(
        F.count(F.lit(1)).alias("steady_weeks"),
        round_half_up(F.min("total_spend"), 0).alias("min_weekly_spend"),
        round_half_up(F.max("total_spend"), 0).alias("max_weekly_spend"),
        round_half_up(F.avg("total_spend"), 0).alias("avg_weekly_spend"),
        round_half_up(F.median("total_spend"), 0).alias("median_weekly_spend"),
        F.stddev_samp("total_spend").alias("stddev_weekly_spend"),
        F.avg("active_households").alias("avg_active_households"),
        F.avg("spend_per_hh").alias("avg_spend_per_hh"))


def weekly_yoy(tx: DataFrame, years: tuple[int, int] = (2023, 2024)) -> DataFrame:
    """Steady-state spend per ISO week in two years with percent change."""
    y0, y1 = years
    date = day_to_date("day")
    lines = tx.where(is_steady_day("day")).select(
        F.year(date).alias("year"), F.weekofyear(date).alias("week_of_year"), "household_key", "sales_value")
    per = (lines.groupBy("year", "week_of_year", "household_key").agg(F.sum("sales_value").alias("s"))
           .groupBy("year", "week_of_year")
           .agg(F.sum("s").alias("spend"), F.count(F.lit(1)).alias("hh")))
    wide = per.groupBy("week_of_year").agg(
        F.sum(F.when(F.col("year") == y0, F.col("spend"))).alias("s0"),
        F.sum(F.when(F.col("year") == y1, F.col("spend"))).alias("s1"),
        F.sum(F.when(F.col("year") == y0, F.col("hh"))).alias("h0"),
        F.sum(F.when(F.col("year") == y1, F.col("hh"))).alias("h1"))
    both = wide.where(F.col("s0").isNotNull() & F.col("s1").isNotNull())
    raw = F.when(F.col("s0") != 0, (F.col("s1") - F.col("s0")).cast("double") / F.col("s0").cast("double") * 100)
    every = Window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    return (both.withColumn("_yoy", raw)
            .select(F.col("week_of_year").cast("int").alias("week_of_year"),
                    F.col("s0").cast("double").alias(f"spend_{y0}"),
                    F.col("s1").cast("double").alias(f"spend_{y1}"),
                    F.col("h0").cast("bigint").alias(f"active_hh_{y0}"),
                    F.col("h1").cast("bigint").alias(f"active_hh_{y1}"),
                    round_half_up("_yoy", 1).alias("yoy_pct"),
                    round_half_up(F.avg("_yoy").over(every), 1).alias("avg_yoy_pct")))


def household_spend(tx: DataFrame) -> DataFrame:
    """Exact lifetime spend per household with lines (decimal)."""
    return tx.groupBy("household_key").agg(F.sum("sales_value").alias("lifetime_spend"))


def demographic_spend(tx: DataFrame, demographics: DataFrame,
                      columns: Sequence[str] = CLASSIFICATIONS) -> DataFrame:
    """Households with demographics and lines, with trimmed levels and lifetime spend."""
    demo = demographics.select("household_key", *[F.trim(F.col(c)).alias(c) for c in columns])
    return household_spend(tx).join(demo, "household_key")


def demographic_signal(tx: DataFrame, demographics: DataFrame) -> DataFrame:
    """Rank classifications by the spread of their levels' mean lifetime spend."""
    hh = demographic_spend(tx, demographics)
    long = hh.unpivot(["household_key", "lifetime_spend"], list(CLASSIFICATIONS), "classification",
                      "level").where(F.col("level").isNotNull())
    levels = long.groupBy("classification", "level").agg(
        (F.sum("lifetime_spend") / F.count(F.lit(1))).alias("mean"))
    per = levels.groupBy("classification").agg(
        F.count(F.lit(1)).alias("n_levels"), F.min("mean").alias("lo"), F.max("mean").alias("hi"))
    ranked = Window.orderBy((F.col("hi") - F.col("lo")).desc(), F.col("classification"))
    return per.select(
        "classification", F.col("n_levels").cast("bigint").alias("n_levels"),
        round_half_up("lo", 0).alias("min_group_avg"), round_half_up("hi", 0).alias("max_group_avg"),
        round_half_up(F.col("hi") - F.col("lo"), 0).alias("spend_spread"),
        F.row_number().over(ranked).cast("int").alias("signal_rank"))


def level_spread(tx: DataFrame, demographics: DataFrame, column: str = "classification_3") -> DataFrame:
    """One row: the largest less the smallest mean lifetime spend of the levels of one classification."""
    means = demographic_spend(tx, demographics, [column]).where(F.col(column).isNotNull()).groupBy(column).agg(
        (F.sum("lifetime_spend") / F.count(F.lit(1))).alias("mean"))
    return means.agg((F.max("mean") - F.min("mean")).alias("spread"))


def demographic_breakdown(tx: DataFrame, demographics: DataFrame, column: str = "classification_3") -> DataFrame:
    """Households and mean, median, min and max lifetime spend per level."""
    hh = (demographic_spend(tx, demographics, [column]).where(F.col(column).isNotNull())
          .withColumnRenamed(column, "level_value"))
    spend = F.col("lifetime_spend")
    per = hh.groupBy("level_value").agg(
        F.count(F.lit(1)).alias("n_households"),
        round_half_up(F.sum(spend) / F.count(F.lit(1)), 2).alias("avg_lifetime_spend"),
        round_half_up(F.min(spend), 2).alias("min_spend"),
        round_half_up(F.max(spend), 2).alias("max_spend"))
    med = percentiles(hh, "lifetime_spend", [0.5], ["level_value"], ["_median"]).drop("n")
    return per.join(med, "level_value", "left").select(
        "level_value", "n_households", "avg_lifetime_spend", round_half_up("_median", 2).alias("median_spend"),
        "min_spend", "max_spend")


def demographic_share(tx: DataFrame, demographics: DataFrame, column: str = "classification_2") -> DataFrame:
    """Per level: mean and median spend, share of total spend, premium over the next level."""
    hh = (demographic_spend(tx, demographics, [column]).where(F.col(column).isNotNull())
          .withColumnRenamed(column, "level_value"))
    spend = F.col("lifetime_spend")
    per = hh.groupBy("level_value").agg(
        F.count(F.lit(1)).alias("n_households"),
        F.sum(spend).alias("total"),
        (F.sum(spend) / F.count(F.lit(1))).alias("mean"))
    per = per.join(percentiles(hh, "lifetime_spend", [0.5], ["level_value"], ["median"]).drop("n"),
                   "level_value", "left")
    every = Window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    by_mean = Window.orderBy(F.col("mean").desc(), F.col("level_value"))
    return per.select(
        "level_value", "n_households",
        round_half_up("mean", 2).alias("avg_lifetime_spend"),
        round_half_up("median", 2).alias("median_spend"),
        round_half_up(F.col("total").cast("double") / F.sum("total").over(every).cast("double") * 100, 1)
        .alias("pct_of_total_spend"),
        (round_half_up("mean", 2) - F.lead(round_half_up("mean", 2)).over(by_mean)).alias("premium_over_next"))


def demographic_crosstab(tx: DataFrame, demographics: DataFrame, a: str = "classification_3",
                         b: str = "classification_2") -> DataFrame:
    """Households and mean lifetime spend per pair of levels; NULL is a level."""
    hh = demographic_spend(tx, demographics, [a, b])
    return hh.groupBy(F.col(a).alias("level_a"), F.col(b).alias("level_b")).agg(
        F.count(F.lit(1)).alias("n_households"),
        round_half_up(F.sum("lifetime_spend") / F.count(F.lit(1)), 2).alias("avg_lifetime_spend"))


def department_sales(tx: DataFrame, products: DataFrame, *keys: str | Column) -> DataFrame:
    """Steady-state ``sales_value`` per product and ``keys``, with the product's cleaned department.

    Lines are summed before they meet the catalogue, so a product on very many
    lines weighs little in the join.
    """
    sums = tx.where(is_steady_day("day")).groupBy("product_id", *keys).agg(F.sum("sales_value").alias("sales_value"))
    return sums.join(products.select("product_id", clean_text("department").alias("department")), "product_id")


def department_revenue(tx: DataFrame, products: DataFrame) -> DataFrame:
    """Steady-state revenue per department with share, cumulative share, households, rank."""
    per = department_sales(tx, products, "household_key").fillna("UNKNOWN", "department").groupBy("department").agg(
        F.sum("sales_value").alias("rev"), F.countDistinct("household_key").alias("n_households"))
    every = Window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    running = Window.orderBy(F.col("rev").desc(), F.col("department")).rowsBetween(
        Window.unboundedPreceding, 0)
    total = F.sum("rev").over(every).cast("double")
    return per.select(
        "department",
        round_half_up("rev", 2).alias("total_revenue"),
        round_half_up(F.col("rev").cast("double") / total * 100, 2).alias("revenue_share_pct"),
        round_half_up(F.sum("rev").over(running).cast("double") / total * 100, 1).alias("cumulative_share_pct"),
        "n_households",
        F.rank().over(Window.orderBy(F.col("rev").desc())).cast("int").alias("revenue_rank"))


def revenue_concentration(departments: DataFrame, k: int = 5, pct: float = 85) -> DataFrame:
    """Top-k share and the first rank whose cumulative share reaches pct."""
    order = Window.orderBy(F.col("total_revenue").desc(), F.col("department"))
    ranked = departments.withColumn("_pos", F.row_number().over(order))
    return ranked.agg(
        F.sum(F.when(F.col("_pos") <= k, F.col("revenue_share_pct"))).alias("top_k_share_pct"),
        F.count(F.lit(1)).alias("departments"),
        F.min(F.when(F.col("cumulative_share_pct") >= pct, F.col("revenue_rank"))).cast("int")
        .alias("rank_to_reach_pct"))


def department_wow(tx: DataFrame, products: DataFrame, revenue: DataFrame | None = None) -> DataFrame:
    """Mean and spread of week-over-week growth per department, with rank and share."""
    sales = department_sales(tx, products, week_num("day").alias("week_num")).where(F.col("department").isNotNull())
    weekly = sales.groupBy("department", "week_num").agg(F.sum("sales_value").cast("double").alias("spend"))
    prev = F.lag("spend").over(Window.partitionBy("department").orderBy("week_num"))
    growth = (weekly.withColumn("prev", prev)
              .withColumn("growth", F.when(F.col("prev") > 0,
                                           (F.col("spend") - F.col("prev")) / F.col("prev") * 100)))
    per = growth.groupBy("department").agg(
        round_half_up(F.avg("growth"), 3).alias("avg_wow_growth_pct"),
        round_half_up(F.stddev_samp("growth"), 3).alias("stddev_wow"))
    if revenue is None:
        revenue = department_revenue(tx, products)
    per = per.where(F.col("avg_wow_growth_pct").isNotNull())
    return per.join(revenue.select("department", "revenue_rank", "revenue_share_pct"), "department", "left")


def department_yoy(tx: DataFrame, products: DataFrame, years: tuple[int, int] = (2023, 2024)) -> DataFrame:
    """Steady-state revenue per department in two years, growth and rank by total."""
    y0, y1 = years
    sales = department_sales(tx, products, F.year(day_to_date("day")).alias("year")).fillna("UNKNOWN", "department")
    per = sales.groupBy("department").agg(
        F.sum(F.when(F.col("year") == y0, F.col("sales_value"))).alias("r0"),
        F.sum(F.when(F.col("year") == y1, F.col("sales_value"))).alias("r1"),
        F.sum("sales_value").alias("total"))
    growth = F.when(F.col("r0") != 0, (F.col("r1") - F.col("r0")).cast("double") / F.col("r0").cast("double") * 100)
    return per.select(
        "department", round_half_up("r0", 2).alias(f"revenue_{y0}"), round_half_up("r1", 2).alias(f"revenue_{y1}"),
        round_half_up(growth, 1).alias("yoy_growth_pct"),
        F.rank().over(Window.orderBy(F.col("total").desc())).cast("int").alias("revenue_rank"))


def department_penetration(tx: DataFrame, products: DataFrame) -> DataFrame:
    """Steady-state buyers per department over all shopping households."""
    prod = products.select("product_id", clean_text("department").alias("department"))
    buyers = (tx.where(is_steady_day("day")).select("product_id", "household_key").distinct()
              .join(prod, "product_id")
              .groupBy("department").agg(F.countDistinct("household_key").alias("n_households_purchased")))
    total = tx.agg(F.countDistinct("household_key").alias("total_households"))
    return (buyers.crossJoin(F.broadcast(total))
            .select("department", "n_households_purchased", "total_households",
                    round_half_up(F.col("n_households_purchased") / F.col("total_households") * 100, 1)
                    .alias("penetration_pct")))


STEADY_WEEKS = (STEADY_FIRST_WEEK, STEADY_LAST_WEEK)


def store_region_spend(tx: DataFrame, stores: DataFrame) -> DataFrame:
    """Weekly spend, baskets and active households per store region; unknown stores form a NULL region.

    Stores are a fixed, small table and are broadcast to the lines.
    """
    regions = stores.select("store_id", F.col("region"))
    lines = tx.select("household_key", "basket_id", "day", "store_id", "sales_value").join(
        F.broadcast(regions), "store_id", "left")
    per = (lines.groupBy(week_num("day").alias("week_num"), "region", "household_key", "basket_id")
           .agg(F.sum("sales_value").alias("spend")))
    return per.groupBy("week_num", "region").agg(
        F.sum("spend").cast("double").alias("total_spend"), F.countDistinct("basket_id").alias("baskets"),
        F.countDistinct("household_key").alias("active_households"))


def late_line_arrivals(txn_lines: DataFrame, late_days: int = 1) -> DataFrame:
    """Per week: lines, lines landing more than ``late_days`` after the purchase day, and their spend share.

    The arrival day is the UTC calendar day of ``received_at``, whatever the session time zone.
    """
    arrival_day = F.date_from_unix_date(F.floor(F.unix_seconds("received_at") / 86400).cast("int"))
    lateness = F.datediff(arrival_day, day_to_date("day"))
    late = lateness > late_days
    per = txn_lines.groupBy(week_num("day").alias("week_num")).agg(
        F.count(F.lit(1)).alias("lines"), F.count_if(late).alias("late_lines"),
        F.sum("sales_value").alias("_s"), F.sum(F.when(late, F.col("sales_value"))).alias("_l"))
    return per.select("week_num", "lines", "late_lines",
                      F.coalesce(F.col("_l"), F.lit(0)).cast("double").alias("late_spend"),
                      F.when(F.col("_s") != 0, round_half_up(F.coalesce(F.col("_l"), F.lit(0)).cast("double")
                                                             / F.col("_s").cast("double") * 100, 2))
                      .alias("late_spend_pct"))
