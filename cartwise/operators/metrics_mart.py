"""A long metrics mart: headline numbers of the trend, demographic, department and exposure analyses.

Each analysis is flattened to rows (section, metric_name, metric_value,
metric_label, notes).  Names of department metrics end with the department as it is
written, since two departments may differ in a space or slash only.  The five figures
that reports quote have names of their own.  The mart is upserted on (section, metric_name).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartwise.functions.columns import round_half_up

MART_COLUMNS = ("section", "metric_name", "metric_value", "metric_label", "notes", "computed_at")


def name_part(c: Column) -> Column:
    """A level name made safe for a metric name."""
    return F.translate(F.coalesce(c, F.lit("NULL")), " /", "__")


def metric_rows(df: DataFrame, section: str, name: Column, value: Column, label: Column | str,
                notes: str = "") -> DataFrame:
    lab = F.lit(label) if isinstance(label, str) else label
    return df.select(F.lit(section).alias("section"), name.alias("metric_name"),
                     value.cast("decimal(18,4)").alias("metric_value"), lab.cast("string").alias("metric_label"),
                     F.lit(notes).alias("notes"))


def scalar_rows(df: DataFrame, section: str, columns: Sequence[str], notes: str = "") -> DataFrame:
    """One metric per column of a one-row frame."""
    long = df.select(*[F.col(c).cast("double").alias(c) for c in columns]).unpivot([], list(columns), "metric_name",
                                                                                  "value")
    return metric_rows(long, section, F.col("metric_name"), F.col("value"), F.col("metric_name"), notes)


#: Section, name and label of the figures quoted in reports, in the order of ``headline_rows``.
HEADLINES = (
    ("Q1_spending_trends", "avg_weekly_spend_steady_state", None),
    ("Q2_demographics", "classification_3_spend_spread", None),
    ("Q3_category_growth", "grocery_revenue_share_pct", "GROCERY"),
    ("Q3_category_growth", "top5_dept_cumulative_share_pct", None),
    ("Q4_campaign_bias", "top_vs_bottom_exposure_ratio", None),
)


def headline_rows(weekly: DataFrame, income_spread: DataFrame, departments: DataFrame, concentration: DataFrame,
                  exposure: DataFrame) -> DataFrame:
    """The quoted figures, always one row each; a figure that does not exist is NULL.

    ``income_spread`` has one row with the spread of mean spend over income bands.
    """
    steady, grocery = F.col("window_flag") == "Steady state", F.col("department") == "GROCERY"
    values = (
        weekly.agg(round_half_up(F.avg(F.when(steady, F.col("total_spend"))), 2).alias("v")),
        income_spread.select(round_half_up("spread", 2).alias("v")),
        departments.agg(F.max(F.when(grocery, F.col("revenue_share_pct"))).alias("v")),
        concentration.select(round_half_up("top_k_share_pct", 2).alias("v")),
        exposure.agg(round_half_up(F.max("top_bottom_ratio"), 1).alias("v")),
    )
    rows = None
    for (section, name, label), value in zip(HEADLINES, values):
        part = metric_rows(value, section, F.lit(name), F.col("v"), F.lit(label), "quoted in reports")
        rows = part if rows is None else rows.unionByName(part)
    return rows


def build_mart(weekly_summary: DataFrame, yoy: DataFrame, signal: DataFrame, breakdown: DataFrame,
               departments: DataFrame, concentration: DataFrame, wow: DataFrame, dept_yoy: DataFrame,
               penetration: DataFrame, exposure: DataFrame, headlines: DataFrame) -> DataFrame:
    parts = [
        headlines,
        scalar_rows(weekly_summary, "weekly_trend", ["steady_weeks", "min_weekly_spend", "max_weekly_spend",
                                                      "avg_weekly_spend", "median_weekly_spend",
                                                      "stddev_weekly_spend", "avg_active_households",
                                                      "avg_spend_per_hh"], "steady-state weeks 17..101"),
        scalar_rows(yoy.agg(F.max("avg_yoy_pct").alias("avg_yoy_pct"), F.count(F.lit(1)).alias("matched_weeks")),
                    "weekly_yoy", ["avg_yoy_pct", "matched_weeks"], "2024 against 2023 by ISO week"),
        metric_rows(signal, "demographic_signal", F.concat(F.lit("spend_spread_"), F.col("classification")),
                    F.col("spend_spread"), F.concat(F.lit("rank "), F.col("signal_rank").cast("string"))),
        metric_rows(breakdown, "income_band", F.concat(F.lit("avg_spend_"), name_part(F.col("level_value"))),
                    F.col("avg_lifetime_spend"), F.col("level_value")),
        metric_rows(departments, "department_revenue",
                    F.concat(F.lit("revenue_share_"), F.col("department")), F.col("revenue_share_pct"),
                    F.col("department")),
        scalar_rows(concentration, "revenue_concentration", ["top_k_share_pct", "departments", "rank_to_reach_pct"]),
        metric_rows(wow.where(F.col("avg_wow_growth_pct").isNotNull()), "department_wow",
                    F.concat(F.lit("avg_wow_"), F.col("department")), F.col("avg_wow_growth_pct"),
                    F.col("department")),
        metric_rows(dept_yoy.where(F.col("yoy_growth_pct").isNotNull()), "department_yoy",
                    F.concat(F.lit("yoy_growth_"), F.col("department")), F.col("yoy_growth_pct"),
                    F.col("department"), "different numbers of steady days per year"),
        metric_rows(penetration, "department_penetration",
                    F.concat(F.lit("penetration_"), F.coalesce("department", F.lit("NULL"))), F.col("penetration_pct"),
                    F.coalesce(F.col("department"), F.lit("NULL"))),
        metric_rows(exposure, "campaign_bias", F.concat(F.lit("exposure_rate_q"), F.col("spend_quintile").cast("string")),
                    F.col("exposure_rate_pct"), F.col("spend_quintile").cast("string")),
        scalar_rows(exposure.agg(F.max("top_bottom_ratio").alias("top_bottom_ratio")), "campaign_bias",
                    ["top_bottom_ratio"]),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.withColumn("computed_at", F.current_timestamp())


def section_report(mart: DataFrame) -> DataFrame:
    """Metrics and last run per section."""
    return mart.groupBy("section").agg(F.count(F.lit(1)).alias("metrics"), F.max("computed_at").alias("last_run"))


def headlines(mart: DataFrame) -> DataFrame:
    """The figures quoted in reports, by name."""
    names = F.struct("section", "metric_name")
    return mart.where(names.isin(*(F.struct(F.lit(s).alias("section"), F.lit(n).alias("metric_name")) for s, n, _ in HEADLINES))).select(
        "section", "metric_name", "metric_value", "metric_label")


def department_view(mart: DataFrame) -> DataFrame:
    """One row per department with a revenue share: that share, its yearly growth, and when the latest of them was computed."""
    share, growth = F.col("section") == "department_revenue", F.col("section") == "department_yoy"
    rows = mart.where(share | growth).groupBy("metric_label").agg(
        F.max(F.when(share, F.col("metric_value"))).cast("double").alias("revenue_share_pct"),
        F.max(F.when(growth, F.col("metric_value"))).cast("double").alias("yoy_growth_pct"),
        F.max("computed_at").alias("recorded_at"), F.count_if(share).alias("_listed"))
    return rows.where("_listed > 0").drop("_listed")
