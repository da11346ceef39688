"""How long households stay: retention by month of first purchase, and the chance of a return after an absence."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cartwise.functions.columns import day_to_date, safe_div

#: Days ahead for which the chance of a return is given.
RETURN_WITHIN = 30


def cohort_retention(tx: DataFrame) -> DataFrame:
    """Active households and spend of each first-purchase month in every month up to the newest one.

    Lines are summed per household and month first; everything after works on a few rows per household.
    """
    months = tx.groupBy("household_key", F.trunc(day_to_date("day"), "month").alias("month")).agg(F.sum("sales_value").alias("spend"))
    cohorts = (months.withColumn("cohort_month", F.min("month").over(Window.partitionBy("household_key")))
               .groupBy("cohort_month", "month").agg(F.count(F.lit(1)).alias("active"), F.sum("spend").alias("spend")))
    whole = Window.partitionBy("cohort_month").orderBy("month")
    newest = F.max("newest").over(Window.partitionBy())  # one row per cohort
    grid = (cohorts.groupBy("cohort_month").agg(
        F.max("month").alias("newest"), F.max(F.when(F.col("month") == F.col("cohort_month"), F.col("active"))).alias("cohort_households"))
        .withColumn("newest", newest)
        .select("cohort_month", "cohort_households", F.explode(F.sequence("cohort_month", "newest", F.expr("interval 1 month"))).alias("month")))
    spend = F.coalesce("spend", F.lit(0)).cast("decimal(20,2)")
    return (grid.join(cohorts, ["cohort_month", "month"], "left")
            .select("cohort_month", "month", "cohort_households", F.coalesce("active", F.lit(0)).alias("active_households"), spend.alias("spend"))
            .select("cohort_month", "month", "cohort_households", "active_households",
                    (safe_div("active_households", "cohort_households") * 100).alias("retention_pct"), "spend",
                    safe_div(F.sum("spend").over(whole), "cohort_households").alias("spend_to_date_per_household")))


def return_chances(tx: DataFrame) -> DataFrame:
    """For each length of absence: who is still away, and how likely a return within the next 30 days is.

    Absences that are still open count for as long as they have lasted (the
    product-limit estimate), so recent customers don't look lost.
    """
    days = tx.select("household_key", "day").distinct()
    following = F.lead("day").over(Window.partitionBy("household_key").orderBy("day"))
    last = days.agg(F.max("day").alias("last"))
    absences = days.withColumn("next", following).crossJoin(F.broadcast(last)).select(  # one row
        (F.coalesce("next", "last") - F.col("day")).alias("days_absent"), F.col("next").isNotNull().cast("long").alias("returned"))
    lengths = absences.where("days_absent > 0").groupBy("days_absent").agg(
        F.count(F.lit(1)).alias("ended"), F.sum("returned").alias("returned"))
    grid = lengths.agg(F.max("days_absent").alias("k")).where("k is not null").select(F.explode(F.sequence(F.lit(1), "k")).alias("days_absent"))
    order = Window.partitionBy().orderBy("days_absent")  # one row per length of absence, never more than days in the data
    table = grid.join(lengths, "days_absent", "left").select(
        "days_absent", F.coalesce("returned", F.lit(0)).alias("returned"),
        F.sum(F.coalesce("ended", F.lit(0))).over(order.rowsBetween(0, Window.unboundedFollowing)).alias("at_risk"))
    stays = F.product(1 - F.col("returned") / F.col("at_risk")).over(order.rowsBetween(Window.unboundedPreceding, 0))
    return table.withColumn("still_absent", stays).select(
        "days_absent", "at_risk", "returned", "still_absent",
        (1 - safe_div(F.lead("still_absent", RETURN_WITHIN).over(order), "still_absent")).alias("return_chance_30d"))
