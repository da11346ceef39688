"""Household metrics kept current from deliveries, and the list of households that changed.

The stored metrics live in key buckets, so a delivery rewrites only the buckets of
households that it changes.  Metrics of these households are taken anew from all
of their lines, since a basket's lines may come in several deliveries.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

METRICS = {"lifetime_spend": "previous_spend", "total_trips": "previous_trips", "last_day": "previous_last_day"}


def running_metrics(lines: DataFrame) -> DataFrame:
    """Spend, trips and last day of each household; every row counts."""
    baskets = lines.groupBy("household_key", "basket_id").agg(F.sum("sales_value").alias("spend"), F.max("day").alias("day"))
    return baskets.groupBy("household_key").agg(
        F.sum("spend").cast("decimal(20,2)").alias("lifetime_spend"), F.count("basket_id").alias("total_trips"), F.max("day").alias("last_day"))


def changed_households(stored: DataFrame, lines: DataFrame, new_lines: DataFrame) -> DataFrame:
    """Households whose metrics differ from the stored ones because of ``new_lines``, with both states.

    ``lines`` are all lines, the new ones among them.  change_type is insert for a household not stored yet, else update.
    """
    touched = new_lines.select("household_key").distinct()
    new = running_metrics(lines.join(touched, "household_key", "left_semi"))
    old = stored.select("household_key", *(F.col(c).alias(p) for c, p in METRICS.items()), F.lit(True).alias("_stored"))
    same = F.lit(True)
    for now, before in METRICS.items():
        same = same & F.col(now).eqNullSafe(F.col(before))
    return new.join(old, "household_key", "left").where(F.col("_stored").isNull() | ~same).select(
        "household_key", F.when(F.col("_stored"), "update").otherwise("insert").alias("change_type"), *METRICS, *METRICS.values())
