"""Baskets and department sales under different weather.

Daily weather is one row per date (a fixed, small table), so it is broadcast to
the basket lines; lines are reduced to baskets or (condition, department)
groups with partial aggregation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cartwise.functions.columns import clean_text, round_half_up
from cartwise.functions.ranking import gather
from cartwise.functions.stats import multi_percentiles

FLAGS = ("rain_flag", "extreme_heat_flag", "extreme_cold_flag", "weather_condition")


def basket_weather(tx: DataFrame, products: DataFrame, weather_by_day: DataFrame) -> DataFrame:
    """One row per basket with value, units, distinct products and departments, and its day's weather."""
    wd = weather_by_day.select("day", *FLAGS)
    prod = products.select("product_id", clean_text("department").alias("department"))
    lines = (gather(tx.select("basket_id", "household_key", "day", "product_id", "sales_value", "quantity"), "basket_id", "household_key")
             .join(F.broadcast(wd.select("day")), "day", "left_semi")
             .join(prod, "product_id", "left"))
    baskets = lines.groupBy("basket_id", "household_key", "day").agg(
        F.sum("sales_value").alias("basket_value"),
        F.sum("quantity").cast("bigint").alias("total_units"),
        # a basket's sets are small; several distinct counts would copy and shuffle every line for each of them
        F.size(F.collect_set("product_id")).cast("bigint").alias("distinct_products"),
        F.size(F.collect_set("department")).cast("bigint").alias("distinct_departments"))
    return baskets.join(F.broadcast(wd), "day").select(
        "basket_id", "household_key", "day", "basket_value", "total_units", "distinct_products",
        "distinct_departments", *FLAGS)


def basket_weather_summary(baskets: DataFrame) -> DataFrame:
    """Per weather condition: baskets, mean and median value and units, mean breadth."""
    means = baskets.groupBy("weather_condition").agg(
        F.count(F.lit(1)).alias("baskets"),
        round_half_up(F.avg(F.col("basket_value").cast("double")), 2).alias("avg_basket_value"),
        round_half_up(F.avg("total_units"), 2).alias("avg_units"),
        round_half_up(F.avg("distinct_products"), 2).alias("avg_distinct_products"),
        round_half_up(F.avg("distinct_departments"), 2).alias("avg_distinct_departments"))
    medians = multi_percentiles(baskets, {"basket_value": {"_mv": 0.5}, "total_units": {"_mu": 0.5}},
                                ["weather_condition"])
    return means.join(medians, "weather_condition", "left").select(
        "weather_condition", "baskets", "avg_basket_value", round_half_up("_mv", 2).alias("median_basket_value"),
        "avg_units", round_half_up("_mu", 2).alias("median_units"), "avg_distinct_products",
        "avg_distinct_departments")


def department_weather(tx: DataFrame, products: DataFrame, weather_by_day: DataFrame) -> DataFrame:
    """Lines, units, sales and baskets per weather condition and department."""
    wd = weather_by_day.select("day", "weather_condition")
    prod = (products.select("product_id", clean_text("department").alias("department"))
            .where(F.col("department").isNotNull()))
    lines = tx.join(F.broadcast(wd), "day").join(prod, "product_id")
    return lines.groupBy("weather_condition", "department").agg(
        F.count(F.lit(1)).alias("line_count"), F.sum("quantity").cast("bigint").alias("total_units"),
        F.sum("sales_value").alias("total_sales"), F.countDistinct("basket_id").alias("baskets"))


def condition_days(tx: DataFrame, weather_by_day: DataFrame) -> DataFrame:
    """Distinct dates with any line, per weather condition."""
    days = tx.select("day").distinct()
    return (days.join(F.broadcast(weather_by_day.select("day", "weather_condition")), "day")
            .groupBy("weather_condition").agg(F.count(F.lit(1)).alias("n_days")))


def weather_lift(dept_weather: DataFrame, cond_days: DataFrame) -> DataFrame:
    """Percent difference of each condition's department sales from normal weather, in total and per day."""
    d = dept_weather.join(F.broadcast(cond_days), "weather_condition", "left")
    by_dept = Window.partitionBy("department")
    d = (d.withColumn("normal_sales", F.max(F.when(F.col("weather_condition") == "Normal",
                                                  F.col("total_sales").cast("double"))).over(by_dept))
         .withColumn("normal_days", F.max(F.when(F.col("weather_condition") == "Normal",
                                                 F.col("n_days"))).over(by_dept)))
    d = d.where((F.col("weather_condition") != "Normal") & F.col("normal_sales").isNotNull()
                & (F.col("normal_sales") != 0))
    total = F.col("total_sales").cast("double")
    per_day = total / F.col("n_days")
    normal_per_day = F.col("normal_sales") / F.col("normal_days")
    return d.select("weather_condition", "department", total.alias("total_sales"), "normal_sales",
                    ((total - F.col("normal_sales")) / F.col("normal_sales") * 100).alias("sales_lift_pct"),
                    ((per_day - normal_per_day) / normal_per_day * 100).alias("per_day_lift_pct"))
