"""Products that a household has not bought yet but probably will.

A product scores by the number of households that buy it, raised for
commodities that the household buys more often than others do.  So within a commodity the best new products
are the most popular ones, and over commodities that it never bought the most
popular ones overall.  These are found from the places of the household's own
products in each ranking, without pairing households with products.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cartwise.functions.ranking import materialize, with_position
from cartwise.operators.purchases import goods

PRODUCTS_EACH = 10
#: Lines of average behaviour that every household is credited with, so that a few purchases say little.
PRIOR_LINES = 10


def popular_products(bought: DataFrame) -> DataFrame:
    """Products by number of households, with their place (from 1) overall and in their commodity."""
    counts = bought.groupBy("product_id", "commodity").agg(F.count(F.lit(1)).alias("households"))
    order = [(-F.col("households")).alias("_less"), F.col("product_id")]
    own = Window.partitionBy("commodity").orderBy(F.desc("households"), "product_id")
    return with_position(counts, order, "place").withColumn("place_in_commodity", F.row_number().over(own))


def _own_places(place: str) -> Column:
    return F.collect_list(F.col(place).cast("int")).alias("own")


def _first_new(held: DataFrame, place: str) -> DataFrame:
    """The first places of each ranking that the household's ``own`` products leave free."""
    free = F.array_except(F.sequence(F.lit(1), F.size("own") + PRODUCTS_EACH), "own")
    return held.withColumn(place, F.explode(F.slice(free, 1, PRODUCTS_EACH))).drop("own")


def interests(held: DataFrame) -> DataFrame:
    """Per household and commodity: the first new products' places, and how much more often than average it buys there.

    The ``interest`` is a factor of at least 1.  All steps keep a household's rows together, so they are shuffled once.
    """
    shares = held.groupBy("commodity").agg(F.sum("lines").alias("all")).withColumn("share", F.col("all") / F.sum("all").over(Window.partitionBy()))
    expected = F.sum("lines").over(Window.partitionBy("household_key")) * F.col("share")
    own = held.select("household_key", "commodity", "place_in_commodity", "lines").repartition("household_key").groupBy(
        "household_key", "commodity").agg(F.sum("lines").alias("lines"), _own_places("place_in_commodity"))
    return own.join(F.broadcast(shares), "commodity").select("household_key", "commodity", "own", F.greatest(
        F.lit(1.0), (F.col("lines") + PRIOR_LINES) / (expected + PRIOR_LINES)).alias("interest"))


def recommendations(lines: DataFrame, products: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(recommended, most popular) new products per household, PRODUCTS_EACH of each where there are as many.

    A popular product of a commodity that the household knows is also among the first new ones of that commodity, whose
    score is no lower; so the higher score of a product is the right one.  Ten popular products score at least their numbers of
    households, so products and whole commodities that score less than all of them are left out before rows are shuffled.
    """
    bought = materialize(goods(lines, products).groupBy("household_key", "product_id", "commodity").agg(F.count(F.lit(1)).alias("lines")))
    ranked = materialize(popular_products(bought))
    held = bought.join(ranked.select("product_id", "commodity", "place", "place_in_commodity"), ["product_id", "commodity"])
    popular = materialize(_first_new(held.groupBy("household_key").agg(_own_places("place")), "place").join(ranked, "place"))
    score = (F.col("households") * F.col("interest")).alias("score")
    enough = F.when(F.count(F.lit(1)) >= PRODUCTS_EACH, F.min("households")).otherwise(0).alias("least")
    most = ranked.where("place_in_commodity = 1").select("commodity", F.col("households").alias("most"))
    hopeful = (interests(held).join(F.broadcast(most), "commodity").join(popular.groupBy("household_key").agg(enough), "household_key", "left")
               .withColumn("least", F.coalesce("least", F.lit(0))).where(F.col("most") * F.col("interest") >= F.col("least")).drop("most"))
    familiar = _first_new(hopeful, "place_in_commodity").join(ranked, ["commodity", "place_in_commodity"]).where(score >= F.col("least"))
    best = Window.partitionBy("household_key").orderBy(F.desc("score"), "product_id")
    chosen = (familiar.select("household_key", "product_id", score)
              .unionByName(popular.withColumn("interest", F.lit(1.0)).select("household_key", "product_id", score))
              .repartition("household_key").groupBy("household_key", "product_id").agg(F.max("score").alias("score"))
              .withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= PRODUCTS_EACH))
    return chosen.select("household_key", "rank", "product_id", "score"), popular.select("household_key", "product_id")


def hits(lines: DataFrame, products: DataFrame, **lists: DataFrame) -> DataFrame:
    """Per named list of (household_key, product_id): how many of them ``lines`` hold."""
    later = goods(lines, products).select("household_key", "product_id").distinct()
    every = None
    for name, rows in lists.items():
        one = rows.join(later, ["household_key", "product_id"], "left_semi").agg(F.count(F.lit(1)).alias("hits")).withColumn("list", F.lit(name))
        every = one if every is None else every.unionByName(one)
    return every.select("list", "hits")
