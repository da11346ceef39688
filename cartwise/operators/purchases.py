"""What households buy together, when they need it again, and how their absence changes."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cartwise.functions.ranking import gather, materialize
from cartwise.operators.audiences import recency_bucket


def goods(tx: DataFrame, products: DataFrame) -> DataFrame:
    """Lines with a positive quantity and their commodity; coupon and miscellaneous items are left out."""
    name = F.upper("commodity_desc")
    goods = (products.where(~name.contains("COUPON") & ~name.contains("MISC"))
             .select("product_id", F.col("commodity_desc").alias("commodity")).distinct())
    return tx.where(F.col("quantity") > 0).join(goods, "product_id")


def bought_together(tx: DataFrame, products: DataFrame) -> DataFrame:
    """Support, confidence and lift of every pair of commodities that share a basket.

    One pass over the lines counts everything: a commodity paired with itself
    counts its own baskets, and a pair without names counts all baskets.  Pairs
    are counted where they arise, so only their sums are shuffled.
    """
    baskets = (goods(tx, products).where(F.col("basket_id").isNotNull())
               .groupBy("basket_id").agg(F.array_sort(F.collect_set("commodity")).alias("all")))
    pairs = F.flatten(F.transform("all", lambda a, i: F.transform(
        F.slice("all", i + 1, F.size("all")), lambda b: F.struct(a.alias("a"), b.alias("b")))))
    every = F.array(F.struct(F.lit(None).cast("string").alias("a"), F.lit(None).cast("string").alias("b")))
    counts = materialize(baskets.select(F.explode(F.concat(pairs, every)).alias("p"))
                         .groupBy("p.a", "p.b").agg(F.count(F.lit(1)).alias("n")))
    single = counts.where("a = b")
    total = counts.where("a is null").select(F.col("n").alias("total"))
    n, n_a, n_b = F.col("n"), F.col("n_a"), F.col("n_b")
    return (counts.where("a < b")
            .join(single.select("a", n.alias("n_a")), "a")
            .join(single.select("b", n.alias("n_b")), "b")
            .crossJoin(F.broadcast(total))  # one row
            .select(F.col("a").alias("commodity_a"), F.col("b").alias("commodity_b"), n.alias("baskets"),
                    (n / F.col("total")).alias("support"), (n / n_a).alias("confidence_ab"),
                    (n / n_b).alias("confidence_ba"),
                    (n.cast("double") * F.col("total") / (n_a.cast("double") * n_b)).alias("lift")))


def restock_reminders(tx: DataFrame, products: DataFrame) -> DataFrame:
    """When each household is due to buy a commodity again, from the mean gap between its purchase days."""
    lines = gather(tx.select("household_key", "day", "product_id", "quantity"), "household_key", "day")
    days = goods(lines, products).select("household_key", "commodity", "day").distinct()
    span, gaps = F.col("last_day") - F.col("first_day"), F.col("purchase_days") - 1
    # whole-number arithmetic rounds halves upwards exactly
    wait = F.floor((2 * span + gaps - F.pmod(2 * span + gaps, 2 * gaps)) / (2 * gaps))
    return (days.groupBy("household_key", "commodity")
            .agg(F.count("day").alias("purchase_days"), F.min("day").alias("first_day"), F.max("day").alias("last_day"))
            .where("purchase_days >= 2")
            .crossJoin(F.broadcast(tx.agg(F.max("day").alias("today"))))  # one row
            .withColumn("due_day", (F.col("last_day") + wait).cast("int"))
            .select("household_key", "commodity", "purchase_days", "last_day", (span / gaps).alias("mean_gap_days"),
                    "due_day", (F.col("due_day") - F.col("today")).cast("int").alias("days_until_due")))


def recency_movement(tx: DataFrame, first_week: int = 17, last_week: int = 101) -> DataFrame:
    """Households by recency bucket at the end of each week and of the week before.

    A household's last purchase stands until the week of its next one, so each
    of its shopping weeks is spread over the weeks up to then.
    """
    shopped = (tx.where("household_key is not null and day is not null")
               .groupBy("household_key", F.ceil(F.col("day") / 7).cast("int").alias("week"))
               .agg(F.max("day").alias("last"))
               .where(F.col("week") <= last_week))
    by_week = Window.partitionBy("household_key").orderBy("week")
    spans = shopped.withColumns({
        "before": F.lag("last").over(by_week),
        "from": F.greatest("week", F.lit(first_week)),
        "to": F.coalesce(F.lead("week").over(by_week) - 1, F.lit(last_week))}).where(F.col("from") <= F.col("to"))
    week = F.col("week_num")
    known = F.when(week > F.col("week"), F.col("last")).otherwise(F.col("before"))
    moves = (spans.withColumn("week_num", F.explode(F.sequence("from", "to")))
             .select("week_num", F.when(known.isNotNull(), recency_bucket(7 * (week - 1) - known)).alias("from_bucket"),
                     recency_bucket(7 * week - F.col("last")).alias("to_bucket"))
             .groupBy("week_num", "from_bucket", "to_bucket").agg(F.count(F.lit(1)).alias("households")))
    everyone = F.sum("households").over(Window.partitionBy("week_num"))
    return moves.withColumn("share_pct", F.col("households") / everyone * 100)


def coupon_allocation(tx: DataFrame, participation: DataFrame, coupons: DataFrame, per_household: int = 16) -> DataFrame:
    """The coupons to send each assigned household, by what it and then all households bought before the campaign.

    A household's own purchases reach few coupons.  The others follow in one
    order for the whole campaign, so with k coupons reached only the first
    ``per_household`` + k of that order can be among those sent.
    """
    campaign_coupon = ["campaign_id", "coupon_upc"]
    starts = participation.select("campaign_id", "start_day").distinct()
    coupons = coupons.join(starts, "campaign_id")
    spend = F.sum("sales_value").cast("decimal(20,2)")

    by_day = tx.groupBy("product_id", "day").agg(F.sum("sales_value").alias("sales_value"))
    sold = coupons.join(by_day, "product_id").where(F.col("day") < F.col("start_day")).groupBy(*campaign_coupon).agg(
        spend.alias("overall_spend"))
    in_order = Window.partitionBy("campaign_id").orderBy(F.desc("overall_spend"), "coupon_upc")
    offered = materialize(
        coupons.select(*campaign_coupon).distinct().join(sold, campaign_coupon, "left")
        .withColumn("overall_spend", F.coalesce("overall_spend", F.lit(0).cast("decimal(20,2)")))
        .withColumn("place", F.row_number().over(in_order)))  # a campaign's coupons, not its households

    sent_to = participation.select("household_key", "campaign_id", "start_day")
    before = (tx.join(sent_to, "household_key").where(F.col("day") < F.col("start_day"))
              .groupBy("household_key", "campaign_id", "product_id").agg(F.sum("sales_value").alias("sales_value")))
    reached = materialize(before.join(coupons.drop("start_day"), ["campaign_id", "product_id"])
                          .groupBy("household_key", *campaign_coupon).agg(spend.alias("household_spend")))
    household = ["household_key", "campaign_id"]
    among = sent_to.join(reached.groupBy(*household).agg(F.count(F.lit(1)).alias("k")), household, "left").join(
        offered, "campaign_id").where(F.col("place") <= per_household + F.coalesce("k", F.lit(0)))
    choices = (among.select(*household, "coupon_upc").unionByName(reached.select(*household, "coupon_upc")).distinct()
               .join(reached, [*household, "coupon_upc"], "left").join(offered, campaign_coupon)
               .withColumn("household_spend", F.coalesce("household_spend", F.lit(0).cast("decimal(20,2)"))))
    best = Window.partitionBy(*household).orderBy(F.desc("household_spend"), "place")
    return choices.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= per_household).select(
        *household, "rank", "coupon_upc", "household_spend", "overall_spend")
