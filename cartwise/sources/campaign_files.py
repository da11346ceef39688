"""Campaign, coupon and redemption files: cleaning and the derived views.

The raw files carry repeated rows, unknown keys and junk text in numeric
fields.  Each cleaner keeps the rows that can be trusted; the ``*_rejects``
helpers return what was dropped so loads can report it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartwise.functions.columns import clean_text, whole_number


def universe(tx: DataFrame, demographics: DataFrame) -> DataFrame:
    """Every known household: keys in the basket lines or the demographics."""
    return (tx.select("household_key").union(demographics.select("household_key"))
            .where(F.col("household_key").isNotNull()).distinct())


def cohort(tx: DataFrame) -> DataFrame:
    """Households with at least one basket line."""
    return tx.select("household_key").distinct()


def clean_campaigns(campaign_desc: DataFrame) -> DataFrame:
    """Distinct campaigns; the description becomes the campaign type, kept as written."""
    return (campaign_desc.select(
        F.col("campaign").cast("bigint").alias("campaign_id"),
        F.col("description").alias("campaign_type"),
        F.col("start_day").cast("int").alias("start_day"),
        F.col("end_day").cast("int").alias("end_day"))
        .distinct())


def assignment_rejects(members: DataFrame, campaigns: DataFrame, households: DataFrame) -> DataFrame:
    """Distinct member pairs that were dropped, with the reason.

    A pair with an unknown campaign is counted under that reason only; the
    household check applies to the rest.
    """
    pairs = members.select("household_key", F.col("campaign").alias("campaign_id")).distinct()
    unknown_campaign = (pairs.join(campaigns.select("campaign_id"), "campaign_id", "left_anti")
                        .withColumn("reason", F.lit("unknown_campaign")))
    known = pairs.join(campaigns.select("campaign_id").distinct(), "campaign_id", "left_semi")
    unknown_household = (known.join(households, "household_key", "left_anti")
                         .withColumn("reason", F.lit("unknown_household")))
    return unknown_campaign.unionByName(unknown_household)


def clean_assignments(members: DataFrame, campaigns: DataFrame, households: DataFrame) -> DataFrame:
    """Distinct (household, campaign) whose campaign and then household are known."""
    pairs = members.select("household_key", F.col("campaign").alias("campaign_id")).distinct()
    return (pairs.join(campaigns.select("campaign_id").distinct(), "campaign_id", "left_semi")
            .join(households, "household_key", "left_semi")
            .select("household_key", "campaign_id"))


def clean_coupons(coupon_pool: DataFrame, products: DataFrame) -> DataFrame:
    """Coupon rows whose three fields are whole numbers and whose product is known."""
    parsed = coupon_pool.select(
        whole_number(F.col("coupon_upc").cast("string")).alias("coupon_upc"),
        whole_number(F.col("product_id").cast("string")).alias("product_id"),
        whole_number(F.col("campaign").cast("string")).alias("campaign_id"))
    return (parsed.dropna()
            .join(products.select("product_id").distinct(), "product_id", "left_semi")
            .select("campaign_id", "coupon_upc", "product_id")
            .distinct())


def parse_coupons(coupon_pool: DataFrame) -> DataFrame:
    """Coupon rows whose fields parse, distinct; products are not checked."""
    parsed = coupon_pool.select(
        whole_number(F.col("coupon_upc").cast("string")).alias("coupon_upc"),
        whole_number(F.col("product_id").cast("string")).alias("product_id"),
        whole_number(F.col("campaign").cast("string")).alias("campaign_id"))
    return parsed.dropna().distinct()


def clean_redemptions(redemptions: DataFrame) -> DataFrame:
    """Redemptions with all four fields present and a whole-number coupon, distinct."""
    return (redemptions.select(
        F.col("household_key").cast("bigint").alias("household_key"),
        F.col("day").cast("int").alias("day"),
        whole_number(F.col("coupon_upc")).alias("coupon_upc"),
        F.col("campaign").cast("bigint").alias("campaign_id"))
        .dropna().distinct())


def redemption_fact(redemptions: DataFrame, coupons: DataFrame) -> DataFrame:
    """One row per redemption and eligible product; a NULL product when none match.

    The coupon side is at most one row per (coupon, campaign, product), so the
    output grows with the coupons' product lists, never with repeats.
    """
    return (redemptions.join(coupons, ["coupon_upc", "campaign_id"], "left")
            .select("household_key", "day", "coupon_upc", "campaign_id", "product_id",
                    F.lit(None).cast("decimal(10,2)").alias("coupon_disc")))


def campaign_participation(assignments: DataFrame, campaigns: DataFrame) -> DataFrame:
    """Assignments with the campaign's type, window and length in days.

    Campaigns are a small fixed dimension; they are broadcast to the
    household-grain assignments.
    """
    return (assignments.join(F.broadcast(campaigns), "campaign_id")
            .select("household_key", "campaign_id", "campaign_type", "start_day", "end_day",
                    (F.col("end_day") - F.col("start_day") + 1).cast("int")
                    .alias("campaign_duration_days")))


def redemptions_enriched(redemptions: DataFrame, campaigns: DataFrame, coupons: DataFrame,
                         products: DataFrame) -> DataFrame:
    """Each redemption of a known campaign with every product its coupon covers."""
    prod = products.select("product_id", clean_text("department").alias("department"),
                           F.col("commodity_desc").alias("commodity"))
    return (redemptions.join(F.broadcast(campaigns), "campaign_id")
            .join(coupons, ["coupon_upc", "campaign_id"], "left")
            .join(prod, "product_id", "left")
            .select("household_key", "day", "coupon_upc", "campaign_id", "campaign_type",
                    "start_day", "end_day", "product_id", "department", "commodity"))


KNOWN_CAMPAIGN_TYPES = ("TypeA", "TypeB", "TypeC")


def campaign_type_report(campaigns: DataFrame) -> DataFrame:
    """Campaigns and day range per type; types outside the known three are flagged but kept."""
    return campaigns.groupBy("campaign_type").agg(
        F.countDistinct("campaign_id").alias("campaigns"), F.min("start_day").alias("first_start_day"),
        F.max("end_day").alias("last_end_day")).withColumn(
        "known_type", F.col("campaign_type").isin(*KNOWN_CAMPAIGN_TYPES))
