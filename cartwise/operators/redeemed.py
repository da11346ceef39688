"""The purchases on which coupons were redeemed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartwise.functions.columns import abs0

REDEMPTION = ("household_key", "day", "coupon_upc", "campaign_id")


def redemption_purchases(tx: DataFrame, redemptions: DataFrame, coupons: DataFrame) -> DataFrame:
    """One row per redemption and covered product bought that day, or a single one without product.

    Lines meet the few redemptions of their household and day before the coupons'
    long product lists, so no redemption is spread over all products it could be for.
    """
    discount = abs0("coupon_disc") + abs0("coupon_match_disc")
    used = (tx.where("quantity > 0").join(redemptions, ["household_key", "day"])
            .groupBy(*REDEMPTION, "product_id")
            .agg(F.sum("quantity").alias("quantity"), F.sum("sales_value").cast("decimal(20,2)").alias("sales_value"),
                 F.sum(discount).cast("decimal(20,2)").alias("coupon_discount"))
            .join(coupons, ["coupon_upc", "campaign_id", "product_id"], "left_semi"))
    return redemptions.join(used, list(REDEMPTION), "left").select(
        *REDEMPTION, "product_id", "quantity", "sales_value", "coupon_discount")
