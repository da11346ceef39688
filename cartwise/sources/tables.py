"""Raw input tables.

Each raw table lives as ``<folder>/<name>.parquet``.  Reading is lazy: Catalyst
prunes columns and pushes filters into the Parquet scan, so operators can take
whole tables and select what they need.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

RAW_TABLES = (
    "txn_lines",
    "product_catalog",
    "hh_demographics",
    "campaign_desc",
    "campaign_members",
    "coupon_pool",
    "coupon_redemptions",
    "store_locations",
    "cpi_responses",
    "weather_responses",
    "score_requests",
)

TX_COLUMNS = (
    "household_key", "basket_id", "day", "product_id", "quantity", "sales_value",
    "store_id", "retail_disc", "coupon_disc", "coupon_match_disc",
)


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


class Tables:
    """Lazy accessors for the raw tables of one folder."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def read(self, name: str) -> DataFrame:
        return read_table(self.spark, self.folder, name)

    @cached_property
    def txn_lines(self) -> DataFrame:
        return self.read("txn_lines")

    @property
    def tx(self) -> DataFrame:
        """Basket lines with the columns the analyses use."""
        return self.txn_lines.select(*TX_COLUMNS)

    @cached_property
    def product_catalog(self) -> DataFrame:
        return self.read("product_catalog")

    @cached_property
    def hh_demographics(self) -> DataFrame:
        return self.read("hh_demographics")

    @cached_property
    def campaign_desc(self) -> DataFrame:
        return self.read("campaign_desc")

    @cached_property
    def campaign_members(self) -> DataFrame:
        return self.read("campaign_members")

    @cached_property
    def coupon_pool(self) -> DataFrame:
        return self.read("coupon_pool")

    @cached_property
    def coupon_redemptions(self) -> DataFrame:
        return self.read("coupon_redemptions")

    @cached_property
    def store_locations(self) -> DataFrame:
        return self.read("store_locations")

    @cached_property
    def cpi_responses(self) -> DataFrame:
        return self.read("cpi_responses")

    @cached_property
    def weather_responses(self) -> DataFrame:
        return self.read("weather_responses")

    @cached_property
    def score_requests(self) -> DataFrame:
        return self.read("score_requests")
