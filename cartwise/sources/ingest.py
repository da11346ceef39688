"""Load jobs: raw files into the star schema, campaign tables and context tables.

Each job validates its inputs, cleans them with the cleaners in
:mod:`cartwise.sources.campaign_files`, and writes versioned tables through a
:class:`~cartwise.sources.store.TableStore`.  Writes replace whole tables, so
running a job twice on the same input leaves the same tables.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwise.functions.columns import clean_text, week_num
from cartwise.operators import quality as qa
from cartwise.sources import campaign_files as cf
from cartwise.sources import context
from cartwise.sources.store import TableStore
from cartwise.sources.tables import Tables

REQUIRED_COLUMNS = {
    "campaign_desc": ("description", "campaign", "start_day", "end_day"),
    "campaign_members": ("household_key", "campaign"),
    "coupon_pool": ("coupon_upc", "product_id", "campaign"),
    "coupon_redemptions": ("household_key", "day", "coupon_upc", "campaign"),
    "txn_lines": ("household_key", "basket_id", "day", "product_id", "quantity", "sales_value", "store_id",
                  "retail_disc", "coupon_disc", "coupon_match_disc"),
    "product_catalog": ("product_id", "manufacturer", "department", "brand", "commodity_desc",
                        "sub_commodity_desc", "curr_size_of_product"),
    "hh_demographics": ("household_key",),
    "store_locations": ("store_id", "region", "zip_code", "latitude", "longitude"),
}


def require_columns(df: DataFrame, name: str, required: Sequence[str]) -> DataFrame:
    """Fail when a required column is missing; column names are compared trimmed and lower-cased."""
    renamed = df.toDF(*[c.strip().lower() for c in df.columns])
    missing = [c for c in required if c not in renamed.columns]
    if missing:
        raise ValueError(f"{name}: missing required columns {missing}")
    return renamed


def read_checked(tables: Tables, name: str) -> DataFrame:
    """Read a raw table, failing clearly when it is absent or lacks a required column."""
    try:
        df = tables.read(name)
    except Exception as exc:
        raise FileNotFoundError(f"{name}: input table not found under {tables.folder}") from exc
    return require_columns(df, name, REQUIRED_COLUMNS.get(name, ()))


def read_csv_checked(spark: SparkSession, path: str, required: Sequence[str]) -> DataFrame:
    """Read a CSV with a header as strings; headers are trimmed and lower-cased."""
    try:
        df = spark.read.option("header", True).csv(path)
    except Exception as exc:
        raise FileNotFoundError(f"input file not found: {path}") from exc
    return require_columns(df, path, required)


def _count(df: DataFrame) -> int:
    return int(df.count())


def campaign_ingest(spark: SparkSession, tables: Tables, store: TableStore) -> DataFrame:
    """Load campaigns, assignments, coupons, redemptions and the redemption fact.

    Returns one row per written table with the raw rows read and rows kept.
    Rejected assignments are written with their reason, and the per-type load
    summary is written next to the tables.
    """
    raw = {n: read_checked(tables, n) for n in ("campaign_desc", "campaign_members", "coupon_pool",
                                                "coupon_redemptions", "txn_lines", "hh_demographics",
                                                "product_catalog")}
    households = cf.universe(raw["txn_lines"], raw["hh_demographics"])
    campaigns = store.write("dim_campaigns", cf.clean_campaigns(raw["campaign_desc"]))
    rejects = store.write("campaign_table_rejects",
                          cf.assignment_rejects(raw["campaign_members"], campaigns, households))
    assignments = store.write("campaign_table", cf.clean_assignments(raw["campaign_members"], campaigns,
                                                                       households))
    coupons = store.write("coupon", cf.clean_coupons(raw["coupon_pool"], raw["product_catalog"]))
    redemptions = store.write("coupon_redempt", cf.clean_redemptions(raw["coupon_redemptions"]))
    fact = store.write("fact_coupon_redemptions", cf.redemption_fact(redemptions, coupons))
    store.write("campaign_load_summary", campaign_load_summary(campaigns, assignments, coupons, redemptions,
                                                               households))
    store.write("campaign_reject_counts", rejects.groupBy("reason").agg(F.count(F.lit(1)).alias("rows")))
    store.write("campaign_type_report", cf.campaign_type_report(campaigns))
    rows = [
        ("campaigns", _count(raw["campaign_desc"]), _count(campaigns)),
        ("assignments", _count(raw["campaign_members"]), _count(assignments)),
        ("coupons", _count(raw["coupon_pool"]), _count(coupons)),
        ("redemptions", _count(raw["coupon_redemptions"]), _count(redemptions)),
        ("redemption_fact", _count(redemptions), _count(fact)),
    ]
    return spark.createDataFrame(rows, "table_name string, rows_in bigint, rows_out bigint")


def campaign_load_summary(campaigns: DataFrame, assignments: DataFrame, coupons: DataFrame,
                          redemptions: DataFrame, households: DataFrame) -> DataFrame:
    """Per campaign type: campaigns, households, coupons, products, redemptions, redeemers, exposure."""
    types = campaigns.select("campaign_id", "campaign_type")
    per_campaigns = campaigns.groupBy("campaign_type").agg(F.countDistinct("campaign_id").alias("campaigns"))
    per_hh = (assignments.join(F.broadcast(types), "campaign_id").groupBy("campaign_type")
              .agg(F.countDistinct("household_key").alias("households")))
    per_cpn = (coupons.join(F.broadcast(types), "campaign_id").groupBy("campaign_type")
               .agg(F.countDistinct("coupon_upc").alias("coupons"), F.countDistinct("product_id").alias("products")))
    per_red = (redemptions.join(F.broadcast(types), "campaign_id").groupBy("campaign_type")
               .agg(F.count(F.lit(1)).alias("redemptions"), F.countDistinct("household_key").alias("redeemers")))
    exposed = assignments.agg(F.countDistinct("household_key").alias("_e"))
    universe = households.agg(F.count(F.lit(1)).alias("_u"))
    out = (per_campaigns.join(per_hh, "campaign_type", "left").join(per_cpn, "campaign_type", "left")
           .join(per_red, "campaign_type", "left").crossJoin(exposed).crossJoin(universe))
    z = F.lit(0).cast("bigint")
    return out.select(
        "campaign_type", F.col("campaigns").cast("bigint").alias("campaigns"),
        F.coalesce("households", z).alias("households"), F.coalesce("coupons", z).alias("coupons"),
        F.coalesce("products", z).alias("products"), F.coalesce("redemptions", z).alias("redemptions"),
        F.coalesce("redeemers", z).alias("redeemers"),
        F.round((F.col("_e") / F.col("_u") * 100).cast("decimal(38,10)"), 2).cast("double").alias("exposed_pct"))


def _surrogate(*parts: str) -> F.Column:
    """An id from the names that make up a level; NULL where its own (last) name is."""
    return F.when(F.col(parts[-1]).isNotNull(), F.xxhash64(*parts))


def star_build(spark: SparkSession, tables: Tables, store: TableStore) -> DataFrame:
    """Type the raw lines and products into the transaction fact and its dimensions.

    The fact is written partitioned by dataset week, so week and day filters
    prune whole folders.  Spark deals the rows out by week in tasks of even size, so
    a large week is written by many tasks and small weeks share one.
    """
    tx_raw = read_checked(tables, "txn_lines")
    products_raw = read_checked(tables, "product_catalog")
    demo_raw = read_checked(tables, "hh_demographics")
    stores_raw = read_checked(tables, "store_locations")
    fact = tx_raw.select(
        F.monotonically_increasing_id().alias("transaction_id"),
        F.col("household_key").cast("bigint"), F.col("basket_id").cast("bigint"),
        F.col("product_id").cast("bigint"), F.col("store_id").cast("bigint"), F.col("day").cast("int"),
        F.col("quantity").cast("int"), F.col("sales_value").cast("decimal(10,2)"),
        F.col("retail_disc").cast("decimal(10,2)"), F.col("coupon_disc").cast("decimal(10,2)"),
        F.col("coupon_match_disc").cast("decimal(10,2)"))
    columns = fact.columns
    weekly = fact.withColumn("week_num", week_num("day")).hint("rebalance", F.col("week_num"))
    fact = store.write("fact_transactions", weekly, partition_by=["week_num"]).select(*columns)
    store.write("dim_households", cf.universe(fact, demo_raw))
    dept = clean_text("department")
    products = products_raw.select(
        F.col("product_id").cast("bigint"), F.col("manufacturer").cast("bigint"), dept.alias("department"),
        F.col("brand"), F.col("commodity_desc").alias("commodity"), F.col("sub_commodity_desc").alias("sub_commodity"),
        F.col("curr_size_of_product"))
    products = products.withColumn("sub_commodity_id", _surrogate("department", "commodity", "sub_commodity"))
    products = store.write("dim_products", products)
    store.write("dim_departments", products.where(F.col("department").isNotNull()).select(
        _surrogate("department").alias("id"), F.col("department").alias("name")).distinct())
    store.write("dim_commodities", products.where(F.col("commodity").isNotNull()).select(
        _surrogate("department", "commodity").alias("id"), _surrogate("department").alias("department_id"),
        F.col("commodity").alias("name")).distinct())
    store.write("dim_sub_commodities", products.where(F.col("sub_commodity").isNotNull()).select(
        F.col("sub_commodity_id").alias("id"), _surrogate("department", "commodity").alias("commodity_id"),
        F.col("sub_commodity").alias("name")).distinct())
    known = stores_raw.select(F.col("store_id").cast("bigint"), "region", "zip_code", "latitude", "longitude")
    seen = (fact.select("store_id").where(F.col("store_id").isNotNull()).distinct()
            .join(known.select("store_id"), "store_id", "left_anti"))
    store.write("dim_stores", known.unionByName(seen, allowMissingColumns=True))
    store.write("dim_demographics", demo_raw.select(
        F.col("household_key").cast("bigint"), *[F.trim(F.col(f"classification_{i}")).alias(f"classification_{i}")
                                                 for i in range(1, 8)]))
    report = qa.union_all([
        qa.key_check("fact_transactions.product_id", fact, "product_id", products, "product_id"),
        qa.key_check("fact_transactions.store_id", fact, "store_id", known, "store_id"),
        qa.key_check("dim_products.product_id", products, "product_id"),
    ])
    store.write("star_key_report", report)
    return fact


def context_build(spark: SparkSession, tables: Tables, store: TableStore) -> DataFrame:
    """Write the calendar, weekly price indices and daily weather; return the calendar."""
    cal = store.write("ext_calendar", context.calendar(spark))
    store.upsert("ext_macro_weekly", context.macro_weekly(spark, tables.cpi_responses), ["week_num"])
    store.upsert("ext_weather_daily", context.weather_daily(tables.weather_responses), ["calendar_date"])
    return cal
