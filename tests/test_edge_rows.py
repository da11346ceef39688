"""Rows at the edge of a rule: one class only, constant columns, sums that cancel out, missing parents."""

import datetime as dt
import uuid
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from cartwise.operators import campaigns, features, models, tradedown, trends
from cartwise.plans.profile_queries import store_for
from cartwise.sources.ingest import _surrogate
from cartwise.streaming.scoring_stream import REQUEST_SCHEMA, request_stream


@pytest.mark.parametrize("label", [0, 1])
def test_ranking_metrics_of_one_class_are_null(spark, label):
    rows = models.ranking_metrics(spark.createDataFrame([(0.1, label), (0.9, label)], "score double, label int")).collect()
    assert len(rows) == 2 and all(r["roc_auc"] is None and r["average_precision"] is None for r in rows)


def test_constant_feature_has_no_correlation(spark):
    df = spark.createDataFrame([(1, 5.0, 1.0, 0), (2, 5.0, 2.0, 1), (3, 5.0, 3.0, 1)],
                               "household_key long, same double, rising double, churned int")
    got = {r["feature"]: r["corr_with_label"] for r in features.leakage_screen(df).collect()}
    assert got["same"] is None and got["rising"] == pytest.approx(0.8660254)
    assert all(r["corr_with_label"] is None for r in features.leakage_screen(df.withColumn("churned", F.lit(1))).collect())


TX = "household_key long, basket_id long, day int, product_id long, quantity int, sales_value decimal(10,2)"


def test_spend_that_cancels_out_leaves_the_panel(spark):
    lines = [(1, 1, 121, 1, 1, Decimal("0.10")), (1, 2, 122, 1, 1, Decimal("0.20")), (1, 3, 123, 2, 1, Decimal("-0.30")),
             (2, 4, 120, 1, 1, Decimal("3.00"))]
    products = spark.createDataFrame([(1, "BREAD"), (2, "MILK")], "product_id long, commodity_desc string")
    tiers = spark.createDataFrame([("BREAD", "Budget", "Budget"), ("MILK", "Premium", "Premium")],
                                  "commodity string, qcut_tier string, ntile_tier string")
    panel = tradedown.tier_panel(spark.createDataFrame(lines, TX), products, tiers).collect()
    assert [(r["household_key"], r["total_spend"], r["budget_share"]) for r in panel] == [(2, 3.0, 1.0)]


def test_department_of_one_week_has_no_growth_row(spark):
    lines = [(1, 1, 120, 1, 1, Decimal("4.00")), (1, 2, 127, 1, 1, Decimal("5.00")), (1, 3, 127, 2, 1, Decimal("5.00"))]
    products = spark.createDataFrame([(1, "GROCERY"), (2, "FLORAL")], "product_id long, department string")
    got = trends.department_wow(spark.createDataFrame(lines, TX), products).collect()
    assert [(r["department"], r["avg_wow_growth_pct"]) for r in got] == [("GROCERY", 25.0)]


def test_campaign_after_the_last_day_has_no_context(spark):
    runs = spark.createDataFrame([(1, 720, 740), (2, 710, 720)], "campaign_id long, start_day int, end_day int")
    macro = spark.createDataFrame([(102, 3.0)], "week_num int, ppd_index double")
    weather = spark.createDataFrame([(710, 40.0, 1, 0, 0), (711, 44.0, 1, 0, 0)],
                                    "day int, temp_max_f double, rain_flag int, extreme_heat_flag int, extreme_cold_flag int")
    got = {r["campaign_id"]: (r["avg_temp_campaign"], r["rain_days_campaign"])
           for r in campaigns.campaign_day_context(runs, macro, weather).collect()}
    assert got == {1: (70.0, 0), 2: (42.0, 2)}


def test_missing_level_has_no_id(spark):
    row = spark.createDataFrame([(None, "BREAD")], "department string, commodity string").select(
        _surrogate("department").alias("parent"), _surrogate("department", "commodity").alias("own")).first()
    assert row["parent"] is None and row["own"] is not None


def test_folders_of_one_name_have_stores_of_their_own(spark):
    assert store_for(spark, "/a/retail").root != store_for(spark, "/b/retail").root
    assert store_for(spark, "/a/retail/").root == store_for(spark, "/a/retail").root


def test_new_category_level_does_not_move_saved_codes(spark):
    old = spark.createDataFrame([(1, "B"), (2, "C"), (3, "C")], "household_key long, level string")
    maps = features.code_maps(old, ["level"])
    new = old.unionByName(spark.createDataFrame([(4, "A")], "household_key long, level string"))
    got = {r["household_key"]: r["level_code"] for r in features.apply_codes(new, maps, ["level"]).collect()}
    assert got == {1: 0, 2: 1, 3: 1, 4: 0}


@pytest.mark.parametrize("parts", [1, 3])
def test_stream_reads_part_files_and_late_retries_once(spark, tmp_path, parts):
    # made-up requests: one arrives 40 days after the others, and one is sent twice 40 days apart
    day = dt.datetime(2025, 1, 1)
    rows = [(i, day, "{}") for i in range(8)] + [(20, day - dt.timedelta(days=40), "{}"), (3, day + dt.timedelta(days=40), "{}")]
    spark.createDataFrame(rows, REQUEST_SCHEMA).repartition(parts).write.parquet(f"{tmp_path}/score_requests.parquet")
    name = f"seen_{uuid.uuid4().hex}"
    query = request_stream(spark, str(tmp_path), max_files_per_trigger=1).dropDuplicates(["request_id"]).writeStream.format(
        "memory").queryName(name).option("checkpointLocation", f"{tmp_path}/checkpoint").trigger(availableNow=True).start()
    query.awaitTermination(120)
    assert sorted(r["request_id"] for r in spark.table(name).collect()) == [*range(8), 20]
