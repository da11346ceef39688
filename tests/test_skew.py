"""A household holding a third of all lines, odd rows, and many ranking buckets."""

import datetime as dt
import random
from decimal import Decimal

import pytest

from cartwise.functions import ranking
from cartwise.plans import campaign_queries, household_queries
import oracle


@pytest.fixture(scope="module")
def skewed_folder(spark, tmp_path_factory):
    # every row below is made up for the test
    rng = random.Random(7)
    folder = tmp_path_factory.mktemp("skewed")
    lines = []
    basket = 1000
    for i in range(900):
        hh = 1 if i % 3 == 0 else rng.randint(2, 120)
        day = rng.randint(1, 711)
        basket += 1
        sales = Decimal(str(round(rng.uniform(-5, 60), 2))) if i % 37 else Decimal("0.00")
        qty = 0 if sales == 0 else rng.randint(1, 4)
        store = None if i % 29 == 0 else rng.choice([1, 2, 3, 999])
        row = (hh, basket, day, rng.choice([11, 12, 13, 14]), qty, sales, store,
               Decimal("-0.50") if i % 5 == 0 else None, 900, Decimal("0.00"), None, dt.datetime(2024, 1, 1))
        lines.append(row)
        if i % 50 == 0:
            lines.append(row)
    spark.createDataFrame(lines, "household_key long, basket_id long, day int, product_id long, quantity int, "
                                 "sales_value decimal(10,2), store_id long, retail_disc decimal(10,2), trans_time int, "
                                 "coupon_disc decimal(10,2), coupon_match_disc decimal(10,2), received_at timestamp"
                          ).write.parquet(str(folder / "txn_lines.parquet"))
    spark.createDataFrame([(1, 4, "TypeA", 100, 160), (2, 4, "TypeB", 300, 330)],
                          "campaign long, x int, description string, start_day int, end_day int").drop("x").write.parquet(
        str(folder / "campaign_desc.parquet"))
    spark.createDataFrame([("TypeA", 1, 1), ("TypeA", 1, 1), ("TypeB", 5, 2), ("TypeA", 7, 99), ("TypeB", 5000, 2)],
                          "description string, household_key long, campaign long").write.parquet(
        str(folder / "campaign_members.parquet"))
    spark.createDataFrame([(1, 120, "50001", 1), (1, 120, "50001", 1), (5, None, "50002", 2), (7, 200, " 50003 ", 1),
                           (8, 201, "5.0E+10", 1), (9, 202, "", 2)],
                          "household_key long, day int, coupon_upc string, campaign long").write.parquet(
        str(folder / "coupon_redemptions.parquet"))
    spark.createDataFrame([(1, None, "X", "Level1 ", "1", "G", "H", "2"), (2, "A", None, None, "1", "G", "H", "2")],
                          "household_key long, classification_1 string, classification_2 string, "
                          "classification_3 string, classification_4 string, classification_5 string, "
                          "classification_6 string, classification_7 string").write.parquet(
        str(folder / "hh_demographics.parquet"))
    spark.createDataFrame([(1, "N", "1", 41.5, -87.6), (2, "S", "2", 41.51, -87.61), (3, None, None, None, -87.0),
                           (367, "W", "3", 41.6, -87.7)],
                          "store_id long, region string, zip_code string, latitude double, longitude double"
                          ).write.parquet(str(folder / "store_locations.parquet"))
    return str(folder)


@pytest.mark.parametrize("name", ["household_metrics", "rfm_segments", "spend_buckets", "value_risk_matrix",
                                  "home_store", "recent_lines", "targeting_gap", "overdue_households"])
def test_household_queries_under_skew(spark, skewed_folder, monkeypatch, name):
    monkeypatch.setattr(ranking, "ROWS_PER_BUCKET", 7)
    fn = getattr(household_queries, name)
    oracle.assert_same(fn(spark, skewed_folder), getattr(household_queries, name.upper() + "_SQL"), skewed_folder)


@pytest.mark.parametrize("name", ["campaign_events", "lift_by_type"])
def test_campaign_windows_under_skew(spark, skewed_folder, name):
    fn = getattr(campaign_queries, name)
    oracle.assert_same(fn(spark, skewed_folder), getattr(campaign_queries, name.upper() + "_SQL"), skewed_folder)
