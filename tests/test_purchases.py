"""Purchase analyses on a few hand-made lines with known answers."""

from decimal import Decimal

import pytest

from cartwise.operators import purchases

PRODUCTS = [(1, "BREAD"), (2, "MILK"), (3, "MISC ITEMS"), (4, None), (5, "BREAD")]


@pytest.fixture(scope="module")
def products(spark):
    return spark.createDataFrame(PRODUCTS, "product_id long, commodity_desc string")


def _lines(spark, rows):
    """Lines from (household, basket, day, product, spend); a line without spend has no quantity."""
    return spark.createDataFrame([(*r[:4], min(r[4], 1), Decimal(r[4])) for r in rows],
                                 "household_key long, basket_id long, day int, product_id long, quantity int, sales_value decimal(10,2)")


def test_pairs_count_each_basket_once(spark, products):
    tx = _lines(spark, [(1, 10, 1, 1, 1), (1, 10, 1, 1, 1), (1, 10, 1, 5, 2), (1, 10, 1, 2, 1), (1, 11, 2, 1, 1),
                        (2, 12, 2, 2, 1), (2, 12, 2, 3, 1), (2, 13, 3, 2, 0), (2, 14, 3, 4, 1)])
    row, = purchases.bought_together(tx, products).collect()
    assert tuple(row)[:3] == ("BREAD", "MILK", 1)
    assert tuple(row)[3:] == pytest.approx((1 / 3, 1 / 2, 1 / 2, 3 / 4))


def test_half_days_round_up(spark, products):
    tx = _lines(spark, [(1, 10, 1, 1, 1), (1, 11, 2, 5, 1), (1, 12, 4, 1, 1), (1, 12, 4, 1, 1), (2, 13, 9, 2, 1)])
    row, = purchases.restock_reminders(tx, products).collect()
    assert tuple(row) == (1, "BREAD", 3, 4, 1.5, 6, -3)


def test_moves_chain_from_week_to_week(spark):
    tx = _lines(spark, [(1, 10, 1, 1, 1), (1, 11, 15, 1, 1), (2, 12, 10, 1, 1)])
    moves = {tuple(r)[:4] for r in purchases.recency_movement(tx, 1, 3).collect()}
    new, week = "0-6 days", "7-13 days"
    assert moves == {(1, None, new, 1), (2, new, week, 1), (2, None, new, 1), (3, week, new, 1), (3, new, week, 1)}


def test_own_purchases_first_then_the_campaign_order(spark):
    tx = _lines(spark, [(1, 10, 1, 1, 3), (2, 11, 1, 2, 9), (1, 12, 20, 2, 99)])
    sent = spark.createDataFrame([(1, 7, 20), (3, 7, 20)], "household_key long, campaign_id long, start_day int")
    coupons = spark.createDataFrame([(7, 100, 1), (7, 200, 2), (7, 300, 4)], "campaign_id long, coupon_upc long, product_id long")
    rows = purchases.coupon_allocation(tx, sent, coupons, 2).collect()
    assert {tuple(map(int, r)) for r in rows} == {
        (1, 7, 1, 100, 3, 3), (1, 7, 2, 200, 0, 9), (3, 7, 1, 200, 0, 9), (3, 7, 2, 100, 0, 3)}
