"""Retention, returns, redeemed purchases and price changes on a few hand-made lines with known answers."""

import datetime as dt
from decimal import Decimal

import pytest

from cartwise.operators import loyalty, redeemed, tradedown


def _lines(spark, rows):
    """Lines from (household, day, product, quantity, spend, coupon discount)."""
    return spark.createDataFrame([(*r[:4], Decimal(r[4]), None if r[5] is None else Decimal(r[5]), None) for r in rows],
                                 "household_key long, day int, product_id long, quantity int, sales_value decimal(10,2), "
                                 "coupon_disc decimal(10,2), coupon_match_disc decimal(10,2)")


def test_cohorts_keep_months_without_purchases(spark):
    tx = _lines(spark, [(1, 1, 1, 1, 4, None), (2, 31, 1, 1, 2, None), (1, 60, 1, 1, 6, None), (3, 60, 1, 1, 1, None)])
    january, february, march = (dt.date(2023, m, 1) for m in (1, 2, 3))
    assert sorted(map(tuple, loyalty.cohort_retention(tx).collect())) == [
        (january, january, 2, 2, 100.0, 6, 3.0), (january, february, 2, 0, 0.0, 0, 3.0), (january, march, 2, 1, 50.0, 6, 6.0),
        (march, march, 1, 1, 100.0, 1, 1.0)]


def test_open_absences_count_while_they_last(spark):
    tx = _lines(spark, [(1, 1, 1, 1, 1, None), (1, 3, 1, 1, 1, None), (1, 3, 1, 1, 1, None), (2, 2, 1, 1, 1, None), (3, 5, 1, 1, 1, None)])
    rows = [tuple(r) for r in loyalty.return_chances(tx).orderBy("days_absent").collect()]
    assert [r[:3] for r in rows] == [(1, 3, 0), (2, 3, 1), (3, 1, 0)]
    assert [r[3] for r in rows] == pytest.approx([1, 2 / 3, 2 / 3]) and {r[4] for r in rows} == {None}


def test_no_lines_give_no_rows(spark):
    none = _lines(spark, [])
    assert loyalty.return_chances(none).count() == loyalty.cohort_retention(none).count() == 0


def test_redemptions_find_their_purchases(spark):
    tx = _lines(spark, [(1, 5, 10, 1, 3, -1), (1, 5, 10, 2, 4, 1), (1, 5, 11, 1, 9, None), (1, 5, 12, 0, 9, None), (1, 6, 10, 1, 3, -1)])
    redemptions = spark.createDataFrame([(1, 5, 100, 7), (1, 5, 100, 8), (2, 5, 100, 7)],
                                        "household_key long, day int, coupon_upc long, campaign_id long")
    coupons = spark.createDataFrame([(7, 100, 10), (7, 100, 12), (8, 100, 99)], "campaign_id long, coupon_upc long, product_id long")
    assert {tuple(r) for r in redeemed.redemption_purchases(tx, redemptions, coupons).collect()} == {
        (1, 5, 100, 7, 10, 3, 7, 2), (1, 5, 100, 8, None, None, None, None), (2, 5, 100, 7, None, None, None, None)}


def test_a_switch_to_cheaper_products_is_no_price_change(spark):
    before, after = 17 * 7, 69 * 7
    tx = _lines(spark, [(1, before, 1, 1, 4, None), (1, before, 2, 1, 2, None), (1, after, 2, 2, 4, None), (1, after, 1, 1, 4, None),
                        (1, before, 3, 1, 2, None), (1, after, 4, 1, 3, None)])
    products = spark.createDataFrame([(1, "TEA"), (2, "TEA"), (3, "JAM"), (4, "JAM")], "product_id long, commodity_desc string")
    nobody = spark.createDataFrame([], "household_key long, classification_3 string")
    rows = {r["commodity"]: tuple(r) for r in tradedown.price_mix_split(tx, products, nobody).collect()}
    assert rows["TEA"] == ("Unknown", "TEA", *(pytest.approx(x) for x in (8 / 9, 1, 8 / 9)))
    assert rows["JAM"] == ("Unknown", "JAM", 1.5, None, None)
