"""Recommendations on a few hand-made baskets, and against a plain ranking of all new products."""

import math
import random
from decimal import Decimal

import pytest

from cartwise.operators import recommend

LINES = "household_key long, basket_id long, day int, product_id long, quantity int, sales_value decimal(10,2)"


def test_each_household_gets_the_best_new_products(spark):
    rng = random.Random(4)
    commodity = {p: f"C{p % 5}" for p in range(40)}
    lines = [(h, 0, 1, int(40 * rng.random() ** 2), 1) for h in range(12) for _ in range(rng.choice([2, 30, 90]))]
    lines += [(50, 0, 1, p, 1) for p in range(35)] + [(51, 0, 1, 1, 0), (52, 0, 1, 77, 1)]  # nearly all bought; nothing bought; unknown
    tx = spark.createDataFrame([(*r, Decimal(1)) for r in lines], LINES)
    products = spark.createDataFrame(list(commodity.items()), "product_id long, commodity_desc string")
    rows = recommend.recommendations(tx, products)[0].orderBy("household_key", "rank").collect()

    used = [(h, p) for h, _, _, p, q in lines if q and p in commodity]
    buyers = {p: len({h for h, x in used if x == p}) for p in {p for _, p in used}}
    wanted = []
    for h in sorted({h for h, _ in used}):
        own = [p for g, p in used if g == h]

        def score(p):
            n = sum(commodity[x] == commodity[p] for x in own)
            expected = len(own) * sum(commodity[x] == commodity[p] for _, x in used) / len(used)
            return buyers[p] * (max(1, (n + recommend.PRIOR_LINES) / (expected + recommend.PRIOR_LINES)) if n else 1)

        best = sorted((-score(p), p) for p in buyers if p not in own)[:recommend.PRODUCTS_EACH]
        wanted += [(h, rank, p, -s) for rank, (s, p) in enumerate(best, 1)]
    assert len(rows) == len(wanted)
    for row, (h, rank, _, s) in zip(rows, wanted):  # equal scores may differ in their last digit, and so in order
        assert (row["household_key"], row["rank"]) == (h, rank) and math.isclose(row["score"], s)
    assert {(r["household_key"], r["product_id"]) for r in rows}.isdisjoint(used)
    assert len({(r["household_key"], r["product_id"]) for r in rows}) == len(rows)


@pytest.mark.parametrize("bought,hits", [([], 0), ([(1, 0, 9, 5, 1), (1, 0, 9, 5, 1), (1, 0, 9, 6, 0)], 1)])
def test_a_product_bought_later_is_one_hit(spark, bought, hits):
    products = spark.createDataFrame([(5, "TEA"), (6, "TEA")], "product_id long, commodity_desc string")
    given = spark.createDataFrame([(1, 5), (1, 6)], "household_key long, product_id long")
    row, = recommend.hits(spark.createDataFrame([(*r, Decimal(1)) for r in bought], LINES), products, given=given).collect()
    assert tuple(row) == ("given", hits)


def test_a_households_candidates_are_shuffled_once(spark):
    tx = spark.createDataFrame([(1, 1, 1, 1, 1, Decimal(1)), (2, 2, 1, 2, 1, Decimal(1))], LINES)
    products = spark.createDataFrame([(1, "SOAP"), (2, "SOAP")], "product_id long, commodity_desc string")
    chosen = recommend.recommendations(tx, products)[0]
    plan = chosen._jdf.queryExecution().executedPlan().toString()
    by_household = [line for line in plan.splitlines() if "Exchange hashpartitioning(household_key" in line]
    assert len(by_household) <= 3, plan  # own products, the least score worth a look, candidates
