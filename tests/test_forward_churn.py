"""Forecasts use nothing that happened after their cutoff, and they tell churners from others."""

import numpy as np
import pytest

from cartwise.operators import forward_churn as fc
from cartwise.plans import model_queries
import oracle

SCHEMA = "household_key long, day int, baskets long, spend int"


def shopping_days(seed=1, households=150):
    """Households that shop at their own pace, some of which stop one day."""
    rng = np.random.default_rng(seed)
    for h in range(households):
        day, pace, stops = int(rng.integers(1, 60)), rng.integers(2, 25), rng.integers(300, 1100)
        while day <= min(711, stops):
            yield h, day, 1, int(rng.integers(1, 90))
            day += int(rng.integers(1, 2 * pace))


def scores(spark, rows):
    out = fc.forecast(fc.household_cutoffs(spark.createDataFrame(rows, SCHEMA))).collect()
    return {(r["cutoff_day"], r["household_key"]): (r["days_absent"], r["churned"], r["churn_probability"]) for r in out}


def test_populations_and_labels(spark):
    rows = list(shopping_days())
    wanted = {}
    for cutoff in range(441, 682, 30):
        for h in {r[0] for r in rows}:
            days = [d for k, d, *_ in rows if k == h]
            known = [d for d in days if d <= cutoff]
            if known and max(known) > cutoff - 30:
                wanted[cutoff, h] = cutoff - max(known), int(not any(cutoff < d <= cutoff + 30 for d in days))
    got = scores(spark, rows)
    assert {k: v[:2] for k, v in got.items()} == wanted
    assert all(0 <= p <= 1 for _, _, p in got.values())


def test_later_lines_do_not_change_a_forecast(spark):
    rows = list(shopping_days())
    cutoff = 561
    changed = [r for r in rows if r[1] <= cutoff] + [(r[0], r[1], 9, 5000) for r in rows if r[1] > cutoff and r[0] % 2] + [(900, 600, 1, 1)]
    before, after = scores(spark, rows), scores(spark, changed)
    for key in (k for k in before if k[0] <= cutoff):
        assert before[key][0] == after[key][0] and before[key][2] == pytest.approx(after[key][2], abs=1e-6)


def test_without_churners_there_is_no_forecast(spark):
    got = scores(spark, [(h, d, 1, 5) for h in range(3) for d in range(1, 712, 10)])
    assert len(got) == 27 and {p for _, _, p in got.values()} == {None}
    assert scores(spark, []) == {}


def test_ranking_quality_per_group(spark):
    rng = np.random.default_rng(3)
    rows = [(int(g), float(s) / 10, int(y)) for g, s, y in zip(rng.integers(0, 3, 400), rng.integers(0, 10, 400), rng.integers(0, 2, 400))]
    rows += [(7, 0.5, 1), (8, None, 1)]
    got = {r["g"]: r for r in fc.ranking_quality(spark.createDataFrame(rows, "g int, s double, y int"), "g", "s", "y").collect()}
    for g in range(3):
        pos, neg = ([s for k, s, y in rows if k == g and y == label] for label in (1, 0))
        area = np.mean([(a > b) + 0.5 * (a == b) for a in pos for b in neg])
        precision = sum(np.mean([s >= t for s in pos]) * 0 + pos.count(t) / len(pos) * sum(s >= t for s in pos) / sum(s >= t for s in pos + neg)
                        for t in set(pos))
        assert got[g]["roc_auc"] == pytest.approx(area) and got[g]["average_precision"] == pytest.approx(precision)
    assert got[7]["roc_auc"] is None and 8 not in got


def test_forecast_ranks_churners_first(spark):
    folder = oracle.data_dir("sf0.1")
    scored = model_queries.forward_churn(spark, folder)
    quality = fc.ranking_quality(scored.selectExpr("1 as one", "*"), "one", "churn_probability", "churned").first()
    assert quality["positives"] >= 1000 and quality["roc_auc"] >= 0.7
