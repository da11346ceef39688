"""The campaign effect equals a regression with a dummy for every household and every week."""

from decimal import Decimal

import numpy as np
import pytest

from cartwise.operators import campaign_dose as cd

TX = "household_key long, day int, sales_value decimal(10,2)"
SENT = "household_key long, campaign_id long, campaign_type string, start_day int, end_day int"


def test_effects_equal_a_regression_with_dummies(spark):
    rng, households, weeks = np.random.default_rng(3), range(1, 7), range(17, 102)
    lines = [(h, int(w * 7 - rng.integers(0, 7)), Decimal(int(rng.integers(1, 60)))) for h in households for w in weeks if rng.random() < 0.7]
    sent = [(h, c, cd.CAMPAIGN_TYPES[c % 3], 130 + 40 * c, 160 + 47 * c) for h in households for c in range(9) if rng.random() < 0.5]
    sent.append((99, 1, "TypeA", 200, 210))  # a household without lines
    panel = cd.dose_panel(spark.createDataFrame([*lines, (1, 1, Decimal(5))], TX), spark.createDataFrame(sent, SENT))
    rows = cd.dose_response(spark, panel).collect()

    y, x, dummies, own = [], [], [], []
    for h in households:
        for w in weeks:
            y.append(float(sum(s for a, d, s in lines if a == h and (d + 6) // 7 == w)))
            x.append([sum(a == h and t == kind and first <= w * 7 and last >= w * 7 - 6 for a, _, t, first, last in sent) for kind in cd.CAMPAIGN_TYPES])
            dummies.append([h == i for i in households] + [w == i for i in weeks])
            own.append(h)
    y, x, dummies, own = np.array(y), np.array(x, float), np.array(dummies, float), np.array(own)
    beta = np.linalg.lstsq(np.hstack([x, dummies]), y, rcond=None)[0]
    free = x - dummies @ np.linalg.lstsq(dummies, x, rcond=None)[0]
    scores = free * (y - np.hstack([x, dummies]) @ beta)[:, None]
    meat = sum(np.outer(s, s) for s in (scores[own == h].sum(axis=0) for h in households))
    inverse, n = np.linalg.inv(free.T @ free), len(y)
    se = np.sqrt(np.diag(6 / 5 * (n - 1) / (n - 3) * inverse @ meat @ inverse))
    assert [r["campaign_type"] for r in rows] == list(cd.CAMPAIGN_TYPES) and {r["n_obs"] for r in rows} == {n}
    assert [r["coef"] for r in rows] == pytest.approx(beta[:3]) and [r["se"] for r in rows] == pytest.approx(se)


@pytest.mark.parametrize("sent", [[], [(h, c, t, 200, 260) for h in (1, 2) for c, t in enumerate(cd.CAMPAIGN_TYPES)]], ids=["no campaigns", "the same for all"])
def test_no_effect_without_differences(spark, sent):
    tx = spark.createDataFrame([(1, 150, Decimal(3)), (2, 300, Decimal(4))], TX)
    rows = cd.dose_response(spark, cd.dose_panel(tx, spark.createDataFrame(sent, SENT))).collect()
    assert [tuple(r)[1:] for r in rows] == [(None, None, None, None, None, 170)] * 3


def test_no_lines(spark):
    rows = cd.dose_response(spark, cd.dose_panel(spark.createDataFrame([], TX), spark.createDataFrame([], SENT))).collect()
    assert [tuple(r) for r in rows] == [(t, None, None, None, None, None, 0) for t in cd.CAMPAIGN_TYPES]
