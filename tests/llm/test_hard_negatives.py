import numpy as np
import pytest
from pyspark.sql import functions as F

from cartwise.llm import hard_negatives as hn

SCHEMA = "vec_id long, embedding array<double>, label int, score string"


def every_pair(rows):
    """The same by scoring all rows for each anchor."""
    ids, labels = np.array([r[0] for r in rows]), np.array([r[2] for r in rows])
    x = np.floor(256 * np.array([r[1] for r in rows])).astype(int)
    out = set()
    for a in np.flatnonzero(ids % 10 == 0):
        score = x @ x[a]
        order = np.lexsort((ids, -score))
        for p in [i for i in order if labels[i] == labels[a] and i != a][:5]:
            fit = [i for i in order if labels[i] != labels[a] and 30 * score[p] <= 100 * score[i] <= 90 * score[p]][:10]
            out |= {(ids[a], ids[p], k + 1, ids[i], score[p], score[i]) for k, i in enumerate(fit)}
    return out


def mined(spark, rows):
    df = hn.scaled_rows(spark.createDataFrame(rows, SCHEMA))
    found = hn.mine(df, F.col("id") % 10 == 0).collect()
    assert len(found) == len(set(found))
    return {tuple(r) for r in found}


@pytest.mark.parametrize("sizes", [(16_384, 512), (40, 7)])
def test_results_equal_scoring_every_row(spark, monkeypatch, sizes):
    monkeypatch.setattr(hn, "BLOCK_ROWS", sizes[0])
    monkeypatch.setattr(hn, "GROUP_ANCHORS", sizes[1])
    rng = np.random.default_rng(4)
    centres = rng.normal(size=(6, 12))
    rows = [(i, np.round(centres[i % 6] + rng.normal(0, 0.8, 12), 1).tolist(), int(rng.integers(3)), None) for i in range(400)]
    rows += [(1000 + i, rows[20][1], i % 2, None) for i in range(30)]  # many equal vectors
    rows += [(2000, [0.0] * 12, 1, None)]
    wanted = every_pair(rows)
    nan = float("nan")
    odd = [(3000, None, 1, None), (3010, [nan] * 12, 1, None), (3020, [None] * 12, 1, None), (3030, [1.0] * 12, None, None),
           (None, [1.0] * 12, 1, None), (3040, [1e300] * 12, 1, None), (3050, [], 1, None), (3060, [1.0, 2.0], 1, None), rows[0], rows[10]]
    assert len(wanted) > 500 and mined(spark, rows + odd) == wanted


def test_no_rows(spark):
    assert mined(spark, []) == set()
