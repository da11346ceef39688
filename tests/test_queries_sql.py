"""Every query with an SQL statement of its result must equal DuckDB's answer over the same tables.

Runs on the smallest scale folder and on the folder of odd rows (NULLs,
repeated rows and repeated keys).
"""

import os

import pytest

from cartwise.plans import (
    analysis_queries, campaign_queries, context_queries, feed_queries, household_queries, loyalty_queries, model_queries, profile_queries,
    purchase_queries, spend_trends,
)
import oracle

MODULES = (spend_trends, household_queries, campaign_queries, context_queries, analysis_queries, profile_queries,
           model_queries, purchase_queries, feed_queries, loyalty_queries)


def _cases():
    out = []
    for mod in MODULES:
        for name in dir(mod):
            if name.endswith("_SQL") and not name.startswith("_"):
                fn = getattr(mod, name[:-4].lower(), None)
                if callable(fn):
                    out.append((name[:-4].lower(), fn, getattr(mod, name)))
    return sorted(out, key=lambda c: c[0])


CASES = _cases()
FOLDERS = ("sf0.001", "odd")
#: Loads a hundred deliveries one by one, so it runs on the folder with more kinds of rows only.
ONLY_ODD = {"weekly_mart_refresh"}


def test_cases_cover_modules():
    assert len(CASES) >= 70


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("name,fn,sql", CASES, ids=[c[0] for c in CASES])
def test_query_matches_sql(spark, name, fn, sql, folder):
    if name in ONLY_ODD and folder != "odd":
        pytest.skip("runs on the folder of odd rows")
    path = oracle.data_dir(folder)
    if not os.path.exists(os.path.join(path, "txn_lines.parquet")):
        pytest.skip(f"no tables in {folder}")
    oracle.assert_same(fn(spark, path), sql, path, rel=1e-7)
