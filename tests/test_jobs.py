"""Load jobs: input checks, idempotent reruns, the fact as a multiset, approximate medians."""

import collections
import math

import pytest

from cartwise.plans import analysis_queries, profile_queries
from cartwise.sources import ingest
import oracle


def test_missing_column_is_rejected(spark):
    df = spark.createDataFrame([(1,)], "campaign long")
    with pytest.raises(ValueError):
        ingest.require_columns(df, "campaign_desc", ingest.REQUIRED_COLUMNS["campaign_desc"])


def test_campaign_ingest_rerun_changes_nothing(spark):
    folder = oracle.data_dir("sf0.001")
    first = sorted(map(tuple, profile_queries.campaign_ingest(spark, folder).collect()))
    second = sorted(map(tuple, profile_queries.campaign_ingest(spark, folder).collect()))
    assert first == second
    store = profile_queries.store_for(spark, folder)
    assert store.read("fact_coupon_redemptions").count() == dict((r[0], r[2]) for r in first)["redemption_fact"]


def test_star_build_keeps_every_line(spark):
    folder = oracle.data_dir("odd")
    fact = profile_queries.star_build(spark, folder)
    rows = fact.collect()
    ids = [r["transaction_id"] for r in rows]
    assert None not in ids and len(set(ids)) == len(ids)
    cols = [c for c in fact.columns if c != "transaction_id"]
    got = collections.Counter(tuple(oracle._norm(r[c]) for c in cols) for r in rows)
    _, raw = oracle.duck_rows(f"SELECT {', '.join(cols)} FROM txn_lines", folder)
    assert got == collections.Counter(raw)


def test_approximate_medians_within_rank_error(spark):
    folder = oracle.data_dir("sf0.01")
    got = {r["level_value"]: r for r in analysis_queries.approx_demographic_medians(spark, folder).collect()}
    _, rows = oracle.duck_rows("""
        SELECT trim(d.classification_3) AS lv, CAST(sum(t.sales_value) AS DOUBLE) AS s
        FROM txn_lines t JOIN hh_demographics d USING (household_key)
        WHERE d.classification_3 IS NOT NULL GROUP BY t.household_key, trim(d.classification_3)""", folder)
    by_level = collections.defaultdict(list)
    for lv, s in rows:
        by_level[lv].append(s)
    assert set(by_level) == set(got)
    for lv, values in by_level.items():
        n = len(values)
        m = got[lv]["approx_median"]
        slack = math.ceil(0.01 * n)
        assert got[lv]["n_households"] == n
        assert sum(v < m for v in values) <= math.ceil(n / 2) - 1 + slack
        assert sum(v > m for v in values) <= n - math.ceil(n / 2) + slack


def test_profile_build_refuses_empty_lines(spark, tmp_path):
    folder = oracle.data_dir("sf0.001")
    for name in oracle.TABLES:
        df = spark.read.parquet(f"{folder}/{name}.parquet")
        (df.limit(0) if name == "txn_lines" else df).write.parquet(str(tmp_path / f"{name}.parquet"))
    with pytest.raises(ValueError):
        profile_queries.profile_build(spark, str(tmp_path))
