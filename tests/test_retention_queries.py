"""Unified profiles restate their parts; the contact list follows stages, scores and spend."""

from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from cartwise.plans import household_queries, model_queries, profile_queries, retention_queries
import oracle


@pytest.fixture(scope="module")
def folder():
    return oracle.data_dir("odd")


def by_household(df):
    return {r["household_key"]: r for r in df.collect()}


def test_unified_profiles_hold_all_parts(spark, folder):
    store = profile_queries.store_for(spark, folder)
    built = by_household(profile_queries.profile_build(spark, folder))
    # a label of an earlier run, and a household that has lost its profile
    lost = max(built)
    store.write("household_profiles", store.read("household_profiles").where(F.col("household_key") != lost).withColumn(
        "segments", F.when(F.col("household_key") % 2 == 0, F.array(F.lit("Earlier"))).otherwise(F.col("segments"))))
    first = by_household(retention_queries.unified_profiles(spark, folder))
    assert set(first) == set(built)
    features = by_household(model_queries.household_features(spark, folder))
    labels = by_household(household_queries.rfm_segments(spark, folder))
    churn, value = (by_household(store.read(t)) for t in ("mart_churn_scores", "mart_household_segments"))
    for key, row in first.items():
        assert all(row[c] == built[key][c] for c in built[key].asDict() if c != "segments")
        old = ["Earlier"] if key % 2 == 0 and key != lost else []
        assert row["is_transaction_enriched"] == (key in features)
        if key not in features:
            assert row["rfm_segment"] is row["rfm_scores"] is row["ml_scores"] is row["exog_context"] is None and row["segments"] == old
            continue
        assert row["segments"] == [*old, labels[key]["rfm_segment"]] and row["rfm_scores"]["rfm_code"] == labels[key]["rfm_code"]
        assert all(v == features[key][c] for c, v in row["exog_context"].asDict().items())
        assert row["ml_scores"]["churn_risk_score"] == churn[key]["churn_risk_score"]
        assert row["ml_scores"]["clv_segment"] == value[key]["clv_segment"]
    assert by_household(retention_queries.unified_profiles(spark, folder)) == first
    report = {r["part"]: r for r in store.read("unified_profiles_report").collect()}
    assert report["profile"]["inserted"] == 0 and report["rfm"]["modified"] == 0 and report["scores"]["modified"] == 0


def test_contact_list(spark, folder):
    listed = by_household(retention_queries.retention_outreach(spark, folder))
    metrics = by_household(household_queries.household_metrics(spark, folder))
    scores = by_household(profile_queries.store_for(spark, folder).read("mart_churn_scores"))
    _, lines = oracle.duck_rows("""SELECT household_key, commodity_desc, CAST(sum(sales_value) AS DOUBLE) FROM txn_lines JOIN product_catalog USING (product_id)
        WHERE commodity_desc NOT ILIKE '%coupon%' AND commodity_desc NOT ILIKE '%misc%' GROUP BY 1, 2""", folder)
    spend = defaultdict(Counter)
    for key, commodity, value in lines:
        spend[key][commodity] = round(value, 2)
    stages = defaultdict(list)
    for key, m in metrics.items():
        away = m["days_since_last_purchase"]
        stage = "Reminder" if 7 <= away < 14 else "Incentive" if 14 <= away < 30 else "Win-back" if away >= 30 and m["lifetime_spend"] >= 3000 else None
        if stage:
            stages[stage].append((-scores[key]["churn_risk_score"], -m["lifetime_spend"], key))
            assert listed[key]["offer_category"] == min(spend[key], key=lambda c: (-spend[key][c], c), default=None)
    assert {k: (r["stage"], r["priority"]) for k, r in listed.items()} == {
        key: (stage, place) for stage, rows in stages.items() for place, (*_, key) in enumerate(sorted(rows), 1)}
