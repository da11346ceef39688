"""The metrics mart restates its source analyses; score enrichment covers every profile."""

import math

from cartwise.operators import metrics_mart
from cartwise.plans import model_queries, profile_queries, spend_trends
from cartwise.plans.common import Workspace
import oracle


def test_metrics_mart_matches_sources(spark):
    folder = oracle.data_dir("sf0.001")
    mart = {(r["section"], r["metric_name"]): r for r in profile_queries.eda_metrics_mart(spark, folder).collect()}
    summary = spend_trends.steady_state_summary(spark, folder).collect()[0]
    assert math.isclose(float(mart[("weekly_trend", "steady_weeks")]["metric_value"]), summary["steady_weeks"])
    departments = {r["department"]: r["revenue_share_pct"] for r in spend_trends.department_revenue(spark, folder).collect()}
    for name, share in departments.items():
        assert math.isclose(float(mart[("department_revenue", "revenue_share_" + name)]["metric_value"]), share, abs_tol=1e-4)
    again = profile_queries.eda_metrics_mart(spark, folder).count()
    assert again == len(mart)
    report = {r["section"]: r["metrics"] for r in profile_queries.metrics_report(spark, folder).collect()}
    assert sum(report.values()) == len(mart)
    growth = {r["department"]: r["yoy_growth_pct"] for r in spend_trends.department_yoy(spark, folder).collect()}
    view = profile_queries.metrics_wide_view(spark, folder).collect()
    assert {r["metric_label"]: (r["revenue_share_pct"], r["yoy_growth_pct"]) for r in view} == {d: (v, growth[d]) for d, v in departments.items()}


def test_departments_of_similar_names_stay_apart(spark):
    rows = [("department_revenue", "A B", 1.0, 1), ("department_revenue", "A/B", 2.0, 2), ("department_yoy", "A/B", 3.0, 5),
            ("department_yoy", "gone", 4.0, 1), ("department_penetration", "A B", 5.0, 9)]
    mart = spark.createDataFrame(rows, "section string, metric_label string, metric_value double, computed_at int")
    assert {tuple(r) for r in metrics_mart.department_view(mart).collect()} == {("A B", 1.0, None, 1), ("A/B", 2.0, 3.0, 5)}


def test_profile_lookup_builds_the_chosen_profiles_only(spark):
    folder = oracle.data_dir("sf0.001")
    every = profile_queries.profiles(Workspace(spark, folder))
    last = every.agg({"household_key": "max"}).first()[0]
    got = profile_queries.profile_lookup(spark, folder, [last, last, -5]).collect()
    want = every.where(f"household_key = {last}").first()
    assert [r["household_key"] for r in got] == [last]
    assert got[0]["financial_metrics"] == want["financial_metrics"]
    assert got[0]["recent_transactions"] == want["recent_transactions"][:3]
    assert profile_queries.profile_lookup(spark, folder, []).count() == 0


def test_score_enrichment_covers_every_household(spark):
    folder = oracle.data_dir("sf0.01")
    rows = model_queries.score_enrichment(spark, folder).collect()
    _, universe = oracle.duck_rows(
        "SELECT household_key FROM txn_lines UNION SELECT household_key FROM hh_demographics", folder)
    _, cohort = oracle.duck_rows("SELECT DISTINCT household_key FROM txn_lines", folder)
    assert {r["household_key"] for r in rows} == {u[0] for u in universe}
    scored = {r["household_key"] for r in rows if r["ml_scores"] is not None}
    assert scored == {c[0] for c in cohort}
    assert all(0.0 <= r["ml_scores"]["churn_risk_score"] <= 1.0 for r in rows if r["ml_scores"] is not None)
