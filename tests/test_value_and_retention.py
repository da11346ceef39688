"""Retention lists, value segments and importances restated in plain Python from the scores and clusters."""

import math
from collections import Counter

import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from cartwise.operators import features as ft
from cartwise.operators import models as md
from cartwise.plans import model_queries
import oracle

LOYAL = ("Champions", "Loyal", "Potential")


def _riskiest(rows, k=10):
    return [r["household_key"] for r in sorted(rows, key=lambda r: (-r["churn_risk_score"], r["household_key"]))[:k]]


def test_retention_lists_follow_the_scores(spark):
    folder = oracle.data_dir("sf0.01")
    run = model_queries.ModelRun(spark, folder)
    meta, model, maps = model_queries.load_bundle(run)
    scored = model_queries._score_cohort(run, meta, model, maps).collect()
    segment = {r["household_key"]: r["rfm_segment"] for r in run.w.segments.collect()}

    risky = [r for r in scored if r["churn_label"] == "At Risk" and r["clv_segment"] == "High Value"]
    top = sorted(model_queries.at_risk_high_value(spark, folder).collect(), key=lambda r: r["rank"])
    assert [r["household_key"] for r in top] == _riskiest(risky)
    assert all(r["matches"] == len(risky) for r in top)

    audiences = model_queries.retention_audiences(spark, folder).collect()
    assert [r["threshold"] for r in audiences] == list(model_queries.RETENTION_THRESHOLDS)
    for row in audiences:
        flagged = [r for r in scored if r["churn_risk_score"] >= row["threshold"]]
        loyal = [r for r in flagged if segment[r["household_key"]] in LOYAL]
        tiers = Counter(r["clv_segment"] for r in flagged)
        assert (row["high_value"], row["mid_value"]) == (tiers["High Value"], tiers["Mid Value"])
        assert row["champions_loyal_potential"] == len(loyal)
        assert {r["household_key"] for r in row["top_households"]} == set(_riskiest(loyal))

    weights = dict(zip(meta["features"], model.stages[-1].featureImportances.toArray()))
    ranked = model_queries.feature_importance(spark, folder, k=5).collect()
    assert [r["importance"] for r in ranked] == sorted(weights.values(), reverse=True)[:5]
    assert all(weights[r["feature"]] == r["importance"] for r in ranked)
    assert all((r["source"] == "external") == (r["feature"] in md.EXOG_FEATURES) for r in ranked)
    assert set(meta["features"]) == set(ft.FINAL_FEATURES)


def test_value_summaries_restate_the_clusters(spark):
    folder = oracle.data_dir("sf0.01")
    run = model_queries.ModelRun(spark, folder)
    members = run.value[0].collect()
    segment = {r["household_key"]: r["rfm_segment"] for r in run.w.segments.collect()}
    summary = {r["clv_segment"]: r for r in model_queries.clv_segment_summary(spark, folder).collect()}
    assert set(summary) == {r["clv_segment"] for r in members}
    for name, row in summary.items():
        own = [r for r in members if r["clv_segment"] == name]
        assert row["households"] == len(own)
        for c in md.CLV_FEATURES:
            assert math.isclose(row[f"avg_{c}"], sum(r[c] for r in own) / len(own), rel_tol=1e-9)
    pairs = Counter((segment[r["household_key"]], r["clv_segment"]) for r in members)
    got = {(r["rfm_segment"], r["clv_segment"]): r["households"]
           for r in model_queries.rfm_value_crosstab(spark, folder).collect()}
    assert got == pairs


def test_elbow_falls_from_the_total_spread(spark):
    folder = oracle.data_dir("sf0.01")
    households = model_queries.ModelRun(spark, folder).w.metrics.count()
    inertia = {r["k"]: r["inertia"] for r in model_queries.clv_elbow(spark, folder).collect()}
    assert sorted(inertia) == [2, 3, 4, 5, 6, 7]
    # three standardised columns spread by one each, so a single cluster has an inertia of 3 a household
    assert 0 < inertia[7] < inertia[3] < inertia[2] < 3 * households


def test_clusters_do_not_depend_on_the_order_of_rows(spark):
    metrics = model_queries.ModelRun(spark, oracle.data_dir("sf0.01")).w.metrics.select("household_key", *md.CLV_FEATURES)
    fits = []
    for rows in (metrics, metrics.orderBy("total_trips").repartition(7), metrics.repartition(3, "avg_basket_value")):
        z, params = md.standardize(rows)
        fits.append((params, md.fit_value_clusters(z, [f"z_{c}" for c in md.CLV_FEATURES])))
    assert fits[0] == fits[1] == fits[2]


def test_clusters_settle_in_few_passes_where_plain_steps_end(spark, monkeypatch):
    points = np.random.default_rng(5).normal(size=(20_000, 2)) * [1.0, 0.7]
    z = spark.createDataFrame(pd.DataFrame({"household_key": range(len(points)), "x": points[:, 0], "y": points[:, 1]}))
    passes, assign = [], md.nearest_centre
    monkeypatch.setattr(md, "nearest_centre", lambda *a: passes.append(1) or assign(*a))
    centres, inertia = md.fit_value_clusters(z, ["x", "y"], 4)
    assert len(passes) <= 10

    sample = z.orderBy(F.xxhash64("household_key"), "household_key").limit(md.START_SAMPLE).select("x", "y").toPandas().to_numpy()
    plain, steps = md._starting_centres(sample, 4, 10, 42), 0
    while True:
        own = ((points[:, None] - plain) ** 2).sum(2).argmin(1)
        moved = np.array([points[own == i].mean(0) for i in range(4)])
        if np.abs(moved - plain).max() < 1e-12:
            break
        plain, steps = moved, steps + 1
    assert steps > 10
    assert np.allclose(centres, plain, atol=1e-9)
    assert math.isclose(inertia, ((points - plain[own]) ** 2).sum(), rel_tol=1e-9)
