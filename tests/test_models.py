"""Ranking metrics, split, value clusters and the churn model on small inputs."""

import itertools

from pyspark.sql import functions as F

from cartwise.operators import features as ft
from cartwise.operators import models as md
from cartwise.plans import model_queries
import oracle


def brute_auc(rows):
    pos = [s for s, y in rows if y == 1]
    neg = [s for s, y in rows if y == 0]
    total = sum(1.0 if p > n else 0.5 if p == n else 0.0 for p, n in itertools.product(pos, neg))
    return total / (len(pos) * len(neg))


def brute_ap(rows):
    thresholds = sorted({s for s, _ in rows}, reverse=True)
    P = sum(y for _, y in rows)
    ap, prev = 0.0, 0.0
    for t in thresholds:
        tp = sum(1 for s, y in rows if s >= t and y == 1)
        fp = sum(1 for s, y in rows if s >= t and y == 0)
        ap += (tp / P - prev) * tp / (tp + fp)
        prev = tp / P
    return ap


def test_ranking_metrics_against_brute_force(spark):
    rows = [(0.9, 1), (0.8, 0), (0.8, 1), (0.5, 0), (0.5, 0), (0.3, 1), (0.1, 0), (0.1, 1), (0.05, 0)]
    df = spark.createDataFrame(rows, "score double, label int")
    got = md.ranking_metrics(df).collect()
    assert len(got) == len({s for s, _ in rows})
    assert abs(got[0]["roc_auc"] - brute_auc(rows)) < 1e-12
    assert abs(got[0]["average_precision"] - brute_ap(rows)) < 1e-12
    top = md.threshold_sweep(df, k=3).collect()
    assert [r["rank"] for r in top] == [1, 2, 3]
    rep = {r["threshold"]: r for r in md.classification_report(df).collect()}
    assert rep[0.3]["tp"] == 3 and rep[0.3]["fp"] == 3 and rep[0.6]["flagged"] == 3


def test_stratified_split_counts(spark, data_root):
    folder = oracle.data_dir("sf0.01")
    split = model_queries.stratified_split(spark, folder).collect()
    for cls in (0, 1):
        members = [r for r in split if r["churned"] == cls]
        test = [r for r in members if r["split"] == "test"]
        assert len(test) == int(0.25 * len(members) + 0.5)
    again = {r["household_key"]: r["split"] for r in model_queries.stratified_split(spark, folder).collect()}
    assert again == {r["household_key"]: r["split"] for r in split}


def test_value_clusters_obey_nearest_centre_law(spark):
    folder = oracle.data_dir("sf0.01")
    run = model_queries.ModelRun(spark, folder)
    members, meta = run.value
    rows = members.collect()
    scaler = meta["scaler"]
    z = {r["household_key"]: [(r[c] - scaler[c][0]) / scaler[c][1] for c in md.CLV_FEATURES] for r in rows}
    clusters = {r["household_key"]: r["clv_cluster"] for r in rows}
    centres = {}
    for c in set(clusters.values()):
        pts = [z[h] for h, k in clusters.items() if k == c]
        centres[c] = [sum(p[i] for p in pts) / len(pts) for i in range(3)]
    assert len(centres) == 3
    for h, k in clusters.items():
        own = sum((a - b) ** 2 for a, b in zip(z[h], centres[k]))
        assert all(own <= sum((a - b) ** 2 for a, b in zip(z[h], centres[o])) + 1e-6 for o in centres)
    spend = {}
    for r in rows:
        spend.setdefault(r["clv_segment"], []).append(r["lifetime_spend"])
    means = {k: sum(v) / len(v) for k, v in spend.items()}
    assert means["High Value"] > means["Mid Value"] > means["Low Value"]


def test_churn_training_and_scoring_agree(spark):
    folder = oracle.data_dir("sf0.01")
    mart = model_queries.churn_training(spark, folder)
    rows = mart.collect()
    assert rows and all(0.0 <= r["churn_risk_score"] <= 1.0 for r in rows)
    assert len({r["model_version"] for r in rows}) == 1
    run = model_queries.ModelRun(spark, folder)
    meta, _, _ = model_queries.load_bundle(run)
    assert meta["roc_auc"] >= 0.6
    batch = {r["request_id"]: tuple(r) for r in model_queries.batch_scoring(spark, folder).collect()}
    stream = {r["request_id"]: tuple(r) for r in model_queries.stream_scoring(spark, folder).collect()}
    assert batch == stream
    restarted = model_queries.stream_scoring(spark, folder).collect()
    assert len(restarted) == len(stream)


def test_feature_sets_are_compared_on_the_same_households(spark, monkeypatch):
    mixed, perfect = [(0.9, 1), (0.8, 0), (0.7, 1), (0.1, 0)], [(0.9, 1), (0.8, 1), (0.2, 0), (0.1, 0)]

    class Run:
        """Stands for fitted models: only the enriched set separates the labels."""
        encoded = split = None

        def __init__(self, spark, folder):
            pass

        def fit(self, features):
            return next(name for name, own in ft.FEATURE_SETS.items() if own is features)

        def test_scores(self, model):
            return spark.createDataFrame(perfect if model == "enriched" else mixed, "score double, label int")

    monkeypatch.setattr(model_queries, "ModelRun", Run)
    rows = {r["feature_set"]: r for r in model_queries.feature_set_comparison(spark, "").collect()}
    assert set(rows) == set(ft.FEATURE_SETS)
    assert {name for name, r in rows.items() if r["suspiciously_perfect"]} == {"enriched"}
    assert rows["internal"]["roc_auc"] == brute_auc(mixed) and rows["internal"]["average_precision"] == brute_ap(mixed)
    assert rows["enriched"]["roc_auc_delta"] == 1 - brute_auc(mixed) and rows["enriched_clean"]["roc_auc_delta"] == 0
    assert all(r["n_features"] == len(ft.FEATURE_SETS[name]) for name, r in rows.items())
