"""Tree attributions: exact Shapley values of the path-dependent game, and additivity on a real model."""

import itertools
import math

import numpy as np
from pyspark.ml.functions import vector_to_array
from pyspark.sql import functions as F

from cartwise.operators import explain as ex
from cartwise.operators import models as md
from cartwise.plans import model_queries
import oracle

# a hand-built tree over three features: (feature, threshold) at internal nodes, covers at every node
TREE = {"feature": 0, "threshold": 0.5, "cover": 10.0,
        "left": {"feature": 1, "threshold": 1.0, "cover": 6.0,
                 "left": {"value": 1.0, "cover": 2.0},
                 "right": {"feature": 0, "threshold": 0.2, "cover": 4.0,
                           "left": {"value": 3.0, "cover": 1.0}, "right": {"value": -2.0, "cover": 3.0}}},
        "right": {"feature": 2, "threshold": 0.0, "cover": 4.0,
                  "left": {"value": 5.0, "cover": 1.0}, "right": {"value": 0.5, "cover": 3.0}}}


def expected_value(node, x, s):
    if "value" in node:
        return node["value"]
    if node["feature"] in s:
        return expected_value(node["left"] if x[node["feature"]] <= node["threshold"] else node["right"], x, s)
    return sum(node[c]["cover"] / node["cover"] * expected_value(node[c], x, s) for c in ("left", "right"))


def brute_shapley(x, m=3):
    phi = np.zeros(m)
    for i in range(m):
        others = [j for j in range(m) if j != i]
        for size in range(m):
            for s in itertools.combinations(others, size):
                w = math.factorial(size) * math.factorial(m - size - 1) / math.factorial(m)
                phi[i] += w * (expected_value(TREE, x, set(s) | {i}) - expected_value(TREE, x, set(s)))
    return phi


def test_tree_attributions_equal_brute_force():
    leaves = ex._leaves(TREE, [])
    rows = np.array([[0.1, 2.0, -1.0], [0.3, 0.5, 1.0], [0.9, 0.0, -0.5], [0.9, 3.0, 2.0], [0.6, np.nan, 0.0]])
    got = ex.tree_attributions(rows, leaves, 3)
    for r, x in enumerate(rows):
        assert np.allclose(got[r], brute_shapley(x), atol=1e-12)
        base = expected_value(TREE, x, set())
        assert math.isclose(got[r].sum() + base, expected_value(TREE, x, {0, 1, 2}), abs_tol=1e-12)


def test_attributions_add_up_to_model_margin(spark):
    folder = oracle.data_dir("sf0.01")
    run = model_queries.ModelRun(spark, folder)
    meta, model, _ = model_queries.load_bundle(run)
    frame = md.model_frame(run.encoded)
    explained = {r["household_key"]: r for r in ex.explain(frame, ex.extract_trees(model), meta["features"]).collect()}
    raw = model.transform(frame).select("household_key", vector_to_array("rawPrediction").getItem(1).alias("m"))
    for r in raw.collect():
        e = explained[r["household_key"]]
        assert math.isclose(e["log_odds"], 2 * r["m"], rel_tol=1e-9, abs_tol=1e-9)
        assert math.isclose(sum(e["attributions"]) + e["base_value"], e["log_odds"], rel_tol=1e-9, abs_tol=1e-9)
