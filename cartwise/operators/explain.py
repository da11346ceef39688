"""Exact tree attributions (path-dependent SHAP values) for the boosted churn trees.

For one tree, the value of a feature set S is the expected leaf value when the
features in S follow the row and the others split by training cover.  That
value is a sum over leaves of leaf value x prod over the leaf's path features
f of (o_f if f in S else z_f), where o_f is 1 when the row takes every branch
on f along the path and 0 otherwise, and z_f is the product of the cover
fractions of those branches.  Each leaf is therefore a product game over at
most ``depth`` features, whose exact Shapley values are a short sum over
subsets; summing leaves gives the tree's attributions, and weighting trees
gives the ensemble's.  Attributions add up to the margin minus the base value.

The trees are read once on the driver (a few dozen trees of at most 16 leaves)
and shipped to ``mapInPandas``, which evaluates whole Arrow batches with numpy.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _node_tree(java_node) -> dict:
    stats = java_node.impurityStats()
    cover = float(stats.count())
    if java_node.getClass().getSimpleName() == "InternalNode":
        split = java_node.split()
        return {"feature": int(split.featureIndex()), "threshold": float(split.threshold()), "cover": cover,
                "left": _node_tree(java_node.leftChild()), "right": _node_tree(java_node.rightChild())}
    return {"value": float(java_node.prediction()), "cover": cover}


def _leaves(node: dict, path: list) -> list[tuple[float, list]]:
    """(leaf value, [(feature, threshold, goes_left, cover_fraction), ...]) for every leaf."""
    if "value" in node:
        return [(node["value"], path)]
    out = []
    for side in ("left", "right"):
        child = node[side]
        frac = child["cover"] / node["cover"] if node["cover"] > 0 else 0.0
        out += _leaves(child, path + [(node["feature"], node["threshold"], side == "left", frac)])
    return out


def extract_trees(model: PipelineModel) -> list[dict]:
    """Leaves, weights and base values of the ensemble's trees."""
    gbt = model.stages[-1]
    trees = []
    for tree, weight in zip(gbt.trees, gbt.treeWeights):
        root = _node_tree(tree._java_obj.rootNode())
        leaves = _leaves(root, [])
        base = sum(v * math.prod(f for *_, f in p) for v, p in leaves)
        trees.append({"weight": float(weight), "leaves": leaves, "base": base})
    return trees


def _shapley_weights(k: int) -> dict[int, float]:
    """Weight of a coalition of size t among k players: t! (k - t - 1)! / k!."""
    return {t: math.factorial(t) * math.factorial(k - t - 1) / math.factorial(k) for t in range(k)}


def tree_attributions(x: np.ndarray, leaves: list, n_features: int) -> np.ndarray:
    """Exact path-dependent Shapley values of one tree for a batch of rows (rows x features)."""
    phi = np.zeros((x.shape[0], n_features))
    for value, path in leaves:
        feats = sorted({f for f, *_ in path})
        o, z = {}, {}
        for f in feats:
            steps = [(t, left, frac) for g, t, left, frac in path if g == f]
            ok = np.ones(x.shape[0])
            zf = 1.0
            for t, left, frac in steps:
                goes_left = x[:, f] <= t
                ok = ok * (goes_left if left else ~goes_left)
                zf *= frac
            o[f], z[f] = ok, zf
        k = len(feats)
        if k == 0:
            continue
        weights = _shapley_weights(k)
        for f in feats:
            others = [g for g in feats if g != f]
            contrib = np.zeros(x.shape[0])
            for size in range(k):
                for coalition in itertools.combinations(others, size):
                    term = np.full(x.shape[0], weights[size])
                    for g in others:
                        term = term * (o[g] if g in coalition else z[g])
                    contrib += term
            phi[:, f] += value * (o[f] - z[f]) * contrib
    return phi


def ensemble_attributions(x: np.ndarray, trees: list[dict], n_features: int) -> tuple[np.ndarray, float]:
    """Attributions on the log-odds scale (twice the weighted tree margin) and the base value."""
    phi = np.zeros((x.shape[0], n_features))
    base = 0.0
    for tree in trees:
        phi += 2.0 * tree["weight"] * tree_attributions(x, tree["leaves"], n_features)
        base += 2.0 * tree["weight"] * tree["base"]
    return phi, base


def explain(df: DataFrame, trees: list[dict], features: Sequence[str], key: str = "household_key") -> DataFrame:
    """Per row: base value, log-odds margin and one attribution per feature (array in feature order)."""
    feats = list(features)
    n = len(feats)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            x = pdf[feats].astype("float64").to_numpy(na_value=np.nan)
            phi, base = ensemble_attributions(x, trees, n)
            yield pd.DataFrame({key: pdf[key].to_numpy(), "base_value": base,
                                "log_odds": base + phi.sum(axis=1), "attributions": list(phi)})

    schema = f"{key} bigint, base_value double, log_odds double, attributions array<double>"
    return df.select(key, *[F.col(f).cast("double") for f in feats]).mapInPandas(run, schema)


def attribution_summary(explained: DataFrame, features: Sequence[str]) -> DataFrame:
    """Mean absolute attribution per feature, ranked."""
    long = explained.select(F.posexplode("attributions").alias("i", "a"))
    per = long.groupBy("i").agg(F.avg(F.abs("a")).alias("mean_abs_attribution"))
    names = explained.sparkSession.createDataFrame(list(enumerate(features)), "i int, feature string")
    ranked = per.join(F.broadcast(names), "i").select("feature", "mean_abs_attribution")
    from pyspark.sql import Window
    return ranked.withColumn("rank", F.row_number().over(
        Window.orderBy(F.col("mean_abs_attribution").desc(), F.col("feature"))).cast("int"))


def top_feature_pairs(explained: DataFrame, values: DataFrame, features: Sequence[str], top: Sequence[str],
                      key: str = "household_key") -> DataFrame:
    """(feature value, attribution) pairs of the given top features for every row."""
    idx = {f: i for i, f in enumerate(features)}
    j = explained.join(values.select(key, *top), key)
    parts = [j.select(key, F.lit(f).alias("feature"), F.col(f).cast("double").alias("feature_value"),
                      F.col("attributions").getItem(idx[f]).alias("attribution")) for f in top]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
