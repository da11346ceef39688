"""Churn and value models: split, training, ranking metrics, clustering and scoring.

Training runs on executors with Spark ML (gradient-boosted trees, k-means);
only model summaries, cluster centres and a handful of metrics reach the
driver.  Ranking metrics work on per-score counts with a distributed running
sum, so they never sort all households in one task.
"""

from __future__ import annotations

import json
import math
import time

import numpy as np
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cartwise.functions.columns import round_half_up
from cartwise.functions.ranking import materialize, with_cumulative, with_position
from cartwise.operators.features import EXOG_FEATURES

CADENCE_FILL = -1.0
REPORT_THRESHOLDS = (0.3, 0.4, 0.5, 0.6)
CLV_FEATURES = ("lifetime_spend", "total_trips", "avg_basket_value")
CLV_LABELS = ("High Value", "Mid Value", "Low Value")
CLV_VERSION = "kmeans_v1"


# --- split --------------------------------------------------------------------------------

def stratified_split(features: DataFrame, label: str = "churned", test: float = 0.25, seed: int = 42) -> DataFrame:
    """Assign each row 'train' or 'test' with exactly round(test * n) test rows per class."""
    keyed = features.select("household_key", label,
                            F.xxhash64(F.col("household_key"), F.lit(seed)).alias("_h"))
    ranked = with_position(keyed, [F.col(label), F.col("_h"), F.col("household_key")])
    per = ranked.groupBy(label).agg(F.min("pos").alias("_start"), F.count(F.lit(1)).alias("_n"))
    j = ranked.join(F.broadcast(per), label)
    n_test = F.floor(F.col("_n") * test + 0.5)
    split = F.when(F.col("pos") - F.col("_start") < n_test, "test").otherwise("train")
    out = j.select("household_key", label, split.alias("split"))
    w = out.where(F.col("split") == "train").agg(
        F.count_if(F.col(label) == 0).alias("_neg"), F.count_if(F.col(label) == 1).alias("_pos"))
    weight = F.when(F.col("_pos") > 0, round_half_up(F.col("_neg") / F.col("_pos"), 1)).otherwise(F.lit(1.0))
    return out.crossJoin(w.select(weight.alias("pos_weight")))


# --- ranking metrics -----------------------------------------------------------------------

def score_counts(scored: DataFrame, score: str = "score", label: str = "label") -> DataFrame:
    """Positives and negatives per distinct score with running counts from the top score down."""
    counts = scored.groupBy(F.col(score).cast("double").alias("threshold")).agg(
        F.count_if(F.col(label) == 1).alias("_p"), F.count_if(F.col(label) != 1).alias("_n"))
    cum_p = with_cumulative(counts.withColumn("_neg_t", -F.col("threshold")), ["_neg_t"], "_p", "tp", "P")
    cum = with_cumulative(cum_p, ["_neg_t"], "_n", "fp", "N")
    return cum.drop("_neg_t")


def ranking_metrics(scored: DataFrame, score: str = "score", label: str = "label") -> DataFrame:
    """ROC and precision-recall points per threshold, with ROC-AUC and average precision."""
    c = score_counts(scored, score, label)
    p, n = F.col("P"), F.col("N")
    c = c.select("threshold", "_p", "_n", F.col("tp").cast("bigint").alias("tp"),
                 F.col("fp").cast("bigint").alias("fp"), "P", "N")
    auc_part = F.col("_p") * ((n - F.col("fp")) + 0.5 * F.col("_n"))
    ap_part = F.try_divide(F.col("_p"), p) * (F.col("tp") / (F.col("tp") + F.col("fp")))
    summary = c.agg(F.sum(auc_part).alias("_auc"), F.sum(ap_part).alias("_ap"), F.max("P").alias("_P"),
                    F.max("N").alias("_N"))
    ok = (F.col("_P") > 0) & (F.col("_N") > 0)
    summary = summary.select(F.when(ok, F.col("_auc") / (F.col("_P") * F.col("_N"))).alias("roc_auc"),
                             F.when(ok, F.col("_ap")).alias("average_precision"))
    return c.crossJoin(F.broadcast(summary)).select(
        "threshold", "tp", "fp", F.try_divide("tp", p).alias("tpr"), F.try_divide("fp", n).alias("fpr"),
        (F.col("tp") / (F.col("tp") + F.col("fp"))).alias("precision"), F.try_divide("tp", p).alias("recall"),
        "roc_auc", "average_precision")


def _ratio(num: Column, den: Column) -> Column:
    return F.when(den != 0, num / den).otherwise(F.lit(0.0))


def _f1(p: Column, r: Column) -> Column:
    return F.when((p + r) != 0, 2 * p * r / (p + r)).otherwise(F.lit(0.0))


def classification_report(scored: DataFrame, thresholds=REPORT_THRESHOLDS, score: str = "score",
                          label: str = "label") -> DataFrame:
    """Confusion matrix and per-class precision, recall, F1 and support at each threshold."""
    s, y = F.col(score), F.col(label)
    aggs = []
    for i, t in enumerate(thresholds):
        aggs += [F.count_if((s >= t) & (y == 1)).alias(f"tp{i}"), F.count_if((s >= t) & (y != 1)).alias(f"fp{i}"),
                 F.count_if((s < t) & (y != 1)).alias(f"tn{i}"), F.count_if((s < t) & (y == 1)).alias(f"fn{i}")]
    wide = scored.agg(*aggs)
    rows = None
    for i, t in enumerate(thresholds):
        tp, fp, tn, fn = (F.col(f"{k}{i}") for k in ("tp", "fp", "tn", "fn"))
        p1, r1 = _ratio(tp, tp + fp), _ratio(tp, tp + fn)
        p0, r0 = _ratio(tn, tn + fn), _ratio(tn, tn + fp)
        part = wide.select(F.lit(float(t)).alias("threshold"), (tp + fp).alias("flagged"), tp.alias("tp"),
                           fp.alias("fp"), tn.alias("tn"), fn.alias("fn"), p1.alias("precision_1"),
                           r1.alias("recall_1"), _f1(p1, r1).alias("f1_1"), (tp + fn).alias("support_1"),
                           p0.alias("precision_0"), r0.alias("recall_0"), _f1(p0, r0).alias("f1_0"),
                           (tn + fp).alias("support_0"))
        rows = part if rows is None else rows.unionByName(part)
    return rows


def threshold_sweep(scored: DataFrame, k: int = 10, score: str = "score", label: str = "label") -> DataFrame:
    """The k thresholds with the best F1 when flagging scores at or above them."""
    c = score_counts(scored, score, label)
    precision = _ratio(F.col("tp"), F.col("tp") + F.col("fp"))
    recall = _ratio(F.col("tp"), F.col("P"))
    c = c.select("threshold", precision.alias("precision"), recall.alias("recall"))
    c = c.withColumn("f1", _f1(F.col("precision"), F.col("recall")))
    order = [F.col("f1").desc(), F.col("threshold").desc()]
    top = c.orderBy(*order).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), "threshold",
                      "precision", "recall", "f1")


# --- churn model ---------------------------------------------------------------------------

def model_frame(encoded: DataFrame) -> DataFrame:
    """Feature table ready for the assembler: cadence NULL filled, numbers as double."""
    return encoded.withColumn("avg_inter_purchase_days",
                              F.coalesce(F.col("avg_inter_purchase_days"), F.lit(CADENCE_FILL)))


def churn_pipeline(features, max_iter: int = 60, seed: int = 42, validation_col: str | None = "is_validation"):
    assembler = VectorAssembler(inputCols=list(features), outputCol="features", handleInvalid="keep")
    kwargs = dict(featuresCol="features", labelCol="churned", weightCol="weight", maxDepth=4, stepSize=0.05,
                  subsamplingRate=0.8, featureSubsetStrategy="0.8", maxIter=max_iter, seed=seed)
    if validation_col:
        kwargs.update(validationIndicatorCol=validation_col, validationTol=0.001)
    return Pipeline(stages=[assembler, GBTClassifier(**kwargs)])


def training_frame(encoded: DataFrame, split: DataFrame, validation: float = 0.2, seed: int = 7) -> DataFrame:
    """Training rows with class weights and a validation flag held apart from the test set."""
    j = model_frame(encoded).join(split.select("household_key", "split", "pos_weight"), "household_key")
    train = j.where(F.col("split") == "train")
    h = F.xxhash64(F.col("household_key"), F.lit(seed))
    is_val = (F.pmod(h, F.lit(1000)) < int(validation * 1000))
    return train.withColumn("is_validation", is_val).withColumn(
        "weight", F.when(F.col("churned") == 1, F.col("pos_weight")).otherwise(F.lit(1.0)))


def fit_churn(encoded: DataFrame, split: DataFrame, features, max_iter: int = 60, seed: int = 42) -> PipelineModel:
    train = training_frame(encoded, split)
    return churn_pipeline(features, max_iter, seed).fit(train)


def churn_probability(model: PipelineModel, df: DataFrame) -> DataFrame:
    scored = model.transform(df)
    return scored.withColumn("probability_1", vector_to_array("probability").getItem(1))


def feature_importance(model: PipelineModel, features, k: int = 20) -> list[tuple[str, float, str]]:
    imp = model.stages[-1].featureImportances.toArray()
    rows = [(f, float(v), "external" if f in EXOG_FEATURES else "internal") for f, v in zip(features, imp)]
    rows.sort(key=lambda r: (-r[1], r[0]))
    return rows[:k]


# --- value clusters ------------------------------------------------------------------------

def standardize(df: DataFrame, cols=CLV_FEATURES) -> tuple[DataFrame, dict]:
    """Columns z-scored with the cohort mean and population standard deviation."""
    exact = {c: F.col(c).cast("decimal(18,4)") for c in cols}  # decimal sums do not depend on the order of rows
    sums = df.agg(*[F.count(x).alias(f"n_{c}") for c, x in exact.items()], *[F.sum(x).alias(f"s_{c}") for c, x in exact.items()],
                  *[F.sum((x * x).cast("decimal(38,8)")).alias(f"q_{c}") for c, x in exact.items()]).first()
    params = {}
    for c in cols:
        n, total, squares = sums[f"n_{c}"], sums[f"s_{c}"] or 0, sums[f"q_{c}"] or 0
        spread = float((squares - total * total / n) / n) if n else 0.0
        params[c] = (float(total / n) if n else 0.0, math.sqrt(max(spread, 0.0)) or 1.0)
    out = df
    for c in cols:
        mean, sd = params[c]
        out = out.withColumn(f"z_{c}", (F.col(c) - F.lit(mean)) / F.lit(sd))
    return out, params


def nearest_centre(centres: list[list[float]], cols) -> Column:
    """Index of the closest centre, ties to the lower index (pure column expression)."""
    dists = [sum((F.col(c) - F.lit(float(v))) ** 2 for c, v in zip(cols, centre)) for centre in centres]
    best = F.lit(0)
    best_d = dists[0]
    for i, d in enumerate(dists[1:], start=1):
        best = F.when(d < best_d, F.lit(i)).otherwise(best)
        best_d = F.least(best_d, d)
    return best


#: Households from whose values the clusters start.
START_SAMPLE = 5_000
#: Households between two clusters that are followed while the centres move: so many, and a tenth of all, at most.
BORDER_HOUSEHOLDS = 50_000


def kmeans_inertia(z: DataFrame, zcols, ks=range(2, 8)) -> list[tuple[int, float]]:
    """Inertia of the clusters for each number of them."""
    cohort = _clustered_cohort(z, zcols)
    return [(k, _fit_clusters(*cohort, zcols, k)[1]) for k in ks]


def _starting_centres(points: np.ndarray, k: int, restarts: int, seed: int) -> np.ndarray:
    """The best of several k-means fits of a sample, each begun at centres drawn far apart."""
    best, least = points[:k], math.inf
    for r in range(restarts):
        rng = np.random.default_rng(seed + r)
        centres = points[[rng.integers(len(points))]]
        while len(centres) < k:
            away = ((points[:, None] - centres) ** 2).sum(2).min(1)
            centres = np.vstack([centres, points[rng.choice(len(points), p=away / away.sum()) if away.sum() else 0]])
        for _ in range(100):
            distance = ((points[:, None] - centres) ** 2).sum(2)
            own = distance.argmin(1)
            moved = np.array([points[own == i].mean(0) if (own == i).any() else centres[i] for i in range(k)])
            if np.array_equal(moved, centres):
                break
            centres = moved
        if distance.min(1).sum() < least:
            best, least = centres, distance.min(1).sum()
    return best


def _clustered_cohort(z: DataFrame, zcols) -> tuple[DataFrame, np.ndarray, int]:
    """The households' values, written once, with a sample chosen by a hash of the household key and their number."""
    z = materialize(z.select("household_key", *zcols))
    sample = z.orderBy(F.xxhash64("household_key"), "household_key").limit(START_SAMPLE).select(*zcols)
    return z, sample.toPandas().to_numpy(dtype=float), z.count()


def _follow_centres(centres: np.ndarray, margin: float, border: np.ndarray, n: np.ndarray, total: np.ndarray) -> np.ndarray:
    """The centres after all steps in which only households of ``border`` can change their cluster.

    ``n`` and ``total`` are the number and the sums of each cluster's other households, which stay
    where they are until a centre is half of ``margin`` away from its first place.
    """
    first = centres
    for _ in range(100):
        own = ((border[:, None] - centres) ** 2).sum(2).argmin(1)
        members = n + np.bincount(own, minlength=len(n))
        sums = total + np.stack([np.bincount(own, x, len(n)) for x in border.T], axis=1)
        moved = np.where(members[:, None] > 0, sums / np.maximum(members, 1)[:, None], centres)
        if np.abs(moved - centres).max() < 1e-12 or np.sqrt(((moved - first) ** 2).sum(1)).max() > margin / 2:
            return moved
        centres = moved
    return centres


def fit_value_clusters(z: DataFrame, zcols, k: int = 3, restarts: int = 10, seed: int = 42) -> tuple[list[list[float]], float]:
    """Cluster centres and their inertia, the same for the same households in any order.

    A bounded sample gives the starting centres.  Then all households are assigned and
    averaged until no centre moves, so each is at least as close to the mean of its own
    cluster as to any other.  Most households are far from every border between
    clusters; each pass over all of them is followed by the steps that only those near one can change.
    """
    return _fit_clusters(*_clustered_cohort(z, zcols), zcols, k, restarts, seed)


def _fit_clusters(z: DataFrame, sample: np.ndarray, households: int, zcols, k: int, restarts: int = 10,
                  seed: int = 42) -> tuple[list[list[float]], float]:
    if not len(sample):
        return [[0.0] * len(zcols) for _ in range(k)], 0.0
    centres, last = _starting_centres(sample, k, restarts, seed), math.inf
    share = min(0.1, BORDER_HOUSEHOLDS / households)
    while True:
        near = np.sort(np.sqrt(((sample[:, None] - centres) ** 2).sum(2)), axis=1)
        margin = float(np.quantile(near[:, 1] - near[:, 0], share)) if k > 1 else 0.0
        away = [sum((F.col(c) - F.lit(float(v))) ** 2 for c, v in zip(zcols, centre)) for centre in centres]
        by_distance = F.array_sort(F.array(*away))
        border = F.sqrt(by_distance[1]) - F.sqrt(by_distance[0]) <= margin if k > 1 else F.lit(False)
        assigned = z.select(*zcols, nearest_centre(centres.tolist(), zcols).alias("_c"), by_distance[0].alias("_away"),
                            F.coalesce(border, F.lit(False)).alias("_border"))
        # decimal sums again: the result must not depend on the order of rows
        rows = assigned.groupBy("_c", "_border").agg(
            F.count(F.lit(1)).alias("_n"), F.sum(F.col("_away").cast("decimal(28,12)")).alias("_away"),
            *[F.sum(F.col(c).cast("decimal(28,14)")).alias(c) for c in zcols]).collect()
        n, total = np.zeros((2, k), dtype=np.int64), np.zeros((2, k, len(zcols)))
        for row in rows:
            n[int(row["_border"]), row["_c"]] = row["_n"]
            total[int(row["_border"]), row["_c"]] = [float(row[c]) for c in zcols]
        cost = float(sum(row["_away"] for row in rows))
        moved = np.where(n.sum(0)[:, None] > 0, total.sum(0) / np.maximum(n.sum(0), 1)[:, None], centres)
        if cost >= last or np.abs(moved - centres).max() < 1e-12:
            return centres.tolist(), cost
        if 0 < n[1].sum() <= 4 * BORDER_HOUSEHOLDS:
            near_border = assigned.where("_border").select(*zcols).toPandas().to_numpy(dtype=float)
            moved = _follow_centres(centres, margin, near_border[np.lexsort(near_border.T)], n[0], total[0])
        centres, last = moved, cost


def value_labels(members: DataFrame, cluster_col: str = "clv_cluster") -> dict[int, str]:
    """Clusters named High, Mid, Low Value by their members' mean lifetime spend."""
    means = members.groupBy(cluster_col).agg(F.avg("lifetime_spend").alias("m")).collect()
    order = sorted(means, key=lambda r: -float(r["m"]))
    return {int(r[cluster_col]): CLV_LABELS[min(i, len(CLV_LABELS) - 1)] for i, r in enumerate(order)}


def label_expr(labels: dict[int, str], cluster: Column) -> Column:
    expr = None
    for c, name in sorted(labels.items()):
        expr = F.when(cluster == c, name) if expr is None else expr.when(cluster == c, name)
    return expr


def value_metadata(params: dict, centres: list[list[float]], labels: dict[int, str]) -> dict:
    return {"clv_features": list(CLV_FEATURES), "scaler": {c: list(v) for c, v in params.items()},
            "centres": centres, "labels": {str(k): v for k, v in labels.items()}, "version": CLV_VERSION}


def assign_value(df: DataFrame, meta: dict) -> DataFrame:
    """Value cluster and label for rows carrying the three value features."""
    zcols = [f"z_{c}" for c in meta["clv_features"]]
    out = df
    for c in meta["clv_features"]:
        mean, sd = meta["scaler"][c]
        out = out.withColumn(f"z_{c}", (F.col(c).cast("double") - F.lit(mean)) / F.lit(sd))
    labels = {int(k): v for k, v in meta["labels"].items()}
    out = out.withColumn("clv_cluster", nearest_centre(meta["centres"], zcols).cast("int"))
    return out.withColumn("clv_segment", label_expr(labels, F.col("clv_cluster"))).drop(*zcols)


def run_stamp() -> str:
    return time.strftime("%Y%m%dT%H%M%S")


def metadata_json(meta: dict) -> str:
    return json.dumps(meta, sort_keys=True, default=lambda o: o.tolist() if isinstance(o, np.ndarray) else str(o))

