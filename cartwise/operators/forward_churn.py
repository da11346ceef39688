"""Churn forecast at past cutoffs, from what was known then.

Cutoffs lie a fixed number of days apart, and so do the ends of the periods that
lines are summed in.  A household is active at a cutoff if it has lines in the
period that ends there, and it churns if it has none in the next one.  One pass
over the lines therefore gives the population, the features and the labels of
every cutoff; a household has one row per period, however much it buys.

At each cutoff a logistic regression is fitted on the populations of earlier
cutoffs, whose labels are known by then.  Features come from lines up to the
cutoff only.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cartwise.functions.ranking import materialize, with_cumulative

#: The first cutoff only trains.
FIRST_CUTOFF, PERIOD_DAYS, CUTOFFS = 411, 30, 10

FEATURES = ("days_absent", "absence_in_gaps", "days_30", "days_90", "days_180", "days_all", "spend_30", "spend_90", "baskets_90",
            "days_known", "trend")


def household_cutoffs(daily: DataFrame) -> DataFrame:
    """(cutoff_day, household_key, churned, features) for the active households of every cutoff.

    ``daily`` has a household's baskets and spend per day.
    """
    period = F.floor((F.col("day") - FIRST_CUTOFF + PERIOD_DAYS - 1) / PERIOD_DAYS).cast("int")
    rows = daily.groupBy("household_key", period.alias("period")).agg(
        F.count(F.lit(1)).alias("days_30"), F.sum("baskets").alias("baskets"), F.sum("spend").cast("double").alias("spend_30"),
        F.min("day").alias("first_day"), F.max("day").alias("last_day"))
    own = Window.partitionBy("household_key").orderBy("period")
    quarter, half, ever = own.rangeBetween(-2, 0), own.rangeBetween(-5, 0), own.rangeBetween(Window.unboundedPreceding, 0)
    rows = rows.select(
        "*", (F.col("period") * PERIOD_DAYS + FIRST_CUTOFF).alias("cutoff_day"), F.lead("period").over(own).alias("next"),
        F.sum("days_30").over(quarter).alias("days_90"), F.sum("days_30").over(half).alias("days_180"),
        F.sum("days_30").over(ever).alias("days_all"), F.sum("spend_30").over(quarter).alias("spend_90"),
        F.sum("baskets").over(quarter).alias("baskets_90"), F.min("first_day").over(ever).alias("since"))
    absent = F.col("cutoff_day") - F.col("last_day")
    return rows.where(F.col("period").between(0, CUTOFFS - 1)).select(
        "cutoff_day", "household_key", (~F.coalesce(F.col("next") == F.col("period") + 1, F.lit(False))).cast("int").alias("churned"),
        absent.alias("days_absent"), (absent * F.col("days_90") / (3 * PERIOD_DAYS)).alias("absence_in_gaps"),
        *(F.log1p(c).alias(c) for c in ("days_30", "days_90", "days_180", "days_all")),
        *(F.log1p(F.greatest(c, F.lit(0.0))).alias(c) for c in ("spend_30", "spend_90")), F.log1p("baskets_90").alias("baskets_90"),
        F.log1p(F.col("cutoff_day") - F.col("since")).alias("days_known"), (3 * F.col("days_30") / F.col("days_90")).alias("trend"))


def forecast(cutoffs: DataFrame) -> DataFrame:
    """Add ``churn_probability`` to the cutoffs after the first; NULL where the earlier labels are none or all equal."""
    rows = materialize(cutoffs)
    known = {r["cutoff_day"]: (r["n"], r["churned"]) for r in rows.groupBy("cutoff_day").agg(
        F.count(F.lit(1)).alias("n"), F.sum("churned").alias("churned")).collect()}
    training = materialize(VectorAssembler(inputCols=list(FEATURES), outputCol="x").transform(rows).select("cutoff_day", "churned", "x"))
    days = [FIRST_CUTOFF + PERIOD_DAYS * k for k in range(1, CUTOFFS)]

    def fit(cutoff: int) -> tuple[int, list[float] | None, float | None]:
        earlier = [v for c, v in known.items() if c < cutoff]
        if not 0 < sum(churned for _, churned in earlier) < sum(n for n, _ in earlier):
            return cutoff, None, None
        model = LogisticRegression(featuresCol="x", labelCol="churned", regParam=1e-3, maxIter=30).fit(
            training.where(F.col("cutoff_day") < cutoff))
        return cutoff, [float(w) for w in model.coefficients], float(model.intercept)

    with ThreadPoolExecutor(max_workers=3) as pool:
        models = rows.sparkSession.createDataFrame(list(pool.map(fit, days)), "cutoff_day int, weights array<double>, intercept double")
    products = F.zip_with("weights", F.array(*(F.col(c).cast("double") for c in FEATURES)), lambda w, x: w * x)
    margin = F.col("intercept") + F.aggregate(products, F.lit(0.0), lambda total, x: total + x)
    return rows.join(F.broadcast(models), "cutoff_day").withColumn("churn_probability", 1 / (1 + F.exp(-margin))).drop("weights", "intercept")


def ranking_quality(scored: DataFrame, group: str, score: str, label: str) -> DataFrame:
    """ROC-AUC and average precision of each group, NULL where it lacks a class; rows without score are left out.

    Equal scores are counted first; the running counts over all groups are made range by range.
    """
    counts = scored.where(F.col(score).isNotNull()).groupBy(group, (-F.col(score)).alias("_order")).agg(
        F.count_if(F.col(label) == 1).alias("_p"), F.count_if(F.col(label) != 1).alias("_n"))
    running = with_cumulative(with_cumulative(counts, [group, "_order"], "_p", "_tp", "_all_p"), [group, "_order"], "_n", "_fp", "_all_n")
    groups = running.groupBy(group).agg(F.sum("_p").alias("positives"), F.sum("_n").alias("negatives"),
                                        F.min(F.col("_tp") - F.col("_p")).alias("_tp0"), F.min(F.col("_fp") - F.col("_n")).alias("_fp0"))
    j = running.join(F.broadcast(groups), group)
    tp, fp = F.col("_tp") - F.col("_tp0"), F.col("_fp") - F.col("_fp0")
    both = (F.col("positives") > 0) & (F.col("negatives") > 0)
    return j.groupBy(group, "positives", "negatives").agg(
        F.sum(F.col("_p") * (F.col("negatives") - fp + 0.5 * F.col("_n"))).alias("_area"),
        F.sum(F.col("_p") * tp / (tp + fp)).alias("_precision")).select(
        group, "positives", "negatives", F.when(both, F.col("_area") / F.col("positives") / F.col("negatives")).alias("roc_auc"),
        F.when(both, F.col("_precision") / F.col("positives")).alias("average_precision"))
