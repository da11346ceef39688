"""What each further campaign running at the same time adds to a household's weekly spend.

Nearly every household gets some campaign, so there are few to compare with.
Instead each household is compared with itself in other weeks, and each week with
the same week of all others: least squares with an effect per household and per week.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cartwise.functions.columns import STEADY_FIRST_WEEK, STEADY_LAST_WEEK, is_steady_day, week_num
from cartwise.functions.ranking import materialize
from cartwise.operators import regression as rg

CAMPAIGN_TYPES = ("TypeA", "TypeB", "TypeC")


def campaigns_per_week(participation: DataFrame) -> DataFrame:
    """Per household and week, the campaigns of each type that run on at least one of its days."""
    running = participation.where("start_day <= end_day").select(
        "household_key", "campaign_type", F.explode(F.sequence(week_num("start_day"), week_num("end_day"))).alias("week_num"))
    return running.groupBy("household_key", "week_num").agg(
        *(F.count_if(F.col("campaign_type") == t).cast("double").alias(t) for t in CAMPAIGN_TYPES))


def dose_panel(tx: DataFrame, participation: DataFrame) -> DataFrame:
    """Spend and running campaigns of every household in every steady-state week, without household and week effects.

    Every household has every week, so taking out its mean and then the week's mean removes both effects exactly.
    """
    weeks = F.explode(F.sequence(F.lit(STEADY_FIRST_WEEK), F.lit(STEADY_LAST_WEEK)))
    spend = tx.where(is_steady_day("day")).groupBy("household_key", week_num("day").alias("week_num")).agg(F.sum("sales_value").alias("spend"))
    grid = tx.select("household_key").distinct().withColumn("week_num", weeks)
    columns, own = ("spend", *CAMPAIGN_TYPES), Window.partitionBy("household_key")
    filled = (grid.join(spend, ["household_key", "week_num"], "left").join(campaigns_per_week(participation), ["household_key", "week_num"], "left")
              .select("household_key", "week_num", *(F.coalesce(F.col(c).cast("double"), F.lit(0.0)).alias(c) for c in columns)))
    within = materialize(filled.select("household_key", "week_num", *((F.col(c) - F.avg(c).over(own)).alias(c) for c in columns)))
    means = within.groupBy("week_num").agg(*(F.avg(c).alias(f"mean_{c}") for c in columns))  # one row per week
    return within.join(F.broadcast(means), "week_num").select(
        "household_key", "week_num", *((F.col(c) - F.col(f"mean_{c}")).alias(c) for c in columns))


def dose_response(spark: SparkSession, panel: DataFrame) -> DataFrame:
    """One row per campaign type: spend added by each campaign, with errors clustered by household.

    All but n_obs are NULL where a type never varies beyond the two effects, or the types only vary together.
    """
    terms = [(t, F.col(t)) for t in CAMPAIGN_TYPES]
    fit, r = rg.ols_clustered(panel, "spend", terms, "household_key"), rg.triangular_factor(panel, terms)
    varies = (np.linalg.norm(r, axis=0) > 1e-10 * np.sqrt(fit["n"])).all()  # smaller values are rounding errors
    known = F.lit(bool(varies and rg.condition_number(r) is not None))
    return rg.fit_table(spark, fit).select(
        F.col("term").alias("campaign_type"), *(F.when(known, F.col(c)).alias(c) for c in ("coef", "se", "p_value", "ci_low", "ci_high")), "n_obs")
