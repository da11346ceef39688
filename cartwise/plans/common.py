"""Shared building blocks for the named queries of one folder of raw tables.

``Workspace`` derives the cleaned campaign tables, household metrics, RFM
segments and home stores once per query plan, so a query that needs several of
them refers to the same lazy DataFrames and Spark can reuse their exchanges.
Household activity and segments feed many branches of most plans, so they are
written once (household grain, far smaller than the basket lines) and hold no
executor memory afterwards.  A query that reads them once says so, and they stay
part of its plan.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwise.functions.ranking import materialize
from cartwise.operators import households as hh
from cartwise.sources import campaign_files as cf
from cartwise.sources import context
from cartwise.sources.tables import Tables


class Workspace:
    """The derived tables of one folder; with ``households``, of these household keys only.

    ``read_once`` says that household metrics and segments are read once at most.
    """

    def __init__(self, spark: SparkSession, folder: str, households: Sequence[int] | None = None, read_once: bool = False):
        self.spark = spark
        self.read_once = read_once
        self.t = Tables(spark, folder)
        self.households = households

    def _chosen(self, table: DataFrame) -> DataFrame:
        return table if self.households is None else table.where(F.col("household_key").isin(*self.households))

    @property
    def tx(self) -> DataFrame:
        return self._chosen(self.t.tx)

    @cached_property
    def universe(self) -> DataFrame:
        return cf.universe(self.tx, self._chosen(self.t.hh_demographics))

    @cached_property
    def cohort(self) -> DataFrame:
        return cf.cohort(self.tx)

    @cached_property
    def campaigns(self) -> DataFrame:
        return cf.clean_campaigns(self.t.campaign_desc)

    @cached_property
    def assignments(self) -> DataFrame:
        return cf.clean_assignments(self.t.campaign_members, self.campaigns, self.universe)

    @cached_property
    def participation(self) -> DataFrame:
        return cf.campaign_participation(self.assignments, self.campaigns)

    @cached_property
    def coupons(self) -> DataFrame:
        return cf.clean_coupons(self.t.coupon_pool, self.t.product_catalog)

    @cached_property
    def redemptions(self) -> DataFrame:
        return cf.clean_redemptions(self._chosen(self.t.coupon_redemptions))

    @cached_property
    def activity(self) -> DataFrame:
        return materialize(hh.household_activity(self.tx))

    @cached_property
    def metrics(self) -> DataFrame:
        if self.read_once:
            return hh.household_metrics(self.tx, self.redemptions, last=hh.max_day(self.t.tx))
        last = hh.max_day(self.t.tx) if self.households is not None else hh.last_active_day(self.activity)
        return hh.household_metrics(self.tx, self.redemptions, last=last, activity=self.activity)

    @cached_property
    def universe_metrics(self) -> DataFrame:
        return hh.zero_metrics(self.universe, self.metrics)

    @cached_property
    def segments(self) -> DataFrame:
        segments = hh.rfm_segments(self.metrics)
        return segments if self.read_once else materialize(segments)

    @cached_property
    def preferred(self) -> DataFrame:
        return hh.preferred_categories(self.tx, self.t.product_catalog)

    @cached_property
    def recent(self) -> DataFrame:
        return hh.recent_lines(self.tx)

    @cached_property
    def home(self) -> DataFrame:
        return hh.home_store(self.recent, self.universe, self.t.store_locations)

    @cached_property
    def calendar(self) -> DataFrame:
        return context.calendar(self.spark)

    @cached_property
    def macro(self) -> DataFrame:
        return context.macro_weekly(self.spark, self.t.cpi_responses)

    @cached_property
    def weather(self) -> DataFrame:
        return context.weather_daily(self.t.weather_responses)

    @cached_property
    def weather_by_day(self) -> DataFrame:
        return context.weather_by_day(self.t.weather_responses)

    def exposed(self) -> DataFrame:
        """Households with at least one assignment."""
        return self.assignments.select("household_key").distinct().withColumn("exposed", F.lit(True))
