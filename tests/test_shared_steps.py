"""Jobs of several steps reduce the basket lines to households once, and every step reads that result."""

import pytest

from cartwise.operators import households as hh
from cartwise.plans import model_queries, profile_queries, retention_queries
from cartwise.sources.store import TABLES_DIR_CONF
import oracle


@pytest.fixture
def passes(spark, monkeypatch, tmp_path):
    """The calls that reduce lines to households, with a table store of the test's own."""
    made, reduce = [], hh.household_activity
    monkeypatch.setattr(hh, "household_activity", lambda tx: made.append(tx) or reduce(tx))
    before = spark.conf.get(TABLES_DIR_CONF)
    spark.conf.set(TABLES_DIR_CONF, str(tmp_path))
    yield made
    spark.conf.set(TABLES_DIR_CONF, before)


def test_features_reuse_the_activity_behind_metrics_and_segments(spark, passes):
    run = model_queries.ModelRun(spark, oracle.data_dir("sf0.001"))
    assert run.features.count() == run.w.segments.count() > 0
    assert len(passes) == 1


def test_unified_profiles_share_one_pass_with_the_models_they_publish(spark, passes):
    assert retention_queries.unified_profiles(spark, oracle.data_dir("sf0.001")).count() > 0
    assert len(passes) == 1


def test_profiles_missing_for_the_scores_are_built_from_the_same_pass(spark, passes):
    run = model_queries.ModelRun(spark, oracle.data_dir("sf0.001"))
    households = run.w.segments.count()
    assert profile_queries.stored_profiles(spark, run.folder, run.w).count() >= households
    assert len(passes) == 1
