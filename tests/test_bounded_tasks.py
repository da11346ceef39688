"""Queries that group basket lines do so in tasks of bounded size, with the same rows however many tasks there are."""

import pytest

from cartwise.functions import ranking
from cartwise.plans import analysis_queries, household_queries, purchase_queries
import oracle

QUERIES = (
    analysis_queries.basket_weather,
    analysis_queries.basket_weather_summary,
    household_queries.preferred_categories,
    household_queries.top_spenders,
    purchase_queries.restock_reminders,
)


@pytest.mark.parametrize("query", QUERIES, ids=lambda q: q.__name__)
def test_lines_are_grouped_in_many_small_tasks(spark, monkeypatch, query):
    folder = oracle.data_dir("sf0.001")
    whole = query(spark, folder).collect()
    monkeypatch.setattr(ranking, "ROWS_PER_BUCKET", 500)
    parted = query(spark, folder)
    assert "REPARTITION_BY_NUM" in parted._jdf.queryExecution().toString()
    assert whole and sorted(map(str, parted.collect())) == sorted(map(str, whole))
