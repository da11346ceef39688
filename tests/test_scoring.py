"""Request parsing: defaults, rejects and unseen category levels."""

from cartwise.operators import scoring


def test_parse_rejects_and_defaults(spark):
    meta = {"features": ["total_trips", "rain_days_last90d", "classification_1"],
            "defaults": {"rain_days_last90d": 0}}
    # bodies are made up for the test; the third is deliberately truncated JSON
    rows = [(1, '{"household_key": 5, "features": {"total_trips": "3", "classification_1": "Group1"}}'),
            (2, '{"features": {"total_trips": "x", "rain_days_last90d": 2, "classification_1": "Group9"}}'),
            (3, '{"household_key": 7, "features": {"total_trips": "3"'),
            (4, '{"household_key": 8, "features": {"rain_days_last90d": "1", "classification_1": "Group1"}}')]
    df = spark.createDataFrame(rows, "request_id long, body string").selectExpr(
        "request_id", "current_timestamp() AS received_at", "body")
    got = {r["request_id"]: r for r in scoring.parse_requests(df, meta).collect()}
    assert got[1]["reject_reason"] is None and got[1]["_raw_rain_days_last90d"] == "0"
    assert got[2]["reject_reason"] == "bad_number:total_trips" and got[2]["household_key"] is None
    assert got[3]["reject_reason"] == "invalid_json"
    assert got[4]["reject_reason"] == "missing_feature:total_trips"


def test_unseen_levels(spark):
    from pyspark.sql import functions as F
    df = spark.createDataFrame([("A",), ("Z",)], "v string")
    with_unknown = [r[0] for r in df.select(scoring.map_unseen(F.col("v"), ["B", "A", "Unknown"])).collect()]
    without = [r[0] for r in df.select(scoring.map_unseen(F.col("v"), ["C", "B"])).collect()]
    assert with_unknown == ["A", "Unknown"] and without == ["B", "B"]
