"""Profile patches: RFM labels keep older ones, pending refresh never inserts."""

from pyspark.sql import functions as F

from cartwise.operators import profiles as pf


def _profiles(spark):
    rows = [(1, ["Loyal"], 0.0), (2, [], 50.0), (3, ["Champions"], 0.0)]
    df = spark.createDataFrame(rows, "household_key long, segments array<string>, spend double")
    return df.select("household_key", F.concat(F.lit("HH_"), F.col("household_key").cast("string")).alias("doc_id"),
                     "segments", F.lit(None).cast("string").alias("rfm_segment"),
                     F.lit(None).cast(pf.RFM_TYPE).alias("rfm_scores"),
                     F.struct(F.col("spend").alias("lifetime_spend"), F.lit(0.0).alias("avg_basket_value"),
                              F.lit(0).cast("bigint").alias("total_trips"),
                              F.lit(0.0).alias("avg_inter_purchase_days"), F.lit(0).alias("days_since_last_purchase"),
                              F.lit(0.0).alias("coupon_redemption_rate")).alias("financial_metrics"),
                     F.current_timestamp().alias("updated_at"))


def test_attach_rfm_unions_labels(spark):
    seg = spark.createDataFrame([(1, 4, 4, 4, "444", "Champions"), (3, 4, 4, 4, "444", "Champions")],
                                "household_key long, R int, F int, M int, rfm_code string, rfm_segment string")
    patched, report = pf.attach_rfm(_profiles(spark), seg)
    got = {r["household_key"]: (r["rfm_segment"], sorted(r["segments"])) for r in patched.collect()}
    assert got == {1: ("Champions", ["Champions", "Loyal"]), 2: (None, []), 3: ("Champions", ["Champions"])}
    rep = report.collect()[0]
    assert (rep["matched"], rep["modified"], rep["inserted"]) == (2, 2, 0)


def test_refresh_pending_only_touches_zero_spend(spark):
    metrics = spark.createDataFrame(
        [(1, 12.5, 3, 4.17, 2.0, 5, 0.0), (2, 99.0, 9, 11.0, 1.0, 1, 0.1), (7, 1.0, 1, 1.0, 0.0, 0, 0.0)],
        "household_key long, lifetime_spend double, total_trips long, avg_basket_value double, "
        "avg_inter_purchase_days double, days_since_last_purchase int, coupon_redemption_rate double")
    resumed, report = pf.refresh_pending(_profiles(spark), metrics)
    got = {r["household_key"]: r["lifetime_spend"] for r in pf.metrics_fields(resumed).collect()}
    assert got == {1: 12.5, 2: 50.0, 3: 0.0}
    again, _ = pf.refresh_pending(resumed, metrics)
    assert {r["household_key"]: r["lifetime_spend"] for r in pf.metrics_fields(again).collect()} == got
    rep = report.collect()[0]
    assert rep["inserted"] == 0 and rep["matched"] == 1


def test_count_with_labels(spark):
    got = pf.count_with_labels(_profiles(spark), ["Loyal", "Champions"]).collect()[0]["households"]
    assert got == 2
