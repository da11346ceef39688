"""Weekly figures per department, kept current from deliveries without reading old lines again.

A delivery is all lines received in one calendar week.  Its lines are reduced to
states that merge: revenue, and exact sets of baskets and households as bitmaps
of 32,768 ids each.  Every delivery writes the states of its own lines.  The mart is
then written anew: weeks before the oldest one that the delivery touches are copied,
later ones come from the states of all deliveries, so late lines correct the week of
their purchase.  The mart carries the number of the last delivery in it.  A stopped load goes on
after that one; states of a delivery that didn't reach the mart are written again and replace the first ones.
Ids that were handed out in order fill few bitmaps; scattered ones stay exact but take more space.

After every few deliveries the states of all are merged, with the weeks long past in one.  A load reads
the newest merged states that keep its own weeks apart, and the deliveries since, so it does not grow with their number.
"""

from __future__ import annotations

import re
import time
import uuid

from pyspark.sql import Column, DataFrame, Observation, Window
from pyspark.sql import functions as F

from cartwise.functions.columns import week_num
from cartwise.sources.store import TableStore
from cartwise.streaming.scoring_stream import committed_attempts

STATES = "department string, week_num int, kind string, part long, ids binary, revenue decimal(20,2)"

#: Deliveries after which all states are merged, and weeks before a delivery's oldest one that still stay apart then.
MERGE_AFTER = 8


def delivery_number(received_at: str) -> Column:
    """Weeks (Monday to Sunday, UTC) from 1970-01-05 to the one in which a line was received."""
    return F.floor((F.unix_seconds(received_at) - 4 * 86400) / (7 * 86400)).cast("long")


def start_of(delivery: int) -> Column:
    """The moment a delivery begins; as a bound on the raw column it lets the Parquet scan skip other deliveries."""
    return F.timestamp_seconds(F.lit((delivery * 7 + 4) * 86400))


def weekly_states(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Mergeable states of the lines whose product is known; repeated lines add revenue but no ids."""
    name = F.trim("department")
    known = products.select("product_id", F.when(name != "", name).otherwise("UNKNOWN").alias("department"))
    no_revenue = F.lit(0).cast("decimal(10,2)")
    ids = F.explode(F.array(
        F.struct(F.lit("basket").alias("kind"), F.col("basket_id").alias("id"), F.col("sales_value").alias("revenue")),
        F.struct(F.lit("household").alias("kind"), F.col("household_key").alias("id"), no_revenue.alias("revenue"))))
    return (lines.join(known, "product_id").select("department", week_num("day").alias("week_num"), ids.alias("i"))
            .groupBy("department", "week_num", "i.kind", F.bitmap_bucket_number("i.id").alias("part"))
            .agg(F.bitmap_construct_agg(F.bitmap_bit_position("i.id")).alias("ids"),
                 F.sum("i.revenue").cast("decimal(20,2)").alias("revenue")))


def weekly_figures(states: DataFrame) -> DataFrame:
    """One row per department and week with lines, from the states of any number of deliveries.

    An id counts once, however many states hold it.  Each bitmap gains members from
    week to week; the gains of households add up to the households seen so far.
    Bitmaps are shuffled once, by department and part; after that only counts are.
    """
    weeks = Window.partitionBy("department", "kind", "part").orderBy("week_num")
    seen = F.bitmap_count(F.bitmap_or_agg("ids").over(weeks.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    counts = (states.repartition("department", "part").groupBy("department", "week_num", "kind", "part")
              .agg(F.bitmap_or_agg("ids").alias("ids"), F.sum("revenue").alias("revenue")).withColumn("seen", seen)
              .select("department", "week_num", "kind", "revenue", F.bitmap_count("ids").alias("n"),
                      (F.col("seen") - F.lag("seen", 1, 0).over(weeks)).alias("gained")))

    def total(kind: str, column: str) -> Column:
        return F.sum(F.when(F.col("kind") == kind, F.col(column)).otherwise(0))

    return (counts.repartition("department").groupBy("department", "week_num")
            .agg(F.sum("revenue").cast("decimal(20,2)").alias("revenue"), total("basket", "n").alias("baskets"),
                 total("household", "n").alias("households"), total("household", "gained").alias("gained"))
            .select("department", "week_num", "revenue", "baskets", "households",
                    F.sum("gained").over(Window.partitionBy("department").orderBy("week_num")).alias("households_to_date")))


def merged_states(states: DataFrame, since: int) -> DataFrame:
    """One state per department, week, kind and part; the weeks before ``since`` become one that holds their households."""
    return (states.where((F.col("kind") == "household") | (F.col("week_num") >= since))
            .withColumn("week_num", F.greatest("week_num", F.lit(since - 1))).repartition("department", "part")
            .groupBy("department", "week_num", "kind", "part")
            .agg(F.bitmap_or_agg("ids").alias("ids"), F.sum("revenue").cast("decimal(20,2)").alias("revenue")))


def load_deliveries(store: TableStore, lines: DataFrame, products: DataFrame, name: str = "weekly_mart") -> DataFrame:
    """Add every delivery that the mart lacks, oldest first, rewriting the mart after each; returns the mart.

    A delivery counts as complete once loaded, so load a week when it is over.
    """
    spark, folder, merged_folder = store.spark, f"{store.root}/{name}_states", f"{store.root}/{name}_merged"
    if not store.exists(name):
        store.write(name, weekly_figures(spark.createDataFrame([], STATES)).withColumn("last_delivery", F.lit(None).cast("long")))
    mart = store.read(name)
    loaded = mart.agg(F.max("last_delivery")).first()[0]
    parts = {} if loaded is None else {
        d: path for path in committed_attempts(spark, folder) if (d := int(re.search(r"/delivery=(-?\d+)/", path)[1])) <= loaded}
    merged = {} if loaded is None else {  # last delivery in it: (first week kept apart, path)
        d: (int(m[2]), path) for path in committed_attempts(spark, merged_folder)
        if (d := int((m := re.search(r"/delivery=(-?\d+),since=(-?\d+)/", path))[1])) <= loaded}

    def states_since(week: int) -> DataFrame:
        """States with all lines from ``week`` on, and all households before it."""
        base = max((d for d, (since, _) in merged.items() if since <= week), default=None)
        paths = [path for d, path in parts.items() if base is None or d > base]
        states = spark.read.schema(STATES).parquet(*paths, *([] if base is None else [merged[base][1]]))
        return states.where((F.col("kind") == "household") | (F.col("week_num") >= week))

    later = lines if loaded is None else lines.where(F.col("received_at") >= start_of(loaded + 1))
    for delivery in sorted(r[0] for r in later.select(delivery_number("received_at")).distinct().collect()):  # one per calendar week
        touched = Observation()
        attempt = f"attempt={time.time_ns():020d}-{uuid.uuid4().hex[:8]}"
        parts[delivery] = f"{folder}/delivery={delivery}/{attempt}"
        own = later.where((F.col("received_at") >= start_of(delivery)) & (F.col("received_at") < start_of(delivery + 1)))
        (weekly_states(own, products).observe(touched, F.min("week_num").alias("oldest"))
         .sortWithinPartitions("kind", "week_num").write.parquet(parts[delivery]))
        oldest = touched.get["oldest"]
        if oldest is not None:
            mart = mart.where(F.col("week_num") < oldest).drop("last_delivery").unionByName(
                weekly_figures(states_since(oldest)).where(F.col("week_num") >= oldest))
            mart = store.write(name, mart.withColumn("last_delivery", F.lit(delivery)))
            if sum(d > max(merged, default=d - 1) for d in parts) >= MERGE_AFTER:
                since = oldest - MERGE_AFTER
                path = f"{merged_folder}/delivery={delivery},since={since}/{attempt}"
                merged_states(states_since(since), since).sortWithinPartitions("kind", "week_num").write.parquet(path)
                merged[delivery] = since, path
    return mart.drop("last_delivery")
