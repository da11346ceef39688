"""Connected components of a graph held as a table of links.

Each partition first reduces its links to a spanning forest; then links are
moved to ever smaller neighbours, alternating between larger and smaller
neighbours, until every member points at the smallest of its component.
Only minima are grouped, so a member with very many links is pre-aggregated
before any shuffle.  Every pass is written to the shared checkpoint folder,
which keeps plans short and survives lost executors.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartwise.functions.ranking import materialize


class Forest:
    """Union-find over integer keys; the smallest key of a set is its root."""

    def __init__(self):
        self.above: dict[int, int] = {}

    def root(self, x: int) -> int:
        above, top = self.above, x
        while above.get(top, top) != top:
            top = above[top]
        while above.get(x, x) != top:
            above[x], x = top, above[x]
        return top

    def join(self, a: int, b: int) -> bool:
        """Whether a and b were apart until now."""
        a, b = self.root(a), self.root(b)
        self.above[max(a, b)] = min(a, b)
        return a != b


def _forest(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    forest = Forest()
    for links in batches:
        for a, b in zip(links["a"].tolist(), links["b"].tolist()):
            forest.join(a, b)
    members = np.array([x for x in forest.above if forest.root(x) != x], dtype=np.int64)
    for at in range(0, len(members), 100_000):
        part = members[at:at + 100_000]
        yield pd.DataFrame({"a": part, "b": [forest.root(int(x)) for x in part]})


def connected_components(links: DataFrame) -> DataFrame:
    """One row (node, component) for every key in ``links`` (two columns of keys, in either order).

    component is the smallest key reachable.  Repeated links, links of a key
    with itself and links with a NULL side do no harm: the last two are dropped.
    """
    a, b = links.columns[:2]
    links = links.select(F.col(a).cast("long").alias("a"), F.col(b).cast("long").alias("b")).where("a <> b")
    links = materialize(links.mapInPandas(_forest, "a long, b long"))
    seen = None
    while True:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        larger = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        least = larger.groupBy("a").agg(F.min("b").alias("m"))
        links = materialize(larger.join(least, "a").select(F.explode(F.array(F.struct("a", F.col("m").alias("b")), F.struct(
            F.col("b").alias("a"), F.col("m").alias("b")))).alias("x")).select("x.a", "x.b").where("a <> b").distinct())
        state = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == seen:
            break
        seen = state
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
        links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
