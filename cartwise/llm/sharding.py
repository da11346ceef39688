"""A uniform shuffle into shards of exact sizes.

Rows are dealt by hash into blocks.  A communication matrix says how many rows
each block sends to each shard; it is drawn from the multivariate
hypergeometric distribution, as a uniformly random order of all rows would
give it.  Each block orders its rows at random and cuts them by its row of the
matrix, rows are exchanged, and each shard orders what it got at random again.
Shard sizes are then exact (they differ by at most one row) and every order of
the rows is as likely as any other.

All random draws are hashes of the row and a seed, so a task that runs again
after a lost executor deals its rows alike.  Rows equal in every column are
interchangeable.  Rows with NULLs are dealt like any others, an empty table
gives no rows, and columns named ``shard`` or ``slot`` are replaced.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cartwise.functions.ranking import materialize
from cartwise.sources.tables import read_table

#: Rows in one block, about: what one task orders at a time.
BLOCK_ROWS = 20_000


def communication_matrix(block_sizes: list[int], shard_sizes: list[int], seed: int) -> np.ndarray:
    """Random counts[block, shard] with these row and column sums, as a uniform shuffle would give them."""
    rng, left = np.random.default_rng(seed), np.array(shard_sizes, dtype=np.int64)
    out = np.zeros((len(block_sizes), len(shard_sizes)), dtype=np.int64)
    for i, size in enumerate(block_sizes):
        rest, total = size, int(left.sum())
        for j, have in enumerate(left.tolist()):  # one shard after another: how many of the rest it takes
            total -= have
            out[i, j] = _hypergeometric(rng, have, total, rest)
            rest -= int(out[i, j])
        left -= out[i]
    return out


def _hypergeometric(rng: np.random.Generator, good: int, bad: int, sample: int) -> int:
    """Marked items in a sample, drawn by inversion for any number of items.

    Each count's weight follows from its neighbour's, starting at the likeliest one.
    Twelve standard deviations beyond it the weights vanish in double precision.
    """
    low, high, n = max(0, sample - bad), min(good, sample), good + bad
    if low == high:
        return low
    mode = min(high, max(low, (sample + 1) * (good + 1) // (n + 2)))
    reach = 40 + int(12 * (sample * (good / n) * (bad / n)) ** 0.5)
    counts = np.arange(max(low, mode - reach), min(high, mode + reach) + 1)
    k = counts[:-1].astype(float)
    steps = np.log(good - k) + np.log(sample - k) - np.log(k + 1) - np.log(bad - sample + k + 1)
    weights = np.concatenate([[0.0], np.cumsum(steps)])
    sums = np.cumsum(np.exp(weights - weights.max()))
    return int(counts[min(len(counts) - 1, np.searchsorted(sums, rng.random() * sums[-1], side="right"))])


def shuffle_into_shards(df: DataFrame, shards: int, identity: list[Column], seed: int = 7,
                        block_rows: int = BLOCK_ROWS) -> DataFrame:
    """``df`` with columns ``shard`` (0 to ``shards`` - 1) and ``slot`` (0, 1, ... in each shard).

    ``identity`` are the columns that tell rows apart; they feed the random draws.
    """
    kept = [c for c in df.columns if c not in ("shard", "slot")]
    total = df.count()
    blocks = max(1, -(-total // block_rows))
    draw = lambda k: F.xxhash64(F.lit(seed + k), *identity)
    dealt = df.select(*kept, F.pmod(draw(0), F.lit(blocks)).alias("_block"), draw(1).alias("_first"), draw(2).alias("_second"))
    sizes = dict(dealt.groupBy("_block").count().collect())  # a few numbers for each block
    sent = communication_matrix([sizes.get(b, 0) for b in range(blocks)],
                                [total // shards + (s < total % shards) for s in range(shards)], seed)
    cuts = df.sparkSession.createDataFrame(
        [(b, row) for b, row in enumerate(np.cumsum(sent, axis=1).tolist())], "_block long, _cuts array<long>")

    place = F.row_number().over(Window.partitionBy("_block").orderBy("_first", "_second"))
    sent_out = dealt.withColumn("_place", place).join(cuts, "_block").withColumn(
        "shard", F.size(F.filter("_cuts", lambda c: c < F.col("_place"))))
    # the second order: leading bits of the draw name a part of the shard, so that no task orders a whole shard
    parts = max(1, -(-total // shards // block_rows))
    part = F.floor((F.shiftrightunsigned("_second", 32) * F.lit(parts)) / F.lit(1 << 32)).cast("int")
    arrived = materialize(sent_out.select(*kept, "shard", part.alias("_part"), "_second", "_first"))
    before = Window.partitionBy("shard").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = arrived.groupBy("shard", "_part").count().select(
        "shard", "_part", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_start"))
    slot = F.row_number().over(Window.partitionBy("shard", "_part").orderBy("_second", "_first")) - 1
    return arrived.withColumn("_slot", slot).join(starts, ["shard", "_part"]).select(
        *kept, "shard", (F.col("_start") + F.col("_slot")).cast("long").alias("slot"))


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write each shard to its own folder ``shard=<n>``, its rows in slot order."""
    sharded.repartition("shard").sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(path)


def document_shards(spark: SparkSession, folder: str, shards: int = 24) -> DataFrame:
    """Every document's place in a shuffle of the whole table into shards of equal row counts."""
    text = F.coalesce(F.col("text"), F.lit(""))
    rows = read_table(spark, folder, "documents").select(
        "doc_id", (F.octet_length(text) + 8).cast("long").alias("size"), F.crc32(text).alias("text_crc32"))
    return shuffle_into_shards(rows, shards, [F.col("doc_id"), F.col("size"), F.col("text_crc32")]).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
