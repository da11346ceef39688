"""Documents that share most of their word shingles, by T-occurrence search.

Two documents link when their sets of n-word shingles have a Jaccard
similarity of at least a threshold.  The search has three steps.

1. Documents of equal sets form one class.  For each class, min-hash bands
   (the smallest shingle hashes under fixed random orders) name a few lists;
   a pair at the threshold shares none of them with a probability below 1e-8.
   Classes that share a list, directly or through others, form a family.
2. Within a family an inverted list per shingle names the documents that hold
   it.  For each document the needed overlap T follows from the threshold.  By
   DivideSkip, its longest lists are set aside; its short lists are merged,
   counting how often each document occurs, and only documents that can still
   reach T are looked up in the long lists by binary search.
3. The overlap is then exact, and so is the decision, made in integers.
   Links found in each task are reduced to a spanning forest, and connected
   components over all of them give every document its group.

Large families are compared in blocks, so no task grows with a family.
A text without words has an empty set and links with nothing; a text with
fewer words than a shingle has the whole sequence as its one shingle.  Repeated
rows are one class.  Documents without id are returned with no component.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwise.functions.ranking import materialize
from cartwise.llm.cells import compare_in_cells
from cartwise.llm.components import Forest, connected_components
from cartwise.llm.shingles import shingle_sets, small_batches
from cartwise.sources.tables import read_table

#: Probability that a pair exactly at the threshold shares no list.
MISS = 1e-8
#: Hash orders a document is read in, at most.
ORDERS = 300
#: Documents and shingles in one block of a family, about.
BLOCK_DOCUMENTS, BLOCK_SHINGLES = 128, 500_000


def bands(threshold: float) -> tuple[int, int]:
    """(number of lists, orders in each) for a threshold: the strictest lists that the budget of orders allows."""
    for width in range(8, 0, -1):
        count = math.ceil(math.log(MISS) / math.log1p(-threshold ** width)) if threshold < 1 else 1
        if count * width <= ORDERS:
            return count, width
    return ORDERS, 1


def _band_keys(shingles: np.ndarray, factors: np.ndarray, width: int) -> np.ndarray:
    least = np.full(len(factors), 0xFFFFFFFF, dtype=np.uint32)
    short = (shingles >> np.uint64(32)).astype(np.uint32)
    for at in range(0, len(short), 4096):
        np.minimum(least, (short[at:at + 4096, None] * factors).min(axis=0), out=least)
    key = np.arange(len(factors) // width, dtype=np.uint64)
    for column in least.reshape(-1, width).T:
        key = (key ^ column) * np.uint64(0x9E3779B97F4A7C15)
        key ^= key >> np.uint64(29)
    return key.view(np.int64)


def signatures(docs: DataFrame, words: int, threshold: float, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, text_key, n_shingles, set_key, lists) per row; text_key is a hash of the text, set_key is NULL for an empty set."""
    count, width = bands(threshold)
    factors = np.random.default_rng(5).integers(0, 1 << 31, count * width, dtype=np.uint32) * np.uint32(2) + np.uint32(1)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, 1):
            sizes, keys, lists = [], [], []
            for s in shingle_sets(batch.column(1).to_pylist(), words):
                sizes.append(len(s))
                keys.append(hashlib.blake2b(s.tobytes(), digest_size=16).digest() if len(s) else None)
                lists.append(_band_keys(s, factors, width) if len(s) else [])
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(2), pa.array(sizes, pa.int64()), pa.array(keys, pa.binary()),
                 pa.array(lists, pa.list_(pa.int64()))], ["id", "text_key", "n_shingles", "set_key", "lists"])

    text = F.col(text_col).cast("string")
    return docs.select(F.col(id_col).cast("long").alias("id"), text.alias("text"), F.xxhash64(text).alias("text_key")).mapInArrow(
        run, "id long, text_key long, n_shingles long, set_key binary, lists array<long>")


def _sets(members: DataFrame, words: int) -> DataFrame:
    """Replace column ``text`` by the row's shingle set, as bytes; rows whose text is not the class's own are dropped."""
    names = [c for c in members.columns if c not in ("text", "set_key")]
    at = members.columns.index("text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, at):
            made = [s.tobytes() for s in shingle_sets(batch.column(at).to_pylist(), words)]
            keys = batch.column(batch.schema.get_field_index("set_key")).to_pylist()
            own = pa.array([hashlib.blake2b(s, digest_size=16).digest() == k for s, k in zip(made, keys)])
            yield pa.RecordBatch.from_arrays([*(batch.column(batch.schema.get_field_index(c)) for c in names),
                                              pa.array(made, pa.binary())], [*names, "shingles"]).filter(own)

    kinds = ", ".join(f"{c} {members.schema[c].dataType.simpleString()}" for c in names)
    return members.mapInArrow(run, f"{kinds}, shingles binary")


def similar_pairs(sets: list[np.ndarray], percent: int, left: np.ndarray, right: np.ndarray) -> Iterator[tuple[int, int]]:
    """Positions (i, j) of similar sets, i in ``left`` and j in ``right``, found by DivideSkip."""
    sizes = np.array([len(s) for s in sets])
    order = right[np.argsort(sizes[right], kind="stable")]
    tokens = np.concatenate([sets[j] for j in order])
    holders = np.repeat(np.arange(len(order)), sizes[order])
    by_token = np.argsort(tokens, kind="stable")
    tokens, holders = tokens[by_token], holders[by_token]  # each list holds rising positions in `order`
    for i in left:
        n = sizes[i]
        starts, ends = np.searchsorted(tokens, sets[i]), np.searchsorted(tokens, sets[i], side="right")
        lengths = ends - starts
        need = -(-n * percent // 100)  # the overlap with any partner is at least this
        longest = lengths.max(initial=0)
        if not longest:
            continue
        skipped = min(need - 1, int(need / (0.01 * math.log2(longest + 1) + 1)))
        rank = np.argsort(lengths, kind="stable")
        short, long = rank[:n - skipped], rank[n - skipped:]
        short = short[lengths[short] > 0]
        if not len(short):
            continue
        merged = np.concatenate([holders[starts[k]:ends[k]] for k in short])
        counts = np.bincount(merged, minlength=len(order))
        found = np.flatnonzero(counts >= need - skipped)
        partner = sizes[order[found]]
        found = found[(partner * 100 >= n * percent) & (n * 100 >= partner * percent)]
        if not len(found):
            continue
        overlap = counts[found]
        for k in long:
            own = holders[starts[k]:ends[k]]
            if len(own):
                at = np.minimum(np.searchsorted(own, found), len(own) - 1)
                overlap = overlap + (own[at] == found)
        good = 100 * overlap >= percent * (n + sizes[order[found]] - overlap)
        for j in order[found[good]]:
            yield int(i), int(j)


def linked_groups(docs: DataFrame, words: int = 5, percent: int = 80, id_col: str = "doc_id",
                  text_col: str = "text") -> DataFrame:
    """(id, n_shingles, component) per row of ``docs``: the smallest id reachable by links of similar documents."""
    signed = materialize(signatures(docs, words, percent / 100, id_col, text_col))
    classes = materialize(signed.where("set_key is not null and id is not null").groupBy("set_key").agg(
        F.min(F.struct("id", "text_key")).alias("least"), F.first("n_shingles").alias("n_shingles"), F.first("lists").alias("lists")
    ).select("set_key", F.col("least.id").alias("node"), F.col("least.text_key").alias("text_key"), "n_shingles", "lists"))
    postings = classes.select("node", F.explode("lists").alias("list"))
    shared = postings.groupBy("list").agg(F.min("node").alias("least"), F.max("node").alias("most")).where("least <> most")
    families = materialize(connected_components(postings.join(shared, "list").select("node", "least")))

    members = families.join(classes.select("node", "text_key", "set_key", "n_shingles"), "node")
    blocks = members.groupBy("component").agg(F.greatest(
        F.ceil(F.count("*") / BLOCK_DOCUMENTS), F.ceil(F.sum("n_shingles") / BLOCK_SHINGLES)).alias("blocks"))
    members = members.drop("n_shingles").join(blocks, "component")
    text = F.col(text_col).cast("string")
    texts = docs.select(F.col(id_col).cast("long").alias("node"), F.xxhash64(text).alias("text_key"), text.alias("text"))
    # an id may occur with several texts, each of a class of its own
    found = _sets(texts.join(members, ["node", "text_key"]).dropDuplicates(["node", "text_key"]).drop("text_key"), words)

    def compare(cell: pa.Table) -> Iterator[pa.RecordBatch]:
        nodes = cell.column("node").to_pylist()
        sets = [np.frombuffer(s.as_py(), dtype=np.uint64) for s in cell.column("shingles")]
        side, across = np.array(cell.column("_side")), cell.column("_other")[0].as_py()
        left = np.flatnonzero(side == side[0])
        right = np.flatnonzero(side != side[0]) if across else left
        if not len(right):
            return
        forest = Forest()
        links = [(nodes[i], nodes[j]) for i, j in similar_pairs(sets, percent, left, right)
                 if nodes[i] != nodes[j] and forest.join(nodes[i], nodes[j])]
        if links:
            yield pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in zip(*links)], ["a", "b"])

    links = compare_in_cells(found, "component", "node", "blocks", compare, "a long, b long")
    groups = connected_components(links)
    named = classes.select("set_key", "node").join(groups, "node", "left").select(
        "set_key", F.coalesce("component", "node").alias("component"))
    return signed.select("id", "n_shingles", "set_key").join(named, "set_key", "left").select(
        "id", "n_shingles", F.coalesce("component", "id").alias("component"))


def keep_one_of_each_group(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """``docs`` without near duplicates: of each group of linked documents the one with the smallest id stays.

    Rows without id stay; repeated rows of one id are all kept or all dropped.
    """
    groups = linked_groups(docs, words, percent)
    gone = groups.where("component <> id").select(F.col("id").alias("doc_id")).distinct()
    return docs.join(gone, "doc_id", "left_anti").select(*docs.columns)


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: the size of its set of three-word shingles and its group at a similarity of 0.9."""
    groups = linked_groups(read_table(spark, folder, "documents"), words=3, percent=90)
    return groups.select(F.col("id").alias("doc_id"), "n_shingles", F.col("component").alias("component_id"))
