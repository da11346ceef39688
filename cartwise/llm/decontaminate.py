"""Finding items of a benchmark inside documents.

A document holds an item when it contains at least a given share of the item's
word shingles.  Items are short and documents long, so whole-document MinHash
signatures would hardly ever agree.  Instead items are partitioned by size,
and for each size class a document is read in overlapping windows twice as
long as the class: an item then lies whole in a window not much larger than
itself, and its smallest hashes are likely the window's too.  A window and an
item that share one are a candidate, which exact shingle containment in the
whole document decides.

Items of a few shingles would often be missed that way.  They are looked up by
the shingles themselves: so many of an item's rarest that a document which
holds the item must have one of them.

The windows' minima of a class are minima of two windows of the class below,
so all classes together cost about one pass.  The items, not the documents,
are broadcast, in blocks of bounded number.

An item shorter than a shingle counts as one shingle of all its words.  Items
and documents that are NULL or without words match nothing.  Repeated items and
repeated documents are each reported.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwise.llm.shingles import shingle_hashes, small_batches, text_batches, word_hashes
from cartwise.sources.tables import read_table

WORDS, CONTAINMENT = 5, 0.8
#: Hash orders; an item of half its class's size, four fifths of it in a window, is missed once in 40,000 times.
ORDERS = 48
#: Items of fewer shingles than this are looked up without windows.
FEW = 8
#: Shingles of the smallest size class, and items broadcast at a time.
SMALLEST, ITEMS_AT_ONCE = 16, 20_000

_FACTORS = np.random.default_rng(11).integers(0, 1 << 31, ORDERS, dtype=np.uint32) * np.uint32(2) + np.uint32(1)


def _orders(shingles: np.ndarray) -> np.ndarray:
    return (shingles >> np.uint64(32)).astype(np.uint32)[:, None] * _FACTORS


class Items:
    """Benchmark items of one shingle length: the short ones by shingle, the others by size class."""

    def __init__(self, ids: list[int], sets: list[np.ndarray], words: int, share: float):
        self.ids, self.sets, self.words = ids, sets, words
        level = np.array([-1 if len(s) < FEW else max(0, int(np.ceil(np.log2(len(s) / SMALLEST)))) for s in sets])
        self.short = self._by_shingle(np.flatnonzero(level < 0), share)
        self.classes = {}
        for k in np.unique(level[level >= 0]):
            own = np.flatnonzero(level == k)
            least = np.array([_orders(sets[i]).min(axis=0) for i in own])
            keys = (np.arange(ORDERS, dtype=np.uint64) << np.uint64(32) | least).ravel()
            order = np.argsort(keys, kind="stable")
            quick = np.zeros((ORDERS, 1 << 16), dtype=bool)
            quick[np.arange(ORDERS), least & 0xFFFF] = True
            self.classes[int(k)] = (keys[order], np.repeat(own, ORDERS)[order], quick)

    def _by_shingle(self, own: np.ndarray, share: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Sorted shingles, the item of each, and a quick test by their lowest bits."""
        quick = np.zeros(1 << 20, dtype=bool)
        if not len(own):
            return np.empty(0, np.uint64), own, quick
        values, counts = np.unique(np.concatenate([self.sets[i] for i in own]), return_counts=True)
        keys, items = [], []
        for i in own:
            s = self.sets[i]
            needed = next(k for k in range(1, len(s) + 1) if k / len(s) >= share or k == len(s))
            rarest = s[np.argsort(counts[np.searchsorted(values, s)], kind="stable")[:len(s) - needed + 1]]
            keys.append(rarest)
            items.append(np.full(len(rarest), i))
        shingles, holders = np.concatenate(keys), np.concatenate(items)
        order = np.argsort(shingles, kind="stable")
        quick[shingles & np.uint64(len(quick) - 1)] = True
        return shingles[order], holders[order], quick

    def candidates(self, shingles: np.ndarray, starts: np.ndarray) -> set[tuple[int, int]]:
        """(document, item) pairs; documents are runs of ``shingles`` that begin at ``starts``."""
        return self._short_candidates(shingles, starts) | (self._window_candidates(shingles, starts) if self.classes else set())

    def _short_candidates(self, shingles: np.ndarray, starts: np.ndarray) -> set[tuple[int, int]]:
        found: set[tuple[int, int]] = set()
        keys, items, quick = self.short
        if not len(keys):
            return found
        at = np.flatnonzero(quick[shingles & np.uint64(len(quick) - 1)])
        a, b = np.searchsorted(keys, shingles[at]), np.searchsorted(keys, shingles[at], side="right")
        owner = np.searchsorted(starts, at, side="right") - 1
        for x in np.flatnonzero(b > a):
            found.update((int(owner[x]), int(i)) for i in items[a[x]:b[x]])
        return found

    def _window_candidates(self, shingles: np.ndarray, starts: np.ndarray) -> set[tuple[int, int]]:
        found: set[tuple[int, int]] = set()
        lengths = np.diff(np.append(starts, len(shingles)))
        blocks = -(-lengths // SMALLEST)
        owner = np.repeat(np.arange(len(starts)), blocks)
        first = np.cumsum(blocks) - blocks
        at = starts[owner] + SMALLEST * (np.arange(len(owner)) - first[owner])
        least = np.concatenate([np.minimum.reduceat(_orders(shingles[at[a]:at[b] if b < len(at) else len(shingles)]), at[a:b] - at[a])
                                for a, b in ((k, min(k + 4096, len(at))) for k in range(0, len(at), 4096))])
        for level in range(max(self.classes) + 1):
            after = np.minimum(np.arange(len(owner)) + 1, len(owner) - 1)
            after = np.where(owner[after] == owner, after, np.arange(len(owner)))
            windows = np.minimum(least, least[after])  # two blocks: a window
            if level in self.classes:
                keys, items, quick = self.classes[level]
                w, k = np.nonzero(quick[np.arange(ORDERS), windows & 0xFFFF])
                wanted = k.astype(np.uint64) << np.uint64(32) | windows[w, k]
                a, b = np.searchsorted(keys, wanted), np.searchsorted(keys, wanted, side="right")
                for x in np.flatnonzero(b > a):
                    found.update((int(owner[w[x]]), int(i)) for i in items[a[x]:b[x]])
            even = (np.arange(len(owner)) - (np.cumsum(np.bincount(owner, minlength=len(starts))) - np.bincount(
                owner, minlength=len(starts)))[owner]) % 2 == 0
            least, owner = windows[even], owner[even]  # blocks of the next class
        return found


def _held(texts: list[str | None], groups: list[Items], share: float) -> Iterator[tuple[int, int, float]]:
    """(position of the text, item id, containment) for every item that a text holds."""
    for a, b in text_batches(texts):
        words, at = word_hashes(texts[a:b])
        for items in groups:
            runs = [shingle_hashes(words[at[k]:at[k + 1]], items.words) if at[k + 1] - at[k] >= items.words else words[:0]
                    for k in range(b - a)]
            some = [k for k, r in enumerate(runs) if len(r)]
            if not some:
                continue
            starts = np.cumsum([0, *(len(runs[k]) for k in some[:-1])])
            last, own = None, None
            for d, i in sorted(items.candidates(np.concatenate([runs[k] for k in some]), starts)):
                if d != last:
                    last, own = d, np.unique(runs[some[d]])
                wanted = items.sets[i]
                near = own[np.minimum(np.searchsorted(own, wanted), len(own) - 1)]
                held = float(np.mean(near == wanted))
                if held >= share:
                    yield a + some[d], items.ids[i], held


def _item_blocks(items: DataFrame, id_col: str, text_col: str, words: int, share: float) -> Iterator[Broadcast]:
    """The items, prepared and broadcast, at most about ITEMS_AT_ONCE at a time."""
    items = items.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text")).where("text is not null")
    blocks = max(1, -(-items.count() // ITEMS_AT_ONCE))
    for k in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("id", "text"), F.lit(blocks)) == k).collect()
        by_length: dict[int, tuple[list, list]] = {}
        for row in rows:
            hashes, _ = word_hashes([row["text"]])
            if len(hashes):
                ids, sets = by_length.setdefault(min(words, len(hashes)), ([], []))
                ids.append(row["id"])
                sets.append(np.unique(shingle_hashes(hashes, words)))
        if by_length:
            yield items.sparkSession.sparkContext.broadcast([Items(i, s, n, share) for n, (i, s) in by_length.items()])


def contained_items(docs: DataFrame, items: DataFrame, words: int = WORDS, share: float = CONTAINMENT) -> DataFrame:
    """(doc_id, item_id, containment) for every item that a document holds."""
    schema = "doc_id long, item_id long, containment double"
    out = docs.sparkSession.createDataFrame([], schema)
    for block in _item_blocks(items, "item_id", "text", words, share):
        def run(batches: Iterator[pa.RecordBatch], block: Broadcast = block) -> Iterator[pa.RecordBatch]:
            for batch in small_batches(batches, 1):
                ids = batch.column(0).to_pylist()
                rows = [(ids[k], i, c) for k, i, c in _held(batch.column(1).to_pylist(), block.value, share)]
                if rows:
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(x, t) for x, t in zip(zip(*rows), (pa.int64(), pa.int64(), pa.float64()))],
                        ["doc_id", "item_id", "containment"])
        out = out.unionByName(docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(run, schema))
    return out


def remove_contaminated(docs: DataFrame, items: DataFrame, words: int = WORDS, share: float = CONTAINMENT) -> DataFrame:
    """``docs`` without the rows that hold an item."""
    at = docs.columns.index("text")
    for block in _item_blocks(items, "item_id", "text", words, share):
        def run(batches: Iterator[pa.RecordBatch], block: Broadcast = block) -> Iterator[pa.RecordBatch]:
            for batch in small_batches(batches, at):
                clean = np.ones(batch.num_rows, dtype=bool)
                clean[[k for k, _, _ in _held(batch.column(at).to_pylist(), block.value, share)]] = False
                yield batch.filter(pa.array(clean))
        docs = docs.mapInArrow(run, docs.schema)
    return docs


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Every pair of a document and a benchmark item that it holds."""
    return contained_items(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
