"""Byte-pair encoding and decoding of whole texts with a public word-level vocabulary.

Encoding speculates and verifies.  For every distinct word a greedy longest
match proposes tokens; one vectorised pass then tests every adjacent pair of
proposed tokens for compatibility (whether merging the two tokens' characters
together would really leave this boundary in place).  A proposal all of whose
pairs hold is the exact encoding; only the failing words go through the exact
merge loop.  Words are split off at white space, and repeated pieces of text
are looked up, so the work follows the number of distinct pieces.

The vocabulary is a ``tokenizers`` JSON file of a BPE model with an
end-of-word suffix: text is NFC-normalised and lower-cased, white space is
dropped, special tokens are taken literally, and decoding joins the tokens'
strings with one space.  The file is read once by the caller and broadcast (a
vocabulary is a few megabytes whatever the corpus).

A NULL or empty text has no tokens and decodes to the empty string.  Other
columns pass through unchanged, repeated rows are encoded alike.
"""

from __future__ import annotations

import json
import os
import unicodedata
from collections.abc import Callable, Iterator
from functools import lru_cache
from heapq import heapify, heappop, heappush
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cartwise.llm.shingles import small_batches
from cartwise.sources.tables import read_table

VOCABULARY_FILE = "word_bpe_49k.json"
#: Distinct pieces of text remembered between batches by one Python worker.
PIECES_KEPT = 200_000

#: The last alternative is the mark between two pieces of text.
_WORDS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\s\p{L}\p{N}]+|\n")
#: str.split() also cuts at these four control characters, which are not white space for the vocabulary.
_SEPARATORS = regex.compile("[\x1c-\x1f]")
_SPACES = regex.compile("[\t-\r \x85\xa0  -     　]+")
_NO_RANK = 1 << 30
#: Words of more characters are merged one by one, with a heap.
LONG_WORD = 48
_HASH_BASE, _HASH_MIX = 0x9E3779B97F4A7C15, 0xD6E8FEB86659FD93
_INVERSE_BASE = pow(_HASH_BASE, -1, 1 << 64)


def _byte_characters() -> list[str]:
    """The printable character that stands for each byte: itself where printable, else one from U+0100 on."""
    plain = {*range(33, 127), *range(161, 173), *range(174, 256)}
    spare = iter(range(256, 512))
    return [chr(b if b in plain else next(spare)) for b in range(256)]


def pick_runs(values: np.ndarray, lengths: np.ndarray, runs: np.ndarray) -> np.ndarray:
    """The chosen ``runs`` of ``values``, one after the other, where run i has lengths[i] values."""
    own = lengths[runs]
    ends, starts = np.cumsum(own), (np.cumsum(lengths) - lengths)[runs]
    return values[np.arange(int(own.sum())) + np.repeat(starts - (ends - own), own)]


class _Substrings:
    """Hashes of any parts of many strings, from one running sum."""

    def __init__(self, strings: list[str]):
        self.codes = np.frombuffer("".join(strings).encode("utf-16-le"), dtype=np.uint16)
        self.lengths = np.fromiter(map(len, strings), np.int64, len(strings))
        self.ends = np.cumsum(self.lengths)
        self.starts = self.ends - self.lengths
        powers = np.full((2, len(self.codes) + 1), [[_HASH_BASE], [_INVERSE_BASE]], dtype=np.uint64)
        powers[:, 0] = 1
        powers, self._inverse = np.multiply.accumulate(powers, axis=1)
        mixed = (self.codes + np.uint64(1)) * np.uint64(_HASH_MIX)
        self._sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum((mixed ^ (mixed >> np.uint64(29))) * powers[:-1], dtype=np.uint64)])

    def hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return (self._sums[ends] - self._sums[starts]) * self._inverse[starts]


class _Tokens:
    """Token ids found by the hash of their characters."""

    def __init__(self, ids: dict[str, int]):
        own = _Substrings(list(ids))
        hashes = own.hashes(own.starts, own.ends)
        order = np.argsort(hashes)
        self._hashes, self._ids = hashes[order], np.array(list(ids.values()), dtype=np.int64)[order]

    def find(self, hashes: np.ndarray) -> np.ndarray:
        """The ids, -1 where there is no such token."""
        at = np.minimum(np.searchsorted(self._hashes, hashes), len(self._hashes) - 1)
        return np.where(self._hashes[at] == hashes, self._ids[at], -1)


class Vocabulary:
    """Token tables of one vocabulary file, with exact, speculative and batched encoding."""

    def __init__(self, text: str):
        spec = json.loads(text)
        model = spec["model"]
        self.suffix = model["end_of_word_suffix"]
        self.ids: dict[str, int] = model["vocab"]
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.unknown = 1 + max([*self.ids.values(), *self.special.values()])
        self.size = self.unknown + 1
        self.merges: dict[tuple[int, int], tuple[int, int]] = {}
        for rank, (a, b) in enumerate(m.split(" ") if isinstance(m, str) else m for m in model["merges"]):
            self.merges.setdefault((self.ids[a], self.ids[b]), (rank, self.ids[a + b]))
        keys = np.array([a * self.size + b for a, b in self.merges], dtype=np.int64)
        order = np.argsort(keys)
        self._pair_keys = keys[order]
        self._pair_ranks = np.array([r for r, _ in self.merges.values()], dtype=np.int64)[order]
        self._merged = np.zeros(len(model["merges"]), dtype=np.int64)
        for rank, token in self.merges.values():
            self._merged[rank] = token
        self._bytes = _byte_characters()
        self._inner_ids, self._final_ids = (np.array([self.ids.get(chr(c) + end, self.unknown) for c in range(512)])
                                            for end in ("", self.suffix))
        self._special_pattern = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")") if self.special else None
        self._learn_splits()
        self._forget()

    def _forget(self) -> None:
        self._index: dict[str, int] = {}
        self._pool, self._lengths = np.zeros(0, np.int32), np.zeros(0, np.int64)

    def _learn_splits(self) -> None:
        """For each token its last merge, and the tokens that a greedy match may propose.

        A token is proposed only if merging its own characters gives that token back.
        """
        ends = [t.endswith(self.suffix) and t != self.suffix for t in self.ids]
        bodies = [t[:-len(self.suffix)] if e else t for t, e in zip(self.ids, ends)]
        known = [k for k, b in enumerate(bodies) if b.isprintable() and all(ord(c) < 512 for c in b)]
        words = _Substrings([bodies[k] for k in known])
        merged, lengths, last = self._merge_all(self._characters(words, np.array(ends)[known]), words.lengths)
        own = np.fromiter(self.ids.values(), np.int64, len(self.ids))[known]
        whole = lengths == 1
        whole[whole] = merged[(np.cumsum(lengths) - lengths)[whole]] == own[whole]
        self.left, self.right = np.arange(self.size), np.arange(self.size)
        self.rank = np.full(self.size, -1, dtype=np.int64)
        split = whole & (last[2] >= 0)
        self.left[own[split]], self.right[own[split]], self.rank[own[split]] = last[:, split]
        tables: tuple[dict[str, int], dict[str, int]] = ({}, {})
        self.longest = np.ones((512, 512), dtype=np.int64)  # of the tokens that begin with these two characters
        for k, i in zip(np.array(known)[whole].tolist(), own[whole].tolist()):
            tables[ends[k]][bodies[k]] = i
            if not ends[k] and len(bodies[k]) > 1:
                two = ord(bodies[k][0]), ord(bodies[k][1])
                self.longest[two] = max(self.longest[two], len(bodies[k]))
        self.inner, self.final = map(_Tokens, tables)

    def _characters(self, words: _Substrings, ends: np.ndarray | bool = True) -> np.ndarray:
        """The ids of the single characters of all words; the last ones carry the suffix where ``ends``."""
        ids = self._inner_ids[words.codes]
        last = words.ends[(words.lengths > 0) & ends] - 1
        ids[last] = self._final_ids[words.codes[last]]
        return ids

    def _ranks(self, ids: np.ndarray, owner: np.ndarray, at: np.ndarray) -> np.ndarray:
        """The merge ranks of the pairs that begin at these places; none across words."""
        after = np.minimum(at + 1, len(ids) - 1)
        keys = ids[at] * self.size + ids[after]
        found = np.minimum(np.searchsorted(self._pair_keys, keys), len(self._pair_keys) - 1)
        good = (self._pair_keys[found] == keys) & (owner[at] == owner[after]) & (at < after)
        return np.where(good, self._pair_ranks[found], _NO_RANK)

    def _merge_all(self, ids: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Exact merging of many words side by side: in each, the best-ranked pair first, the leftmost of equals.

        Gives the merged ids, their number in each word, and each word's last merge (left, right, rank).
        """
        owner = np.repeat(np.arange(len(lengths)), lengths)
        last = np.full((3, len(lengths)), -1, dtype=np.int64)
        done: list[tuple[np.ndarray, np.ndarray]] = [(ids[:0], owner[:0])]
        rank = self._ranks(ids, owner, np.arange(len(ids)))
        while len(ids):
            starts = np.flatnonzero(np.concatenate([[True], owner[1:] != owner[:-1]]))
            best = np.minimum.reduceat(rank << 32 | np.arange(len(ids)), starts)
            goes_on = best >> 32 < _NO_RANK
            keep = np.repeat(goes_on, np.diff(np.append(starts, len(ids))))
            done.append((ids[~keep], owner[~keep]))
            at, found = best[goes_on] & 0xFFFFFFFF, best[goes_on] >> 32
            last[:, owner[at]] = ids[at], ids[at + 1], found
            ids[at] = self._merged[found]
            keep[at + 1] = False
            at = np.cumsum(keep)[at] - 1
            ids, owner, rank = ids[keep], owner[keep], rank[keep]
            changed = np.concatenate([at, at[at > 0] - 1])
            rank[changed] = self._ranks(ids, owner, changed)
        return (*self._in_order(done, len(lengths)), last)

    @staticmethod
    def _in_order(parts: list[tuple[np.ndarray, np.ndarray]], words: int) -> tuple[np.ndarray, np.ndarray]:
        """(ids, number in each word) from parts of (ids, word), which hold a word's ids in their order."""
        ids, owner = (np.concatenate(x) for x in zip(*parts))
        return ids[np.argsort(owner, kind="stable")], np.bincount(owner, minlength=words)

    def _merge_long(self, ids: list[int]) -> list[int]:
        """The same for one word with a heap of pairs, for thousands of characters."""
        n, merges = len(ids), self.merges
        after, before = [*range(1, n), -1], [*range(-1, n - 1)]
        heap = [(merges[p][0], k, *p) for k, p in enumerate(zip(ids, ids[1:])) if p in merges]
        heapify(heap)
        while heap:
            _, k, a, b = heappop(heap)
            m = after[k]
            if ids[k] != a or m < 0 or ids[m] != b:
                continue
            ids[k], ids[m], after[k] = merges[a, b][1], -1, after[m]
            if after[m] >= 0:
                before[after[m]] = k
            for x, y in ((before[k], k), (k, after[k])):
                if x >= 0 and y >= 0 and (ids[x], ids[y]) in merges:
                    heappush(heap, (merges[ids[x], ids[y]][0], x, ids[x], ids[y]))
        return [i for i in ids if i >= 0]

    def _propose(self, words: _Substrings, live: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Greedy longest match from the left of all ``live`` words at once, as (ids, word); a word may get stuck.

        Each round finds one token of every word.
        """
        found: list[tuple[np.ndarray, np.ndarray]] = []
        at = words.starts[live]
        while len(live):
            ends = words.ends[live]
            token = self.final.find(words.hashes(at, ends))
            found.append((token[token >= 0], live[token >= 0]))
            live, at, ends = live[token < 0], at[token < 0], ends[token < 0]
            after = np.minimum(at + 1, len(words.codes) - 1)
            length = np.minimum(ends - at - 1, self.longest[words.codes[at], words.codes[after]])
            token, open_ = np.full(len(live), -1), np.flatnonzero(length > 0)
            while len(open_):
                token[open_] = self.inner.find(words.hashes(at[open_], at[open_] + length[open_]))
                open_ = open_[token[open_] < 0]
                length[open_] -= 1
                open_ = open_[length[open_] > 0]
            good = token >= 0
            live, at = live[good], (at + length)[good]
            found.append((token[good], live))
        ids, owner = (np.concatenate(x) for x in zip(*found)) if found else (live, live)
        order = np.argsort(owner, kind="stable")
        return ids[order], owner[order]

    def compatible(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Whether merging leaves the boundary between tokens a[i] and b[i] in place.

        Both tokens' merges are undone, latest first.  If at any moment the
        pieces next to the boundary could merge before the merge just undone,
        exact merging would have joined them.
        """
        good = np.ones(len(a), dtype=bool)
        live, limit = np.arange(len(a)), np.full(len(a), _NO_RANK)
        a, b = a.copy(), b.copy()
        while len(live):
            keys = a * self.size + b
            at = np.minimum(np.searchsorted(self._pair_keys, keys), len(self._pair_keys) - 1)
            rank = np.where(self._pair_keys[at] == keys, self._pair_ranks[at], _NO_RANK)
            good[live[rank < limit]] = False
            rank_a, rank_b = self.rank[a], self.rank[b]
            undo_a = rank_a > rank_b
            on = (rank >= limit) & (np.maximum(rank_a, rank_b) >= 0)
            limit = np.where(undo_a, rank_a, rank_b + 1)[on]  # of equal pairs the left one merges first
            a, b = np.where(undo_a, self.right[a], a)[on], np.where(undo_a, b, self.left[b])[on]
            live = live[on]
        return good

    def encode_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of words written in byte characters, one after the other, and their number in each word."""
        parts = _Substrings(words)
        short = parts.lengths <= LONG_WORD
        ids, owner = self._propose(parts, np.flatnonzero(short & (parts.lengths > 0)))
        covered = np.zeros(len(words), dtype=bool)
        final = np.flatnonzero(np.append(owner[1:] != owner[:-1], True)) if len(owner) else owner
        covered[owner[final]] = np.isin(ids[final], self.final._ids)
        inside = np.flatnonzero(owner[1:] == owner[:-1])
        good = self.compatible(ids[inside], ids[inside + 1])
        covered[owner[inside[~good]]] = False
        own = covered[owner]
        found = [(ids[own], owner[own])]
        failed = np.flatnonzero(short & ~covered)
        if len(failed):
            merged, lengths, _ = self._merge_all(pick_runs(self._characters(parts), parts.lengths, failed), parts.lengths[failed])
            found.append((merged, np.repeat(failed, lengths)))
        for k in np.flatnonzero(~short):
            merged = np.array(self._merge_long(self._characters(_Substrings([words[k]])).tolist()))
            found.append((merged, np.full(len(merged), k)))
        return self._in_order(found, len(words))

    def _learn(self, pieces: list[str]) -> None:
        """Encode new pieces of text together and remember them."""
        special = [p for p in pieces if p in self.special]
        plain = [p for p in pieces if p not in self.special] if special else pieces
        joined = unicodedata.normalize("NFC", "\n".join(plain))
        joined = "".join(c.lower() for c in joined) if "Σ" in joined else joined.lower()
        found = _WORDS.findall(joined)
        number = {w: k for k, w in enumerate(dict.fromkeys(["\n", *found]))}
        word = np.fromiter(map(number.__getitem__, found), np.int64, len(found))
        code = self._bytes
        ids, lengths = self.encode_words(["" if w == "\n" else w if w.isascii() and w.isprintable() else "".join(code[b] for b in w.encode())
                                          for w in number])
        edges = np.concatenate([[0], np.flatnonzero(word == 0), [len(word)]])[:len(plain) + 1]
        tokens = np.concatenate([[0], np.cumsum(lengths[word])])[edges]
        self._pool = np.concatenate([self._pool, pick_runs(ids, lengths, word), [self.special[p] for p in special]]).astype(np.int32)
        first = len(self._lengths)
        self._lengths = np.concatenate([self._lengths, np.diff(tokens), np.ones(len(special), np.int64)])
        self._index.update(zip(chain(plain, special), range(first, len(self._lengths))))

    def _pieces(self, text: str | None) -> list[str]:
        if not text:
            return []
        if self._special_pattern and "<|" in text:
            parts = self._special_pattern.split(text)
            if len(parts) > 1:
                return [p for k, x in enumerate(parts) for p in ([x] if k % 2 else self._pieces(x))]
        if _SEPARATORS.search(text):
            return [p for p in _SPACES.split(text) if p]
        return text.split()

    def encode(self, texts: list[str | None]) -> pa.ListArray:
        """Token ids of each text, as one Arrow list array."""
        if len(self._index) > PIECES_KEPT:
            self._forget()
        split = [self._pieces(t) for t in texts]
        fresh = set(chain.from_iterable(split)).difference(self._index)
        if fresh:
            self._learn(list(fresh))
        counts = np.fromiter(map(len, split), np.int64, len(split))
        piece = np.fromiter(map(self._index.__getitem__, chain.from_iterable(split)), np.int64, int(counts.sum()))
        ends = np.concatenate([[0], np.cumsum(self._lengths[piece])])
        offsets = ends[np.concatenate([[0], np.cumsum(counts)])]
        return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(pick_runs(self._pool, self._lengths, piece), pa.int32()))


def join_tokens(tokens: pa.ListArray, strings: pa.Array) -> pa.Array:
    """The tokens' ``strings`` joined by one space; an id without one counts as an empty string."""
    flat = pc.fill_null(tokens.flatten(), -1)
    known = pc.and_(pc.greater_equal(flat, 0), pc.less(flat, len(strings) - 1))
    counts = pc.fill_null(pc.list_value_length(tokens), 0).to_numpy(zero_copy_only=False)
    offsets = pa.array(np.concatenate([[0], np.cumsum(counts)]), pa.int32())
    return pc.binary_join(pa.ListArray.from_arrays(offsets, strings.take(pc.if_else(known, flat, len(strings) - 1))), " ")


def _with_columns(df: DataFrame, new: dict[str, T.DataType], source: str, vocabulary: str,
                  make: Callable[[str, pa.Array], list[pa.Array]]) -> DataFrame:
    """``df`` with ``new`` last columns that ``make`` gives for the vocabulary and values of ``source``, some rows at a time."""
    shared = df.sparkSession.sparkContext.broadcast(vocabulary)
    kept = [c for c in df.columns if c not in new]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, len(kept)):
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:len(kept)], *make(shared.value, batch.column(len(kept)))], [*kept, *new])

    fields = [*(df.schema[c] for c in kept), *(T.StructField(name, kind) for name, kind in new.items())]
    return df.select(*kept, F.col(source).alias("_value")).mapInArrow(run, T.StructType(fields))


@lru_cache(maxsize=1)
def _vocabulary(text: str) -> Vocabulary:
    """One per Python worker, so that known pieces serve all its tasks."""
    return Vocabulary(text)


@lru_cache(maxsize=1)
def _token_strings(text: str) -> pa.Array:
    """Each token's string by id, and an empty one at the end."""
    spec = json.loads(text)
    ids = spec["model"]["vocab"] | {t["content"]: t["id"] for t in spec["added_tokens"]}
    strings = [""] * (max(ids.values()) + 2)
    for token, i in ids.items():
        strings[i] = token
    return pa.array(strings)


def read_vocabulary(path: str | None = None) -> str:
    """The vocabulary file's content; ``path`` is the file or its folder, by default $TOKENIZER_DIR."""
    path = path or os.environ["TOKENIZER_DIR"]
    with open(os.path.join(path, VOCABULARY_FILE) if os.path.isdir(path) else path, encoding="utf-8") as f:
        return f.read()


IDS = T.ArrayType(T.IntegerType())


def encode(df: DataFrame, vocabulary: str, text: str = "text", tokens: str = "tokens") -> DataFrame:
    """Add the token ids of column ``text`` as array<int> column ``tokens`` (replacing one of that name)."""
    return _with_columns(df, {tokens: IDS}, text, vocabulary, lambda v, texts: [_vocabulary(v).encode(texts.to_pylist())])


def decode(df: DataFrame, vocabulary: str, tokens: str = "tokens", text: str = "decoded") -> DataFrame:
    """Add the text that the ids in column ``tokens`` spell, as string column ``text``."""
    return _with_columns(df, {text: T.StringType()}, tokens, vocabulary, lambda v, ids: [join_tokens(ids, _token_strings(v))])


def encode_and_decode(df: DataFrame, vocabulary: str, text: str = "text", tokens: str = "tokens",
                      decoded: str = "decoded") -> DataFrame:
    """Both in one pass, which needs half the Python workers of one after the other."""
    def both(v: str, texts: pa.Array) -> list[pa.Array]:
        ids = _vocabulary(v).encode(texts.to_pylist())
        return [ids, join_tokens(ids, _token_strings(v))]

    return _with_columns(df, {tokens: IDS, decoded: T.StringType()}, text, vocabulary, both)


def token_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: the number of its tokens, and digests of its ids and of the text they decode to."""
    vocabulary = read_vocabulary()
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    ids = F.array_join(F.col("tokens").cast("array<string>"), " ")
    return encode_and_decode(docs, vocabulary).select(
        "doc_id", F.size("tokens").cast("long").alias("n_tokens"), F.sha2(ids, 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))
