"""Hashed words and word shingles of many texts at once, in numpy.

Words are runs of bytes other than space and the control characters 9 to 13,
with A-Z lower-cased.  A word's hash is a polynomial over its bytes taken from
one running sum, so a whole batch of texts is hashed without a Python loop
over words.  Long texts are hashed in blocks; a word that a block's edge cuts is
carried on in the next one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes hashed together; the working arrays take some forty times as much.
BYTES_AT_ONCE = 1 << 18
#: Bytes of text in the slices that a worker turns into Python strings at a time.
SLICE_BYTES = 1 << 20

_BASE = 0x9E3779B97F4A7C15 | 1
_INVERSE = pow(_BASE, -1, 1 << 64)
_MIX_1, _MIX_2 = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)
_SPACE = np.isin(np.arange(256), [32, *range(9, 14)])
#: For classifiers: everything in ASCII but letters and digits separates words.
NOT_ALPHANUMERIC = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])
_LOWER = np.array([b + 32 if 65 <= b <= 90 else b for b in range(256)], dtype=np.uint64)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values, so that near values give unrelated ones."""
    x = (x ^ (x >> np.uint64(30))) * _MIX_1
    x = (x ^ (x >> np.uint64(27))) * _MIX_2
    return x ^ (x >> np.uint64(31))


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, dtype=np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


_POWERS, _INVERSES = _powers(_BASE, BYTES_AT_ONCE * 2), _powers(_INVERSE, BYTES_AT_ONCE * 2)
_BYTE_CODES = mix(_LOWER + np.uint64(1))


def _hash_block(data: np.ndarray, space: np.ndarray, first: int, before: int) -> tuple[np.ndarray, np.ndarray, int]:
    """Polynomials of the words in ``data`` (of their ``first`` bytes) and the places where they start.

    Also the length of a word that the end of ``data`` may cut.  ``before``
    bytes of a word at the very beginning lie in earlier blocks.
    """
    inside = np.concatenate([[False], ~space[data], [False]])
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    starts = edges[::2]
    ends = np.minimum(edges[1::2], starts + first)
    goes_on = len(data) - int(starts[-1]) if inside[-2] else 0
    if before and inside[1]:
        ends[0] = min(int(edges[1]), max(0, first - before))
        goes_on += before if goes_on == len(data) else 0
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(_BYTE_CODES[data] * _POWERS[:len(data)], dtype=np.uint64)])
    return (sums[ends] - sums[starts]) * _INVERSES[starts], starts, goes_on


def _blocks(data: np.ndarray, space: np.ndarray) -> Iterator[tuple[int, int]]:
    """Cuts of a long byte array, at white space where there is some."""
    at = 0
    while len(data) - at > 2 * BYTES_AT_ONCE:
        spaces = np.flatnonzero(space[data[at + BYTES_AT_ONCE:at + 2 * BYTES_AT_ONCE]])
        end = at + BYTES_AT_ONCE + int(spaces[0]) if len(spaces) else at + 2 * BYTES_AT_ONCE
        yield at, end
        at = end
    yield at, len(data)


def word_hashes(texts: list[str | None], space: np.ndarray = _SPACE, first: int = 1 << 40) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words of ``texts`` in order, and the offsets of each text's words (one more than texts).

    ``space`` says for each byte whether it separates words; line feeds must.
    Only the ``first`` bytes of a word count.
    """
    encoded = [(t or "").encode("utf-8", "surrogatepass") for t in texts]
    data = np.frombuffer(b"\n".join(encoded), dtype=np.uint8)
    found, before = [], 0
    for a, b in _blocks(data, space):
        sums, starts, goes_on = _hash_block(data[a:b], space, first, before)
        if before and len(starts) and starts[0] == 0:  # the rest of the last block's last word
            whole = next(h for h, _ in reversed(found) if len(h))
            whole[-1] = (int(whole[-1]) + pow(_BASE, before, 1 << 64) * int(sums[0])) % (1 << 64)
            sums, starts = sums[1:], starts[1:]
        found.append((sums, starts + a))
        before = goes_on
    hashes, starts = (np.concatenate(x) for x in zip(*found))
    lengths = np.fromiter(map(len, encoded), np.int64, len(encoded)) + 1
    return mix(hashes), np.searchsorted(starts, np.concatenate([[0], np.cumsum(lengths)]))


def shingle_hashes(words: np.ndarray, n: int) -> np.ndarray:
    """Hashes of the runs of ``n`` words; fewer words than that count as one run, no words as none."""
    if not len(words):
        return words
    size = min(n, len(words))
    count = len(words) - size + 1
    out = np.full(count, size, dtype=np.uint64)
    for k in range(size):
        out = mix(out * _MIX_2 + words[k:k + count])
    return out


def text_batches(texts: list[str | None], characters: int = BYTES_AT_ONCE // 2) -> Iterator[tuple[int, int]]:
    """Ranges of texts of at most so many characters together, or one longer text."""
    at = total = 0
    for k, t in enumerate(texts):
        size = len(t or "") + 1
        if k > at and total + size > characters:
            yield at, k
            at, total = k, 0
        total += size
    if texts:
        yield at, len(texts)


def small_batches(batches: Iterator[pa.RecordBatch], column: int) -> Iterator[pa.RecordBatch]:
    """The rows of ``batches`` in slices of about SLICE_BYTES bytes (or list elements) in one column, at least one row each.

    Spark's batches hold thousands of whole texts.  Slices keep a worker's memory
    small, and what Arrow has freed is given back when the task ends, since the
    worker lives on.
    """
    for batch in batches:
        values = batch.column(column)
        lengths = pc.list_value_length(values) if pa.types.is_list(values.type) else pc.binary_length(values)
        ends = np.cumsum(pc.fill_null(lengths, 0).to_numpy(zero_copy_only=False), dtype=np.int64)
        at = 0
        while at < batch.num_rows:
            limit = SLICE_BYTES + (ends[at - 1] if at else 0)
            end = max(at + 1, int(np.searchsorted(ends, limit, side="right")))
            yield batch.slice(at, end - at)
            at = end
    pa.default_memory_pool().release_unused()


def shingle_sets(texts: list[str | None], n: int) -> Iterator[np.ndarray]:
    """The distinct shingle hashes of each text, sorted."""
    for a, b in text_batches(texts):
        words, at = word_hashes(texts[a:b])
        for k in range(b - a):
            yield np.unique(shingle_hashes(words[at[k]:at[k + 1]], n))
