"""The language of texts, also of texts that mix several.

1. A word is a run of letters and marks.  The script of its first letter
   narrows the languages it may belong to: those that use the script in at
   least one letter of a hundred.  A script that no language uses leaves all.
2. Each remaining language scores the word by how usual its letter triples are
   there, word beginning and end included.
3. Viterbi's algorithm finds the best labelling of all words of a text, where
   every change of language costs a penalty.  A few borrowed words therefore
   don't break a span, a sentence in another language does.
4. The text's language is the one whose spans hold most letters; the score is
   their share.

Triples are counted by Spark tasks on a bounded sample of documents of known
language, so only a table of fixed size reaches the driver.  Texts are scored
whole, in slices, and the labelling runs over many stretches of words at once.

A NULL text, one without letters, and every text when no document of known
language was given, is ``und`` (undetermined) with score 0 and no spans.  Of
equally good languages the first by name wins.  Repeated rows are scored alike;
other columns pass through, and columns named like the new ones are replaced.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwise.llm.labelled import in_part
from cartwise.llm.shingles import small_batches, text_batches
from cartwise.sources.tables import read_table

#: Documents sampled for each language, about, and the longest text among them in characters.
DOCUMENTS_PER_LANGUAGE, TRAINING_CHARS = 1_000, 60_000
#: Hashed letter triples told apart.
TRIPLES = 1 << 16
#: Cost of a change of language, in units of log likelihood.
SWITCH = 12.0
#: Words labelled one after the other; stretches of this length are labelled side by side.
STRETCH = 64
#: Characters of a text looked at together.
CHARACTERS = 1 << 17

#: First and last code point of the blocks of widely used scripts.
SCRIPTS = [
    (0x0041, 0x024F, "Latin"), (0x0370, 0x03FF, "Greek"), (0x0400, 0x052F, "Cyrillic"), (0x0531, 0x058F, "Armenian"),
    (0x0590, 0x05FF, "Hebrew"), (0x0600, 0x077F, "Arabic"), (0x0900, 0x097F, "Devanagari"), (0x0980, 0x09FF, "Bengali"),
    (0x0A00, 0x0A7F, "Gurmukhi"), (0x0A80, 0x0AFF, "Gujarati"), (0x0B80, 0x0BFF, "Tamil"), (0x0C00, 0x0C7F, "Telugu"),
    (0x0C80, 0x0CFF, "Kannada"), (0x0D00, 0x0D7F, "Malayalam"), (0x0E00, 0x0E7F, "Thai"), (0x10A0, 0x10FF, "Georgian"),
    (0x1E00, 0x1EFF, "Latin"), (0x1F00, 0x1FFF, "Greek"), (0x3040, 0x30FF, "Kana"), (0x3400, 0x9FFF, "Han"),
    (0xAC00, 0xD7AF, "Hangul"),
]
SCRIPT_NAMES = ["other", *dict.fromkeys(name for _, _, name in SCRIPTS)]


@lru_cache(maxsize=1)
def _characters() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each code point: its lower case if it belongs to words (else 0), whether it is a letter, its script."""
    chars = [chr(i) for i in range(0x110000)]
    letter = np.fromiter(map(str.isalpha, chars), bool, len(chars))
    lower = np.arange(len(chars), dtype=np.uint32)
    for i in np.flatnonzero(letter[:0x20000]):
        small = chars[i].lower()
        lower[i] = ord(small) if len(small) == 1 else i
    mark = np.zeros(len(chars), dtype=bool)
    mark[:0x20000] = [unicodedata.category(c)[0] == "M" for c in chars[:0x20000]]
    script = np.zeros(len(chars), dtype=np.uint8)
    for first, last, name in SCRIPTS:
        script[first:last + 1] = SCRIPT_NAMES.index(name)
    return np.where(letter | mark, lower, 0).astype(np.uint32), letter, script


def _slices(text: str) -> Iterator[tuple[int, np.ndarray]]:
    """Code points of the text in slices, with each slice's place; cuts fall between words unless a word is huge."""
    at = 0
    while at < len(text):
        end = min(len(text), at + CHARACTERS)
        while end < len(text) and end < at + 2 * CHARACTERS and text[end - 1].isalpha():
            end += 1
        yield at, np.frombuffer(text[at:end].encode("utf-32-le", "surrogatepass"), dtype=np.uint32)
        at = end


class Words:
    """The words in some code points: where they start and end, letters, script, and the hashed triple at each character."""

    def __init__(self, codes: np.ndarray):
        lower, letter, script = _characters()
        own = np.concatenate([np.zeros(1, np.uint32), lower[codes], np.zeros(1, np.uint32)])
        edges = np.flatnonzero((own[1:] > 0) != (own[:-1] > 0))
        self.starts, self.ends = edges[::2], edges[1::2]
        inside = np.flatnonzero(own[1:-1])
        mixed = (own[inside] * np.uint32(0x9E3779B1) ^ own[inside + 1]) * np.uint32(0x85EBCA77) ^ own[inside + 2]
        self.triples = (mixed * np.uint32(0xC2B2AE3D)) >> np.uint32(16)
        self.first = np.searchsorted(inside, self.starts)
        counts = np.concatenate([[0], np.cumsum(letter[codes])])
        self.letters = counts[self.ends] - counts[self.starts]
        self.scripts = script[codes[self.starts]]


def best_labels(scores: np.ndarray, offsets: np.ndarray, switch: float) -> np.ndarray:
    """The best label of each word, where a text's words lie between its ``offsets`` and a change costs ``switch``.

    Stretches of words are worked on side by side: first the best way through
    each stretch from any label to any other, then, from those, the labels
    themselves.
    """
    n, labels = scores.shape
    if not n:
        return np.zeros(0, dtype=np.int64)
    stretches = -(-np.diff(offsets) // STRETCH)
    begins = np.cumsum(stretches) - stretches
    count = int(stretches.sum())
    at = (np.repeat(offsets[:-1], stretches) + STRETCH * (np.arange(count) - np.repeat(begins, stretches)))[:, None] + np.arange(STRETCH)
    real = at < np.repeat(offsets[1:], stretches)[:, None]
    steps = np.where(real[..., None], scores[np.minimum(at, n - 1)], 0).transpose(1, 0, 2)
    opening = np.zeros(count, dtype=bool)
    opening[begins[stretches > 0]] = True

    enter = np.zeros((count, labels))
    if not opening.all():
        through = np.full((count, labels, labels), -np.inf)
        through[:, np.arange(labels), np.arange(labels)] = 0
        for own in steps:
            through = np.maximum(through, through.max(2, keepdims=True) - switch) + own[:, None]
        for c in np.flatnonzero(~opening):
            reached = (enter[c - 1][:, None] + through[c - 1]).max(0)
            enter[c] = reached - reached.max()

    value, rows = enter, np.arange(count)
    stay, source = np.empty((STRETCH, count, labels), dtype=bool), np.empty((STRETCH, count), dtype=np.int16)
    for t, own in enumerate(steps):
        source[t] = value.argmax(1)
        jump = (value[rows, source[t]] - switch)[:, None]
        stay[t] = value >= jump
        value = np.maximum(value, jump) + own

    path, now = np.empty((STRETCH, count, labels), dtype=np.int16), np.tile(np.arange(labels, dtype=np.int16), (count, 1))
    for t in range(STRETCH - 1, -1, -1):
        path[t] = now
        now = np.where(np.take_along_axis(stay[t], now, 1), now, source[t][:, None])
    last = value.argmax(1)
    for c in range(count - 2, -1, -1):
        if not opening[c + 1]:
            last[c] = now[c + 1, last[c + 1]]
    return path[:, rows, last].T[real]


class LanguageModel:
    """Log likelihoods of letter triples by language, and the languages that use each script."""

    def __init__(self, counts: pd.DataFrame):
        """``counts`` has columns lang, part and n; parts below zero count letters of a script, others a triple."""
        self.languages = sorted(counts["lang"].unique())
        seen = np.zeros((TRIPLES, len(self.languages)))
        letters = np.zeros((len(SCRIPT_NAMES), len(self.languages)))
        column, part, n = counts["lang"].map(self.languages.index).to_numpy(dtype=int), counts["part"].to_numpy(), counts["n"].to_numpy()
        triple = part >= 0
        seen[part[triple], column[triple]] = n[triple]
        letters[-1 - part[~triple], column[~triple]] = n[~triple]
        self.table = np.log((seen + 0.5) / (seen.sum(0) + 0.5 * TRIPLES)).astype(np.float32)
        used = letters >= 0.01 * np.maximum(letters.sum(0), 1)
        self.penalty = np.where(used | ~used.any(1, keepdims=True), 0, -1e6).astype(np.float32)

    def spans(self, texts: list[str | None]) -> list[list[tuple[int, int, str, int]]]:
        """For each text its spans of one language: start, end (in characters, exclusive), language and letters."""
        parts, offsets = [], [0]
        for text in texts:
            total = offsets[-1]
            for at, codes in _slices(text or "") if self.languages else ():
                words = Words(codes)
                if len(words.starts):
                    scores = np.add.reduceat(self.table[words.triples], words.first) + self.penalty[words.scripts]
                    parts.append((scores, words.starts + at, words.ends + at, words.letters))
                    total += len(scores)
            offsets.append(total)
        if not parts:
            return [[] for _ in texts]
        scores, starts, ends, letters = (np.concatenate(x) for x in zip(*parts))
        at = np.array(offsets)
        labels = best_labels(scores, at, SWITCH)
        cut = np.flatnonzero(np.diff(labels) != 0) + 1
        edges = np.unique(np.concatenate([at, cut]))
        edges = edges[edges < len(labels)]
        letters = np.add.reduceat(letters, edges)
        ends = ends[np.append(edges[1:], len(labels)) - 1]
        rows = [(int(a), int(b), self.languages[k], int(n)) for a, b, k, n in zip(starts[edges], ends, labels[edges], letters)]
        owner = np.searchsorted(edges, at)
        return [[r for r in rows[a:b] if r[3]] for a, b in zip(owner, owner[1:])]


def fit_languages(docs: DataFrame, per_language: int = DOCUMENTS_PER_LANGUAGE) -> LanguageModel:
    """Learn from about ``per_language`` documents of each value of column ``lang`` (all, if fewer), picked by a hash of their id.

    Rows without language, id or text, and texts beyond TRAINING_CHARS characters, are left out.
    """
    known = docs.where(F.col("lang").isNotNull() & F.col("doc_id").isNotNull() & (F.length("text") <= TRAINING_CHARS))
    sizes = known.groupBy(F.col("lang").alias("_lang")).agg(F.count("*").alias("_n"))  # one row per language
    chosen = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) * F.col("_n") < per_language * (1 << 30)
    sample = known.join(F.broadcast(sizes), (F.col("lang") == F.col("_lang")) & chosen)

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen: dict[str, np.ndarray] = {}
        for batch in batches:
            for lang, text in zip(batch["lang"], batch["text"]):
                own = seen.setdefault(lang, np.zeros(TRIPLES + len(SCRIPT_NAMES), dtype=np.int64))
                for _, codes in _slices(text):
                    words = Words(codes)
                    own[:TRIPLES] += np.bincount(words.triples, minlength=TRIPLES)
                    own[TRIPLES:] += np.bincount(words.scripts, words.letters, len(SCRIPT_NAMES)).astype(np.int64)
        for lang, own in seen.items():
            at = np.flatnonzero(own)
            yield pd.DataFrame({"lang": lang, "part": np.where(at < TRIPLES, at, TRIPLES - 1 - at), "n": own[at]})

    counts = sample.select("lang", "text").mapInPandas(count, "lang string, part long, n long")
    return LanguageModel(counts.groupBy("lang", "part").agg(F.sum("n").alias("n")).toPandas())


NEW = ["lang_pred", "score", "spans"]


def label_languages(docs: DataFrame, model: LanguageModel, text: str = "text") -> DataFrame:
    """``docs`` with lang_pred, score and spans: array of (start, end, lang), in characters, the end exclusive."""
    shared = docs.sparkSession.sparkContext.broadcast(model)
    kept = [c for c in docs.columns if c not in NEW]
    kinds = ", ".join(f"`{c}` {docs.schema[c].dataType.simpleString()}" for c in kept)
    span = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32()), ("lang", pa.string())]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, len(kept)):
            texts = batch.column(len(kept)).to_pylist()
            found = [s for a, b in text_batches(texts, CHARACTERS) for s in shared.value.spans(texts[a:b])]
            best, score = [], []
            for own in found:
                letters: dict[str, int] = {}
                for _, _, lang, n in own:
                    letters[lang] = letters.get(lang, 0) + n
                best.append(min(letters, key=lambda k: (-letters[k], k), default="und"))
                score.append(letters[best[-1]] / sum(letters.values()) if own else 0.0)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:len(kept)], pa.array(best, pa.string()), pa.array(score, pa.float64()),
                 pa.array([[{"start": a, "end": b, "lang": k} for a, b, k, _ in own] for own in found], span)], [*kept, *NEW])

    return docs.select(*(F.col(f"`{c}`") for c in kept), F.col(text).cast("string").alias("_text")).mapInArrow(
        run, f"{kinds}, lang_pred string, score double, spans array<struct<start:int,end:int,lang:string>>")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's language; a third of the documents is never learned from."""
    docs = read_table(spark, folder, "documents")
    model = fit_languages(docs.where(in_part(F.col("doc_id"), 3, 0) | in_part(F.col("doc_id"), 3, 2)))
    held_out = in_part(F.col("doc_id"), 3, 1)
    return label_languages(docs.select("doc_id", "text"), model).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")
