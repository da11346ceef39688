"""Repair of chat conversations whose turns are missing, repeated, cut off or out of order.

A well-formed conversation is an optional system turn and then pairs of a user
turn and an assistant turn; it may also be empty.  Repair finds the cheapest edits
that give one: keep a row, change its role, delete it, or insert an empty turn.
Blank and repeated rows must go.  Of equally cheap repairs the one whose letters
(the audit: D, I, K, R for each edit in order) come first in ASCII is taken.

The search is Knuth's generalisation of Dijkstra's algorithm to deductions.  An
item says that some rows are repaired and where in the pattern that leaves off.
It is deduced from a shorter item and the edits of the next step, which are known
beforehand; its value (cost, audit) is never below the shorter item's.  So items are
final in the order in which an agenda pops them, and the search stops at the goal.

1. Rows are sorted by conversation and turn over the whole cluster, with marks and
   a hash in place of their texts.  A long conversation thus lies in several tasks.
   Each run of up to BLOCK rows gives a table: the lightest edits from any
   place in the pattern to any other.
2. A conversation's tables are steps of the same search and give its audit.
3. The audit travels in front of its conversation's rows, which are edited one by
   one, so no task ever holds the texts of a conversation.

NULL roles and texts count as one space.  Rows without turn come first; rows of one
turn are taken by role and then by the beginning of their text, equal ones side by side.  Rows without
conversation id form one conversation.  Extra columns are ignored.  An empty table
gives no conversations.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from heapq import heappop, heappush
from itertools import groupby, islice

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartwise.functions.ranking import materialize
from cartwise.llm.shingles import small_batches

#: Costs of the edits, and of keeping a row whose text is cut off.
REROLE, DELETE, INSERT, TRUNCATED = 3, 4, 3, 3
#: Rows repaired as one step.
BLOCK = 256

#: Places in the pattern: before everything, after the system turn, after a user turn, after a pair.
START, SYSTEM, USER, PAIR = range(4)
#: Where a turn with this role's initial leads from each place.
AFTER = {START: {"s": SYSTEM, "u": USER}, SYSTEM: {"u": USER}, USER: {"a": PAIR}, PAIR: {"u": USER}}
#: The role that may be given to a row, or inserted, at each place.
NEXT = {START: "user", SYSTEM: "user", USER: "assistant", PAIR: "user"}
INSERTED = {at: [(AFTER[at][role[0]], INSERT, "I")] for at, role in NEXT.items()}
LEGAL = {"su", "ua", "au"}

Step = dict[int, list[tuple[int, int, str]]]


def row_edits(initial: str, must_go: bool, truncated: bool) -> Step:
    """From each place: where an edit of this row leads, its cost and its letter."""
    edits: Step = {at: [(at, DELETE, "D")] for at in AFTER}
    if not must_go:
        extra = TRUNCATED if truncated else 0
        for at, role in NEXT.items():
            if initial in AFTER[at]:
                edits[at].append((AFTER[at][initial], extra, "K"))
            edits[at].append((AFTER[at][role[0]], REROLE + extra, "R"))
    return edits


def lightest(steps: list[Step], start: int, goals: set[int]) -> dict[int, tuple[int, str]]:
    """The lightest (cost, audit) that leads through all ``steps`` to each place found, until a goal is final.

    Without goals, to every place that can be reached.
    """
    agenda, final, found = [(0, "", 0, start)], set(), {}
    while agenda and not goals & found.keys():
        cost, audit, k, at = heappop(agenda)
        if (k, at) in final:
            continue
        final.add((k, at))
        if k == len(steps):
            found[at] = cost, audit
        elif at in steps[k]:
            for to, more, letters in steps[k][at]:
                heappush(agenda, (cost + more, audit + letters, k + 1, to))
        for to, more, letters in INSERTED[at]:
            heappush(agenda, (cost + more, audit + letters, k, to))
    return found


#: How rows are sorted; ``head`` is the beginning of the text.
ORDER = ["conv_id", "turn", "role", "head", "key"]
#: Stands for the turn of rows without one, which come first.
BEFORE = -(1 << 63)
COUNTS = ["blank", "duplicate", "truncated", "illegal"]


def _marks(rows: DataFrame) -> DataFrame:
    """Per row, without its text: key (a hash of conversation, role and text), its faults and the turn it is first seen in."""
    spaces = F.lit(" \t\n\x0b\x0c\r")
    text = F.rtrim("text", spaces)
    marks = rows.select(*ORDER, F.substring("role", 1, 1).alias("initial"), (text == "").alias("blank"),
                        (~F.substring(text, -1, 1).isin(".", "!", "?")).alias("truncated"))
    first = marks.groupBy("key").agg(F.min(F.coalesce("turn", F.lit(BEFORE))).alias("first"), F.count("*").alias("n")).where("n > 1")
    return marks.join(first.drop("n"), "key", "left").withColumn("again", F.coalesce("turn", F.lit(BEFORE)) > F.col("first")).drop("first")


def _faults(rows: DataFrame) -> DataFrame:
    """The summaries of runs of up to BLOCK rows, in order: counts, turns, outer roles, and the table of lightest edits."""
    kind = rows.schema["conv_id"].dataType.simpleString()

    def records(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in batches:
            yield from zip(*(c.to_pylist() for c in batch.columns))

    def summary(block: list[tuple], before: tuple | None, starts: list[int]) -> dict:
        out = dict.fromkeys(COUNTS, 0) | {"gap_turns": 0, "first_turn": None, "last_turn": None}
        out |= {"first_role": block[0][3], "last_role": block[-1][3]}
        steps, turns = [], [r[1] for r in block if r[1] is not None]
        if turns:
            out |= {"gap_turns": len(set(turns)), "first_turn": turns[0], "last_turn": turns[-1]}
        for k, (_, turn, key, initial, blank, truncated, again) in enumerate(block):
            previous = block[k - 1] if k else before
            repeated = again or (previous is not None and previous[1:3] == (turn, key))
            fault = "blank" if blank else "duplicate" if repeated else "truncated" if truncated else None
            if fault:
                out[fault] += 1
            if k:
                out["illegal"] += previous[3] + initial not in LEGAL
            steps.append(row_edits(initial, fault in ("blank", "duplicate"), fault == "truncated"))
        out["edits"] = [{"start": a, "end": b, "cost": cost, "audit": audit}
                        for a in starts for b, (cost, audit) in lightest(steps, a, set()).items()]
        return out

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        made, part = [], TaskContext.get().partitionId()
        for n, (conversation, own) in enumerate(groupby(records(batches), key=lambda r: r[0])):
            before, k = None, 0
            while block := list(islice(own, BLOCK)):
                starts = [START] if n and not k else list(AFTER)  # the first rows of a task may go on from another's
                made.append({"conv_id": conversation, "part": part, "place": k} | summary(block, before, starts))
                before, k = block[-1], k + 1
                if len(made) == 1000:
                    yield pa.RecordBatch.from_pylist(made, schema)
                    made = []
        yield pa.RecordBatch.from_pylist(made, schema)

    edits = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32()), ("cost", pa.int64()), ("audit", pa.string())]))
    schema = pa.schema([("conv_id", _arrow_type(kind)), ("part", pa.int32()), ("place", pa.int64()), *((c, pa.int64()) for c in COUNTS),
                        *((c, pa.int64()) for c in ("gap_turns", "first_turn", "last_turn")),
                        ("first_role", pa.string()), ("last_role", pa.string()), ("edits", edits)])
    ordered = rows.repartitionByRange(*ORDER).sortWithinPartitions(*ORDER).select(
        "conv_id", "turn", "key", "initial", "blank", "truncated", "again")
    counts = ", ".join(f"{c} long" for c in [*COUNTS, "gap_turns", "first_turn", "last_turn"])
    return ordered.mapInArrow(run, f"conv_id {kind}, part int, place long, {counts}, first_role string, last_role string, "
                                   "edits array<struct<start:int,end:int,cost:long,audit:string>>")


def _arrow_type(kind: str) -> pa.DataType:
    return pa.string() if kind == "string" else pa.int32() if kind == "int" else pa.int64()


def prepared(conversations: DataFrame) -> DataFrame:
    """The rows with NULL roles and texts as one space, ``head`` and ``key`` (a hash of conversation, role and text)."""
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit(" ")) for c in ("role", "text"))
    rows = conversations.select("conv_id", F.col("turn").cast("long").alias("turn"), role.alias("role"), text.alias("text"))
    name = F.concat_ws(":", F.coalesce(F.col("conv_id").cast("string"), F.lit("none")), F.length("role"), "role", "text")
    return rows.withColumn("head", F.substring("text", 1, 32)).withColumn("key", F.unhex(F.md5(name)))


def plan_repairs(conversations: DataFrame) -> DataFrame:
    """Per conversation: gaps in its turns, rows by their first fault, neighbours out of order, and the cheapest repair.

    Columns conv_id, gaps, blank, duplicate, truncated, illegal, cost and audit.
    """
    kind = conversations.schema["conv_id"].dataType.simpleString()
    schema = pa.schema([("conv_id", _arrow_type(kind)), ("gaps", pa.int64()), *((c, pa.int64()) for c in COUNTS), ("cost", pa.int64()),
                        ("audit", pa.string())])

    def whole(blocks: list[dict]) -> dict:
        out = {c: sum(b[c] for b in blocks) for c in COUNTS} | {"conv_id": blocks[0]["conv_id"]}
        out["illegal"] += sum(a["last_role"] + b["first_role"] not in LEGAL for a, b in zip(blocks, blocks[1:]))
        turns = [b for b in blocks if b["gap_turns"]]
        shared = sum(a["last_turn"] == b["first_turn"] for a, b in zip(turns, turns[1:]))
        out["gaps"] = turns[-1]["last_turn"] - turns[0]["first_turn"] + 1 - sum(b["gap_turns"] for b in turns) + shared if turns else 0
        steps: list[Step] = []
        for b in blocks:
            steps.append({})
            for e in b["edits"]:
                steps[-1].setdefault(e["start"], []).append((e["end"], e["cost"], e["audit"]))
        found = lightest(steps, START, {START, PAIR})
        out["cost"], out["audit"] = min(found[at] for at in (START, PAIR) if at in found)
        return out

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        made = []
        for _, blocks in groupby((r for b in batches for r in b.to_pylist()), key=lambda r: r["conv_id"]):
            made.append(whole(list(blocks)))
            if len(made) == 1000:
                yield pa.RecordBatch.from_pylist(made, schema)
                made = []
        yield pa.RecordBatch.from_pylist(made, schema)

    blocks = materialize(_faults(_marks(prepared(conversations))))
    return blocks.repartition("conv_id").sortWithinPartitions("conv_id", "part", "place").mapInArrow(
        run, f"conv_id {kind}, gaps long, {', '.join(f'{c} long' for c in COUNTS)}, cost long, audit string")


def repair(conversations: DataFrame, plans: DataFrame) -> DataFrame:
    """The repaired turns (conv_id, place, role, text), place from 0; a conversation's turns are adjacent and in order."""
    kind = conversations.schema["conv_id"].dataType.simpleString()
    names = ["conv_id", "place", "role", "text"]
    schema = pa.schema([("conv_id", _arrow_type(kind)), ("place", pa.int64()), ("role", pa.string()), ("text", pa.string())])

    def edited(rows: Iterator[tuple]) -> Iterator[tuple]:
        """Turns of conversations whose audit comes before their rows."""
        for conversation, own in groupby(rows, key=lambda r: r[0]):
            at, place = START, 0
            for letter in next(own)[1]:
                role, text = (None, "") if letter == "I" else next(own)[2:]
                if letter != "D":
                    role = role if letter == "K" else NEXT[at]
                    yield conversation, place, role, text
                    at, place = AFTER[at][role[0]], place + 1

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        turns = edited(r for b in batches for part in small_batches(iter([b]), 3) for r in zip(*(c.to_pylist() for c in part.columns)))
        while some := list(islice(turns, 500)):
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*some), schema)], names)

    none = F.lit(None)
    rows = prepared(conversations).withColumn("audit", none.cast("string")).withColumn("is_row", F.lit(True))
    first = plans.select("conv_id", none.cast("long").alias("turn"), none.cast("string").alias("role"), none.cast("string").alias("text"),
                         none.cast("string").alias("head"), none.cast("binary").alias("key"), "audit", F.lit(False).alias("is_row"))
    return rows.unionByName(first).repartition("conv_id").sortWithinPartitions("conv_id", "is_row", *ORDER[1:]).select(
        "conv_id", "audit", "role", "text").mapInArrow(run, f"conv_id {kind}, place long, role string, text string")


def digests(repaired: DataFrame) -> DataFrame:
    """(conv_id, repaired_sha256): a digest of each conversation's ``role:text`` lines, for the result of ``repair``."""
    kind = repaired.schema["conv_id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, found, digest = [], [], None
        for batch in batches:
            for conversation, place, role, text in zip(*(c.to_pylist() for c in batch.columns)):
                if not place:
                    if digest:
                        found.append(digest.hexdigest())
                    digest = hashlib.sha256()
                    ids.append(conversation)
                digest.update(f"{chr(10) if place else ''}{role}:{text}".encode())
        yield pa.RecordBatch.from_arrays([pa.array(ids, _arrow_type(kind)), pa.array([*found, digest.hexdigest()] if digest else [], pa.string())],
                                         ["conv_id", "repaired_sha256"])

    return repaired.mapInArrow(run, f"conv_id {kind}, repaired_sha256 string")
