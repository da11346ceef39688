import hashlib
import random
from collections import defaultdict

import pytest

from cartwise.llm import conversations as cv

AFTER = {"": {"s": "s", "u": "u"}, "s": {"u": "u"}, "u": {"a": "a"}, "a": {"u": "u"}}
SCHEMA = "conv_id long, turn long, role string, text string, key string, place int"


def cheapest(rows):
    """(cost, audit, repaired turns) by trying every edit of every row in order."""
    def with_inserts(reached):
        for _ in AFTER:
            for at, (cost, audit, out) in list(reached.items()):
                role = "assistant" if at == "u" else "user"
                keep(reached, AFTER[at][role[0]], (cost + 3, audit + "I", (*out, (role, ""))))
        return reached

    def keep(reached, at, value):
        reached[at] = min(value, reached.get(at, value))

    reached = with_inserts({"": (0, "", ())})
    for role, text, fault in rows:
        after = {}
        for at, (cost, audit, out) in reached.items():
            keep(after, at, (cost + 4, audit + "D", out))
            if fault not in ("blank", "duplicate"):
                cost += 3 * (fault == "truncated")
                if role[:1] in AFTER[at]:
                    keep(after, AFTER[at][role[0]], (cost, audit + "K", (*out, (role, text))))
                other = "assistant" if at == "u" else "user"
                keep(after, AFTER[at][other[0]], (cost + 3, audit + "R", (*out, (other, text))))
        reached = with_inserts(after)
    return min(reached[at] for at in ("", "a") if at in reached)


def expected(rows):
    """All figures of one conversation's rows (turn, role, text)."""
    rows = sorted(((t, r or " ", " " if x is None else x) for t, r, x in rows), key=lambda r: (r[0] is not None, r[0] or 0, *r[1:]))
    turns, seen, marked = [t for t, _, _ in rows if t is not None], set(), []
    for _, role, text in rows:
        kept = text.strip(" \t\n\x0b\x0c\r")
        fault = "blank" if not kept else "duplicate" if (role, text) in seen else "truncated" if kept[-1] not in ".!?" else None
        seen.add((role, text))
        marked.append((role, text, fault))
    cost, audit, out = cheapest(marked)
    faults = [f for _, _, f in marked]
    return (max(turns) - min(turns) + 1 - len(set(turns)) if turns else 0, *(faults.count(f) for f in ("blank", "duplicate", "truncated")),
            sum(a[1][0] + b[1][0] not in ("su", "ua", "au") for a, b in zip(rows, rows[1:])), cost, audit,
            hashlib.sha256("\n".join(f"{r}:{x}" for r, x in out).encode()).hexdigest())


def repaired(spark, rows):
    df = spark.createDataFrame(rows, SCHEMA)
    plans = cv.materialize(cv.plan_repairs(df))
    digests = {r[0]: r[1] for r in cv.digests(cv.repair(df, plans)).collect()}
    none = hashlib.sha256(b"").hexdigest()
    return {r[0]: (*r[1:], digests.get(r[0], none)) for r in plans.collect()}


@pytest.mark.parametrize("block", [3, 256])
def test_repairs_equal_a_search_of_all_edits(spark, monkeypatch, block):
    monkeypatch.setattr(cv, "BLOCK", block)
    random.seed(block)
    # invented chat turns, many of them broken
    texts = ["yes.", "no", " \t", None, "", "why?", "Hm \n", "ok. \n"]
    rows = [(c, random.choice([None, *range(8)]), random.choice(["user", "assistant", "system", "robot", None]), random.choice(texts), "x", 1)
            for c in [None, *range(80)] for _ in range(random.choice([1, 2, 5, 14]))]
    own = defaultdict(list)
    for c, *row in rows:
        own[c].append(tuple(row[:3]))
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")  # conversations then lie across tasks
    try:
        assert repaired(spark, rows) == {c: expected(r) for c, r in own.items()}
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


def test_long_conversations_and_texts(spark):
    # invented turns: one conversation of 3000 rows, one text of a million characters
    rows = [(1, t, "assistant" if t % 2 else "user", f"line {t}.", None, None) for t in range(3000) if t != 1500]
    rows += [(2, 0, "user", "long " * 200_000, None, None), (2, 1, "assistant", "Yes.", None, None)]
    out = repaired(spark, rows)
    assert out[1][:6] == (1, 0, 0, 0, 1, 3) and out[1][6] == "K" * 1500 + "I" + "K" * 1499
    assert out[2][3:7] == (1, 0, 3, "KK")


def test_no_rows(spark):
    assert repaired(spark, []) == {}
