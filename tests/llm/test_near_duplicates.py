import random
import re

from cartwise.llm import decontaminate, line_dedup, similarity_join
from cartwise.llm.components import connected_components
from cartwise.llm.shingles import BYTES_AT_ONCE, word_hashes

random.seed(4)
VOCABULARY = [f"w{i}" for i in range(3000)]


def text(n):
    return " ".join(random.choices(VOCABULARY, k=n))


def shingles(t, n):
    words = re.findall(r"[^\x20\x09-\x0D]+", (t or "").translate({i: i + 32 for i in range(65, 91)}))
    return {tuple(words[i:i + n]) for i in range(max(1, len(words) - n + 1))} if words else set()


def groups(links, ids):
    above = {i: i for i in ids}

    def root(x):
        while above[x] != x:
            x = above[x]
        return x
    for a, b in links:
        a, b = root(a), root(b)
        above[max(a, b)] = min(a, b)
    return {i: root(i) for i in ids}


def test_groups_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(similarity_join, "BLOCK_DOCUMENTS", 8)  # families then take several blocks
    base, rows = [text(120) for _ in range(4)], [None, "", "  \n", "One two", "one TWO", "one two three", text(30_000)]
    for b in base:
        for _ in range(30):
            words = b.split()
            for _ in range(random.randint(0, 4)):
                words[random.randrange(len(words))] = random.choice(VOCABULARY)
            rows.append(" ".join(words))
    rows += rows[10:14]
    for n, percent in ((3, 90), (5, 80)):
        sets = [shingles(t, n) for t in rows]
        links = [(i, j) for i, a in enumerate(sets) for j, b in enumerate(sets[:i])
                 if a and b and 100 * len(a & b) >= percent * len(a | b)]
        wanted = groups(links, range(len(rows)))
        df = spark.createDataFrame(list(enumerate(rows)), "doc_id long, text string")
        got = {r["id"]: (r["n_shingles"], r["component"]) for r in similarity_join.linked_groups(df, n, percent).collect()}
        assert got == {i: (len(sets[i]), wanted[i]) for i in range(len(rows))}


def test_texts_that_share_an_id_keep_their_links(spark):
    pairs = [(text(100), text(100)) for _ in range(12)]
    rows = [(i, t) for i, p in enumerate(pairs) for t in p] + [(100 + 2 * i + k, p[k] + " more") for i, p in enumerate(pairs) for k in (0, 1)]
    out = similarity_join.linked_groups(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert len(out) == len(rows)
    assert all(r["component"] == (r["id"] if r["id"] < 100 else (r["id"] - 100) // 2) for r in out)


def test_long_words_stay_whole():
    long = ["ab" * (k * BYTES_AT_ONCE // 2) + end for k in (1, 2, 4, 5) for end in ("", "c")]
    hashes, at = word_hashes([*long, " ".join(["x", *long, "y"]), "x y"])
    assert list(at) == [*range(len(long) + 1), 2 * len(long) + 2, 2 * len(long) + 4]
    assert len(set(hashes[:len(long)])) == len(long)
    assert list(hashes[len(long):-2]) == [hashes[-2], *hashes[:len(long)], hashes[-1]]
    cut, _ = word_hashes([long[-1], "ab" * 50, long[0]], first=100)
    assert len(set(cut)) == 1


def test_one_document_of_each_group_stays(spark):
    a, b = text(50), text(50)
    df = spark.createDataFrame([(5, a, 1), (3, a, 2), (9, b, 3), (None, a, 4), (7, None, 5), (8, None, 6)],
                               "doc_id long, text string, component long")
    kept = similarity_join.keep_one_of_each_group(df)
    assert kept.columns == df.columns
    assert sorted(r["component"] for r in kept.collect()) == [2, 3, 4, 5, 6]
    assert similarity_join.keep_one_of_each_group(df.limit(0)).count() == 0


def test_components_of_a_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(10, 40)] + [(100, i) for i in range(101, 160)] + [(7, 7), (None, 3), (41, 40)]
    got = dict(connected_components(spark.createDataFrame(links, "a long, b long").repartition(7)).collect())
    assert got == {i: 10 for i in range(10, 42)} | {i: 100 for i in range(100, 160)}


def test_items_are_found_by_exact_containment(spark):
    items = [(i, text(random.randint(6, 90))) for i in range(40)] + [(90, "only three words"), (91, None), (92, " ")]
    docs = [(i, f"{text(random.randint(0, 3000))} {items[i % 43][1] or ''} {text(200)}") for i in range(60)]
    docs += [(200, None), (201, ""), (202, "Only THREE words"), (203, items[0][1])]
    schema = "{} long, text string"
    found = decontaminate.contained_items(spark.createDataFrame(docs, schema.format("doc_id")),
                                          spark.createDataFrame(items, schema.format("item_id")))
    wanted = set()
    for d, t in docs:
        for i, x in items:
            n = min(5, len((x or "").split()))
            if n and len(shingles(x, n) & shingles(t, n)) >= 0.8 * len(shingles(x, n)) and len((t or "").split()) >= n:
                wanted.add((d, i))
    assert {(r["doc_id"], r["item_id"]) for r in found.collect()} == wanted
    clean = decontaminate.remove_contaminated(spark.createDataFrame(docs, "doc_id long, text string"),
                                              spark.createDataFrame(items, "item_id long, text string"))
    assert {r["doc_id"] for r in clean.collect()} == {d for d, _ in docs} - {d for d, _ in wanted}


def test_short_items_are_found_in_long_documents(spark):
    items = [(i, text(3 + i % 9)) for i in range(270)]
    docs = [(i, f"{text(300)} {x} {text(300)}") for i, x in items]
    found = decontaminate.contained_items(spark.createDataFrame(docs, "doc_id long, text string"),
                                          spark.createDataFrame(items, "item_id long, text string")).collect()
    assert {(i, i) for i, _ in items} <= {(r["doc_id"], r["item_id"]) for r in found}
    assert all(r["containment"] >= 0.8 for r in found)


def test_boilerplate_stays_in_one_document(spark):
    line, rare = "All rights reserved by the publisher.", "Seen on a few sites only, so it stays."
    rows = [(i, f"s{i % 12}", f"own text number {i}\n {line}" + (f"\n{rare}" if i < 7 else "")) for i in range(40)]
    rows += [(50, None, line), (51, "s1", None), (None, "s1", line), (52, "s2", "short\nshort")]
    df = spark.createDataFrame(rows, "doc_id long, source string, text string")
    out = {r["doc_id"]: r for r in line_dedup.remove_boilerplate(df).collect()}
    assert line in out[0]["text"] and out[0]["lines_removed"] == 0
    assert all(line not in out[i]["text"] and out[i]["lines_removed"] == 1 for i in range(1, 40))
    assert all(rare in out[i]["text"] for i in range(7))
    assert out[50]["text"] == "" and out[51]["text"] is None and out[None]["text"] == line and out[52]["text"] == "short\nshort"
