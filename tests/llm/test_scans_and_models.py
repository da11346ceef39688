import random
import re

import numpy as np
from pyspark.sql import functions as F

from cartwise.llm import quality, secrets, sharding, toxicity, url_filter, vector_dedup

random.seed(6)
ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)


def base_spans(text):
    text = text or ""
    found = [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if len(m[2]) >= 6]
    found += [(m.start(), 1, m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 20]
    return sorted(found + [(m.start(), 2, m.end()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24])


def test_secrets_equal_a_plain_search(spark):
    # invented credentials and fragments, put together at random
    parts = ["token", "secret: ", 'PASSWORD="', "api_key=", "AKIA", "ABCDEF0123456789", "deadbeef00", "🙂", "é", '"', " ", "=", ":",
             "\n", "abc", "9f" * 12]
    texts = ["".join(random.choices(parts, k=random.randint(0, 150))) for _ in range(200)] + [None, "", "token=abcdef" * 400]
    df = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, spans int")
    out = {r["doc_id"]: r for r in secrets.find_secrets(df).collect()}
    assert {i: [tuple(s) for s in r["base"]] for i, r in out.items()} == {i: base_spans(t) for i, t in enumerate(texts)}
    assert all(set(r["base"]) <= set(r["spans"]) for r in out.values())


def test_weak_parts_need_others_nearby(spark):
    # invented login, key and address
    login, key, far = "username: bob77", "token = abcdef123456", "x " * 300
    rows = [(1, f"{login} {key}"), (2, f"{login} {far} {key}"), (3, login), (3, login)]
    out = secrets.find_secrets(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r["doc_id"], len(r["base"]), len(r["spans"])) for r in out) == [(1, 1, 2), (2, 1, 1), (3, 0, 0), (3, 0, 0)]


def test_long_weak_parts_are_linked_at_their_end(spark):
    # invented address and key
    rows = [(n, f"https://files.example.com/{'x/' * n} token=abcdef123456") for n in (10, 400, 3000)]
    out = secrets.find_secrets(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert [(len(r["base"]), len(r["spans"])) for r in out] == [(1, 2)] * 3


def test_rules_and_templates_decide(spark):
    urls = ["https://WWW.Example.com/en/1?x=/fr/", "http://a.example.com/en/2", "ftp://example.com", "http://b.net/es/", "http://b.net/esx",
            None, "no address", "://x.com?/en", "http://notexample.com/en/5", "http://net/fr/9#z"]
    df = spark.createDataFrame([(i, u, "old") for i, u in enumerate(urls)], "page_id long, url string, host string")
    got = {r["page_id"]: (r["host"], r["path"], r["rule"], r["verdict"]) for r in url_filter.judge(df, url_filter.WEB_RULES).collect()}
    assert got[0] == ("www.example.com", "/en/1", "www.example.com/en/", "allow")
    assert got[1][2:] == ("example.com/en/", "block") and got[2] == ("example.com", "", None, "allow")
    assert got[3][2:] == ("net/es/", "block") and got[4][2] is None and got[5][:3] == ("", "", None) == got[6][:3]
    assert got[7][:3] == ("x.com", "", None) and got[8][2] == "com/" and got[9][2] == "net/fr/"
    pages = spark.createDataFrame([(f"http://s.org/{a}/{i}", None if i > 80 else int(a == "bad"))
                                   for a in ("bad", "good") for i in range(100)], "url string, label int")
    judged = url_filter.judge(pages, (), bad=F.col("label")).groupBy(F.col("url").contains("/bad/"), "verdict").count().collect()
    assert sorted(map(tuple, judged)) == [(False, "allow", 100), (True, "block", 100)]


def test_unseen_paths_follow_the_closest_labelled_level(spark):
    names = [a + b for a in "abcdefgh" for b in "klmnopqrst"]
    rows = [(f"http://s.org/{n}/{k}", int(k == "spam")) for n in names for k in ("spam", "news")]
    rows += [(f"http://bad.org/x/{n}", 1) for n in names] + [(f"http://good.org/x/{n}", 0) for n in names * 2]
    new = {"http://s.org/unseen/spam": "block", "http://s.org/unseen/news": "allow", "http://bad.org/y": "block",
           "http://bad.org/x/unseen/deeper": "block", "http://good.org/y": "allow", "http://new.org/": "allow"}
    pages = spark.createDataFrame(rows + [(u, None) for u in new], "url string, label int")
    judged = url_filter.judge(pages, (), bad=F.col("label")).where("label is null").collect()
    assert {r["url"]: r["verdict"] for r in judged} == new
    assert {r["url"]: r["template"] for r in judged}["http://s.org/unseen/spam"] == "s.org/*/spam"


def test_branches_may_part_deep_in_the_path(spark):
    pages = spark.createDataFrame([(f"http://s.org/a/b/c/d/{k}/{i}", None if i > 80 else int(k == "bad"))
                                   for k in ("bad", "good") for i in range(100)], "url string, label int")
    judged = url_filter.judge(pages, (), bad=F.col("label")).groupBy(F.col("url").contains("/bad/"), "verdict").count().collect()
    assert sorted(map(tuple, judged)) == [(False, "allow", 100), (True, "block", 100)]


def test_labelled_branches_stay_beside_many_others(spark):
    rows = [(f"http://s.org/{k}/{i}", int(k == "spam")) for k in ("spam", "blog") for i in range(71)]
    rows += [(f"http://s.org/{a}{b}", 0) for a in "abcdefg" for b in "klmnopqrst"] + [("http://s.org/spam/new", None), ("http://s.org/zz", None)]
    judged = url_filter.judge(spark.createDataFrame(rows, "url string, label int"), (), bad=F.col("label")).collect()
    assert all((r["verdict"] == "block") == ("/spam/" in r["url"]) for r in judged) and len(judged) == len(rows)


def test_rules_say_nothing_of_branches_beside_them(spark):
    pages = spark.createDataFrame([(f"http://a.net/{k}/{i}",) for k in ("es", "en") for i in range(50)] + [("http://a.net",)], "url string")
    judged = url_filter.judge(pages, (("net/es/", "block"),)).collect()
    assert all((r["verdict"] == "block") == ("/es/" in r["url"]) for r in judged)


def test_shards_are_even_and_gapless(spark):
    df = spark.createDataFrame([(i // 2, None) for i in range(1003)], "doc_id long, slot string")
    out = sharding.shuffle_into_shards(df, 7, [F.col("doc_id")], block_rows=60).toPandas()
    sizes = out.groupby("shard")["slot"].agg(["count", "min", "max", "nunique"])
    assert len(out) == 1003 and sizes["count"].max() - sizes["count"].min() <= 1 and list(sizes.index) == list(range(7))
    assert (sizes["min"] == 0).all() and (sizes["max"] == sizes["count"] - 1).all() and (sizes["nunique"] == sizes["count"]).all()
    assert sharding.shuffle_into_shards(df.limit(0), 7, [F.col("doc_id")]).count() == 0


def test_matrix_has_the_sums_and_means_of_a_shuffle():
    draws = np.array([sharding.communication_matrix([30, 50, 0], [27, 27, 26], s) for s in range(300)])
    assert (draws.sum(2) == [30, 50, 0]).all() and (draws.sum(1) == [27, 27, 26]).all()
    assert abs(draws[:, 0, 0].mean() - 30 * 27 / 80) < 0.5


def test_draws_follow_the_distribution_at_every_size():
    for good, bad, sample in ((6, 9, 5), (300, 50, 40), (10**12, 3 * 10**12, 20_000)):
        rng = np.random.default_rng(4)
        draws = np.array([sharding._hypergeometric(rng, good, bad, sample) for _ in range(4000)])
        p, n = good / (good + bad), good + bad
        spread = (sample * p * (1 - p) * (n - sample) / (n - 1)) ** 0.5
        assert abs(draws.mean() - sample * p) < 5 * spread / 4000 ** 0.5 and abs(draws.std() / spread - 1) < 0.06
        assert draws.min() >= max(0, sample - bad) and draws.max() <= min(good, sample)


def test_vector_groups_equal_brute_force(spark):
    rng = np.random.default_rng(2)
    v = [c + rng.normal(0, s, 24) for c in rng.normal(size=(12, 24)) for s in (0.02, 0.05, 0.1, 0.12) for _ in range(4)]
    v += [v[0], v[0], v[0] * 3]
    rows = [(i, x.tolist()) for i, x in enumerate(v)]
    odd = [(900, None), (901, [0.0] * 24), (902, [float("nan")] * 24), (903, [None] * 24), (904, [1.0, 2.0])]
    out = {r["id"]: (r["n_links"], r["component"]) for r in vector_dedup.near_vectors(
        spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")).collect()}
    assert all(out[i] == (0, i) for i, _ in odd)
    unit = np.array(v) / np.linalg.norm(v, axis=1, keepdims=True)
    near = unit @ unit.T >= 0.9
    wanted = near.sum() - len(v)
    assert 0.9 * wanted <= sum(out[i][0] for i in range(len(v))) <= wanted
    assert all(near[i, out[i][1]] or out[i][0] for i in range(len(v)))


def test_vectors_of_every_length_are_compared(spark):
    rng = np.random.default_rng(3)
    rows = [(10 * n + k, (c + rng.normal(0, 0.001, n)).tolist()) for n in (8, 24) for c in [rng.normal(size=n)] for k in range(4)]
    out = {r["id"]: (r["n_links"], r["component"]) for r in vector_dedup.near_vectors(
        spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()}
    assert out == {i: (3, i // 10 * 10) for i, _ in rows}


def labelled(spark, make, n=600):
    rows = [(i, make(i % 2), "en", i % 2) for i in range(n)]
    docs = spark.createDataFrame([(*r[:3], "own") for r in rows] + [(n + 1, None, None, None), (n + 2, "", "en", None)],
                                 "doc_id long, text string, lang string, label string")
    return docs, spark.createDataFrame([(r[0], r[3], r[3]) for r in rows], "doc_id long, quality int, toxic int")


def accuracy(scored, labels, label):
    rows = scored.join(labels, "doc_id").where("doc_id >= 400").collect()
    return sum((r["score"] >= 0.5) == (r[label] == 1) for r in rows) / len(rows)


def test_quality_on_held_out_rows(spark):
    words = [f"{a}{b}" for a in ("lor", "ips", "dol") for b in ("em", "um", "or", "it")]
    docs, labels = labelled(spark, lambda good: " ".join(
        random.choice(words) if good else random.choice(words).upper() + "!!" for _ in range(random.randint(5, 60))))
    scored = quality.score_quality(docs, quality.fit_quality(docs, labels.where("doc_id < 400")))
    assert accuracy(scored, labels, "quality") > 0.95
    assert scored.where("score between 0 and 1").count() == docs.count()


def test_toxicity_on_held_out_rows(spark):
    words, insults = [f"w{i}" for i in range(300)], ["clod", "oaf", "dolt"]  # mild insults stand for toxic words
    docs, labels = labelled(spark, lambda bad: " ".join(
        random.choices(words, k=random.randint(5, 80)) + ([random.choice(insults)] if bad else []) + random.choices(words, k=5)))
    network, thresholds = toxicity.fit_toxicity(docs, labels.where("doc_id < 400"))
    scored = toxicity.score_toxicity(docs, network, thresholds)
    assert accuracy(scored, labels, "toxic") > 0.95
    assert scored.where("score between 0 and 1 and flagged is not null").count() == docs.count()


def test_no_labelled_rows_give_one_score(spark):
    docs, labels = labelled(spark, lambda _: "some text", n=4)
    none = labels.limit(0)
    assert len({r["score"] for r in quality.score_quality(docs, quality.fit_quality(docs, none)).collect()}) == 1
    assert len({r["score"] for r in toxicity.score_toxicity(docs, *toxicity.fit_toxicity(docs, none)).collect()}) == 1


def test_toxicity_learns_from_every_labelled_row(spark, monkeypatch):
    # made-up texts; mild insults stand for toxic words, and only very long texts hold one
    docs, labels = labelled(spark, lambda bad: f"{'w1 w2 w3 ' * 7000} clod {'w4 ' * 9}" if bad else "w1 w2 w3 w4 " * 5, n=120)
    network, _ = toxicity.fit_toxicity(docs, labels)
    assert network.score_texts(["w1 clod w4"])[0] > 0.5 > network.score_texts(["w1 w2 w4"])[0]
    # rows of several parts give one network
    monkeypatch.setattr(toxicity, "PART_ROWS", 150)
    docs, labels = labelled(spark, lambda bad: " ".join(random.choices(["w1", "w2", "w3"], k=20) + ["oaf"] * bad))
    network, thresholds = toxicity.fit_toxicity(docs, labels.where("doc_id < 400"))
    assert accuracy(toxicity.score_toxicity(docs, network, thresholds), labels, "toxic") > 0.95
