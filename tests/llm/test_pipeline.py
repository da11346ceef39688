"""The corpus pipeline from raw documents to tokens on a small folder."""

import random

import corpus_pipeline


def test_all_stages_take_effect(spark, tmp_path):
    random.seed(5)
    words = [a + b for a in ("lor", "ips", "dol", "am", "con", "ad", "sed", "ei") for b in ("em", "um", "or", "it", "et", "is")]

    def text(n=60):
        return " ".join(random.choices(words, k=n)) + "."

    # invented prose, shouted junk, a near copy, a leaked test item and odd rows
    good, junk = [text() for _ in range(150)], [text().upper().replace(" ", "!! ") for _ in range(150)]
    item, copied = text(30), 10
    rows = [(i, t) for i, t in enumerate(good)] + [(1000 + i, t) for i, t in enumerate(junk)]
    rows += [(2000, good[copied] + " more"), (2001, f"{text()} {item} {text()}"), (2002, None), (2003, "")]
    docs = spark.createDataFrame([(i, t, "en", f"site{i % 7}", len(t or ""), "own") for i, t in rows],
                                 "doc_id long, text string, lang string, source string, n_chars long, label string")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(i, int(i < 1000), 0) for i, _ in rows if i < 2000], "doc_id long, quality int, toxic int").write.parquet(
        f"{tmp_path}/labels.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    out = {r["doc_id"]: r for r in corpus_pipeline.run(spark, str(tmp_path)).collect()}
    assert not {2000, 2001} & set(out) and sum(i >= 1000 for i in out if i < 2000) < 5
    assert len([i for i in out if i < 1000]) > 145 and all(out[i]["tokens"] for i in out if i < 1000)
