import numpy as np
from pyspark.sql import functions as F

from cartwise.llm import language

SENTENCES = {
    "en": "the quick brown fox jumps over the lazy dog while the other animals are watching from the hill",
    "de": "der schnelle braune Fuchs springt über den faulen Hund während die anderen Tiere vom Hügel aus zuschauen",
    "ru": "быстрая лиса прыгает через ленивую собаку пока другие звери смотрят на это с холма",
}
SCHEMA = "doc_id long, text string, lang string, score string, spans int"


def best_score(scores, switch):
    value = scores[0]
    for own in scores[1:]:
        value = np.maximum(value, value.max() - switch) + own
    return value.max()


def test_labels_are_the_best_ones():
    rng = np.random.default_rng(1)
    for _ in range(30):
        at = np.concatenate([[0], np.cumsum(rng.integers(0, 300, 6))])
        scores = rng.normal(size=(at[-1], 3))
        labels = language.best_labels(scores, at, 2.5)
        for a, b in zip(at, at[1:]):
            if b > a:
                own = scores[np.arange(a, b), labels[a:b]].sum() - 2.5 * np.count_nonzero(np.diff(labels[a:b]))
                assert abs(own - best_score(scores[a:b], 2.5)) < 1e-6


def labelled(spark, texts):
    rng = np.random.default_rng(2)
    known = [(i, " ".join(rng.choice(s.split(), 12)), k, None, None) for k, s in SENTENCES.items() for i in range(40)]
    known += [(None, "x", "en", None, None), (900, None, "en", None, None), (901, "x", None, None, None)]
    model = language.fit_languages(spark.createDataFrame(known, SCHEMA))
    rows = [(i, t, "old", "old", 7) for i, t in enumerate(texts)]
    return language.label_languages(spark.createDataFrame(rows, SCHEMA), model).orderBy("doc_id").collect()


def test_mixed_texts_get_spans(spark):
    en, de, ru = SENTENCES.values()
    (row,) = labelled(spark, [f"{en}. {de}! {ru}, {en}"])
    spans = [(s["start"], s["end"], s["lang"]) for s in row["spans"]]
    assert [k for _, _, k in spans] == ["en", "de", "ru", "en"] and row["lang_pred"] == "en"
    assert [row["text"][a:b] for a, b, _ in spans] == [en, de, ru, en]
    assert row["lang"] == "old" and 0.4 < row["score"] < 0.6


def test_odd_texts(spark):
    en, _, ru = SENTENCES.values()
    rows = labelled(spark, [None, "", "12 + 3! ́", "日本語", ru[:4], (en + " ") * 20_000, "the" * 200_000, en.upper(), en, en])
    assert [r["lang_pred"] for r in rows[:3]] == ["und"] * 3 and all(r["score"] == 0 and not r["spans"] for r in rows[:3])
    assert rows[3]["lang_pred"] in SENTENCES and rows[4]["lang_pred"] == "ru"
    assert [r["lang_pred"] for r in rows[5:]] == ["en"] * 5 and len(rows[5]["spans"]) == 1 and rows[8][1:] == rows[9][1:]


def test_without_known_documents_nothing_is_determined(spark):
    none = spark.createDataFrame([], SCHEMA)
    model = language.fit_languages(none)
    out = language.label_languages(spark.createDataFrame([(1, "some text", "en", None, None)], SCHEMA), model).first()
    assert (out["lang_pred"], out["score"], out["spans"]) == ("und", 0.0, [])
    assert language.label_languages(none, model).count() == 0


def test_held_out_documents(spark, data_root):
    scored = language.document_languages(spark, f"{data_root}/sf0.01")
    truth = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet").where("lang is not null").select("doc_id", "lang")
    right = scored.where("held_out").join(truth, "doc_id").agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("double"))).first()[0]
    assert right > 0.98
