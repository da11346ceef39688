import os
import random

import pytest
from tokenizers import Tokenizer

from cartwise.llm import bpe

# invented texts: special tokens, odd white space, long words, letters whose lower case depends on context
TEXTS = ["Hello  World's end", "", None, "ΑΣ ΟΔΟΣ σ", "a\x1cb\x1f c\x85d", "<|endoftext|>x<|startoftext|> <|EndOfText|>", "the" * 3000,
         "日本語 🙂 İstanbul 12ab³", "don'T we'LL 's", "zxqvjk wjalrxu qqqq", "é ́x", "a,b;;c!!! ...", "\x00\x01 z"]


@pytest.fixture(scope="module")
def reference():
    t = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], bpe.VOCABULARY_FILE))
    t.no_truncation()
    t.no_padding()
    return t


def test_ids_and_decoded_text_equal_the_library(spark, reference):
    df = spark.createDataFrame([(i, t, "kept") for i, t in enumerate(TEXTS)], "doc_id long, text string, tokens string")
    vocabulary = bpe.read_vocabulary()
    rows = bpe.decode(bpe.encode(df, vocabulary), vocabulary).collect()
    assert len(rows) == len(TEXTS)
    for row in rows:
        ids = reference.encode(TEXTS[row["doc_id"]] or "", add_special_tokens=False).ids
        assert row["tokens"] == ids
        assert row["decoded"] == reference.decode(ids, skip_special_tokens=False)
    assert bpe.encode_and_decode(df, vocabulary).collect() == rows


def test_words_of_every_length_are_exact(reference):
    v = bpe.Vocabulary(bpe.read_vocabulary())
    random.seed(8)
    parts = ["th", "e", "ing", "un", "str", "q", "zz", "ous", "x", "lower", "believ", "able", "ä", "'s", "7"]
    texts = ["".join(random.choices(parts, k=n)) for n in range(1, 40) for _ in range(30)]
    tokens = v.encode([*texts, " ".join(texts)]).to_pylist()
    assert tokens == [reference.encode(t, add_special_tokens=False).ids for t in [*texts, " ".join(texts)]]
    assert v.encode(texts[::-1]).to_pylist() == tokens[-2::-1]  # from memory


def test_empty_table(spark):
    df = spark.createDataFrame([], "doc_id long, text string")
    assert bpe.encode(df, bpe.read_vocabulary()).count() == 0
