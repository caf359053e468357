"""Token counts equal those of the tokenizer library."""

import os
import random

import pytest
from tokenizers import Tokenizer

from dosewise.llm.token_counts import TokenCounter, with_token_counts

FILE = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(FILE)


def expected(library, texts):
    return [len(e.ids) for e in library.encode_batch([t or "" for t in texts], add_special_tokens=False)]


# Texts made up for the test.
ODD = [None, "", " ", "\n\n  \t", "a", "aaaaaaaaaaaaa", "  two  spaces ", "it's we'll I'D 'tis", "x<|endoftext|>y", "<|endoftext|><|endoftext|>",
       " <|endoftext|> ", "<|endoftext", "über naïve 東京都 ​　x", "\x1c\x1d !\x1f", "՘a1⃁ ࢏", "🙂🙂 👨‍👩‍👧",
       "1234567890" * 20, "=" * 300 + "\r\n", "é\xa0\x85 end \n", "tab\tand\x0bform\x0cfeed"]


def test_odd_texts(library):
    assert TokenCounter(FILE).count(ODD) == expected(library, ODD)


def test_random_texts(library):
    rng = random.Random(5)
    letters = ["abcdefghij", "  \n\t\xa0 ", "'stremvd", "0123٣", "!?.,-<|>", "äößéñ", "日本語", "".join(chr(rng.randrange(1, 0xD7FF)) for _ in range(200))]
    texts = ["".join(rng.choice(rng.choice(letters)) for _ in range(rng.randrange(1, 120))) for _ in range(1500)]
    assert TokenCounter(FILE).count(texts) == expected(library, texts)


def test_very_long_word(library):
    rng = random.Random(6)
    text = "".join(rng.choice("abcdefghijklmnopqrstuvwxyz") for _ in range(60_000)) + " " + "na" * 30_000
    assert TokenCounter(FILE).count([text]) == expected(library, [text])


def test_table(spark, library):
    rows = [(i, t, "other") for i, t in enumerate([*ODD, "twice", "twice"])] + [(None, "no id", None)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, n_tokens string")
    got = {(r.doc_id, r.text): (r.n_bytes, r.n_tokens) for r in with_token_counts(documents, FILE).collect()}
    texts = [r[1] for r in rows]
    assert got == {(r[0], r[1]): (len((r[1] or "").encode()), n) for r, n in zip(rows, expected(library, texts))}
    assert with_token_counts(documents.where("false"), FILE).count() == 0
