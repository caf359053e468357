"""Token files give back exactly what the tokenizer gives for whole texts."""

import json
import os
import random
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from dosewise.llm.token_files import WordEncoder, compress, decode_range, expand, read_token_files, write_token_files


def test_compress_and_expand_are_exact():
    rng = np.random.default_rng(1)
    for ids in (np.zeros(1000), rng.integers(0, 3, 5000), rng.integers(0, 50, 20_000), np.arange(9), np.zeros(0), np.zeros(1),
                np.tile([1, 2, 3, 1, 2], 700)):
        ids = ids.astype(np.uint32)
        rules, expansions, left = compress(ids, 60)
        assert np.array_equal(expand(left, rules, 60), ids)
        block = {"first_symbol": 60, "rules": rules.tobytes(), "expansions": expansions.tobytes(), "symbols": left.tobytes()}
        for _ in range(20):
            a, b = sorted(rng.integers(0, len(ids) + 1, 2))
            assert np.array_equal(decode_range(block, a, b), ids[a:b])
    assert len(compress(np.tile([1, 2, 3, 4], 5000).astype(np.uint32), 60)[2]) < 2000


def test_rare_pairs_are_not_sorted(monkeypatch):
    """Among ids with hardly a repeated pair, only positions that may hold the frequent one are counted exactly."""
    ids = np.random.default_rng(2).integers(0, 40_000, 100_000).astype(np.uint32)
    ids[::10], ids[1::10] = 50_000, 50_001
    sorted_sizes, unique = [], np.unique
    monkeypatch.setattr(np, "unique", lambda values, **options: sorted_sizes.append(len(values)) or unique(values, **options))
    rules, _, left = compress(ids, 60_000)
    assert [50_000, 50_001] in rules.tolist() and np.array_equal(expand(left, rules, 60_000), ids)
    assert max(sorted_sizes, default=0) < len(ids) // 5


@pytest.fixture(scope="module")
def tokenizer_file():
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("no vocabulary files")
    return os.path.join(folder, "word_bpe_49k.json")


def test_files_hold_whole_texts(spark, tokenizer_file, scratch):
    """Made-up texts with odd white space, accents, joined marks and an end marker."""
    rng = random.Random(4)
    pieces = ["The", "it's", "Öĺ", " ́x", "\x1c", " ", " y", "<|endoftext|>", "12345", "naïve,", "\n", "σΣ ", "😀", "a" * 300]
    texts = [" ".join(rng.choices(pieces, k=rng.randrange(0, 60))) for _ in range(150)] + [None, "", " ", "word " * 30_000]
    rows = [(i * 37 % 1000, text, 1) for i, text in enumerate(texts)] + [(5000, "twice", 1), (5000, "twice", 1), (None, "no id", 1)]
    write_token_files(spark.createDataFrame(rows, "doc_id long, text string, shard int"), scratch + "/t", tokenizer_file, block_ids=4000)
    found = read_token_files(spark, scratch + "/t").orderBy("start").collect()
    plain, start = Tokenizer.from_file(tokenizer_file), 0
    assert len(found) == len(rows)
    for row, (i, text, _) in zip(found, sorted(rows, key=lambda r: (r[0] is not None, r[0], r[1] or ""))):
        ids = np.array(plain.encode(text or "", add_special_tokens=False).ids + [1], "<u4").tobytes()
        assert (row.doc_id, row.start, row.n_tokens, row.ids_crc32) == (i, start, len(ids) // 4, zlib.crc32(ids))
        assert bytes(row.ids) == ids
        start += row.n_tokens


@pytest.mark.parametrize("lower_case", [True, False])
def test_pieces_give_the_ids_of_whole_texts(tokenizer_file, scratch, lower_case):
    """Made-up texts of letters, signs and borders in any order, also for a tokenizer that keeps capitals."""
    if not lower_case:
        with open(tokenizer_file, encoding="utf-8") as file:
            rules = json.load(file)
        rules["normalizer"] = None
        tokenizer_file = f"{scratch}/capitals.json"
        with open(tokenizer_file, "w", encoding="utf-8") as file:
            json.dump(rules, file)
    rng, plain, encoder = random.Random(5), Tokenizer.from_file(tokenizer_file), WordEncoder(tokenizer_file)
    signs = [*"aAbZ09 '\t\n!?.,<|>_-sSéÉßÞÿ×÷İſµªΣς中½😀\x00\x1c\x7f\x85\xa0\u0301", "'s", "'LL", "<|endoftext|>", "<|EndOfText|>"]
    texts = ["".join(rng.choices(signs if i % 2 else signs[:28], k=rng.randrange(40))) for i in range(4000)]
    for start in range(0, len(texts), 700):
        part = texts[start:start + 700]
        assert [ids.tolist() for ids in encoder.encode(part)] == [plain.encode(text, add_special_tokens=False).ids for text in part]


def test_words_share_their_pieces(tokenizer_file):
    encoder = WordEncoder(tokenizer_file)
    encoder.encode(["Word word, (WORD) word. 12 21", "été ÉTÉ, 2112"])
    assert set(encoder.places) == {b" ", b"word", b",", b"(", b")", b".", b"1", b"2", "été".encode()}


def test_empty_table(spark, tokenizer_file, scratch):
    write_token_files(spark.createDataFrame([], "doc_id long, text string"), scratch + "/t", tokenizer_file)
    assert read_token_files(spark, scratch + "/t").count() == 0
