"""What the ready-made queries derive from the operators' results: digests, limits and flags."""

import hashlib

import pytest

from dosewise.llm import queries

PASSAGE = "one two three four five six seven eight nine ten"


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Documents and benchmark items made up for the test."""
    path = str(tmp_path_factory.mktemp("texts"))
    documents = [(1, f"so {PASSAGE} eleven"), (2, None), (3, "a " * 511 + "a"), (4, "a " * 512 + "a"), (5, "write to me@example.org or 10.0.0.1"),
                 (6, f"so {PASSAGE} eleven")]
    spark.createDataFrame(documents, "doc_id long, text string").write.parquet(f"{path}/documents.parquet")
    items = [(10, PASSAGE), (9, "eleven"), (8, "absent")]
    spark.createDataFrame(items, "item_id long, text string").write.parquet(f"{path}/benchmark.parquet")
    return path


def by_id(df):
    return {row.doc_id: row for row in df.collect()}


def test_token_counts_mark_long_documents(spark, folder):
    got = by_id(queries.token_counts(spark, folder))
    assert {i: (r.n_bytes, r.n_tokens, r.over_limit) for i, r in got.items() if i in (2, 3, 4)} == {
        2: (0, 0, False), 3: (1023, 512, False), 4: (1025, 513, True)}


def test_leaks_name_their_items(spark, folder):
    got = by_id(queries.benchmark_leaks(spark, folder))
    assert (got[1].n_words, got[1].n_hit, got[1].n_items, got[1].contaminated) == (12, 11, 2, True)
    assert got[1].items_sha256 == sha("10,9")
    assert (got[2].n_words, got[2].n_hit, got[2].contaminated, got[2].items_sha256) == (0, 0, False, sha(""))


def test_fingerprints_are_sixteen_hex_digits(spark, folder):
    got = by_id(queries.near_duplicates(spark, folder))
    assert got[2].fingerprint == "0" * 16
    assert got[1].fingerprint == got[6].fingerprint and len(got[1].fingerprint) == 16
    assert got[1].component_id == got[6].component_id == 1


def test_personal_data_digest_lists_fixed_kinds_in_order(spark, folder):
    got = by_id(queries.personal_data(spark, folder))
    assert (got[5].n_email, got[5].n_ip, got[5].n_card, got[5].n_phone) == (1, 1, 0, 0)
    assert got[5].base_sha256 == sha("email:9:23,ip:27:35") and got[2].base_sha256 == sha("")


def test_ranked_documents(spark, folder):
    rows = queries.ranked_documents(spark, folder).collect()
    assert sorted((r.item_id, r.rank, r.doc_id) for r in rows) == [(9, 1, 1), (9, 2, 6), (10, 1, 1), (10, 2, 6)]
    assert all(r.score > 0 for r in rows)
