"""Removed passages against a search for every string."""

import hashlib
import random

import numpy as np
import pytest

from dosewise.llm import repeated_passages
from dosewise.llm.repeated_passages import remove_repeats
from dosewise.llm.suffixes import equal_prefixes, suffix_array


def test_suffix_array_sorts_all_suffixes():
    rng = np.random.default_rng(0)
    for size in [*range(0, 12), 50, 300]:
        for letters in (1, 2, 5):
            text = rng.integers(0, letters, size)
            order = suffix_array(text)
            assert order.tolist() == sorted(range(size), key=lambda i: text[i:].tolist())
            run = equal_prefixes(text, order, 3)
            names = [tuple(text[i:i + 3]) if i + 3 <= size else i for i in order.tolist()]
            assert [a == b for a, b in zip(run, run[1:])] == [a == b for a, b in zip(names, names[1:])]


def plain_removal(rows, length=100):
    """rows in order of id; the bytes of each text covered by a string seen before."""
    seen, out = set(), {}
    for name, text in rows:
        raw = (text or "").encode()
        gone = np.zeros(len(raw), bool)
        for i in range(len(raw) - length + 1):
            if raw[i:i + length] in seen:
                gone[i:i + length] = True
            seen.add(raw[i:i + length])
        kept = bytes(b for b, g in zip(raw, gone) if not g)
        runs = sum(g and (i == 0 or not gone[i - 1]) for i, g in enumerate(gone))
        out[name] = (len(raw), int(gone.sum()), runs, hashlib.sha256(kept).hexdigest())
    return out


@pytest.mark.parametrize("crowded_rows", [repeated_passages.CROWDED_ROWS, 3])
def test_removal_equals_a_full_search(spark, monkeypatch, crowded_rows):
    """Made-up texts that share passages with different edges, edits, copies and long runs of one letter."""
    monkeypatch.setattr(repeated_passages, "CROWDED_ROWS", crowded_rows)
    rng = random.Random(6)

    def salad(count):
        return "".join(rng.choices("abcdefgh é\n", k=count))

    passages = [salad(rng.choice([60, 99, 100, 101, 130, 400, 900])) for _ in range(12)]
    texts = []
    for _ in range(90):
        parts = [rng.choice([salad(rng.randrange(0, 90)), rng.choice(passages), rng.choice(passages)[rng.randrange(40):]]) for _ in range(5)]
        texts.append("".join(parts))
    edited = [text[:len(text) // 2] + "#" + text[len(text) // 2:] for text in texts[:30]]
    texts += edited + texts[:10] + [None, "", "a" * 3000, "ab" * 700, "b" + "a" * 500, passages[0] * 3]
    rows = [(i, text, "x") for i, text in enumerate(texts)]
    found = remove_repeats(spark.createDataFrame(rng.sample(rows, len(rows)), "doc_id long, text string, start string").repartition(5))
    got = {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, r.kept_sha256) for r in found.collect()}
    expected = plain_removal([row[:2] for row in rows])
    assert {i: (got[i], e) for i, e in expected.items() if got[i] != e} == {}


def test_repeated_ids_and_empty_table(spark):
    """A made-up row that is repeated as a whole counts once."""
    text = "".join(random.Random(1).choices("abcdefghij", k=300))
    rows = [(1, text), (1, text), (2, text), (None, "short")]
    found = remove_repeats(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id or 0, r.n_removed) for r in found) == [(0, 0), (1, 0), (1, 0), (2, 300)]
    assert remove_repeats(spark.createDataFrame([], "doc_id long, text string")).count() == 0
