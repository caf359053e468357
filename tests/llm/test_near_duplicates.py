"""SimHash groups against a comparison of all pairs."""

import random

import pytest
import xxhash

from dosewise.llm.simhash import BKTree, fingerprint, keep_one_of_each_group, near_duplicate_groups, shard_links


def plain_fingerprint(text, size=3):
    words = bytes(c + 32 if 65 <= c <= 90 else c for c in (text or "").encode()).split()
    runs = [b" ".join(words[i:i + size]) for i in range(max(1, len(words) - size + 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(run, 42) for run in runs]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def plain_groups(marks, radius=3):
    """marks: list of (id, fingerprint). Smallest id reachable for each place."""
    group = list(range(len(marks)))
    changed = True
    while changed:
        changed = False
        for i, (_, a) in enumerate(marks):
            for j, (_, b) in enumerate(marks):
                if (a ^ b).bit_count() <= radius and group[i] > group[j]:
                    group[i], changed = group[j], True
    return [min(marks[j][0] for j in range(len(marks)) if group[j] == group[i]) for i in range(len(marks))]


@pytest.fixture(scope="module")
def texts():
    """Made-up word salads with copies, edits, odd white space and empty texts."""
    rng = random.Random(5)
    words = ["alpha", "Beta", "gamma", "délta", "eps,", "zeta.", "eta"]
    base = [" ".join(rng.choices(words, k=rng.choice([1, 2, 3, 30, 400]))) for _ in range(40)]
    edits = []
    for text in base:
        parts = text.split(" ")
        parts[rng.randrange(len(parts))] = "edited"
        edits.append(" ".join(parts))
    return base + edits + base[:5] + [None, "", " \t\n", "x y z", "A" * 50_000]


def test_fingerprint_equals_plain_count(texts):
    assert [fingerprint(t) for t in texts] == [plain_fingerprint(t) for t in texts]


def test_tree_finds_what_a_scan_finds():
    rng = random.Random(1)
    values = list({rng.getrandbits(8) | rng.getrandbits(4) << 40 for _ in range(300)})
    tree = BKTree()
    for value in values:
        tree.add(value)
    for value in values[:50]:
        assert sorted(tree.values[i] for i in tree.near(value, 3)) == sorted(v for v in values if (v ^ value).bit_count() <= 3)
    assert len(shard_links(values, 3)) < len(values)


def test_groups_equal_all_pairs(spark, texts):
    rows = [(i * 7 % 101, text, "src") for i, text in enumerate(texts)]
    found = near_duplicate_groups(spark.createDataFrame(rows, "doc_id long, text string, fp string")).collect()
    expected = plain_groups([(i, plain_fingerprint(text)) for i, text, _ in rows])
    assert {(r.doc_id, r.fp % 2**64, r.component_id) for r in found} == \
        {(i, plain_fingerprint(text), c) for (i, text, _), c in zip(rows, expected)}
    assert len(found) == len(rows)


def test_chain_of_links_is_one_group(spark):
    from dosewise.llm.components import connected_components

    links = [(i + 1, i) for i in range(0, 60)] + [(100, 103), (103, 101), (7, 7)]
    found = {(r.node, r.root) for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {(i, 0) for i in range(1, 61)} | {(103, 100), (101, 100)}


def test_one_document_of_each_group_stays(spark, texts):
    rows = [(i, text, "en") for i, text in enumerate(texts)] + [(0, texts[0], "en"), (0, texts[0], "en")]
    documents = spark.createDataFrame(rows, "doc_id long, text string, _rows string")
    kept = keep_one_of_each_group(documents)
    assert kept.columns == documents.columns
    groups = plain_groups([(i, plain_fingerprint(text)) for i, text, _ in rows])
    assert sorted(r.doc_id for r in kept.collect()) == sorted(set(groups))


def test_rows_with_one_id_or_none_are_told_apart(spark):
    """Made-up texts: unrelated ones without id or under one id stay, their copies leave."""
    rng = random.Random(3)
    texts = [" ".join(str(rng.random()) for _ in range(30)) for _ in range(12)]
    kept = [(None, text) for text in texts[:5]] + [(7, text) for text in texts[5:9]] + [(i, texts[i]) for i in (9, 10, 11)]
    copies = [(None, texts[0]), (None, texts[0]), (None, texts[9]), (7, texts[5]), (8, texts[6]), (12, texts[10])]
    documents = spark.createDataFrame(kept + copies, "doc_id long, text string")
    found = [tuple(r) for r in keep_one_of_each_group(documents).collect()]
    assert sorted(found, key=str) == sorted(kept, key=str)


def test_empty_table(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert near_duplicate_groups(empty).count() == 0
    assert keep_one_of_each_group(empty).count() == 0
