"""Source budgets against a plain loop, and what the mix takes."""

import re
from collections import defaultdict

import pytest

from dosewise.llm.mixing import mix_amounts, mix_documents, source_targets

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def plain_targets(sizes, weights=(3, 1, 2), share=1.5, most=2):
    names = sorted((s for s in sizes if s is not None), key=lambda s: s.encode()) + [None] * (None in sizes)
    weight = {s: weights[i % 3] for i, s in enumerate(names)}
    left, open_names, target = share * sum(sizes.values()), set(names), {}
    while open_names:
        level = left / sum(weight[s] for s in open_names)
        full = {s for s in open_names if level * weight[s] > most * sizes[s]}
        if not full:
            return target | {s: level * weight[s] for s in open_names}
        target |= {s: most * sizes[s] for s in full}
        left -= sum(most * sizes[s] for s in full)
        open_names -= full
    return target


@pytest.fixture(scope="module")
def rows():
    """Made-up texts: one source holds most words, others are small, blank or unnamed."""
    out = [(i, "w " * (i % 40), ["big", "big", "big", "Ä", "b", None, "tiny"][i % 7], "x") for i in range(700)]
    return out + [(900, None, "b", "x"), (901, " \n", "blank", "x"), (1003, "same row", "tiny", "x"), (1003, "same row", "tiny", "x"),
                  (None, "no id", "tiny", None), (902, "long " * 30_000, "big", "x")]


def test_amounts_follow_the_budgets(spark, rows):
    documents = spark.createDataFrame(rows, "doc_id long, text string, source string, target string")
    sizes = defaultdict(int)
    for _, text, source, _ in rows:
        sizes[source] += len(WORD.findall(text or ""))
    targets = plain_targets(sizes)
    sources = defaultdict(set)
    for i, text, source, _ in rows:
        sources[i].add(source)
    found = mix_amounts(documents).collect()
    assert len(found) == len(rows)
    taken = defaultdict(int)
    for row in found:
        (source,) = sources[row.doc_id]
        assert row.source_size == sizes[source] and row.target == pytest.approx(targets[source])
        assert 0 <= row.taken <= 2 * row.size
        taken[source] += row.taken
    assert all(abs(taken[s] - targets[s]) <= 3 for s in sizes)
    assert sorted(map(str, found)) == sorted(map(str, mix_amounts(documents.repartition(7)).collect()))


def test_mixed_documents_hold_the_words_taken(spark, rows):
    documents = spark.createDataFrame(rows, "doc_id long, text string, source string, name string")
    amounts, words = defaultdict(int), defaultdict(int)
    for row in mix_amounts(documents).collect():
        amounts[row.doc_id] += row.taken
    mixed = mix_documents(documents)
    assert mixed.columns == documents.columns
    for row in mixed.collect():
        words[row.doc_id] += len(WORD.findall(row.text))
    assert dict(words) == {i: n for i, n in amounts.items() if n}


@pytest.mark.parametrize("sizes", [
    {f"s{i:02}": 1000 for i in range(20)},
    {f"s{i:02}": 9500 if i == 0 else 1000 for i in range(20)},
    {f"s{i:02}": 100 * i for i in range(20)} | {None: 1000},
], ids=["equal", "one large", "growing"])
def test_targets_use_the_whole_budget(spark, sizes):
    totals = spark.createDataFrame(list(sizes.items()), "source string, source_size long")
    found = {r.source: r.target for r in source_targets(totals).collect()}
    assert found == pytest.approx(plain_targets(sizes))
    assert sum(found.values()) == pytest.approx(1.5 * sum(sizes.values()))


def test_empty_table(spark):
    empty = spark.createDataFrame([], "doc_id long, text string, source string")
    assert mix_amounts(empty).count() == 0 and mix_documents(empty).count() == 0
