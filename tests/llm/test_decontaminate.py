"""Winnowed leaks against a search for every window."""

import random
import re

from dosewise.llm.decontaminate import covered, find_leaks

WORD = re.compile(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words_of(text):
    return WORD.findall(bytes(c + 32 if 65 <= c <= 90 else c for c in (text or "").encode()))


def plain_leaks(text, items, size=10):
    words, hit, found = words_of(text), set(), set()
    for item, passage in items:
        other = words_of(passage)
        length = min(size, len(other))
        windows = {tuple(other[i:i + length]) for i in range(len(other) - length + 1)} if other else set()
        for i in range(len(words) - length + 1 if other else 0):
            if tuple(words[i:i + length]) in windows:
                hit |= set(range(i, i + length))
                found.add(str(item))
    return len(words), len(hit), sorted(found)


def compare(spark, documents, items):
    found = find_leaks(spark.createDataFrame(documents, "doc_id long, text string, row string"),
                       spark.createDataFrame(items, "item_id long, text string"))
    got = sorted((r.doc_id, r.n_words, r.n_hit, list(r["items"])) for r in found.withColumn("n_hit", covered()).collect())
    assert got == sorted((i, *plain_leaks(text, items)) for i, text, _ in documents)
    return got


def test_leaks_equal_a_full_search(spark):
    """Made-up texts over few words, so that passages overlap, repeat and touch."""
    rng = random.Random(3)

    def salad(count):
        return " ".join(rng.choices(["one", "Two", "thrée", "4", "five"], k=count))

    items = [(i, salad(rng.choice([3, 9, 10, 11, 25]))) for i in range(30)] + [(5, "five"), (90, None), (91, " .. ")]
    documents = [(i, salad(60), "x") for i in range(40)]
    documents += [(100 + i, f"Zero, {items[i][1].upper()}; end {items[i + 1][1]}", "x") for i in range(25)]
    documents += [(3, None, "x"), (3, "", "x"), (3, "one", None), (None, items[0][1], "x"), (500, salad(20_000), "x")]
    documents = [row for row in documents if row[0] is not None]
    got = compare(spark, documents, items)
    assert any(hit for _, _, hit, _ in got)


def test_no_items_and_no_documents(spark):
    assert compare(spark, [(1, "a b c", "x")], []) == [(1, 3, 0, [])]
    assert compare(spark, [], [(1, "a b c")]) == []
