"""Ranked search against scores computed document by document."""

import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from dosewise.llm.lexical_search import Shard, rank_documents

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def words(text):
    return TERM.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))


def ranked(documents, items, k):
    texts = [(i, Counter(words(t))) for i, t in documents if words(t)]
    n, total = len(texts), sum(sum(c.values()) for _, c in texts)
    df = Counter(w for _, c in texts for w in c)
    questions = {}
    for item, text in items:
        questions.setdefault(item, set()).update(words(text))
    out = []
    for item, terms in questions.items():
        scores = []
        for i, counts in texts:
            m = 50 + 50 * sum(counts.values()) * n // total
            score = sum(math.floor(1000 * math.log((2 * n + 2) / (2 * df[t] + 1))) * (10**9 * counts[t] // (1000 * counts[t] + 20 * m))
                        for t in terms if counts[t])
            if score > 0:
                scores.append((-score, i is None, i or 0))
        out += [(item, rank, None if none else i, -score) for rank, (score, none, i) in enumerate(sorted(scores)[:k], 1)]
    return sorted(out, key=repr)


@pytest.mark.parametrize("seed,k", [(1, 50), (2, 3), (3, 1)])
def test_random_documents(spark, seed, k):
    rng = random.Random(seed)
    vocabulary = ["w%d" % min(int(rng.expovariate(0.03)), 300) for _ in range(500)] + ["Über", "É", "naïve", "x-y", "THE"]
    text = lambda most: " ".join(rng.choices(vocabulary, k=rng.randrange(0, most)))
    documents = [(i, text(80)) for i in range(700)]
    items = [(f"q{i}", text(40)) for i in range(12)]
    got = rank_documents(spark.createDataFrame(documents, "doc_id long, text string").repartition(3),
                         spark.createDataFrame(items, "item_id string, text string"), k)
    assert sorted(map(tuple, got.collect()), key=repr) == ranked(documents, items, k)


def test_odd_rows(spark):
    documents = [(1, "the cat"), (1, "the cat"), (2, None), (3, ""), (None, "the cat"), (4, "cat " * 50_000), (5, "THE\x00dog—cat"), (6, "!?")]
    items = [(1, "Cat"), (1, "dog"), (2, None), (None, "the"), (3, "unknown"), (4, "")]
    docs = spark.createDataFrame([(*d, "x", 1) for d in documents], "doc_id long, text string, item_id string, score int")
    questions = spark.createDataFrame(items, "item_id int, text string")
    got = rank_documents(docs, questions)
    assert sorted(map(tuple, got.collect()), key=repr) == ranked(documents, items, 50)
    assert rank_documents(docs.where("false"), questions).count() == 0
    assert rank_documents(docs, questions.where("false")).count() == 0


def test_reading_stops_early():
    documents = np.tile(np.arange(5000), 2)
    impacts = np.concatenate([np.arange(5000, 0, -1)] * 2)
    shard = Shard(documents, np.repeat([0, 1], 5000), impacts, 5000)
    found, scores = shard.best(np.array([0, 1, 7]), np.array([1, 1, 1]), 10, np.zeros(0, np.int64))
    assert len(found) < 100 and scores.max() == 10_000
