"""Held-out accuracy of the text classifiers on made-up documents, and their odd rows."""

import random

import pytest
from pyspark.sql import functions as F

from dosewise.llm.languages import fit_languages, language
from dosewise.llm.quality_model import fit_quality, quality
from dosewise.llm.toxicity import fit_toxicity, toxicity

PARTS = {"xx": ["ka", "lo", "mi", "tar"], "yy": ["sch", "über", "ung", "zen"]}
ODD = [(9000, None, None), (9001, "", None), (9002, "12 34 !!", None), (None, "kalo", None), (9003, "kalomi " * 20_000, None)]


@pytest.fixture(scope="module")
def documents(spark):
    """A third of the texts is junk and every fourth holds an invented insult."""
    rng, rows = random.Random(9), []
    for i in range(600):
        name = "xx" if i % 2 else "yy"
        words = ["".join(rng.choices(PARTS[name], k=rng.randint(1, 4))) for _ in range(60)]
        if i % 3 == 0:
            words = [word + "%%%" for word in words]
        if i % 4 == 0:
            words.insert(rng.randrange(60), rng.choice(["vilename", "grubface"]))
        rows.append((i, " ".join(words), name))
    return spark.createDataFrame(rows + ODD, "doc_id long, text string, lang string").withColumn("score", F.lit("x"))


@pytest.fixture(scope="module")
def labels(spark):
    rows = [(i, int(i % 3 != 0), int(i % 4 == 0)) for i in range(400)] + [(None, None, None), (1, 1, 0)]
    return spark.createDataFrame(rows, "doc_id long, quality int, toxic int")


def share_right(rows, truth):
    held = [r for r in rows if r.doc_id is not None and 400 <= r.doc_id < 600]
    return sum(truth(r) for r in held) / len(held)


def test_languages(spark, documents):
    model = spark.sparkContext.broadcast(fit_languages(documents.where("doc_id < 400")))
    rows = documents.select("doc_id", "lang", language(model)(F.col("text")).alias("p")).collect()
    assert share_right(rows, lambda r: r.p.lang == r.lang) > 0.98
    odd = {r.doc_id: r.p.lang for r in rows if r.lang is None}
    assert odd == {9000: "und", 9001: "und", 9002: "und", None: "xx", 9003: "xx"}


def test_quality(spark, documents, labels):
    model = spark.sparkContext.broadcast(fit_quality(documents, labels))
    rows = documents.select("doc_id", quality(model)(F.col("text")).score.alias("p")).collect()
    assert share_right(rows, lambda r: (r.p >= 0.5) == (r.doc_id % 3 != 0)) > 0.95
    assert len(rows) == 605 and all(0 <= r.p <= 1 for r in rows)


def test_toxicity(spark, documents, labels):
    rows = documents.select("doc_id", toxicity(fit_toxicity(documents, labels))(F.col("text")).score.alias("p")).collect()
    assert share_right(rows, lambda r: (r.p >= 0.7) == (r.doc_id % 4 == 0)) > 0.98
    assert len(rows) == 605 and all(0 <= r.p <= 1 for r in rows)


def test_without_labels_or_rows(spark, documents, labels):
    none = labels.limit(0)
    assert documents.select(toxicity(fit_toxicity(documents, none))(F.col("text")).score.alias("p")).distinct().collect() == [(0.0,)]
    model = spark.sparkContext.broadcast(fit_quality(documents.limit(0), none))
    assert documents.select(quality(model)(F.col("text")).score.alias("p")).distinct().collect() == [(0.5,)]
    empty = spark.sparkContext.broadcast(fit_languages(documents.limit(0)))
    assert documents.select(language(empty)(F.col("text")).lang.alias("p")).distinct().collect() == [("und",)]
