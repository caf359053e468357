"""Prepares a document table for training a language model.

Each stage works on all documents that the stage before it kept. ``run`` stores
every stage's result as Parquet in the shared folder and reads it back, so a lost
executor never repeats more than one stage.

    toxicity         documents judged toxic are dropped
    near_duplicates  one document of each group of near duplicates stays
    decontamination  documents that hold a passage of the benchmark are dropped
    mixing           documents are repeated or left out until sources have their weights
    tokens           documents are written to token files; the result lists them

Null and empty texts pass the first three stages and are left out of the mix. Empty
tables pass every stage.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from dosewise.llm.columns import read_table
from dosewise.llm.decontaminate import drop_leaking
from dosewise.llm.mixing import mix_documents
from dosewise.llm.queries import stored_tokens
from dosewise.llm.sampling import fold
from dosewise.llm.simhash import keep_one_of_each_group
from dosewise.llm.toxicity import drop_toxic, fit_toxicity
from dosewise.session import materialize


def toxicity(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Trains on two thirds of the labels, then drops toxic documents."""
    labels = read_table(spark, sf_dir, "labels").where(fold("doc_id", 3) != 1)
    return drop_toxic(docs, fit_toxicity(docs, labels))


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return keep_one_of_each_group(docs)


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return drop_leaking(docs, read_table(spark, sf_dir, "benchmark"))


def mixing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return mix_documents(docs)


def tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return stored_tokens(docs)


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("toxicity", toxicity),
    ("near_duplicates", near_duplicates),
    ("decontamination", decontamination),
    ("mixing", mixing),
    ("tokens", tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), f"corpus-{name}")
    return docs
