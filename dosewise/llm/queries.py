"""The text operators applied to whole tables, each as ``(spark, tables folder) -> DataFrame``."""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dosewise.llm.columns import read_table
from dosewise.llm.sampling import fold


def quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Measurements and verdict of the quality rules for every document."""
    from dosewise.llm.quality_rules import passes, rule_ledger

    ledger = rule_ledger(read_table(spark, folder, "documents"))
    return ledger.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                         (~passes("base-1")).alias("base_failed"), passes("prose-1").alias("kept"), "failures")


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Words of every document that a benchmark item's passage covers, and the items found."""
    from dosewise.llm.decontaminate import covered, find_leaks

    leaks = find_leaks(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
    return leaks.select("doc_id", "n_words", covered().alias("n_hit"), F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"),
                        (F.size("spans") > 0).alias("contaminated"), "spans")


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of every document."""
    from dosewise.llm.simhash import near_duplicate_groups

    groups = near_duplicate_groups(read_table(spark, folder, "documents"))
    return groups.select("doc_id", F.lpad(F.lower(F.hex("fp")), 16, "0").alias("fingerprint"), "component_id")


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Words that the mix of sources takes of every document."""
    from dosewise.llm.mixing import mix_amounts

    return mix_amounts(read_table(spark, folder, "documents"))


def token_files(spark: SparkSession, folder: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Writes every document to token files and returns what the files hold of it."""
    return stored_tokens(read_table(spark, folder, "documents"), tokenizer_dir)


def stored_tokens(documents: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Place, number and checksum of each document's ids, read back from new token files in the shared folder.

    ``tokenizer_dir`` holds the vocabulary files; by default the folder named by TOKENIZER_DIR.
    """
    from dosewise.llm.token_files import read_token_files, write_token_files
    from dosewise.session import new_work_dir

    path = new_work_dir(documents.sparkSession, "token-files") + "/blocks"
    write_token_files(documents, path, os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    return read_token_files(documents.sparkSession, path).select("doc_id", "start", "n_tokens", "ids_crc32")


def languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document, learned from four fifths of those that state one."""
    from dosewise.llm.languages import fit_languages, language

    documents = read_table(spark, folder, "documents")
    held_out = fold("doc_id", 5) == 0
    model = spark.sparkContext.broadcast(fit_languages(documents.where(~held_out)))
    return documents.select("doc_id", held_out.alias("held_out"), language(model)(F.col("text")).alias("l")).select(
        "doc_id", "held_out", F.col("l.lang").alias("lang_pred"), "l.score")


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Probability of good quality for every document, learned from four fifths of the labels."""
    from dosewise.llm.quality_model import fit_quality, quality

    documents, held_out = read_table(spark, folder, "documents"), fold("doc_id", 5) == 0
    model = spark.sparkContext.broadcast(fit_quality(documents, read_table(spark, folder, "labels").where(~held_out)))
    return _judged(documents, held_out, quality(model), 0.3)


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Probability of toxic content for every document, learned from two thirds of the labels."""
    from dosewise.llm.toxicity import fit_toxicity, toxicity

    documents, held_out = read_table(spark, folder, "documents"), fold("doc_id", 3) == 1
    model = fit_toxicity(documents, read_table(spark, folder, "labels").where(~held_out))
    return _judged(documents, held_out, toxicity(model), 0.7)


def token_counts(spark: SparkSession, folder: str, tokenizer_dir: str | None = None, limit: int = 512) -> DataFrame:
    """UTF-8 length and number of tokens of every document, and whether it holds more than ``limit`` tokens."""
    from dosewise.llm.token_counts import with_token_counts

    file = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    counted = with_token_counts(read_table(spark, folder, "documents").select("doc_id", "text"), file)
    return counted.select("doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > limit).alias("over_limit"))


def ranked_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The fifty documents that match each benchmark item's words best."""
    from dosewise.llm.lexical_search import rank_documents

    return rank_documents(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))


def _judged(documents: DataFrame, held_out: Column, scored: Callable[[Column], Column], threshold: float) -> DataFrame:
    rows = documents.select("doc_id", held_out.alias("held_out"), scored(F.col("text")).score.alias("score"))
    return rows.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Spans of personal data in every document: counts by kind, a checksum of the fixed rules' spans, and all spans."""
    from dosewise.llm.personal_data import BASE_PATTERNS, EXTRA_PATTERNS, find_personal_data, fit_redaction, listed

    found = find_personal_data(read_table(spark, folder, "documents"), fit_redaction(spark))
    base = list(BASE_PATTERNS)
    return found.select("doc_id", *[F.size(kind).cast("long").alias(f"n_{kind}") for kind in base],
                        F.sha2(listed(base), 256).alias("base_sha256"), listed([*base, *EXTRA_PATTERNS]).alias("spans"))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document when passages that occurred before are removed."""
    from dosewise.llm.repeated_passages import remove_repeats

    return remove_repeats(read_table(spark, folder, "documents")).drop("kept")
