"""Rule ledger for document quality.

Every rule is evaluated once per document. The ledger keeps the measurements and
one failure bit per rule; policies are named bit masks applied afterwards, so a
policy can be changed, or the effect of leaving one rule out counted, without
reading a text again.

Defined results: a null or blank text has no words and fails ``too_few_words``;
repeated rows each get their own ledger row; extra columns are ignored.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dosewise.llm.columns import per_text

SYMBOLS = b"#*$%&|<>"
WHITE_SPACE = b" \t\n\x0b\x0c\r"
CAPITALS = bytes(range(65, 91))
LETTERS = CAPITALS + bytes(range(97, 123))
WINDOW = 8

MEASURES = {"n_words": "long", "word_chars": "long", "n_symbols": "long", "n_lines": "long", "n_dup_lines": "long",
            "n_repeat_words": "long", "n_capitals": "long", "n_letters": "long"}


def repeated_window_words(words: list[bytes], size: int = WINDOW) -> int:
    """Words inside windows of ``size`` (a power of two) words that occur at least twice.

    Windows are named by doubling: a window of 2k words is the pair of names of its
    halves. As soon as all names differ, no longer window can repeat.
    """
    if len(words) <= size:
        return 0
    known: dict[bytes, int] = {}
    names = np.array([known.setdefault(word, len(known)) for word in words], np.int64)
    width = 1
    while width < size:
        names = names[:-width] * len(words) + names[width:]
        distinct, names, counts = np.unique(names, return_inverse=True, return_counts=True)
        if len(distinct) == len(names):
            return 0
        width *= 2
    repeated = counts[names] > 1
    edges = np.zeros(len(words) + 1, np.int64)
    edges[:len(repeated)] += repeated
    edges[size:size + len(repeated)] -= repeated
    return int((np.cumsum(edges[:-1]) > 0).sum())


def measure_text(text: str | None) -> tuple:
    """The values of ``MEASURES`` for one text."""
    text = text or ""
    raw = text.encode("utf-8", "surrogatepass")
    words = raw.split()
    lines = [line for line in raw.split(b"\n") if line.strip()]

    def count(characters: bytes) -> int:
        return len(raw) - len(raw.translate(None, characters))

    return (len(words), len(text) - count(WHITE_SPACE), count(SYMBOLS), len(lines), len(lines) - len(set(lines)),
            repeated_window_words(words), count(CAPITALS), count(LETTERS))


measures = per_text(measure_text, MEASURES)

# Failure conditions in bit order; new rules are appended so that stored bits keep their meaning.
RULES: dict[str, str] = {
    "too_few_words": "n_words < 20",
    "repeated_windows": "100 * n_repeat_words > 30 * n_words",
    "symbols": "10 * n_symbols > n_words",
    "repeated_lines": "n_lines > 3 AND 100 * n_dup_lines > 30 * n_lines",
    "capitals": "n_letters > 20 AND 100 * n_capitals > 40 * n_letters",
    "long_words": "word_chars > 15 * n_words",
    "short_words": "word_chars < 2 * n_words",
}

POLICIES: dict[str, list[str]] = {
    "base-1": ["too_few_words", "repeated_windows"],
    "prose-1": list(RULES),
}


def mask(rules: list[str]) -> int:
    order = list(RULES)
    return sum(1 << order.index(rule) for rule in set(rules))


def rule_ledger(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per document: its id, the measurements and ``failures``, a long with one bit per failed rule."""
    measured = documents.select(F.col(id_column), measures(F.col(text_column)).alias("m")).select(id_column, "m.*")
    bits = [F.when(F.expr(condition), F.lit(1 << bit)).otherwise(F.lit(0)).cast("long")
            for bit, condition in enumerate(RULES.values())]
    return measured.withColumn("failures", reduce(lambda a, b: a.bitwiseOR(b), bits))


def passes(policy: str, failures: str = "failures") -> Column:
    """True where none of the policy's rules failed."""
    return F.col(failures).bitwiseAND(F.lit(mask(POLICIES[policy]))) == 0


def ablation(ledger: DataFrame, policy: str) -> DataFrame:
    """For each rule of a policy: documents failing it, and those that would be kept without it.

    The ledger is first reduced to one row per combination of failure bits.
    """
    held = ledger.groupBy(F.col("failures").bitwiseAND(F.lit(mask(POLICIES[policy]))).alias("bits")).count()
    order = list(RULES)
    rules = F.explode(F.array(*[F.struct(F.lit(r).alias("rule"), F.lit(1 << order.index(r)).cast("long").alias("bit"))
                                for r in POLICIES[policy]])).alias("r")
    return (held.select("bits", "count", rules)
            .groupBy(F.col("r.rule").alias("rule"))
            .agg(F.sum(F.when(F.col("bits").bitwiseAND(F.col("r.bit")) != 0, F.col("count")).otherwise(0)).alias("n_failed"),
                 F.sum(F.when(F.col("bits") == F.col("r.bit"), F.col("count")).otherwise(0)).alias("n_failed_alone")))
