"""The rule ledger against plain counting."""

import random
import re
from collections import Counter

import pytest

from dosewise.llm.quality_rules import POLICIES, RULES, ablation, mask, measure_text, passes, rule_ledger


def plain_repeats(words, size=8):
    windows = [tuple(words[i:i + size]) for i in range(len(words) - size + 1)]
    counts = Counter(windows)
    return len({j for i, w in enumerate(windows) if counts[w] > 1 for j in range(i, i + size)})


def plain_measures(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)),
            sum(line in lines[:i] for i, line in enumerate(lines)), plain_repeats(words))


@pytest.fixture(scope="module")
def texts():
    """Made-up prose and junk."""
    rng = random.Random(2)
    out = [None, "", "  \n ", "one", "a b c d e f g h " * 3, "x " * 4000, "é ü z\x0b\x0c\x1c w", "line\nline\r\nline\n\nline"]
    for _ in range(60):
        words = rng.choices(["the", "Öl", "cat%%%", "|", "sat", "NOW!!", "on\n", "mats"], k=rng.randrange(5, 80))
        out.append(" ".join(words + words[:rng.randrange(0, 20)]))
    return out


def test_measures_equal_plain_counts(texts):
    for text in texts:
        m = measure_text(text)
        assert (m[0], m[1], m[2], m[4], m[5]) == plain_measures(text)


def test_policies_and_ablation_read_the_ledger_only(spark, texts):
    rows = [(i, text, 1) for i, text in enumerate(texts)] + [(None, "repeated row", 1)] * 2
    ledger = rule_ledger(spark.createDataFrame(rows, "doc_id long, text string, n_words int"))
    stored = ledger.withColumn("kept", passes("prose-1")).collect()
    assert len(stored) == len(rows)
    assert all(r.kept == (r.failures & mask(POLICIES["prose-1"]) == 0) for r in stored)
    table = {r.rule: (r.n_failed, r.n_failed_alone) for r in ablation(ledger, "prose-1").collect()}
    for bit, rule in enumerate(RULES):
        assert table[rule] == (sum(r.failures >> bit & 1 for r in stored), sum(r.failures == 1 << bit for r in stored))
    assert rule_ledger(spark.createDataFrame([], "doc_id long, text string")).count() == 0
