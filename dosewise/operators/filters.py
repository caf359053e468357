"""Row filters over the prescribing facts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.codes import EXCLUDED_CODE_PATTERNS, comparable_code, generic_code
from ..functions.dates import month_equals

FACT_COLUMNS = ("area", "pct", "practice", "bnf_code", "bnf_name", "items",
                "net_cost", "actual_cost", "quantity", "month")


def with_date_month(facts: DataFrame) -> DataFrame:
    """Fact columns in table order with the month as a date."""
    cols = [F.to_date("month").alias("month") if c == "month" else F.col(c)
            for c in FACT_COLUMNS if c in facts.columns]
    return facts.select(*cols)


def scan_month(facts: DataFrame, month, code_like: str | None = None) -> DataFrame:
    """Rows of one month, optionally only codes matching a LIKE pattern.

    The month predicate is written on the stored column so that Parquet row
    groups (or month partitions) outside the month are skipped. A month that is
    not in the data simply gives no rows.
    """
    rows = facts.where(month_equals(facts, month))
    if code_like is not None:
        rows = rows.where(F.col("bnf_code").like(code_like))
    return with_date_month(rows)


def standard_practice_rows(facts: DataFrame, practices: DataFrame, setting: int = 4) -> DataFrame:
    """Rows whose practice is listed with the given setting (4: standard GP).

    A semi join: practice codes are unique, and unknown practices drop out.
    """
    chosen = practices.where(F.col("setting") == F.lit(setting)).select(F.col("code").alias("_code"))
    return facts.join(chosen, F.col("practice") == F.col("_code"), "left_semi")


def exclude_codes(facts: DataFrame, patterns=EXCLUDED_CODE_PATTERNS) -> DataFrame:
    """Drop rows whose code is shorter than 15 characters or is excluded."""
    return facts.where(comparable_code("bnf_code", patterns))


def restrict_entity(facts: DataFrame, entity: str) -> DataFrame:
    """A 3-character id selects a buyer group (pct); a longer one a practice."""
    column = "pct" if len(entity) == 3 else "practice"
    return facts.where(F.col(column) == F.lit(entity))


def entity_level(entity: str) -> str:
    return "ccg" if len(entity) == 3 else "practice"


def generic_codes(facts: DataFrame) -> DataFrame:
    """Each distinct stored code with its generic-equivalent code."""
    return (facts.select("bnf_code").distinct()
            .select("bnf_code", generic_code("bnf_code").alias("generic_presentation")))
