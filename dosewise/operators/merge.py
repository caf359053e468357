"""Equivalent-code merging from the curated substitution sheet.

Some presentations are interchangeable in practice (tablets and capsules of the
same drug, say). The sheet lists pairs (source_code, code_to_merge); approved
pairs rewrite code_to_merge into source_code before any price is compared.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.codes import strip_ws
from ..functions.dates import month_equals


def approved_pairs(substitutions: DataFrame) -> DataFrame:
    """Rows marked exactly 'Y', with both codes stripped of surrounding space."""
    return (substitutions.where(F.col("really_equivalent") == F.lit("Y"))
            .select("row_id",
                    strip_ws("source_code").alias("source_code"),
                    strip_ws("code_to_merge").alias("code_to_merge"),
                    "formulation", "alternative_formulation"))


def resolve_substitutions(substitutions: DataFrame) -> DataFrame:
    """Accepted merge pairs, honouring sheet order.

    Walking approved rows by row_id, a row is accepted only if neither code
    appeared in any earlier approved row, accepted or not. That is the same as
    asking that the row is the first approved row for both of its codes: a
    minimum row_id per code (a window over the rows holding that code) and one
    check per row answer it without a sequential walk.
    """
    approved = approved_pairs(substitutions).select("row_id", "source_code", "code_to_merge")
    per_code = approved.withColumn(
        "_code", F.explode(F.array_distinct(F.array("source_code", "code_to_merge"))))
    per_code = per_code.withColumn("_first", F.min("row_id").over(Window.partitionBy("_code")))
    return (per_code.groupBy("row_id", "source_code", "code_to_merge")
            .agg(F.bool_and(F.col("_first") == F.col("row_id")).alias("_accepted"))
            .where(F.col("_accepted")).select("row_id", "source_code", "code_to_merge"))


def merge_codes(facts: DataFrame, pairs: DataFrame, code_col: str = "bnf_code") -> DataFrame:
    """Rewrite each code equal to an accepted code_to_merge into its source code.

    One hop, exact match on the stored code. Accepted pairs never share a
    code_to_merge, so no row is multiplied.
    """
    lookup = pairs.select(F.col("code_to_merge").alias("_merge_from"),
                          F.col("source_code").alias("_merge_to"))
    joined = facts.join(lookup, F.col(code_col) == F.col("_merge_from"), "left")
    return joined.withColumn(code_col, F.coalesce(F.col("_merge_to"), F.col(code_col))).drop(
        "_merge_from", "_merge_to")


MERGED_COLUMNS = ("practice", "pct", "bnf_code", "month", "actual_cost", "net_cost", "quantity")


def merged_month(facts: DataFrame, substitutions: DataFrame, month=None,
                 extra_columns: tuple[str, ...] = ()) -> DataFrame:
    """One month (or every month when ``month`` is None) with codes merged.

    Returns practice, pct, bnf_code, month (date), actual_cost, net_cost and
    quantity for every fact row, duplicates kept.
    """
    rows = facts
    if month is not None:
        rows = rows.where(month_equals(facts, month))
    cols = [c for c in MERGED_COLUMNS if c != "month"] + list(extra_columns)
    rows = rows.select(*cols, F.to_date("month").alias("month"))
    merged = merge_codes(rows, resolve_substitutions(substitutions))
    return merged.select(*MERGED_COLUMNS, *extra_columns)
