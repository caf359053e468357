"""Folds and bounded samples of labelled documents for fitting classifiers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def fold(id_column: str, folds: int) -> Column:
    """Checksum of the id's text, modulo ``folds``; null ids are in fold zero."""
    return F.coalesce(F.crc32(F.col(id_column).cast("string").cast("binary")) % folds, F.lit(0))


def bounded_sample(rows: DataFrame, id_column: str, limit: int, by: str | None = None) -> DataFrame:
    """About ``limit`` rows (for each value of ``by``), the same on every run.

    Rows are counted, then kept where a hash of their id falls below limit over count.
    """
    count = rows.groupBy(*([by] if by else [])).count().collect()
    share = F.lit(1.0)
    for row in count:
        part = F.lit(min(1.0, limit / max(1, row["count"])))
        share = F.when(F.col(by).eqNullSafe(F.lit(row[by])), part).otherwise(share) if by else part
    place = F.pmod(F.xxhash64(F.col(id_column), F.lit("sample")), F.lit(1_000_000)) / F.lit(1_000_000.0)
    return rows.where(place < share)
