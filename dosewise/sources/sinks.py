"""Writers for results and month-partitioned tables."""

from __future__ import annotations

from pyspark.sql import DataFrame


def export_csv(df: DataFrame, path: str) -> str:
    """Write a result as CSV files with a header line; returns the path."""
    df.write.mode("overwrite").option("header", True).csv(path)
    return path


def in_even_parts(rows: DataFrame, *keys: str) -> DataFrame:
    """The rows in parts of bounded size, whatever files they came in.

    Storing rows by month sorts each part in one task. Without this, a task's memory
    would follow the size of the files. ``keys`` should have many values, none of them
    very frequent.
    """
    return rows.hint("rebalance", *keys)


def write_month_partitions(df: DataFrame, path: str, partition_col: str = "month") -> str:
    """Write rows partitioned by month, replacing only the months present in ``df``.

    Dynamic partition overwrite: months not in ``df`` keep their files, and a
    failed job leaves every month as it was.
    """
    (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(partition_col).parquet(path))
    return path
