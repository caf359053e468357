"""Continuous ingest of prescribing rows into the month-partitioned fact table.

Two streaming queries read the same source: valid rows go to a Parquet file
sink partitioned by month, invalid rows to a quarantine sink with a reason.
The file sink records each batch in its log, so a restart from the checkpoint
neither loses nor repeats rows. No watermark is set: a row that arrives months
late is still appended to its own month.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import schemas
from ..sources.sinks import in_even_parts


def read_prescribing_stream(spark: SparkSession, source_dir: str, files_per_batch: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(schemas.PRESCRIBING)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(source_dir)


def rejection_reason(df: DataFrame) -> Column:
    return (F.when(F.col("practice").isNull(), F.lit("missing practice"))
            .when(F.col("bnf_code").isNull(), F.lit("missing bnf_code"))
            .when(F.col("month").isNull(), F.lit("missing month"))
            .when(F.col("items").isNull() | (F.col("items") < 0), F.lit("bad items"))
            .when(F.col("quantity").isNull() | (F.col("quantity") < 0), F.lit("bad quantity")))


def start_ingest(stream: DataFrame, table_path: str, quarantine_path: str, checkpoint_dir: str,
                 trigger: dict | None = None):
    """Start the two sink queries; returns them (call ``awaitTermination``)."""
    trigger = trigger or {"availableNow": True}
    checked = stream.withColumn("reason", rejection_reason(stream))
    cols = [F.to_date("month").alias("month") if c == "month" else F.col(c) for c in schemas.PRESCRIBING_COLUMNS]
    valid = checked.where(F.col("reason").isNull()).select(*cols)
    bad = checked.where(F.col("reason").isNotNull()).select(*schemas.PRESCRIBING_COLUMNS, "reason")
    q1 = (in_even_parts(valid, "practice", "bnf_code").writeStream.format("parquet").option("path", table_path)
          .option("checkpointLocation", f"{checkpoint_dir}/facts").partitionBy("month")
          .outputMode("append").trigger(**trigger).start())
    q2 = (bad.writeStream.format("parquet").option("path", quarantine_path)
          .option("checkpointLocation", f"{checkpoint_dir}/quarantine")
          .outputMode("append").trigger(**trigger).start())
    return [q1, q2]


def run_ingest(spark: SparkSession, source_dir: str, table_path: str, quarantine_path: str,
               checkpoint_dir: str, files_per_batch: int | None = 1) -> DataFrame:
    """Process everything available, then return the fact table."""
    for query in start_ingest(read_prescribing_stream(spark, source_dir, files_per_batch),
                              table_path, quarantine_path, checkpoint_dir):
        query.awaitTermination()
    return spark.read.parquet(table_path).select(*schemas.PRESCRIBING_COLUMNS)
