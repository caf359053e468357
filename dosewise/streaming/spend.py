"""Running monthly spend per buyer group and presentation.

A streaming aggregation keeps the totals in the state store (one entry per
month, group and code, so state grows with those keys, not with rows). Each
micro-batch adds the keys it changed, with their new totals, under its batch id.
Readers take each key's latest batch. A batch that is repeated after a failure
replaces its own rows only, so a restart neither loses nor doubles a total.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

KEYS = ("month", "pct", "bnf_code")
SPEND_COLUMNS = KEYS + ("row_count", "items", "net_cost", "actual_cost", "quantity")


def monthly_spend(rows: DataFrame) -> DataFrame:
    """The grouping itself; on a batch DataFrame it is the whole-table answer."""
    return rows.groupBy(F.to_date("month").alias("month"), "pct", "bnf_code").agg(
        F.count(F.lit(1)).alias("row_count"), F.sum("items").alias("items"),
        F.sum("net_cost").alias("net_cost"), F.sum("actual_cost").alias("actual_cost"),
        F.sum("quantity").alias("quantity"))


def _add_batch(table_path: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.select(*SPEND_COLUMNS).write.mode("overwrite").parquet(f"{table_path}/batch_id={batch_id}")
    return write


def start_monthly_spend(stream: DataFrame, table_path: str, checkpoint_dir: str, trigger: dict | None = None):
    trigger = trigger or {"availableNow": True}
    return (monthly_spend(stream).writeStream.outputMode("update")
            .option("checkpointLocation", checkpoint_dir)
            .foreachBatch(_add_batch(table_path)).trigger(**trigger).start())


def read_monthly_spend(spark: SparkSession, table_path: str) -> DataFrame:
    values = [c for c in SPEND_COLUMNS if c not in KEYS]
    stored = spark.read.parquet(table_path)
    # A table read in more parts than a shuffle has is also grouped in as many, so that no task's share grows with the table.
    parts = stored.rdd.getNumPartitions()
    if parts > int(spark.conf.get("spark.sql.shuffle.partitions")):
        stored = stored.repartition(parts, *KEYS)
    latest = stored.groupBy(*KEYS).agg(F.max_by(F.struct(*values), "batch_id").alias("v"))
    return latest.select(*KEYS, *[F.col(f"v.{c}") for c in values])
