"""Keeping a month-partitioned savings table current as rows arrive.

Each micro-batch first stores its rows in the fact store (under its batch id,
so a replayed batch overwrites itself), then recomputes practice savings for
just the months the batch touched, from every stored row of those months (their
partitions alone are read), and replaces those months' partitions of the savings table. Other months are left
alone; the checkpoint lets a stopped stream resume with the next batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import schemas
from ..functions.dates import month_in
from ..operators.savings import SavingsSources, monthly_practice_savings
from ..plans.history import HISTORY_COLUMNS
from ..sources.sinks import in_even_parts, write_month_partitions


def _refresh(facts_path: str, savings_path: str, practices: DataFrame, substitutions: DataFrame,
             tariff: DataFrame, cost_field: str, model: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        cols = [F.to_date("month").alias("month") if c == "month" else F.col(c)
                for c in schemas.PRESCRIBING_COLUMNS]
        rows = batch.select(*cols).where(F.col("month").isNotNull())
        stored_batch = f"{facts_path}/batch_id={batch_id}"
        in_even_parts(rows, "practice", "bnf_code").write.mode("overwrite").partitionBy("month").parquet(stored_batch)
        # The month is in the stored folders' names, so no row is read again for it.
        months = [r.month for r in spark.read.schema("month date").parquet(stored_batch).distinct().collect()]
        stored = spark.read.parquet(facts_path).select(*schemas.PRESCRIBING_COLUMNS)
        affected = stored.where(month_in(stored, months))
        src = SavingsSources(affected, practices, substitutions, tariff)
        savings = monthly_practice_savings(src, None, cost_field, model).select(*HISTORY_COLUMNS)
        write_month_partitions(savings, savings_path)
    return write


def start_month_savings(stream: DataFrame, facts_path: str, savings_path: str, checkpoint_dir: str,
                        practices: DataFrame, substitutions: DataFrame, tariff: DataFrame,
                        cost_field: str = "net_cost", model: str = "practice", trigger: dict | None = None):
    trigger = trigger or {"availableNow": True}
    return (stream.writeStream.option("checkpointLocation", checkpoint_dir)
            .foreachBatch(_refresh(facts_path, savings_path, practices, substitutions, tariff,
                                   cost_field, model))
            .trigger(**trigger).start())


def read_month_savings(spark: SparkSession, savings_path: str) -> DataFrame:
    return spark.read.parquet(savings_path).select(*HISTORY_COLUMNS)
