"""Helpers shared by the text operators: per-text Python functions as columns."""

from __future__ import annotations

from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

ARROW_TYPES = {"long": pa.int64(), "int": pa.int32(), "double": pa.float64(), "string": pa.string(),
               "boolean": pa.bool_(), "binary": pa.binary(), "array<long>": pa.list_(pa.int64()),
               "array<int>": pa.list_(pa.int32())}


def per_text(function: Callable[[str | None], tuple], fields: dict[str, str]) -> Callable[[Column], Column]:
    """A column function that gives ``function(text)`` as a struct of ``fields`` (name to type).

    Texts travel in Arrow batches; each is handled whole and on its own, so a
    lost task is simply run again.
    """
    schema = ", ".join(f"{name}: {kind}" for name, kind in fields.items())
    types = [ARROW_TYPES[kind] for kind in fields.values()]
    names = list(fields)

    def run(texts: pa.Array) -> pa.Array:
        columns = [[] for _ in names]
        for text in texts:
            for column, value in zip(columns, function(text.as_py())):
                column.append(value)
        return pa.StructArray.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names)

    return lambda text: F.arrow_udf(run, f"struct<{schema}>")(text)


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")
