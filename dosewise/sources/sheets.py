"""Readers for the curated sheets: the substitution sheet and the crosswalk.

Both are order-sensitive (a later crosswalk row wins; earlier substitution rows
block later ones), so each row keeps its sheet position as ``row_id``. A sheet
exported with a row number column is read as is. Otherwise rows are numbered from 1
through all files of the sheet, in the order of the files' names.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.codes import strip_ws
from ..session import materialize

SUBSTITUTION_COLUMNS = ("row_id", "source_code", "code_to_merge", "really_equivalent", "formulation",
                        "alternative_formulation")


def _numbered(rows: DataFrame) -> DataFrame:
    """Rows read from files, numbered from 1 by file name and place in the file.

    Spark may read files in any order and several in one task, but keeps the rows of a file together and in order. So
    it is enough to count the rows of each file and to add up the counts of the files before it.
    """
    placed = materialize(rows.withColumns({"_file": F.col("_metadata.file_path"), "_at": F.monotonically_increasing_id()}), "sheet")
    files = placed.groupBy("_file").agg(F.count("*").alias("_rows"), F.min("_at").alias("_first"))
    earlier = Window.orderBy("_file").rowsBetween(Window.unboundedPreceding, -1)
    files = files.select("_file", "_first", F.coalesce(F.sum("_rows").over(earlier), F.lit(0)).alias("_before"))
    return (placed.join(F.broadcast(files), "_file")  # one row per file of a sheet
            .withColumn("row_id", F.col("_before") + F.col("_at") - F.col("_first") + 1).drop("_file", "_at", "_first", "_before"))


def read_sheet(spark: SparkSession, path: str | list[str], columns: dict[str | int, str]) -> DataFrame:
    """A sheet exported as CSV with a header, in one or several files: ``row_id`` and the chosen columns, as text.

    ``columns`` maps headers or 0-based positions to names. White space in cells is kept, quoted cells may hold line
    breaks, and a missing header gives an empty column.
    """
    raw = spark.read.options(header=True, inferSchema=False, multiLine=True, escape='"').csv(path)
    headers = {name: raw.columns[key] if isinstance(key, int) else key for key, name in columns.items()}
    picked = [(F.col(f"`{header}`") if header in raw.columns else F.lit(None).cast("string")).alias(name)
              for name, header in headers.items()]
    if "row_id" in raw.columns:
        return raw.select(F.col("row_id").cast("long").alias("row_id"), *picked)
    return _numbered(raw.select(*picked, "_metadata")).select("row_id", *headers)


def read_substitutions_csv(spark: SparkSession, path: str | list[str], columns: dict[str | int, str] | None = None) -> DataFrame:
    """The substitution sheet as a table, all text, with ``row_id`` in sheet order.

    ``columns`` maps sheet headers or positions to the table's names (for example
    ``{1: "source_code", "Really equivalent?": "really_equivalent"}``).
    """
    named = columns or {}
    others = {name: name for name in SUBSTITUTION_COLUMNS[1:] if name not in named.values()}
    return read_sheet(spark, path, named | others).select(*SUBSTITUTION_COLUMNS)


def approved_substitutions(substitutions: DataFrame) -> DataFrame:
    """Rows marked exactly 'Y', both codes stripped of surrounding white space."""
    return (substitutions.where(F.col("really_equivalent") == "Y")
            .withColumn("source_code", strip_ws("source_code"))
            .withColumn("code_to_merge", strip_ws("code_to_merge")))


def read_crosswalk_csv(spark: SparkSession, path: str | list[str], code_position: int = 0, id_position: int = 4) -> DataFrame:
    """(row_id, bnf_code, dmdid) from a crosswalk sheet exported as CSV.

    The header line is skipped; the code and the product id are taken by
    position. Ids are read as text and cast to 64-bit integers, never through
    floating point.
    """
    sheet = read_sheet(spark, path, {code_position: "bnf_code", id_position: "dmdid"})
    return sheet.select("row_id", "bnf_code", F.col("dmdid").cast("long").alias("dmdid"))


def merge_split_tables(parts: list[DataFrame]) -> DataFrame:
    """One table from parts with possibly different columns: all columns in
    first-seen order, NULL where a part lacks one."""
    merged = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)
    order = []
    for part in parts:
        order += [c for c in part.columns if c not in order]
    return merged.select(*order)
