"""Reading product-dictionary XML releases into typed tables.

Each table is read with Spark's XML source and a declared schema: one row per
element with the table's row tag at any depth, NULL for a missing child. A
table spread over several files is read from all of them at once, so columns
absent from one file are NULL there. Lookup sections share the row tag
``INFO``, so each section is read with its own element as the row and its
``INFO`` children expanded.

XML parallelism is per file; convert a release to Parquet once and query that.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .. import schemas
from .sheets import merge_split_tables

ROW_TAGS = {"vmp": "VMP", "amp": "AMP", "vmpp": "VMPP", "ampp": "AMPP"}
LOOKUP_SECTIONS = ("SUPPLIER", "UNIT_OF_MEASURE", "ONT_FORM_ROUTE", "AVAILABILITY_RESTRICTION")


def _reader(spark: SparkSession, row_tag: str, schema: T.StructType):
    return (spark.read.format("xml").option("rowTag", row_tag)
            .option("ignoreSurroundingSpaces", "false").option("nullValue", "")
            .schema(schema))


def read_xml_table(spark: SparkSession, paths, row_tag: str, schema: T.StructType) -> DataFrame:
    """Rows of ``row_tag`` from all files, typed by ``schema`` (lower-case names).

    Elements are matched by their upper-case names, as the releases write them.
    """
    raw = _reader(spark, row_tag, schemas.upper_names(schema)).load(paths)
    return raw.select(*[F.col(f.name.upper()).cast(f.dataType).alias(f.name) for f in schema.fields])


def read_xml_lookups(spark: SparkSession, paths, sections=LOOKUP_SECTIONS) -> DataFrame:
    """(lookup, cd, desc) for each section, the section name naming the lookup."""
    info = T.StructType([T.StructField("INFO", T.ArrayType(schemas.upper_names(schemas.LOOKUP_INFO)))])
    parts = []
    for section in sections:
        rows = _reader(spark, section, info).load(paths)
        parts.append(rows.select(F.inline("INFO")).select(
            F.lit(section).alias("lookup"), F.col("CD").alias("cd"), F.col("DESC").alias("desc")))
    return merge_split_tables(parts)


def load_catalogue_release(spark: SparkSession, files: dict) -> dict[str, DataFrame]:
    """Typed tables from a release: ``files`` maps vmp, amp, vmpp, ampp and
    lookups to lists of XML paths."""
    tables = {name: read_xml_table(spark, files[name], ROW_TAGS[name], schemas.CATALOGUE[name])
              for name in ROW_TAGS}
    tables["lookups"] = read_xml_lookups(spark, files["lookups"])
    return tables


def write_catalogue_parquet(tables: dict[str, DataFrame], folder: str) -> str:
    """Store loaded tables as ``<folder>/<name>.parquet``."""
    for name, df in tables.items():
        df.write.mode("overwrite").parquet(f"{folder.rstrip('/')}/{name}.parquet")
    return folder
