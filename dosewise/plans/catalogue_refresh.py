"""From a raw dictionary release to the product table.

Every table of the release is stored typed before products are derived from it, so the
XML is parsed once and the stored tables can be queried on their own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.catalogue import Catalogue, build_product_table, unmatched_crosswalk
from ..sources.catalogue_xml import LOOKUP_SECTIONS, load_catalogue_release
from ..sources.sheets import merge_split_tables, read_crosswalk_csv
from ..sources.sinks import export_csv

REFRESHED_COLUMNS = (
    "dmdid", "bnf_code", "vpid", "display_name", "ema", "pres_statcd", "avail_restrictcd", "product_type", "non_availcd",
    "concept_class", "nurse_f", "dent_f", "prod_order_no", "sched_1", "sched_2", "padm", "fp10_mda", "acbs", "assort_flav",
    "catcd", "tariff_category", "flag_imported", "flag_broken_bulk", "flag_non_bioequivalence", "flag_special_containers")


def store_release(spark: SparkSession, files: dict[str, list[str]], crosswalk: str | list[str], folder: str) -> Catalogue:
    """Parse a release and its code sheet, store each table in ``folder`` and return the stored tables.

    ``files`` maps vmp, amp, vmpp, ampp and lookups to their XML files; files of one table may lack columns that others
    have. Lookup sections are stored under their own names.
    """
    def stored(table: DataFrame, name: str) -> DataFrame:
        table.write.parquet(f"{folder}/{name}.parquet")
        return spark.read.parquet(f"{folder}/{name}.parquet")

    release = load_catalogue_release(spark, files)
    lookups = release.pop("lookups")
    sections = [stored(lookups.where(F.col("lookup") == section).drop("lookup"), section.lower())
                .select(F.lit(section).alias("lookup"), "cd", "desc") for section in LOOKUP_SECTIONS]
    tables = {name: stored(table, name) for name, table in release.items()}
    return Catalogue(**tables, lookups=merge_split_tables(sections),
                     crosswalk=stored(read_crosswalk_csv(spark, crosswalk), "crosswalk"))


def refresh_catalogue(spark: SparkSession, files: dict[str, list[str]], crosswalk: str | list[str], folder: str) -> DataFrame:
    """The finished product table of a release. ``folder`` must be new: it receives the typed tables and
    ``unmatched.csv``, the sheet rows whose id is no product."""
    catalogue = store_release(spark, files, crosswalk, folder)
    export_csv(unmatched_crosswalk(catalogue), f"{folder}/unmatched.csv")
    return build_product_table(catalogue).select(*REFRESHED_COLUMNS)
