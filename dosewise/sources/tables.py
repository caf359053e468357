"""Access to the stored tables of one data folder.

Each table is a Parquet dataset ``<folder>/<name>.parquet``. Reading is lazy, so
filters and column choices reach the Parquet scan.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

TABLE_NAMES = (
    "prescribing", "practices", "tariff", "bnf", "substitutions", "crosswalk",
    "vmp", "amp", "vmpp", "ampp", "lookups",
)


@dataclass(frozen=True)
class Tables:
    """The tables of one folder, read on demand."""

    spark: SparkSession
    folder: str
    _cache: dict = field(default_factory=dict, compare=False, repr=False)

    def read(self, name: str) -> DataFrame:
        """The table as a lazy DataFrame; the file listing is done once per name."""
        if name not in self._cache:
            self._cache[name] = self.spark.read.parquet(f"{self.folder.rstrip('/')}/{name}.parquet")
        return self._cache[name]

    @property
    def prescribing(self) -> DataFrame:
        return self.read("prescribing")

    @property
    def practices(self) -> DataFrame:
        return self.read("practices")

    @property
    def tariff(self) -> DataFrame:
        return self.read("tariff")

    @property
    def bnf(self) -> DataFrame:
        return self.read("bnf")

    @property
    def substitutions(self) -> DataFrame:
        return self.read("substitutions")

    @property
    def crosswalk(self) -> DataFrame:
        return self.read("crosswalk")

    @property
    def vmp(self) -> DataFrame:
        return self.read("vmp")

    @property
    def amp(self) -> DataFrame:
        return self.read("amp")

    @property
    def vmpp(self) -> DataFrame:
        return self.read("vmpp")

    @property
    def ampp(self) -> DataFrame:
        return self.read("ampp")

    @property
    def lookups(self) -> DataFrame:
        return self.read("lookups")


def load_tables(spark: SparkSession, folder: str) -> Tables:
    return Tables(spark, folder)
