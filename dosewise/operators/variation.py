"""Price variation of off-tariff generics.

Generically prescribed presentations outside the tariff have no fixed price,
so what buyers pay can vary a lot. These screens measure that variation per
presentation for one month and pick out stable or volatile ones.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.codes import GENERIC
from ..functions.prices import ratio, unit_price
from ..session import materialize
from .catalogue import Catalogue
from .catalogue_queries import off_tariff_products, suppliers_by_code
from .filters import scan_month, with_date_month
from .ranking import POS, SIZE, ntile_of, ordered_positions
from .savings import STORED_CODE, SavingsSources, comparable_rows, practice_mean_benchmark

VARIATION_COLUMNS = ("bnf_code", "bnf_name", "quantity", "cost", "coefficient_of_deviation")


def off_tariff_generics(facts: DataFrame, cat: Catalogue, month) -> DataFrame:
    """A month's generic rows (``AA`` at 10-11, not a '19' appliance code)
    whose code belongs to an off-tariff, unrestricted product. ``month=None``
    keeps every month.

    A semi join, so several matching products never multiply a row.
    """
    codes = off_tariff_products(cat).select("bnf_code").distinct()
    rows = with_date_month(facts) if month is None else scan_month(facts, month)
    rows = rows.where(F.col("bnf_code").like("_________AA%") & ~F.col("bnf_code").startswith("19"))
    return rows.join(codes, "bnf_code", "left_semi").select(*facts.columns)


def variation(rows: DataFrame, min_cost: float = 2000.0, by: tuple[str, ...] = ()) -> DataFrame:
    """Per ``by``, code and name: volume, cost and coefficient of deviation of unit prices.

    The coefficient is the population standard deviation of net_cost/quantity
    over its mean, rows with zero quantity ignored.
    """
    price = unit_price("net_cost", "quantity")
    out = (rows.groupBy(*by, "bnf_code", "bnf_name").agg(
        F.sum("quantity").alias("quantity"), F.sum("net_cost").alias("cost"),
        ratio(F.stddev_pop(price), F.avg(price)).alias("coefficient_of_deviation")))
    return out.where(F.col("cost") > F.lit(float(min_cost))).select(*by, *VARIATION_COLUMNS)


def price_variation(facts: DataFrame, cat: Catalogue, month, min_cost: float = 2000.0) -> DataFrame:
    """Off-tariff generics with cost above ``min_cost``, least variable first."""
    return (variation(off_tariff_generics(facts, cat, month), min_cost)
            .orderBy(F.asc_nulls_last("coefficient_of_deviation"), "bnf_code", F.asc_nulls_first("bnf_name")))


def stable_price_screen(variations: DataFrame, n: int = 10, max_unit: float = 1.0,
                        max_coefficient: float = 0.01) -> DataFrame:
    """The highest-volume cheap presentations whose prices hardly vary."""
    return (variations.where((ratio(F.col("cost"), F.col("quantity")) < max_unit)
                             & (F.col("coefficient_of_deviation") < max_coefficient))
            .orderBy(F.desc("quantity"), "bnf_code", F.asc_nulls_first("bnf_name")).limit(n))


def ntile_trim(rows: DataFrame, tiles: int = 100, keep: int = 95, by: tuple[str, ...] = ()) -> DataFrame:
    """Keep tiles 1..keep of rows ranked by unit price across all codes, within each value of ``by``.

    Rows with zero quantity are left out. Ties are broken by code, name (nulls
    first), quantity and cost. Tiles are assigned from exact global positions
    computed with range partitioning, never by moving all rows to one task.
    """
    priced = rows.where(F.col("quantity") > 0).withColumn("_price", unit_price("net_cost", "quantity"))
    order = [F.col("_price").asc(), F.col("bnf_code").asc(), F.col("bnf_name").asc_nulls_first(),
             F.col("quantity").asc(), F.col("net_cost").asc()]
    ranked = ordered_positions(priced, list(by), order)
    tiled = ranked.withColumn("ntile", ntile_of(F.col(POS), F.col(SIZE), tiles))
    return tiled.where(F.col("ntile") <= keep).drop("_price", POS, SIZE)


def volatile_off_tariff_screen(facts: DataFrame, cat: Catalogue, month, min_cost: float = 2000.0,
                               max_unit: float = 1.0, min_coefficient: float = 0.1) -> DataFrame:
    """After trimming the dearest 5% of rows, cheap presentations whose prices vary most."""
    out = _volatile(off_tariff_generics(facts, cat, month), (), min_cost, max_unit, min_coefficient)
    return out.orderBy(F.desc("cost"), "bnf_code", F.asc_nulls_first("bnf_name"))


def _volatile(rows: DataFrame, by: tuple[str, ...], min_cost: float = 2000.0, max_unit: float = 1.0,
              min_coefficient: float = 0.1) -> DataFrame:
    out = variation(ntile_trim(rows, by=by), min_cost, by)
    return out.where((ratio(F.col("cost"), F.col("quantity")) < max_unit)
                     & (F.col("coefficient_of_deviation") > min_coefficient))


def off_tariff_overcharging(src: SavingsSources, cat: Catalogue, cost_field: str = "net_cost") -> DataFrame:
    """For every month, the volatile off-tariff codes, what practices overpay on them, and who supplies them.

    Each month is ranked, trimmed and screened on its own, all in one job. ``cost`` is what the screen keeps of a code.
    ``possible_savings`` compares all of the month's comparable rows stored under the code with the benchmark of their
    generic code, floored per practice. ``suppliers`` are the names of all suppliers of the code's products.
    """
    screened = materialize(_volatile(off_tariff_generics(src.facts, cat, None), ("month",)).groupBy("month", "bnf_code")
                           .agg(F.sum("cost").alias("cost")), "volatile-codes")
    totals = materialize(
        comparable_rows(src, None, cost_field).groupBy("month", "practice", "pct", GENERIC, STORED_CODE).agg(
            F.sum("cost").alias("cost"), F.sum("quantity").alias("quantity"), F.sum("price").alias("price_sum"),
            F.count("price").alias("price_count")), "code-totals")
    saving = F.greatest(F.col("cost") - F.col("quantity") * F.col("lowest_decile"), F.lit(0.0))
    codes = screened.select("month", F.col("bnf_code").alias(STORED_CODE))
    wanted = totals.join(codes, ["month", STORED_CODE], "left_semi")
    generics = totals.join(wanted.select("month", GENERIC).distinct(), ["month", GENERIC], "left_semi")
    savings = (wanted.join(practice_mean_benchmark(generics), ["month", GENERIC])
               .groupBy("month", F.col(STORED_CODE).alias("bnf_code")).agg(F.sum(saving).alias("possible_savings")))
    suppliers = suppliers_by_code(cat, screened.select("bnf_code"))
    return (screened.join(savings, ["month", "bnf_code"], "left").join(suppliers, "bnf_code", "left")
            .select("month", "bnf_code", "cost", F.coalesce("possible_savings", F.lit(0.0)).alias("possible_savings"), "suppliers")
            .orderBy("month", F.desc("possible_savings"), "bnf_code"))
