"""Savings at the cheapest-decile unit price.

For one month, rows are merged by equivalent code, limited to standard GP
practices, cleared of non-comparable codes and given a generic-equivalent code
``g``. The benchmark for ``g`` is the 10th percentile of the practices' mean row
prices (or, under the row model, of all row prices). A practice's possible
saving on ``g`` is what it spent beyond paying the benchmark for every unit,
floored at zero before any roll-up so that one practice's loss never offsets
another's saving.

Plan shape: the facts are reduced once to one row per
(month, practice, pct, g), stored once in the shared folder; the practice-mean
benchmark and the savings both read that table, so only the row-model
benchmark reads rows again.
``month`` is part of every key, so one job can cover many months without mixing
their prices.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.codes import EXCLUDED_CODE_PATTERNS, GENERIC, generic_code
from ..functions.dates import DEFAULT_MONTH
from ..functions.prices import ratio, unit_price
from ..session import materialize
from .catalogue import Catalogue, coded_products
from .filters import exclude_codes, restrict_entity, standard_practice_rows
from .merge import merged_month
from .ranking import exact_percentiles

PRACTICE_COLUMNS = ("practice", "pct", "bnf_code", "brand_count", "category", "lowest_decile",
                    "quantity", "price_per_dose", "possible_savings")
ROLLUP_COLUMNS = ("avg_brand_count_per_practice", "category", "lowest_decile", "quantity",
                  "price_per_dose", "possible_savings")


@dataclass(frozen=True)
class SavingsSources:
    """The inputs of a savings calculation."""

    facts: DataFrame
    practices: DataFrame
    substitutions: DataFrame
    tariff: DataFrame


STORED_CODE = "stored_code"


def priced_rows(src: SavingsSources, month=DEFAULT_MONTH, cost_field: str = "net_cost",
                setting: int = 4, patterns=EXCLUDED_CODE_PATTERNS,
                entity: str | None = None) -> DataFrame:
    """Rows of standard practices with a code that isn't excluded, with ``g`` (null if
    the code has no generic equivalent), ``cost`` and ``price``.

    ``bnf_code`` is the merged code and ``stored_code`` the one on the row.
    ``month=None`` keeps every month. ``entity`` narrows the rows to one buyer
    group or practice (which then also narrows its benchmark).
    """
    facts = src.facts.withColumn(STORED_CODE, F.col("bnf_code"))
    rows = merged_month(facts, src.substitutions, month, (STORED_CODE,))
    rows = standard_practice_rows(rows, src.practices, setting)
    rows = exclude_codes(rows, patterns)
    if entity is not None:
        rows = restrict_entity(rows, entity)
    return (rows.select("month", "practice", "pct", "bnf_code", STORED_CODE,
                        generic_code("bnf_code").alias(GENERIC),
                        F.col(cost_field).cast("double").alias("cost"), "quantity")
            .withColumn("price", unit_price("cost", "quantity")))


def comparable_rows(src: SavingsSources, month=DEFAULT_MONTH, cost_field: str = "net_cost",
                    setting: int = 4, patterns=EXCLUDED_CODE_PATTERNS,
                    entity: str | None = None) -> DataFrame:
    """The priced rows that have a generic code and so take part in price comparison."""
    return priced_rows(src, month, cost_field, setting, patterns, entity).where(F.col(GENERIC).isNotNull())


def code_totals(rows: DataFrame) -> DataFrame:
    """One row per (month, practice, pct, g, code) with sums of cost, quantity
    and row prices, and the number of rows that have a price."""
    return rows.groupBy("month", "practice", "pct", GENERIC, "bnf_code").agg(
        F.sum("cost").alias("cost"), F.sum("quantity").alias("quantity"),
        F.sum("price").alias("price_sum"), F.count("price").alias("price_count"))


def practice_mean_benchmark(totals: DataFrame, q: float = 0.1) -> DataFrame:
    """Per (month, g): percentile q of the practices' unweighted mean row price.

    ``totals`` is any reduction carrying month, practice, g, price_sum and
    price_count (code totals or group totals). A practice adds one number to a
    group, so the built-in exact percentile holds a few bytes a practice at most.
    """
    means = totals.groupBy("month", "practice", GENERIC).agg(
        ratio(F.sum("price_sum"), F.sum("price_count")).alias("mean_price"))
    return (means.where(F.col("mean_price").isNotNull()).groupBy("month", GENERIC)
            .agg(F.percentile("mean_price", F.lit(float(q))).alias("lowest_decile")))


def row_benchmark(rows: DataFrame, q: float = 0.1) -> DataFrame:
    """Per (month, g): percentile q of every row price, duplicates counted."""
    return exact_percentiles(rows, ["month", GENERIC], "price", {"lowest_decile": q}).drop("n")


def approx_row_benchmark(rows: DataFrame, q: float = 0.1, accuracy: int = 10000) -> DataFrame:
    """Row-model benchmark from a bounded-memory quantile sketch.

    The relative rank error is 1/accuracy, so the default stays well inside 1%
    of the group size. It does not interpolate.
    """
    return (rows.where(F.col("price").isNotNull())
            .groupBy("month", GENERIC)
            .agg(F.percentile_approx("price", q, accuracy).alias("lowest_decile")))


def benchmark(src: SavingsSources, month=DEFAULT_MONTH, cost_field: str = "net_cost",
              model: str = "practice", q: float = 0.1, entity: str | None = None) -> DataFrame:
    rows = comparable_rows(src, month, cost_field, entity=entity)
    if model == "row":
        bench = row_benchmark(rows, q)
    elif model == "approx_row":
        bench = approx_row_benchmark(rows, q)
    elif model == "practice":
        bench = practice_mean_benchmark(code_totals(rows), q)
    else:
        raise ValueError(f"unknown benchmark model {model!r}")
    return bench


def group_totals(rows: DataFrame, tariff: DataFrame) -> DataFrame:
    """One row per (month, practice, pct, g): distinct codes, highest tariff
    category, sums of quantity and cost, and the row-price sums the benchmark
    needs. The tariff is reduced to one category per code first, so repeated
    tariff rows never multiply cost. Rows are shuffled once, by what the totals
    per code and per group have in common."""
    categories = tariff.groupBy("bnf_code").agg(F.max("category").alias("category"))
    rows = rows.repartition("month", "practice", "pct", GENERIC)
    return (code_totals(rows).join(categories, "bnf_code", "left")
            .groupBy("month", "practice", "pct", GENERIC)
            .agg(F.count("bnf_code").alias("brand_count"),
                 F.max("category").alias("category"),
                 F.sum("quantity").alias("quantity"),
                 F.sum("cost").alias("cost"),
                 F.sum("price_sum").alias("price_sum"),
                 F.sum("price_count").alias("price_count")))


def savings_from_groups(groups: DataFrame, bench: DataFrame) -> DataFrame:
    joined = groups.join(bench, ["month", GENERIC])
    return joined.select(
        "month", "practice", "pct", F.col(GENERIC).alias("bnf_code"), "brand_count", "category",
        "lowest_decile", "quantity",
        ratio(F.col("cost"), F.col("quantity")).alias("price_per_dose"),
        F.greatest(F.col("cost") - F.col("quantity") * F.col("lowest_decile"),
                   F.lit(0.0)).alias("possible_savings"))


def monthly_practice_savings(src: SavingsSources, month=DEFAULT_MONTH, cost_field: str = "net_cost",
                             model: str = "practice", q: float = 0.1,
                             entity: str | None = None) -> DataFrame:
    """Practice savings with a ``month`` column; ``month=None`` covers all months.

    The group totals feed both the benchmark and the savings, so they are
    stored once and both branches read them; the facts are scanned once (twice
    under the row model, whose benchmark needs the rows themselves).
    """
    rows = comparable_rows(src, month, cost_field, entity=entity)
    groups = materialize(group_totals(rows, src.tariff), "group-totals")
    if model == "practice":
        bench = practice_mean_benchmark(groups, q)
    elif model == "row":
        bench = row_benchmark(rows, q)
    elif model == "approx_row":
        bench = approx_row_benchmark(rows, q)
    else:
        raise ValueError(f"unknown benchmark model {model!r}")
    return savings_from_groups(groups, bench)


def savings_by_practice(src: SavingsSources, month=DEFAULT_MONTH, cost_field: str = "net_cost",
                        model: str = "practice", q: float = 0.1,
                        entity: str | None = None) -> DataFrame:
    """Per (practice, pct, generic code): the floored saving at the benchmark."""
    return monthly_practice_savings(src, month, cost_field, model, q, entity).select(*PRACTICE_COLUMNS)


def rollup(practice_savings: DataFrame, keys: list[str]) -> DataFrame:
    """Roll practice savings up to ``keys`` (plus the generic code).

    Brand counts and practice prices are averaged unweighted; savings are the
    sum of the already floored practice savings.
    """
    return practice_savings.groupBy(*keys, "bnf_code", "lowest_decile").agg(
        F.avg("brand_count").alias("avg_brand_count_per_practice"),
        F.max("category").alias("category"),
        F.sum("quantity").alias("quantity"),
        F.avg("price_per_dose").alias("price_per_dose"),
        F.sum("possible_savings").alias("possible_savings"))


def savings_by_ccg(src: SavingsSources, month=DEFAULT_MONTH, cost_field: str = "net_cost",
                   model: str = "practice", q: float = 0.1, entity: str | None = None) -> DataFrame:
    per_practice = monthly_practice_savings(src, month, cost_field, model, q, entity)
    return rollup(per_practice, ["month", "pct"]).select("pct", "bnf_code", *ROLLUP_COLUMNS)


def savings_by_product(src: SavingsSources, month=DEFAULT_MONTH, cost_field: str = "net_cost",
                       model: str = "practice", q: float = 0.1) -> DataFrame:
    per_practice = monthly_practice_savings(src, month, cost_field, model, q)
    return rollup(per_practice, ["month"]).select("bnf_code", *ROLLUP_COLUMNS)


def uncoded_equivalents(src: SavingsSources, cat: Catalogue, month=DEFAULT_MONTH, cost_field: str = "net_cost") -> DataFrame:
    """What comparing prices would save on products that the dictionary groups but the codes don't.

    Full-length codes without a generic code are grouped by their generic product (the smallest, if several share a
    code) instead. Products with at least two such codes in the month get the usual benchmark and floored savings.
    """
    products = (coded_products(cat).where(F.col("bnf_code").isNotNull()).groupBy("bnf_code").agg(F.min("vpid").alias("vpid")))
    rows = (priced_rows(src, month, cost_field).where(F.col(GENERIC).isNull() & (F.length(F.rtrim("bnf_code")) == 15))
            .join(products, "bnf_code").withColumn(GENERIC, F.col("vpid")))
    totals = materialize(code_totals(rows), "uncoded-totals")
    several = totals.groupBy(GENERIC).agg(F.count_distinct("bnf_code").alias("code_count")).where("code_count >= 2")
    groups = totals.join(several, GENERIC, "left_semi").groupBy("month", "practice", "pct", GENERIC).agg(
        F.count("bnf_code").alias("brand_count"), F.lit(None).cast("string").alias("category"),
        *[F.sum(c).alias(c) for c in ("cost", "quantity", "price_sum", "price_count")])
    products = rollup(savings_from_groups(groups, practice_mean_benchmark(groups)), ["month"])
    names = cat.vmp.select("vpid", F.col("nm").alias("name"))
    return (products.withColumnRenamed("bnf_code", "vpid").join(several.withColumnRenamed(GENERIC, "vpid"), "vpid")
            .join(names, "vpid", "left").select("vpid", "name", "code_count", "lowest_decile", "quantity", "possible_savings")
            .orderBy(F.desc("possible_savings"), "vpid"))


def savings_at_level(src: SavingsSources, level: str, month=DEFAULT_MONTH,
                     cost_field: str = "net_cost", model: str = "practice") -> DataFrame:
    """Savings at 'practice', 'ccg' or 'product' level, with practice and pct
    columns present (null where the level omits them)."""
    if level == "practice":
        out = savings_by_practice(src, month, cost_field, model)
        return out.withColumn("avg_brand_count_per_practice", F.col("brand_count").cast("double"))
    if level in ("ccg", "pct"):
        return savings_by_ccg(src, month, cost_field, model).withColumn(
            "practice", F.lit(None).cast("string"))
    if level == "product":
        return (savings_by_product(src, month, cost_field, model)
                .withColumn("practice", F.lit(None).cast("string"))
                .withColumn("pct", F.lit(None).cast("string")))
    raise ValueError(f"unknown level {level!r}")


def first_entity(src: SavingsSources, month=DEFAULT_MONTH) -> str | None:
    """The buyer group that sorts first among those with savings in the month; None without any."""
    priced = comparable_rows(src, month)
    # A group has savings on a code if anybody has a price for it.
    with_benchmark = priced.where(F.col("price").isNotNull()).select(GENERIC).distinct()
    return priced.join(with_benchmark, GENERIC, "left_semi").agg(F.min("pct")).first()[0]


ENTITY_COLUMNS = ("practice", "pct", "bnf_code", "category", "lowest_decile", "quantity",
                  "price_per_dose", "possible_savings")


def savings_for_entity(src: SavingsSources, entity: str, month=DEFAULT_MONTH,
                       cost_field: str = "net_cost", benchmark_scope: str = "entity",
                       model: str = "practice") -> DataFrame:
    """Savings of one buyer group (3-character id) or one practice.

    Under ``benchmark_scope='entity'`` the entity filter comes before the
    benchmark, so the entity is compared with itself; under ``'all'`` the
    benchmark uses every standard practice and only the output is filtered.
    """
    column = "pct" if len(entity) == 3 else "practice"
    narrow = entity if benchmark_scope == "entity" else None
    if benchmark_scope not in ("entity", "all"):
        raise ValueError(f"unknown benchmark scope {benchmark_scope!r}")
    per_practice = monthly_practice_savings(src, month, cost_field, model, entity=narrow)
    per_practice = per_practice.where(F.col(column) == F.lit(entity))
    if column == "pct":
        out = rollup(per_practice, ["month", "pct"]).withColumn("practice", F.lit(None).cast("string"))
    else:
        out = per_practice
    return out.select(*ENTITY_COLUMNS)
