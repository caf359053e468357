"""Which products to switch, what a switch saves, and why the saving exists.

Savings by generic code say where money goes; a switch names the product to leave and the
cheaper equivalent to take. Codes are compared as stored, within the generic code of their
merged form, so another formulation that counts as equivalent is a switch as well.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.codes import GENERIC, GENERIC_EXCEPTION_CHEMICALS, generic_code
from ..functions.dates import DEFAULT_MONTH
from ..functions.prices import ratio
from ..session import materialize
from .savings import STORED_CODE, SavingsSources, comparable_rows

SWITCH_COLUMNS = ("pct", "from_code", "from_name", "to_code", "to_name", "bnf_code", "quantity", "possible_savings")
LEAST_SAVING = 0.01


def stored_code_totals(src: SavingsSources, month=DEFAULT_MONTH, cost_field: str = "net_cost",
                       by: tuple[str, ...] = ("practice", "pct")) -> DataFrame:
    """Cost and quantity per month, ``by``, generic code and stored code, from rows that dispensed anything."""
    rows = comparable_rows(src, month, cost_field).where(F.col("quantity") > 0)
    return rows.groupBy("month", *by, GENERIC, STORED_CODE).agg(
        F.sum("cost").alias("cost"), F.sum("quantity").alias("quantity"))


def switches(src: SavingsSources, month=DEFAULT_MONTH, cost_field: str = "net_cost") -> DataFrame:
    """One row per month, buyer group and code that practices should leave.

    ``to_code`` is the equivalent code with the lowest price over all groups (ties: the first code). Each practice's
    saving is floored at zero before it is added up. ``month=None`` covers every month, each with its own prices.
    """
    totals = materialize(stored_code_totals(src, month, cost_field), "code-totals")
    prices = totals.groupBy("month", GENERIC, STORED_CODE).agg(ratio(F.sum("cost"), F.sum("quantity")).alias("price"))
    best = (prices.groupBy("month", GENERIC).agg(F.min(F.struct("price", STORED_CODE)).alias("b"))
            .select("month", GENERIC, F.col(f"b.{STORED_CODE}").alias("to_code"), "b.price"))
    saving = F.greatest(F.col("cost") - F.col("quantity") * F.col("price"), F.lit(0.0))
    return (totals.join(best, ["month", GENERIC]).where(F.col(STORED_CODE) != F.col("to_code"))
            .groupBy("month", "pct", F.col(STORED_CODE).alias("from_code"), "to_code", F.col(GENERIC).alias("bnf_code"))
            .agg(F.sum("quantity").alias("quantity"), F.sum(saving).alias("possible_savings"))
            .where(F.col("possible_savings") >= LEAST_SAVING))


def switch_plan(src: SavingsSources, bnf: DataFrame, month=DEFAULT_MONTH, cost_field: str = "net_cost") -> DataFrame:
    """The switches of a month with the names of both products, largest saving first."""
    names = bnf.select("presentation_code", "presentation")
    plan = switches(src, month, cost_field)
    for side in ("from", "to"):
        plan = plan.join(names.toDF(f"{side}_code", f"{side}_name"), f"{side}_code", "left")
    return plan.select(*SWITCH_COLUMNS).orderBy(F.desc("possible_savings"), "pct", "from_code")


def savings_causes(src: SavingsSources, cost_field: str = "net_cost") -> DataFrame:
    """Per month, buyer group and cause, the number of switches and what they save.

    Causes, the first that applies: 'no official name' (testing reagents, which are compared across all products),
    'formulation' (both codes have different generic codes of their own), 'brand' (the code to leave is branded),
    'tariff price' (it is a generic in the tariff), 'off tariff'.
    """
    rows = switches(src, None, cost_field)
    listed = src.tariff.select(F.col("bnf_code").alias("from_code"), F.lit(True).alias("listed")).distinct()
    cause = (F.when(F.substring("bnf_code", 1, 9).isin(*GENERIC_EXCEPTION_CHEMICALS), "no official name")
             .when(~generic_code("from_code").eqNullSafe(generic_code("to_code")), "formulation")
             .when(F.substring("from_code", 10, 2) != "AA", "brand")
             .when(F.col("listed"), "tariff price").otherwise("off tariff"))
    return (rows.join(listed, "from_code", "left").groupBy("month", "pct", cause.alias("cause"))
            .agg(F.count("*").alias("switch_count"), F.sum("possible_savings").alias("possible_savings")))


def switches_made(src: SavingsSources, months_before: int = 12, cost_field: str = "net_cost") -> DataFrame:
    """Per month, buyer group and generic code, what the group's changed choice between equivalent codes saves.

    Its quantity is split between codes as ``months_before`` months ago and priced at this month's prices over all
    groups; what it paid on average at the same prices is taken off. Codes without a price now are left out of the
    earlier split. Negative where the choice became dearer.
    """
    own = materialize(stored_code_totals(src, None, cost_field, ("pct",)), "group-code-totals")
    prices = own.groupBy("month", GENERIC, STORED_CODE).agg(ratio(F.sum("cost"), F.sum("quantity")).alias("price"))
    earlier = own.select(F.add_months("month", months_before).alias("month"), "pct", GENERIC, STORED_CODE,
                         F.lit(0).cast("long").alias("now"), F.col("quantity").alias("before"))
    both = own.select("month", "pct", GENERIC, STORED_CODE, F.col("quantity").alias("now"), F.lit(0).cast("long").alias("before"))
    split = (both.union(earlier).join(prices, ["month", GENERIC, STORED_CODE]).groupBy("month", "pct", GENERIC).agg(
        F.sum("now").alias("quantity"), F.sum("before").alias("before"),
        F.sum(F.col("now") * F.col("price")).alias("paid"), F.sum(F.col("before") * F.col("price")).alias("before_paid")))
    return split.where("quantity > 0 AND before > 0").select(
        "month", "pct", F.col(GENERIC).alias("bnf_code"), "quantity",
        (F.col("quantity") * F.col("before_paid") / F.col("before") - F.col("paid")).alias("achieved_savings"))
