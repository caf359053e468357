"""Checks that point at data errors or pricing opportunities."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.codes import GENERIC, strip_ws
from ..functions.prices import ratio, unit_price
from .catalogue import Catalogue, coded_products, product_amp_bridge
from .filters import scan_month
from .merge import resolve_substitutions
from .packs import whole_pack_prices
from .savings import SavingsSources, code_totals, comparable_rows


def suspect_quantities(facts: DataFrame, month, pack_size: int = 30, tolerance: float = 0.05) -> DataFrame:
    """Flag rows whose quantity looks mis-entered.

    ``near_pack_multiple``: the row's unit price is close to a whole multiple of
    the code's whole-pack price, as if whole packs were entered as units.
    """
    rows = scan_month(facts, month)
    pack = whole_pack_prices(rows, pack_size).select(
        "bnf_code", (F.col("optimum_price_per_dose") * pack_size).alias("_pack_price"))
    joined = rows.join(pack, "bnf_code", "left")
    r = ratio(unit_price("actual_cost", "quantity"), F.col("_pack_price"))
    near = F.when((F.col("quantity") != 0) & F.col("_pack_price").isNotNull() & (F.col("_pack_price") != 0),
                  (F.round(r) >= 1) & (F.abs(r - F.round(r)) <= tolerance))
    return joined.select(
        "practice", "bnf_code", "items", "quantity", "actual_cost",
        (F.col("items") == F.col("quantity")).alias("items_equal_quantity"),
        (F.col("quantity") == 1).alias("quantity_one"), near.alias("near_pack_multiple"))


def cheapest_brand(src: SavingsSources, month, cost_field: str = "net_cost") -> DataFrame:
    """Within each generic code, the cheapest prescribed code by weighted unit price."""
    totals = code_totals(comparable_rows(src, month, cost_field))
    per_code = totals.groupBy(GENERIC, "bnf_code").agg(
        ratio(F.sum("cost"), F.sum("quantity")).alias("price"))
    best = per_code.groupBy(GENERIC).agg(
        F.min(F.when(F.col("price").isNotNull(), F.struct("price", "bnf_code"))).alias("_b"),
        F.count_distinct("bnf_code").alias("code_count"))
    return best.where(F.col("_b").isNotNull()).select(
        GENERIC, F.col("_b.bnf_code").alias("cheapest_code"), F.col("_b.price").alias("cheapest_price"),
        "code_count")


def single_supplier_hikes(facts: DataFrame, cat: Catalogue, rise: float = 3.0) -> DataFrame:
    """Single-supplier codes whose monthly unit price rose by more than ``rise``
    (3.0 = 300%) over the previous calendar month."""
    suppliers = (coded_products(cat).where(F.col("bnf_code").isNotNull()).select("dmdid", "bnf_code")
                 .join(product_amp_bridge(cat), "dmdid")
                 .join(cat.amp.select("apid", "suppcd"), "apid")
                 .groupBy("bnf_code").agg(F.count_distinct("suppcd").alias("_suppliers"))
                 .where(F.col("_suppliers") == 1).select("bnf_code"))
    monthly = (facts.join(suppliers, "bnf_code", "left_semi")
               .groupBy(F.to_date("month").alias("month"), "bnf_code")
               .agg(ratio(F.sum("net_cost"), F.sum("quantity")).alias("price")))
    previous = monthly.select("bnf_code", F.add_months("month", 1).alias("month"),
                              F.col("price").alias("previous_price"))
    return (monthly.join(previous, ["bnf_code", "month"])
            .where((F.col("previous_price") > 0)
                   & (F.col("price") > (1 + rise) * F.col("previous_price")))
            .select("bnf_code", "month", "previous_price", "price"))


def audit_substitutions(sheet: DataFrame, facts: DataFrame) -> DataFrame:
    """What becomes of each row of the substitution sheet, and how much prescribing it concerns.

    ``outcome`` is 'merged', 'code already used' (approved, but an earlier approved row holds one of its codes) or 'not
    approved'. Rows and cost are those stored under the code to merge, whatever the outcome. Only prescribing of codes on
    the sheet is counted, so what is joined back is one row per such code.
    """
    accepted = resolve_substitutions(sheet).select("row_id", F.lit(True).alias("accepted"))
    rows = sheet.select("row_id", "really_equivalent", *[strip_ws(c).alias(c) for c in ("source_code", "code_to_merge")])
    concerned = (facts.join(rows.select(F.col("code_to_merge").alias("bnf_code")).distinct(), "bnf_code", "left_semi")
                 .groupBy(F.col("bnf_code").alias("code_to_merge"))
                 .agg(F.count("*").alias("row_count"), F.sum("net_cost").alias("net_cost")))
    outcome = (F.when(F.col("accepted"), "merged").when(F.col("really_equivalent") == "Y", "code already used")
               .otherwise("not approved"))
    return (rows.join(accepted, "row_id", "left").join(concerned, "code_to_merge", "left")
            .select(F.col("row_id").alias("sheet_row"), "source_code", "code_to_merge", outcome.alias("outcome"),
                    F.coalesce("row_count", F.lit(0)).alias("row_count"), F.coalesce("net_cost", F.lit(0.0)).alias("net_cost"))
            .orderBy("sheet_row"))
