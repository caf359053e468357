"""What a month's spending consists of: how much of it savings cover, and why it changed."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.codes import EXCLUDED_CODE_PATTERNS, GENERIC, generic_code, like_any
from ..functions.prices import ratio, unit_price
from .merge import merged_month


def savings_coverage(facts: DataFrame, substitutions: DataFrame, practices: DataFrame, setting: int = 4,
                     patterns=EXCLUDED_CODE_PATTERNS) -> DataFrame:
    """Rows and net cost of every month and buyer group by what becomes of them in the savings analysis.

    Each row counts once, under the first reason that applies: 'practice' (not a standard practice), 'short code',
    'excluded', 'no equivalent' (no generic code), 'no benchmark' (nobody has a price for its generic code that
    month), otherwise 'covered'. So a month's reasons add up to all of its rows and cost.

    Facts are read once and reduced to one row per month, group, reason and generic code before months are compared.
    """
    standard = practices.where(F.col("setting") == setting).select(F.col("code").alias("practice"), F.lit(True).alias("standard"))
    rows = merged_month(facts, substitutions).join(standard, "practice", "left")
    reason = (F.when(F.col("standard").isNull(), "practice")
              .when(F.length(F.rtrim("bnf_code")) < 15, "short code")
              .when(like_any("bnf_code", tuple(patterns)), "excluded")
              .when(generic_code("bnf_code").isNull(), "no equivalent"))
    totals = (rows.select("month", "pct", "net_cost", "quantity", reason.alias("reason"), generic_code("bnf_code").alias("code"))
              .groupBy("month", "pct", "reason", F.when(F.col("reason").isNull(), F.col("code")).alias(GENERIC))
              .agg(F.count("*").alias("row_count"), F.sum("net_cost").alias("net_cost"),
                   F.count(unit_price("net_cost", "quantity")).alias("prices")))
    anyone = F.sum("prices").over(Window.partitionBy("month", GENERIC))
    compared = totals.where("reason IS NULL").withColumn("reason", F.when(anyone > 0, "covered").otherwise("no benchmark"))
    return (totals.where("reason IS NOT NULL").unionByName(compared).groupBy("month", "pct", "reason")
            .agg(F.sum("row_count").alias("row_count"), F.sum("net_cost").alias("net_cost")))


def spend_change_drivers(facts: DataFrame) -> DataFrame:
    """Every buyer group's change in net cost from one calendar month to the next, split into four effects.

    With a code's national price in both months: ``price_effect`` (the old quantity at the new price), ``volume_effect``
    (the change in quantity), ``local_effect`` (paying more or less than the national price). Other codes, such as new
    or discontinued ones, are the ``range_effect``. The effects add up to the change.
    """
    totals = facts.groupBy(F.to_date("month").alias("month"), "pct", "bnf_code").agg(
        F.sum("net_cost").alias("cost"), F.sum("quantity").alias("quantity"))
    sides = F.array(F.struct(F.col("month"), F.lit(1).alias("side")), F.struct(F.add_months("month", 1).alias("month"), F.lit(0).alias("side")))
    rows = totals.select(F.inline(sides), "pct", "bnf_code", "cost", "quantity")

    def of(column: str, side: int):
        return F.coalesce(F.sum(F.when(F.col("side") == side, F.col(column))), F.lit(0))

    # One row per code that a group bought in either month.
    pairs = rows.groupBy("month", "pct", "bnf_code").agg(
        *[of(column, side).alias(f"{column[0]}{side}") for column in ("cost", "quantity") for side in (0, 1)],
        F.max("side").alias("latest"), F.min("side").alias("earliest"))
    everyone = Window.partitionBy("month", "bnf_code")
    priced = pairs.withColumns({f"p{side}": ratio(F.sum(f"c{side}").over(everyone), F.sum(f"q{side}").over(everyone)) for side in (0, 1)})
    known = F.col("p0").isNotNull() & F.col("p1").isNotNull()
    effects = {
        "price_effect": F.when(known, (F.col("p1") - F.col("p0")) * F.col("q0")),
        "volume_effect": F.when(known, (F.col("q1") - F.col("q0")) * F.col("p1")),
        "local_effect": F.when(known, (F.col("c1") - F.col("p1") * F.col("q1")) - (F.col("c0") - F.col("p0") * F.col("q0"))),
        "range_effect": F.when(~known, F.col("c1") - F.col("c0")),
    }
    return (priced.groupBy("month", "pct").agg(
        F.sum("c1").alias("cost"), F.sum("c0").alias("previous_cost"),
        *[F.coalesce(F.sum(effect), F.lit(0.0)).alias(name) for name, effect in effects.items()],
        F.max("latest").alias("latest"), F.min("earliest").alias("earliest"))
        .where("latest = 1 AND earliest = 0").drop("latest", "earliest"))
