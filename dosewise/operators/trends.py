"""Monthly price rankings of buyer groups and their trends.

For a product family (a code pattern), each buyer group's mean unit price per
month is ranked against the others; a straight line through a group's rank
history shows whether it is steadily getting dearer or cheaper.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions import fits
from ..functions.dates import as_date
from ..functions.prices import unit_price
from .filters import standard_practice_rows
from .ranking import exact_percentiles

DEFAULT_PATTERN = "0601060D0%"


def entity_month_prices(facts: DataFrame, practices: DataFrame, pattern: str = DEFAULT_PATTERN,
                        setting: int = 4) -> DataFrame:
    """Per (month, pct): rows, mean and exact median unit price of the family.

    Codes are taken as stored (not merged); rows with zero quantity are left
    out. The median is computed with the distributed ordering step, so a large
    buyer group is not gathered into one task.
    """
    rows = facts.where(F.col("bnf_code").like(pattern) & (F.col("quantity") > 0))
    rows = standard_practice_rows(rows, practices, setting)
    priced = rows.select(F.to_date("month").alias("month"), "pct",
                         unit_price("net_cost", "quantity").alias("price"))
    stats = exact_percentiles(priced, ["month", "pct"], "price", {"p50th": 0.5}, mean="pmean")
    return stats.select("month", "pct", F.col("n").alias("pcount"), "pmean", "p50th")


def monthly_price_rank(prices: DataFrame) -> DataFrame:
    """Dense rank of buyer groups by mean price within each month (1 cheapest)."""
    ranked = prices.withColumn(
        "p_rank", F.dense_rank().over(Window.partitionBy("month").orderBy("pmean")).cast("int"))
    return ranked.select("month", "pct", "pmean", "p50th", "p_rank").orderBy("month", "p_rank", "pct")


def entity_series(ranks: DataFrame, entities: list[str] | None = None, after=None) -> DataFrame:
    """Rank history of chosen groups and/or of months after a date."""
    out = ranks
    if entities is not None:
        out = out.where(F.col("pct").isin(list(entities)))
    if after is not None:
        out = out.where(F.col("month") > F.lit(as_date(after)))
    return out.select("month", "pct", "pmean", "p_rank")


def rank_trend(ranks: DataFrame, after=None, min_points: int = 3) -> DataFrame:
    """Least-squares line of rank on observation index 0..n-1 per buyer group.

    Gaps between months are ignored. ``ssr`` is the sum of squared residuals,
    syy - sxy^2 / sxx. Groups with fewer than ``min_points`` points are left out.
    """
    series = ranks if after is None else ranks.where(F.col("month") > F.lit(as_date(after)))
    indexed = series.withColumn(
        "_x", (F.row_number().over(Window.partitionBy("pct").orderBy("month")) - 1).cast("double"))
    y = F.col("p_rank").cast("double")
    fit = indexed.groupBy("pct").agg(F.count(F.lit(1)).alias("n"), *fits.line_fit_aggs(y, F.col("_x")))
    return fit.where(F.col("n") >= min_points).select(
        "pct", "n", fits.slope().alias("slope"), fits.intercept().alias("intercept"),
        fits.residual_sum_of_squares().alias("ssr"))


def rank_movers(trend: DataFrame, max_ssr: float = 10000.0, up: float = 4.0,
                down: float = -1.3) -> DataFrame:
    """Groups with a clean fit whose rank rose ('dropped') or fell ('improved')."""
    direction = (F.when(F.col("slope") > up, F.lit("dropped"))
                 .when(F.col("slope") < down, F.lit("improved")))
    size = F.abs((F.col("slope") * F.col("n") - 1).cast("long"))
    return (trend.where(F.col("ssr") < max_ssr).withColumn("direction", direction)
            .where(F.col("direction").isNotNull())
            .select("pct", "n", "slope", "intercept", "ssr", "direction", size.alias("size")))
