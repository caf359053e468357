"""Where the savings are: top savings per entity, thresholds and breakdowns.

All take an already computed savings DataFrame, so one savings result can feed
several of them (persist it when it is reused).
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions import fits
from ..session import materialize
from .ranking import POS, SIZE, ordered_positions

DEFAULT_THRESHOLDS = tuple(float(t) for t in range(10, 1011, 100))


def top_savings_rows(savings: DataFrame, entity: str = "practice", n: int = 3) -> DataFrame:
    """Each entity's ``n`` largest savings rows, zeros included.

    Rows are numbered by saving descending, ties by code, within each entity.
    Spark turns ``row_number() <= n`` into a per-partition group limit, so only
    the top rows of each entity are shuffled to the window.
    """
    order = [F.desc("possible_savings"), F.asc("bnf_code")]
    if entity == "practice" and "pct" in savings.columns:
        order.append(F.asc_nulls_first("pct"))
    numbered = savings.withColumn(
        "row_number", F.row_number().over(Window.partitionBy(entity).orderBy(*order)))
    return (numbered.where(F.col("row_number") <= n)
            .select(F.col(entity).alias("entity"), "bnf_code", "possible_savings", "row_number"))


def top_savings_sum(savings: DataFrame, entity: str = "practice", n: int = 3) -> DataFrame:
    """Sum of each entity's ``n`` largest savings, ordered by entity."""
    return (top_savings_rows(savings, entity, n).groupBy("entity")
            .agg(F.sum("possible_savings").alias("possible_savings"))
            .orderBy("entity"))


def presentations_in_top_n(savings: DataFrame, entity: str = "practice", n: int = 3) -> DataFrame:
    """Per code, the sum of all entities' top-n rows; positive sums, largest first."""
    return (top_savings_rows(savings, entity, n).groupBy("bnf_code")
            .agg(F.sum("possible_savings").alias("possible_savings"))
            .where(F.col("possible_savings") > 0)
            .orderBy(F.desc("possible_savings"), F.asc("bnf_code")))


def savings_at_minimum(savings: DataFrame, minimum: float = 1000.0) -> DataFrame:
    """Per code, the total of savings rows that reach ``minimum``."""
    return (savings.where(F.col("possible_savings") >= F.lit(float(minimum)))
            .groupBy("bnf_code").agg(F.sum("possible_savings").alias("top_savings_sum"))
            .orderBy(F.desc("top_savings_sum"), F.asc("bnf_code")))


def threshold_sweep(savings: DataFrame, thresholds=DEFAULT_THRESHOLDS) -> DataFrame:
    """Total savings at or above each threshold, in one pass over the savings.

    Each threshold is one conditional sum of a single aggregation; the result
    is then unpivoted to one row per threshold.
    """
    ts = [float(t) for t in thresholds]
    sums = [F.coalesce(F.sum(F.when(F.col("possible_savings") >= F.lit(t), F.col("possible_savings"))),
                       F.lit(0.0)).alias(f"t{i}") for i, t in enumerate(ts)]
    wide = savings.agg(*sums)
    pairs = ", ".join(f"cast({t!r} as double), t{i}" for i, t in enumerate(ts))
    return wide.selectExpr(f"stack({len(ts)}, {pairs}) as (threshold, total)")


def savings_breakdown(report: DataFrame, by: str = "category", n: int | None = None) -> DataFrame:
    """Total savings per value of ``by`` (null is a group), largest first."""
    out = (report.groupBy(F.col(by).alias("group_value"))
           .agg(F.sum("possible_savings").alias("possible_savings"))
           .orderBy(F.desc("possible_savings"), F.asc_nulls_first("group_value")))
    return out.limit(n) if n else out


def entity_savings_totals(report: DataFrame, entity: str = "pct") -> DataFrame:
    """Per entity, the number of savings rows and their total."""
    return (report.groupBy(F.col(entity).alias("entity"))
            .agg(F.count(F.lit(1)).alias("row_count"),
                 F.sum("possible_savings").alias("possible_savings"))
            .orderBy(F.desc("possible_savings"), F.asc_nulls_first("entity")))


def total_savings(savings: DataFrame) -> DataFrame:
    """One row: the grand total, 0 when there are no rows."""
    return savings.agg(F.coalesce(F.sum("possible_savings"), F.lit(0.0)).alias("total"))


def top_entities(top_sums: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` entities with the largest top-n sums."""
    return top_sums.orderBy(F.desc("possible_savings"), F.asc("entity")).limit(k)


def describe_values(df: DataFrame, column: str) -> DataFrame:
    """Count, mean, sample deviation, min, exact quartiles and max, in one row.

    Quartiles interpolate at position q * (count - 1). The values are ordered
    with the distributed ordering step, then a single aggregation picks the
    quartile neighbours alongside the moments.
    """
    values = df.select(F.col(column).cast("double").alias("_v")).where(F.col("_v").isNotNull())
    ranked = ordered_positions(values, [], [F.col("_v").asc()])
    aggs = [F.count(F.lit(1)).alias("count"), F.avg("_v").alias("mean"),
            F.stddev_samp("_v").alias("std"), F.min("_v").alias("min")]
    names = {"p25": 0.25, "p50": 0.5, "p75": 0.75}
    for name, q in names.items():
        at = F.lit(q) * (F.col(SIZE) - 1)
        aggs.append(F.max(F.when(F.col(POS) == F.floor(at), F.col("_v"))).alias(f"{name}_lo"))
        aggs.append(F.max(F.when(F.col(POS) == F.ceil(at), F.col("_v"))).alias(f"{name}_hi"))
    aggs.append(F.max("_v").alias("max"))
    wide = ranked.agg(*aggs)
    cols = [F.col("count"), F.col("mean"), F.col("std"), F.col("min")]
    for name, q in names.items():
        at = F.lit(q) * (F.col("count") - 1)
        lo, hi = F.col(f"{name}_lo"), F.col(f"{name}_hi")
        cols.append((lo + (hi - lo) * (at - F.floor(at))).alias(name))
    cols.append(F.col("max"))
    return wide.select(*cols)


def quantile_trim(df: DataFrame, column: str = "possible_savings", q: float = 0.95) -> DataFrame:
    """Rows whose value is strictly below the interpolated percentile ``q``.

    The percentile is one number: it is computed first (with the distributed
    ordering step) and the rows are then filtered against it as a literal.
    """
    values = df.select(F.col(column).cast("double").alias("_v")).where(F.col("_v").isNotNull())
    ranked = ordered_positions(values, [], [F.col("_v").asc()])
    at = F.lit(q) * (F.col(SIZE) - 1)
    lo, hi, pos = ranked.agg(
        F.max(F.when(F.col(POS) == F.floor(at), F.col("_v"))),
        F.max(F.when(F.col(POS) == F.ceil(at), F.col("_v"))),
        F.max(at)).first()
    if lo is None:
        return df.where(F.lit(False))
    cut = lo + (hi - lo) * (pos - int(pos))
    return df.where(F.col(column) < F.lit(cut))


def singleton_rows(report: DataFrame, name_col: str = "bnf_presentation") -> DataFrame:
    """Report rows whose (non-null) presentation name occurs exactly once."""
    once = (report.where(F.col(name_col).isNotNull()).groupBy(name_col)
            .agg(F.count(F.lit(1)).alias("_c")).where(F.col("_c") == 1).select(name_col))
    return report.join(once, name_col, "left_semi")


def decay_fit(sweep: DataFrame) -> DataFrame:
    """Exponential decay total = a * exp(-b * threshold) fitted to a sweep.

    A least-squares line of ln(total) on threshold over points with a positive
    total; ``r2`` is the squared correlation of that line.
    """
    points = sweep.where(F.col("total") > 0).select("threshold", F.log("total").alias("_y"))
    fit = points.agg(F.count(F.lit(1)).alias("points"), *fits.line_fit_aggs(F.col("_y"), F.col("threshold")))
    r = fits.correlation()
    return fit.select(F.exp(fits.intercept()).alias("a"), (-fits.slope()).alias("b"), "points",
                      (r * r).alias("r2"))


def savings_curves(savings: DataFrame, thresholds=DEFAULT_THRESHOLDS, entity: str = "pct") -> DataFrame:
    """Per entity, total savings at or above each threshold, with the curve that fits them best.

    The curve is floor + drop * exp(-rate * threshold), floor and drop at least 0, rate from 0.0001 to 1: ``floor`` is
    the level at which savings settle once small ones are ignored. Entities are reduced to one row of totals each before
    the fit, which runs on Arrow batches of them.
    """
    ts = [float(t) for t in thresholds]
    saving = F.col("possible_savings")
    sums = F.array(*[F.coalesce(F.sum(F.when(saving >= t, saving)), F.lit(0.0)) for t in ts])

    def fit(totals: pa.Array) -> pa.Array:
        y = np.array(totals.to_pylist(), float).reshape(-1, len(ts))
        return pa.StructArray.from_arrays([pa.array(v) for v in fits.decay_curves(np.array(ts), y)], ["floor", "drop", "rate"])

    rows = savings.groupBy(entity).agg(sums.alias("totals"))
    rows = rows.withColumn("c", F.arrow_udf(fit, "floor double, drop double, rate double")("totals"))
    points = F.arrays_zip(F.array(*map(F.lit, ts)).alias("threshold"), F.col("totals").alias("total"))
    return (rows.select(entity, F.inline(points), "c.*")
            .select(entity, "threshold", "total", (F.col("floor") + F.col("drop") * F.exp(-F.col("rate") * F.col("threshold"))).alias("fitted"),
                    "floor", "drop", "rate"))


def persistent_savings(history: DataFrame, minimum: float = 0.0, min_months: int = 3) -> DataFrame:
    """Runs of consecutive months in which a practice could save on a code.

    From a month-keyed practice savings table, months with savings above
    ``minimum`` are grouped into runs of consecutive calendar months (gaps and
    islands: month index minus row number is constant within a run). One row
    per run of at least ``min_months`` months, longest and largest first. The
    windows are per (practice, pct, code), so a group holds at most one row per
    month.
    """
    saving = history.where(F.col("possible_savings") > F.lit(float(minimum)))
    index = F.year("month") * 12 + F.month("month")
    w = Window.partitionBy("practice", "pct", "bnf_code").orderBy("month")
    islands = saving.withColumn("_run", index - F.row_number().over(w))
    runs = islands.groupBy("practice", "pct", "bnf_code", "_run").agg(
        F.min("month").alias("first_month"), F.max("month").alias("last_month"),
        F.count(F.lit(1)).alias("months"), F.sum("possible_savings").alias("possible_savings"))
    # Stored, since sorting reads its input twice.
    return (materialize(runs.where(F.col("months") >= min_months).drop("_run"), "savings-runs")
            .orderBy(F.desc("months"), F.desc("possible_savings"), "practice", "pct", "bnf_code",
                     "first_month"))


def monthly_savings_totals(history: DataFrame, entity: str = "pct") -> DataFrame:
    """Per month and entity, the number of savings rows, their total and the
    largest single saving, from a month-keyed practice savings table."""
    return (history.groupBy("month", F.col(entity).alias("entity"))
            .agg(F.count(F.lit(1)).alias("row_count"),
                 F.sum("possible_savings").alias("possible_savings"),
                 F.max("possible_savings").alias("largest_saving"))
            .orderBy("month", F.desc("possible_savings"), "entity"))
