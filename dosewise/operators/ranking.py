"""Exact order statistics without gathering a group into one task.

``ordered_positions`` gives every row its 0-based position within its group in a
total order, plus the group size, with work spread over all partitions even when
one group holds a large share of the rows:

1. Range-partition on (group, order) with a fixed partition count, so one hot
   group is split across several contiguous partitions, and sort within them.
2. Tag each row with its partition and its offset inside the partition, and
   store the result once (a reliable checkpoint): the range bounds come from a
   sample whose rows depend on shuffle arrival order, so every later read must
   see the same stored placement rather than a recomputed one.
   The partition id and offset are kept as columns of the stored table.
3. Add up the rows of each (partition, group). That table has at most
   groups + partitions rows, because range partitions are contiguous.
4. A prefix sum over that small table gives each slice's offset in its group.
5. Join the small table back and add the offsets.

Exact percentiles and equal-sized tiles are built on these positions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import materialize

POS = "_pos"
SIZE = "_n"
_PID = "_pid"
_LOCAL = "_local"
_GROUP = "_group"
_WEIGHT = "_weight"
_TIE = "_tie"


def _partitions(df: DataFrame, num_partitions: int | None) -> int:
    if num_partitions:
        return int(num_partitions)
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def ordered_positions(df: DataFrame, group_cols: list[str], order_cols: list[Column | str],
                      num_partitions: int | None = None, weight: str | None = None) -> DataFrame:
    """Add ``_pos`` (0-based position within the group) and ``_n`` (group size).

    ``order_cols`` are sort expressions (use ``F.asc_nulls_first`` and the like);
    rows that tie on every group and order column are interchangeable, and a hash
    of the whole row spreads them over partitions. Group columns must not be
    null. With no group columns the whole input is one group. A row stands for
    as many equal rows as its column ``weight`` says (default one), and ``_pos``
    is the position of the first of them.
    """
    groups = list(group_cols)
    tie = F.xxhash64(*df.columns)
    base = df.withColumn(_WEIGHT, F.col(weight) if weight else F.lit(1).cast("long"))
    if not groups:
        base = base.withColumn(_GROUP, F.lit(0))
        groups = [_GROUP]
    sort_exprs = [F.col(g).asc() for g in groups] + [
        F.col(c).asc() if isinstance(c, str) else c for c in order_cols] + [F.col(_TIE).asc()]
    n = _partitions(df, num_partitions)
    ranged = materialize(
        base.withColumn(_TIE, tie).repartitionByRange(n, *sort_exprs)
        .sortWithinPartitions(*sort_exprs)
        .withColumn(_PID, F.spark_partition_id())
        .withColumn(_LOCAL, F.monotonically_increasing_id()
                    - F.shiftleft(F.col(_PID).cast("long"), 33)).drop(_TIE), "ordered")
    slices = ranged.groupBy(_PID, *groups).agg(
        F.sum(_WEIGHT).alias("_cnt"), F.min(_LOCAL).alias("_first"))
    in_group = Window.partitionBy(*groups).orderBy(_PID)
    whole_group = Window.partitionBy(*groups)
    slices = slices.select(
        _PID, *groups, "_first",
        (F.sum("_cnt").over(in_group) - F.col("_cnt")).alias("_offset"),
        F.sum("_cnt").over(whole_group).alias(SIZE))
    if weight:
        in_slice = Window.partitionBy(_PID, *groups).orderBy(_LOCAL).rowsBetween(Window.unboundedPreceding, 0)
        ranged = ranged.withColumn("_before", F.sum(_WEIGHT).over(in_slice) - F.col(_WEIGHT))
        before = F.col("_before")
    else:
        before = F.col(_LOCAL) - F.col("_first")
    out = (ranged.join(slices, [_PID, *groups])
           .withColumn(POS, F.col("_offset") + before)
           .drop(_PID, _LOCAL, _WEIGHT, "_first", "_offset", "_before"))
    if not group_cols:
        out = out.drop(_GROUP)
    return out


def exact_percentiles(df: DataFrame, group_cols: list[str], value_col: str,
                      quantiles: dict[str, float],
                      num_partitions: int | None = None,
                      mean: str | None = None) -> DataFrame:
    """Linear-interpolated percentiles per group, at position q * (n - 1).

    Nulls are ignored; groups with no value give no row. Returns the group
    columns, ``n`` and one column per entry of ``quantiles`` (name -> q), and
    the mean of all values in a column named ``mean``, if given. Equal values
    are counted first and ordered as one row, so a value that most rows share
    costs no more than any other.
    """
    values = df.select(*group_cols, F.col(value_col).cast("double").alias("_v")).where(
        F.col("_v").isNotNull())
    counted = values.groupBy(*group_cols, "_v").agg(F.count(F.lit(1)).alias("_rows"))
    ranked = ordered_positions(counted, group_cols, [F.col("_v").asc()], num_partitions, weight="_rows")

    def covers(position: Column) -> Column:
        return (F.col(POS) <= position) & (position < F.col(POS) + F.col("_rows"))

    wanted = F.lit(False)
    picks = []
    for name, q in quantiles.items():
        at = F.lit(float(q)) * (F.col(SIZE) - 1)
        lo, hi = F.floor(at), F.ceil(at)
        wanted = wanted | covers(lo) | covers(hi)
        picks.append((name, q, lo, hi))
    chosen = ranked if mean else ranked.where(wanted)
    aggs = [F.max(SIZE).alias("n")]
    if mean:
        aggs.append((F.sum(F.col("_v") * F.col("_rows")) / F.sum("_rows")).alias(mean))
    for name, q, lo, hi in picks:
        aggs.append(F.max(F.when(covers(lo), F.col("_v"))).alias(f"_{name}_lo"))
        aggs.append(F.max(F.when(covers(hi), F.col("_v"))).alias(f"_{name}_hi"))
    grouped = chosen.groupBy(*group_cols).agg(*aggs)
    cols = [F.col(k) for k in group_cols] + [F.col("n")] + ([F.col(mean)] if mean else [])
    for name, q, _, _ in picks:
        at = F.lit(float(q)) * (F.col("n") - 1)
        frac = at - F.floor(at)
        lo_v, hi_v = F.col(f"_{name}_lo"), F.col(f"_{name}_hi")
        cols.append((lo_v + (hi_v - lo_v) * frac).alias(name))
    return grouped.select(*cols)


def ntile_of(position: Column, size: Column, tiles: int) -> Column:
    """Tile number (1-based) of a 0-based position, as SQL NTILE assigns it.

    The first ``size mod tiles`` tiles hold one row more than the others.
    """
    per = F.floor(size / F.lit(tiles))
    extra = size % F.lit(tiles)
    big = extra * (per + 1)
    return F.when(position < big, F.floor(position / (per + 1)) + 1).otherwise(
        extra + F.floor((position - big) / F.greatest(per, F.lit(1))) + 1).cast("int")
