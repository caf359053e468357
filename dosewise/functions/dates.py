"""Month handling for the fact table's month column."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DateType

DEFAULT_MONTH = "2016-09-01"


def as_date(month) -> dt.date:
    if isinstance(month, dt.datetime):
        return month.date()
    if isinstance(month, dt.date):
        return month
    return dt.date.fromisoformat(str(month)[:10])


def month_equals(df: DataFrame, month, column: str = "month") -> Column:
    """A predicate on the stored month column that Parquet can push down.

    The comparison is made in the column's own type (timestamp at midnight, or
    date), so no cast wraps the column.
    """
    d = as_date(month)
    dtype = df.schema[column].dataType
    if isinstance(dtype, DateType):
        return F.col(column) == F.lit(d)
    return F.col(column) == F.lit(d.isoformat()).cast(dtype.simpleString())


def month_after(df: DataFrame, after, column: str = "month") -> Column:
    d = as_date(after)
    dtype = df.schema[column].dataType
    if isinstance(dtype, DateType):
        return F.col(column) > F.lit(d)
    return F.col(column) > F.lit(d.isoformat()).cast(dtype.simpleString())


def month_as_date(column: str = "month") -> Column:
    return F.to_date(F.col(column)).alias(column)


def month_in(df: DataFrame, months, column: str = "month") -> Column:
    """Membership in a list of months, written on the stored column for pushdown."""
    dtype = df.schema[column].dataType
    if isinstance(dtype, DateType):
        values = [F.lit(as_date(m)) for m in months]
    else:
        values = [F.lit(as_date(m).isoformat()).cast(dtype.simpleString()) for m in months]
    return F.col(column).isin(*values)
