"""Price expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def unit_price(cost: str | Column, quantity: str | Column = "quantity") -> Column:
    """Cost per unit; null where the quantity is zero (no error, no infinity)."""
    c = F.col(cost) if isinstance(cost, str) else cost
    q = F.col(quantity) if isinstance(quantity, str) else quantity
    return F.try_divide(c.cast("double"), q.cast("double"))


def ratio(numerator: Column, denominator: Column) -> Column:
    """numerator / denominator, null when the denominator is zero or null."""
    return F.try_divide(numerator.cast("double"), denominator.cast("double"))
