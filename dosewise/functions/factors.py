"""Divisors of dispensed quantities, as evidence of pack sizes."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F


def quantity_factors(quantity: str | Column = "quantity", max_factor: int = 5000) -> Column:
    """Array of the bounded divisors of a quantity.

    For each i from 1 to min(floor(sqrt(n)), floor(sqrt(max_factor))) that
    divides n: i, and n / i when it differs and is at most ``max_factor``. Each
    factor appears once; quantities below 1 give an empty array.
    """
    n = (F.col(quantity) if isinstance(quantity, str) else quantity).cast("long")
    limit = F.least(F.floor(F.sqrt(n.cast("double"))),
                    F.lit(math.isqrt(int(max_factor)))).cast("long")
    divisors = F.filter(F.sequence(F.lit(1).cast("long"), F.greatest(limit, F.lit(1).cast("long"))),
                        lambda i: n % i == 0)
    pairs = F.flatten(F.transform(divisors, lambda i: F.array(i, F.floor(n / i).cast("long"))))
    kept = F.filter(F.array_distinct(pairs), lambda f: f <= F.lit(max_factor))
    return F.when(n >= 1, kept).otherwise(F.array().cast("array<long>"))
