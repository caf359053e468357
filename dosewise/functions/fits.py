"""Least-squares fits: lines as aggregate expressions, decay curves on arrays of points.

Line fits never divide by zero: degenerate groups (one point, constant x or constant y)
give nulls instead of errors, since the sums of squares are combined with ``try_divide``.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F


def line_fit_aggs(y: Column, x: Column) -> list[Column]:
    """Aggregates ``_sxx``, ``_sxy``, ``_syy``, ``_mx``, ``_my`` over pairs where both are set."""
    return [F.regr_sxx(y, x).alias("_sxx"), F.regr_sxy(y, x).alias("_sxy"), F.regr_syy(y, x).alias("_syy"),
            F.regr_avgx(y, x).alias("_mx"), F.regr_avgy(y, x).alias("_my")]


def slope() -> Column:
    return F.try_divide(F.col("_sxy"), F.col("_sxx"))


def intercept() -> Column:
    return F.col("_my") - slope() * F.col("_mx")


def residual_sum_of_squares() -> Column:
    return F.greatest(F.col("_syy") - F.try_divide(F.col("_sxy") * F.col("_sxy"), F.col("_sxx")), F.lit(0.0))


def correlation() -> Column:
    """Pearson correlation; null when either variable is constant."""
    return F.try_divide(F.col("_sxy"), F.sqrt(F.col("_sxx") * F.col("_syy")))


def _decay_at(rate: np.ndarray, t: np.ndarray, y: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Squared error, floor and drop (at the first ``t``) of the best curve with the given rate, for each row of ``y``."""
    e = np.exp(-rate[:, None] * (t - t[0]))
    mean_e, mean_y = e.mean(1), y.mean(1)
    spread = ((e - mean_e[:, None]) ** 2).sum(1)
    drop = ((e - mean_e[:, None]) * (y - mean_y[:, None])).sum(1) / np.maximum(spread, 1e-300)
    floor = mean_y - drop * mean_e
    # Where the free line breaks a bound, the best allowed one lies on a bound.
    drop = np.where(floor < 0, np.maximum((e * y).sum(1) / (e * e).sum(1), 0), drop)
    floor = np.where(drop < 0, np.maximum(mean_y, 0), np.maximum(floor, 0))
    drop = np.maximum(drop, 0)
    return ((y - floor[:, None] - drop[:, None] * e) ** 2).sum(1), floor, drop


def decay_curves(t: np.ndarray, y: np.ndarray, lowest: float = 1e-4, highest: float = 1.0, steps: int = 400,
                 ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Floor, drop and rate of the curve floor + drop * exp(-rate * t) closest to each row of ``y``; floor and drop are
    at least 0. For a fixed rate the other two follow from a line fit, so only the rate is searched: first over evenly
    spaced logarithms, then by narrowing the interval around the best one."""
    if not len(y):
        return (np.zeros(0),) * 3
    logs = np.linspace(np.log(lowest), np.log(highest), steps)
    errors = np.stack([_decay_at(np.full(len(y), np.exp(step)), t, y)[0] for step in logs])
    best = errors.argmin(0)
    low, high = logs[np.maximum(best - 1, 0)], logs[np.minimum(best + 1, steps - 1)]
    for _ in range(60):
        third = (high - low) / 3
        left, right = (_decay_at(np.exp(at), t, y)[0] for at in (low + third, high - third))
        low, high = np.where(left > right, low + third, low), np.where(left > right, high, high - third)
    middle = (low + high) / 2
    refined = _decay_at(np.exp(middle), t, y)[0] < errors.min(0)
    rate = np.clip(np.exp(np.where(refined, middle, logs[best])), lowest, highest)
    _, floor, drop = _decay_at(rate, t, y)
    return floor, drop * np.exp(rate * t[0]), rate
