"""Score scaling and comparison that is robust to floating-point error."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# Scores and costs that are equal to this many decimal places are treated as ties.
DECIMALS = 9

# Values that differ by more than this never round to the same value.
ROUNDING_TOLERANCE = 2 * 10.0**-DECIMALS

# Relative tolerance below which a range is attributed to floating-point summation order.
_FLOAT_EPSILON = 1e-13


def round_score(score: Column | str) -> Column:
    return F.round(score, DECIMALS)


def min_max_scale(value: Column, low: float | None, high: float | None) -> Column:
    """Scale a value from [low, high] to [0, 1]. Return 0 if the bounds are missing or effectively equal."""
    if low is None or math.isclose(low, high, rel_tol=_FLOAT_EPSILON):
        return F.lit(0.0)
    return (value - low) / (high - low)
