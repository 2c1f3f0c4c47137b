"""Rolling totals over a trailing time window, and their peaks.

A ``RANGE`` window frame sends all rows of a key to one task, which re-aggregates the whole frame for each row. Instead,
each amount is added at its timestamp and subtracted one span later, so the window total is a running total of these
deltas. The cost is independent of the span, and skewed keys are split into time slices.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripleshard.execution.scratch import materialize
from tripleshard.execution.windows import Ordering, running_total


def compute_rolling_totals(
    df: DataFrame, keys: Sequence[str], *, at: str, span: int, amount: str = "1"
) -> DataFrame:
    """Return (keys, at, total) for each distinct key and time, summing ``amount`` over ``(at - span, at]``.

    ``at`` and ``amount`` are integer SQL expressions, so the deltas cancel exactly. Rows with a null time are ignored,
    null amounts count as 0, null keys form their own group, and duplicate rows are all counted.
    """
    if span < 1:
        raise ValueError("a frame must span at least 1")
    events = df.select(
        *keys,
        F.expr(f"bigint({at}) AS _at"),
        F.expr(f"coalesce(bigint({amount}), 0) AS _amount"),
    )
    deltas = events.where("_at IS NOT NULL").select(
        *keys,
        F.expr(
            f"stack(2, _at, _amount, true, _at + {span}L, -_amount, false) AS (at, _step, _enters)"
        ),
    )
    deltas = deltas.groupBy(*keys, "at").agg(
        F.sum("_step").alias("_step"), F.bool_or("_enters").alias("_enters")
    )
    deltas = materialize(deltas).df
    totals = (
        Ordering(keys, ["at"])
        .sliced_for(deltas)
        .apply(deltas, total=running_total("_step"))
    )
    return totals.where("_enters").select(*keys, "at", "total")


def find_peak_totals(totals: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return (keys, at, total): each key's maximum rolling total and the earliest time at which it occurs."""
    first_peak_time = F.expr("min_by(at, struct(-total, at)) AS at")
    return totals.groupBy(*keys).agg(first_peak_time, F.max("total").alias("total"))
