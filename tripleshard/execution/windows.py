"""Skew-tolerant ordered window functions: running total, lag and lead.

Spark sends all rows of a window partition key to one task. This module range-partitions each hot key by its sort
order into slices. Each slice is evaluated as a separate window and then combined with a carry-over from the preceding
or following slices: their total, or their last or first value. Without hot keys, the plan is that of a plain window.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tripleshard.execution.joins import lookup_join, with_join_hint
from tripleshard.execution.scratch import Measured, materialize
from tripleshard.execution.settings import HOT_KEY_ROWS, get_shuffle_partitions

# Expected number of sampled rows per slice when choosing slice boundaries.
_SAMPLE_HITS = 50

# Maximum number of slice boundaries per shuffle partition, counted across all keys.
_BOUNDARIES_PER_PARTITION = 8


class WindowFunction(NamedTuple):
    """A window function decomposed into steps that can be evaluated per slice."""

    within: Callable[[WindowSpec], Column]
    """Evaluate the function within a single slice."""
    summary: Callable[[Column], Column]
    """Aggregate a single slice, given each row's sort key."""
    carried: Callable[[str, WindowSpec], Column]
    """Compute the carry-over from other slices, given the name of the summary column."""
    stitched: Callable[[Column, Column], Column]
    """Combine the slice-local value and the carry-over into the final result."""


def running_total(value_sql: str) -> WindowFunction:
    """Return the cumulative sum of a SQL expression, including the current row. Nulls count as 0."""
    total = F.sum(F.expr(f"coalesce({value_sql}, 0)"))
    return WindowFunction(
        lambda window: total.over(window.rowsBetween(Window.unboundedPreceding, 0)),
        lambda _: total,
        lambda name, window: F.sum(name).over(
            window.rowsBetween(Window.unboundedPreceding, -1)
        ),
        lambda slice_total, carry: slice_total + F.coalesce(carry, F.lit(0)),
    )


def lag_non_null(value_sql: str) -> WindowFunction:
    """Return the previous non-null value of a SQL expression."""
    return _nearest_non_null(value_sql, "lag", F.max_by)


def lead_non_null(value_sql: str) -> WindowFunction:
    """Return the next non-null value of a SQL expression."""
    return _nearest_non_null(value_sql, "lead", F.min_by)


@dataclass(frozen=True)
class Ordering:
    """A window specification partitioned by ``keys`` and sorted by ``order``, ascending with nulls first.

    Null keys are treated like any other key. Rows with equal sort keys stay in the same slice, in arbitrary order.
    """

    keys: Sequence[str]
    order: Sequence[str]
    cuts: Measured | None = None

    def sliced_for(self, rows: DataFrame) -> "Ordering":
        """Return a copy of this ordering with slice boundaries for the hot keys in ``rows``.

        Boundaries are sampled and work for any table with the same columns. They affect only speed, not results.
        """
        spark = rows.sparkSession
        hot_key_rows = HOT_KEY_ROWS.of(spark)
        fraction = min(1.0, _SAMPLE_HITS / hot_key_rows)
        sample = materialize(
            rows.select(self._hash(), self._place().alias("_place")).sample(
                fraction=fraction, seed=1
            )
        )
        stride = max(
            round(fraction * hot_key_rows),
            sample.rows // (_BOUNDARIES_PER_PARTITION * get_shuffle_partitions(spark))
            + 1,
        )
        if sample.rows < stride:
            return Ordering(self.keys, self.order)
        ranked_df = sample.df.withColumn(
            "_rank", F.row_number().over(Window.partitionBy("_hash").orderBy("_place"))
        )
        bounds = ranked_df.where(f"_rank % {stride} = 0").groupBy("_hash")
        bounds = materialize(
            bounds.agg(F.expr("sort_array(collect_list(_place)) AS _cuts")),
            most=F.max(F.size("_cuts")),
        )
        return Ordering(self.keys, self.order, bounds if bounds.rows else None)

    def apply(self, rows: DataFrame, **functions: WindowFunction) -> DataFrame:
        """Add a column for each window function. If any key is sliced, the input is scanned twice."""
        if self.cuts is None:
            # With no boundaries and no keys, the table is small enough for one task, so partition by a constant.
            window = Window.partitionBy(*(self.keys or [F.lit(0)])).orderBy(*self.order)
            return rows.withColumns(
                {name: function.within(window) for name, function in functions.items()}
            )

        sliced_df = self._sliced(rows)
        window = Window.partitionBy("_slice").orderBy(*self.order)
        result_columns = {
            name: function.stitched(function.within(window), F.col("_carried")[name])
            for name, function in functions.items()
        }
        joined_df = sliced_df.join(
            with_join_hint(self._carried(sliced_df, functions)), "_slice", "left"
        )
        return joined_df.withColumns(result_columns).drop("_slice", "_carried")

    def _sliced(self, rows: DataFrame) -> DataFrame:
        """Add ``_slice``: the ``key`` and, for hot keys, the ``number`` of preceding boundaries (by binary search)."""
        hashed_df = rows.withColumn("_key_hash", self._hash())
        sliced_df = lookup_join(
            hashed_df, self.cuts.select("_cuts", _key_hash="_hash"), "_key_hash", "left"
        )
        sliced_df = sliced_df.withColumn("_number", F.expr("nvl2(_cuts, 0, NULL)"))
        for bit in reversed(range(self.cuts.observed["most"].bit_length())):
            is_past_bound = (
                F.get("_cuts", F.col("_number") + (1 << bit) - 1) < self._place()
            )
            sliced_df = sliced_df.withColumn(
                "_number",
                F.col("_number") + F.when(is_past_bound, 1 << bit).otherwise(0),
            )
        key = F.struct(*self.keys or [F.lit(0)]).alias("key")
        sliced_df = sliced_df.withColumn(
            "_slice", F.struct(key, F.col("_number").alias("number"))
        )
        return sliced_df.drop("_key_hash", "_cuts", "_number")

    def _carried(
        self, sliced_df: DataFrame, functions: dict[str, WindowFunction]
    ) -> DataFrame:
        """Return (_slice, _carried) for each slice of a hot key. This window has only one row per slice."""
        summaries = (
            function.summary(self._place()).alias(name)
            for name, function in functions.items()
        )
        summary_df = (
            sliced_df.where("_slice.number IS NOT NULL")
            .groupBy("_slice")
            .agg(*summaries)
        )
        window = Window.partitionBy("_slice.key").orderBy("_slice.number")
        carry_columns = (
            function.carried(name, window).alias(name)
            for name, function in functions.items()
        )
        return summary_df.select("_slice", F.struct(*carry_columns).alias("_carried"))

    def _hash(self) -> Column:
        """Hash the partition keys. Collisions are harmless: colliding keys just share slice boundaries."""
        return F.xxhash64(F.lit(0), *self.keys).alias("_hash")

    def _place(self) -> Column:
        return F.struct(*self.order)


def _nearest_non_null(
    value_sql: str, offset_func: str, agg_func: Callable[[Column, Column], Column]
) -> WindowFunction:
    return WindowFunction(
        lambda window: F.expr(f"{offset_func}({value_sql}) IGNORE NULLS").over(window),
        lambda sort_key: agg_func(
            F.expr(value_sql), F.when(F.expr(value_sql).isNotNull(), sort_key)
        ),
        lambda name, window: F.expr(f"{offset_func}(`{name}`) IGNORE NULLS").over(
            window
        ),
        F.coalesce,
    )
