"""Assign row IDs in parallel and materialize them so they stay stable across retries."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripleshard.execution.joins import lookup_join, with_join_hint
from tripleshard.execution.scratch import Measured, Table, materialize

# monotonically_increasing_id stores the row position in this many low bits and the partition ID in the high bits.
_POSITION_BITS = 33


def with_unique_ids(df: DataFrame) -> Measured:
    """Prepend a unique, non-consecutive ``id`` column that follows the row order of a sorted input."""
    return materialize(
        df.select(F.monotonically_increasing_id().alias("id"), "*"), last=F.max("id")
    )


def with_dense_ids(df: DataFrame) -> Measured:
    """Prepend an ``id`` column with consecutive values from 0 to n - 1."""
    table = with_unique_ids(df)
    if table.rows == 0 or table.observed["last"] == table.rows - 1:
        return table
    sparse_df = table.df.withColumn("_task", F.shiftright("id", _POSITION_BITS))
    # The unpartitioned window is safe because it has only one row per task.
    start_id = F.sum("count").over(Window.orderBy("_task")) - F.col("count")
    offset = (start_id - F.shiftleft("_task", _POSITION_BITS)).alias("_shift")
    offsets_df = with_join_hint(
        sparse_df.groupBy("_task").count().select("_task", offset)
    )
    dense_df = sparse_df.join(offsets_df, "_task").withColumn(
        "id", F.col("id") + F.col("_shift")
    )
    return table.view(dense_df.drop("_task", "_shift"))


def with_rank(table: Table, group_col: str, order_by: list[Column]) -> DataFrame:
    """Add a 1-based ``rank`` within each of a few large groups. ``order_by`` must not produce ties.

    A window function sends each group to a single task, so tables too large for one task are
    ranked with a distributed global sort instead.
    """
    table = materialize(table)
    if table.fits_one_task:
        return table.df.withColumn(
            "rank", F.row_number().over(Window.partitionBy(group_col).orderBy(order_by))
        )
    numbered_df = with_dense_ids(table.df.orderBy(group_col, *order_by)).df
    first_ids_df = numbered_df.groupBy(group_col).agg(F.min("id").alias("first_id"))
    rank = F.expr("int(id - first_id + 1)")
    return (
        lookup_join(numbered_df, first_ids_df, group_col)
        .withColumn("rank", rank)
        .drop("id", "first_id")
    )
