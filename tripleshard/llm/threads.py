"""Separate conversations that fit in one row from the few oversized ones that must be split across tasks."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripleshard.execution.joins import HotKeys, lookup_join
from tripleshard.execution.scratch import materialize

# Each message has weight 1, plus 1 per 16 KiB of text, so a weight limit bounds both message count and bytes.
MESSAGE_WEIGHT = "1 + octet_length(text) DIV 16384"


def split_by_size(
    messages_df: DataFrame, key_col: str, max_weight: int
) -> tuple[DataFrame, DataFrame | None]:
    """Split messages into (small, large) by the total weight of their key.

    A key is large if its weight exceeds ``max_weight``. The second result is None if there are no large keys.
    """
    keyed_df = messages_df.withColumn("_key", F.struct(key_col))
    weights_df = messages_df.groupBy(key_col).agg(
        F.sum(F.expr(MESSAGE_WEIGHT)).alias("_weight")
    )
    large_keys = materialize(
        weights_df.where(F.col("_weight") > max_weight).select(
            F.struct(key_col).alias("_key")
        )
    )
    if not large_keys.rows:
        return messages_df, None
    hot_keys = HotKeys(keyed_df.select("_key"))
    small_df, large_df = (
        lookup_join(keyed_df, large_keys, "_key", how, hot=hot_keys).drop("_key")
        for how in ("anti", "semi")
    )
    return small_df, large_df
