"""Helpers for streaming queries that keep keyed state in Spark's state store.

The store is backed by RocksDB, so state can far exceed memory, and each micro-batch reads and writes only the keys it
touches. The changelog is written to the stream's checkpoint, so another executor can recover the state after a failure.

Spark's stateful operators do not combine rows before the shuffle, so these helpers do a map-side combine: even a hot
key with a third of all rows reaches the store as one row per chunk of a task's input.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripleshard.execution.tasks import register_pickle_by_value

register_pickle_by_value(__name__)

STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    # Upload only the micro-batch's changelog on commit; snapshots are uploaded in the background.
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Tracking the total row count would require a read before every write.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    # Use one RocksDB instance per join instead of four.
    "spark.sql.streaming.join.stateFormatVersion": "3",
    # Compress state because it is stored on disk three times: in the database, the changelog and the snapshots.
    "spark.sql.streaming.stateStore.compression.codec": "zstd",
    "spark.sql.streaming.stateStore.rocksdb.compression": "zstd",
}

_CHUNK_BYTES = 32 << 20

# Number of shards per hot key, and also the row count within one chunk at which a key is considered hot.
_NUM_SHARDS = 512

# Number of hash buckets each task uses to count keys for hot key detection.
_NUM_COUNTERS = 1 << 22


def partial_deduplicate(df: DataFrame) -> DataFrame:
    """Deduplicate rows within each chunk. Duplicates across chunks may remain."""
    return _combine_chunks(
        df,
        lambda chunk: chunk.group_by(chunk.column_names, use_threads=False).aggregate(
            []
        ),
    )


def compute_partial_sums(df: DataFrame, value_col: str) -> DataFrame:
    """Sum the bigint column ``value_col`` within each chunk, grouping by all other columns."""
    keys = [name for name in df.columns if name != value_col]

    def sum_chunk(chunk: pa.Table) -> pa.Table:
        sums = chunk.group_by(keys, use_threads=False).aggregate([(value_col, "sum")])
        return sums.rename_columns({f"{value_col}_sum": value_col})

    return _combine_chunks(df, sum_chunk)


def prune_old_versions(
    df: DataFrame, keys: list[str], version_cols: list[str]
) -> DataFrame:
    """Keep the latest row per key in each chunk, ordered by ``version_cols``. Older rows may remain in other chunks."""

    def get_latest_rows(chunk: pa.Table) -> pa.Table:
        chunk = chunk.sort_by([(name, "ascending") for name in version_cols])
        indexed = chunk.select(keys).append_column("_row", pa.array(range(len(chunk))))
        return chunk.take(
            indexed.group_by(keys, use_threads=False).aggregate([("_row", "max")])[
                "_row_max"
            ]
        )

    return _combine_chunks(df, get_latest_rows)


def first_seen(df: DataFrame) -> DataFrame:
    """Deduplicate a stream, emitting each distinct row in the micro-batch where it first appears."""
    return partial_deduplicate(df).dropDuplicates()


def shard_hot_keys(df: DataFrame, key: str) -> DataFrame:
    """Deduplicate like ``partial_deduplicate`` and add a ``shard`` column, 0 unless the key is hot in its chunk.

    State keyed by (key, shard) then uses a single entry for a normal key, while a hot key is salted across all tasks.
    The ``key`` column must not contain nulls.
    """
    columns = df.columns

    def assign_shards(chunk: pa.Table) -> pa.Table:
        chunk = chunk.group_by(chunk.column_names, use_threads=False).aggregate([])
        key_ids = chunk[key].combine_chunks().dictionary_encode().indices.to_numpy()
        shards = chunk["shard"].to_numpy() * (
            np.bincount(key_ids)[key_ids] >= _NUM_SHARDS
        )
        return (
            chunk.select(columns)
            .append_column("shard", pa.array(shards))
            .take(np.argsort(key_ids, kind="stable"))
        )

    return _combine_chunks(
        df.withColumn("shard", F.pmod(F.hash(*columns), F.lit(_NUM_SHARDS))),
        assign_shards,
    )


def list_extra_shards(df: DataFrame, key: str) -> DataFrame:
    """Return (key, shard) for every nonzero shard that ``shard_hot_keys`` may assign, plus some false positives.

    Keys are counted over a task's entire input and are never undercounted, so chunk boundaries do not matter.
    """

    def find_hot_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(_NUM_COUNTERS, np.int64)
        emitted_keys = set()
        for batch in batches:
            buckets = batch["counter"].to_numpy()
            np.add.at(counts, buckets, 1)
            new_hot_keys = (
                set(
                    batch[key]
                    .filter(counts[buckets] >= _NUM_SHARDS)
                    .unique()
                    .to_pylist()
                )
                - emitted_keys
            )
            emitted_keys |= new_hot_keys
            yield pa.record_batch({key: pa.array(new_hot_keys, batch[key].type)})

    hashed_keys = df.select(
        key, F.pmod(F.hash(key), F.lit(_NUM_COUNTERS)).alias("counter")
    )
    hot_keys = hashed_keys.mapInArrow(find_hot_keys, df.select(key).schema.toNullable())
    return hot_keys.withColumn(
        "shard", F.explode(F.sequence(F.lit(1), F.lit(_NUM_SHARDS - 1)))
    )


def _combine_chunks(
    df: DataFrame, combine: Callable[[pa.Table], pa.Table]
) -> DataFrame:
    """Apply ``combine`` to each partition in chunks of roughly ``_CHUNK_BYTES``."""

    def combine_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for first_batch in batches:
            chunk = [first_batch]
            while sum(batch.nbytes for batch in chunk) < _CHUNK_BYTES and (
                next_batch := next(batches, None)
            ):
                chunk.append(next_batch)
            yield from combine(pa.Table.from_batches(chunk)).select(
                first_batch.schema.names
            ).to_batches()

    return df.mapInArrow(combine_partition, df.schema.toNullable())
