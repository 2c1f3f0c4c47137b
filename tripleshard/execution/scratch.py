"""Durable intermediate tables that survive executor loss, with statistics collected on write.

All data is written to the shared directory set by ``spark.checkpoint.dir``. Sizes and other aggregates are
observed in the final stage of the write job, where Spark counts each task once, so they are exact
and need no extra pass over the data.
"""

import os
import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from dataclasses import KW_ONLY, dataclass, replace
from functools import lru_cache
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    NumericType,
    StringType,
    StructType,
)

from tripleshard.execution import files
from tripleshard.execution.settings import BROADCAST_BYTES, MIB, TASK_BYTES


@dataclass(frozen=True)
class Measured:
    """A materialized table with its row count, in-memory size and any observed aggregates."""

    df: DataFrame
    rows: int
    bytes: int
    observed: Mapping[str, Any]
    _: KW_ONLY
    may_broadcast: bool = True

    @property
    def spark(self) -> SparkSession:
        return self.df.sparkSession

    @property
    def broadcastable(self) -> bool:
        return self.may_broadcast and self.bytes <= BROADCAST_BYTES.of(self.spark)

    @property
    def fits_one_task(self) -> bool:
        return self.bytes <= TASK_BYTES.of(self.spark)

    def view(self, df: DataFrame) -> "Measured":
        """Wrap a filter or projection of this table, keeping the row count and size as upper bounds."""
        return Measured(
            df, self.rows, self.bytes, self.observed, may_broadcast=self.may_broadcast
        )

    def always_shuffled(self) -> "Measured":
        """Return a copy with broadcast joins disabled, so that a small trial run shows the full-scale plan."""
        return replace(self, may_broadcast=False)

    def where(self, condition: Column | str) -> "Measured":
        return self.view(self.df.where(condition))

    def select(self, *columns: str, **renames: str) -> "Measured":
        """Select columns. Pass ``new="old"`` to select a column under a new name."""
        aliases = (
            f"`{old_name}` AS `{new_name}`" for new_name, old_name in renames.items()
        )
        return self.view(self.df.selectExpr(*columns, *aliases))

    def release(self) -> None:
        """Free the table's storage once it is no longer read. Checkpoints are left to Spark's context cleaner."""


@dataclass(frozen=True)
class _SpilledTable(Measured):
    path: str

    def release(self) -> None:
        fs, hadoop_path = files.resolve(self.spark, self.path)
        fs.delete(hadoop_path, True)


Table = DataFrame | Measured


def get_scratch_dir(spark: SparkSession) -> str:
    """This application's own folder under ``spark.checkpoint.dir``.

    A cluster has to name one. A local session that does not uses the folder in ``TRIPLESHARD_SCRATCH_DIR``, or else
    ``_scratch`` in its warehouse.
    """
    sc = spark.sparkContext
    configured_dir = spark.conf.get("spark.checkpoint.dir", None)
    current_dir = sc.getCheckpointDir() or ""
    if configured_dir and not current_dir.startswith(
        _qualify_dir(spark, configured_dir)
    ):
        sc.setCheckpointDir(configured_dir)
    elif not current_dir:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        default_dir = f"{spark.conf.get('spark.sql.warehouse.dir')}/_scratch"
        sc.setCheckpointDir(os.environ.get("TRIPLESHARD_SCRATCH_DIR", default_dir))
    return sc.getCheckpointDir()


@lru_cache(maxsize=8)
def _qualify_dir(spark: SparkSession, folder: str) -> str:
    return files.qualify_path(spark, folder)


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path in the scratch directory."""
    return f"{get_scratch_dir(spark)}/{label}-{uuid.uuid4().hex}"


@contextmanager
def scratch_folder(spark: SparkSession, label: str) -> Iterator[str]:
    """Yield a unique path in the scratch directory and delete it recursively on exit."""
    path = new_scratch_path(spark, label)
    try:
        yield path
    finally:
        fs, hadoop_path = files.resolve(spark, path)
        fs.delete(hadoop_path, True)


def materialize(table: Table, **aggregates: Column) -> Measured:
    """Checkpoint a table and collect its statistics, unless it is already measured and no aggregates are given."""
    if isinstance(table, Measured) and not aggregates:
        return table
    df = table.df if isinstance(table, Measured) else table
    get_scratch_dir(df.sparkSession)
    observed_df, observation = _observe(df, aggregates)
    return Measured(*_measurements(observed_df.checkpoint(), observation))


def spill(
    df: DataFrame, *, folders_by: str | None = None, **aggregates: Column
) -> Measured:
    """Like ``materialize``, but write Parquet to a new directory, optionally partitioned by ``folders_by``.

    Use this for large tables and iteration state: storage is compact, later scans prune columns, size
    estimates are reset, and ``release`` deletes the files.
    """
    spark = df.sparkSession
    path = new_scratch_path(spark, "table")
    observed_df, observation = _observe(df, aggregates)
    observed_df.write.parquet(path, partitionBy=folders_by)
    return _SpilledTable(
        *_measurements(spark.read.schema(df.schema).parquet(path), observation), path
    )


@contextmanager
def freeing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Delete the shuffle files of each query in the block when it finishes, without waiting for garbage collection.

    Use this for a series of large steps that each persist their result, so that only one uses local disk at a time.
    """
    conf_key = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    previous_value = spark.conf.get(conf_key)
    spark.conf.set(conf_key, "true")
    try:
        yield
    finally:
        spark.conf.set(conf_key, previous_value)


def total_bytes(df: DataFrame, condition: Column | None = None) -> Column:
    """Return an aggregate for the in-memory size of the rows of ``df``, optionally filtered by ``condition``."""
    row_size = F.expr(
        " + ".join(
            [
                "8L",
                *(
                    _size_in_bytes_sql(f"`{field.name}`", field.dataType)
                    for field in df.schema
                ),
            ]
        )
    )
    return F.coalesce(
        F.sum(row_size if condition is None else F.when(condition, row_size)), F.lit(0)
    )


def _observe(
    df: DataFrame, aggregates: Mapping[str, Column]
) -> tuple[DataFrame, Observation]:
    observation = Observation()
    observed_df = df.observe(
        observation,
        F.expr("count(1) AS _rows"),
        total_bytes(df).alias("_bytes"),
        *(column.alias(name) for name, column in aggregates.items()),
    )
    return observed_df, observation


def _measurements(
    stored: DataFrame, observation: Observation
) -> tuple[DataFrame, int, int, dict]:
    metrics = dict(observation.get)
    n_rows = metrics.pop("_rows")
    n_bytes = metrics.pop("_bytes")
    # Coalesce to at most one partition per MiB, so Spark can group and rank a tiny table without a shuffle.
    return stored.coalesce(n_bytes // MIB + 1), n_rows, n_bytes, metrics


def _size_in_bytes_sql(value_sql: str, kind: DataType) -> str:
    """Build a SQL expression for the size of a value in Spark's internal row format."""
    if isinstance(kind, (StringType, BinaryType)):
        return f"16 + coalesce(octet_length({value_sql}), 0)"
    if isinstance(kind, StructType):
        return " + ".join(
            [
                "16",
                *(
                    _size_in_bytes_sql(f"{value_sql}.`{field.name}`", field.dataType)
                    for field in kind
                ),
            ]
        )
    if isinstance(kind, ArrayType) and isinstance(kind.elementType, NumericType):
        return f"24 + 8L * coalesce(array_size({value_sql}), 0)"
    if isinstance(kind, ArrayType):
        item_size_sql = _size_in_bytes_sql("item", kind.elementType)
        return f"24 + coalesce(aggregate({value_sql}, 0L, (total, item) -> total + {item_size_sql}), 0)"
    return "8"
