"""Plain Parquet storage for placed triples, partitioned by partition id and optionally by predicate."""

import secrets
from dataclasses import dataclass
from functools import partial
from itertools import accumulate
from typing import Any

from pyspark.sql import Column, DataFrame, DataFrameWriter, Observation, SparkSession
from pyspark.sql import functions as F

from tripleshard.execution import files
from tripleshard.execution.concurrency import run_concurrently
from tripleshard.execution.joins import lookup_join, matching, with_join_hint, without
from tripleshard.execution.scratch import Measured, Table, materialize
from tripleshard.functions.terms import (
    TERM_CODEC,
    TRIPLE_COLUMNS,
    TRIPLE_SCHEMA,
    get_bucket_id,
    folder_key,
    is_predicate_too_long,
)

PLACED_COLUMNS = ["partition_id", *TRIPLE_COLUMNS]
PLACED_SCHEMA = f"partition_id bigint, {TRIPLE_SCHEMA}"

_PARTITION_COLUMN_TYPES = {"partition_id": "bigint", "p_key": "string", "bucket": "int"}

# The directory name Spark uses for an empty partition value.
_HIVE_DEFAULT_PARTITION = "__HIVE_DEFAULT_PARTITION__"


@dataclass(frozen=True)
class PartitionLayout:
    """A Hive-style layout of ``partition_id=N`` directories, subpartitioned by ``p_key=K`` if ``by_predicate``.

    Partitioning by predicate drops predicates that are too long for a directory name, unless ``keep_long_predicates``
    stores them under a shortened key. Predicates with the same key share a directory and are distinguished by ``p``.

    If ``buckets`` is greater than 1, each directory is also bucketed by subject into ``bucket=B``, so that an update
    rewrites only a small part of it.
    """

    spark: SparkSession
    path: str
    by_predicate: bool = True
    keep_long_predicates: bool = False
    buckets: int = 1

    @property
    def levels(self) -> list[str]:
        return [
            "partition_id",
            *["p_key"] * self.by_predicate,
            *["bucket"] * (self.buckets > 1),
        ]

    def takes(self) -> Column:
        """Return a filter condition for rows whose predicate this layout stores."""
        return (
            ~is_predicate_too_long(F.col("p"))
            if self.by_predicate and not self.keep_long_predicates
            else F.lit(True)
        )

    def folders_of(self, triples: DataFrame) -> DataFrame:
        """Return the triples' partition values below ``partition_id``, as a partition filter for ``read``."""
        return self._storable(triples).select(self.levels[1:])

    def write(self, placed_triples: DataFrame, **aggregates: Column) -> dict[str, Any]:
        """Overwrite the layout with the rows (partition_id, s, p, o) and return the aggregates over all of them.

        The input may have a ``partitions`` array instead of ``partition_id``. Each row is then keyed and shuffled
        once, and only exploded into replicas at write time.
        """
        observation = Observation()
        aggregates = [
            column.alias(name)
            for name, column in {"n_rows": F.count("*"), **aggregates}.items()
        ]
        df = self._with_levels(placed_triples)
        if self.levels[1:]:
            # Rebalancing co-locates each directory's rows while splitting skewed ones across tasks. The long p_key
            # values are left out of the shuffle and recomputed from the predicate afterwards.
            available_levels = [level for level in self.levels if level in df.columns]
            df = df.hint(
                "rebalance",
                *("p" if level == "p_key" else level for level in available_levels),
            )
            df = df.withColumn("p_key", folder_key(F.col("p")))
        if "partitions" in df.columns:
            df = df.withColumn("partition_id", F.explode("partitions"))
        # Observe after the shuffle, in the result stage, where Spark does not double-count retried tasks.
        df = (
            df.select(*self.levels, *TRIPLE_COLUMNS)
            .observe(observation, *aggregates)
            .where(self.takes())
        )
        # The writer sorts by partition columns anyway. Clustering by subject also improves compression, both on disk
        # and in later shuffles.
        self._overwrite(df.sortWithinPartitions(*self.levels, F.hash("s")), "static")
        return observation.get

    def read(self, partition_filter: DataFrame | None = None) -> DataFrame:
        """Read the stored rows. ``partition_filter`` holds the values to read for any subset of ``levels``.

        However large the filter is, all other directories are pruned and each parent level is listed only once.
        """
        return self._scan(partition_filter).drop("bucket")

    def apply(self, moves: Table) -> None:
        """Apply distinct moves (action, partition_id, s, p, o), where action is copy or remove.

        Directories that only receive copies are appended to, and only those with removals are rewritten.
        This operation is idempotent.
        """
        moves = materialize(moves)
        if self.levels[1:]:
            moves = materialize(
                self._storable(moves.df).select("action", *self.levels, *TRIPLE_COLUMNS)
            )
        affected_dirs = moves.df.groupBy(self.levels).agg(
            F.expr("bool_or(action = 'remove') AS loses")
        )
        affected_dirs = materialize(affected_dirs, n_losing=F.count_if("loses"))
        if affected_dirs.observed["n_losing"]:
            self._rewrite(affected_dirs.where("loses").select(*self.levels), moves)
        if affected_dirs.observed["n_losing"] < affected_dirs.rows:
            self._extend(affected_dirs.where("NOT loses").select(*self.levels), moves)

    def _scan(self, partition_filter: DataFrame | None) -> DataFrame:
        schema = ", ".join(
            [
                TRIPLE_SCHEMA,
                *(f"{level} {_PARTITION_COLUMN_TYPES[level]}" for level in self.levels),
            ]
        )
        paths = (
            [self.path] if partition_filter is None else self._paths(partition_filter)
        )
        df = (
            self.spark.read.schema(schema).option("basePath", self.path).parquet(*paths)
        )
        return df.select(*self.levels, *TRIPLE_COLUMNS).fillna("", self.levels)

    def _extend(self, target_dirs: Measured, moves: Measured) -> None:
        """Append the copied rows to the target directories, skipping rows that already exist."""
        copies = moves.view(lookup_join(moves.df, target_dirs, self.levels, "semi"))
        existing = matching(
            self.read(target_dirs.df).select(PLACED_COLUMNS),
            copies.select(*PLACED_COLUMNS),
        )
        writer = self._writer(without(copies.df, existing))
        # Use a random attempt id, or Hadoop would also commit the files left behind by a killed append.
        writer.option(
            "mapreduce.job.application.attempt.id", secrets.randbits(31)
        ).parquet(self.path, mode="append")

    def _rewrite(self, target_dirs: Measured, moves: Measured) -> None:
        """Rewrite the target directories with the moves applied. They are swapped in only after all are written."""
        retained = without(
            self._scan(target_dirs.df).join(
                with_join_hint(target_dirs), self.levels, "semi"
            ),
            moves.select(*PLACED_COLUMNS),
        )
        copies = lookup_join(
            moves.df.where("action = 'copy'").drop("action"),
            target_dirs,
            self.levels,
            "semi",
        )
        observation = Observation()
        df = retained.unionByName(copies).observe(
            observation, F.collect_set(self._folder_name()).alias("folders")
        )
        self._overwrite(df, "dynamic")
        # Dynamic overwrite only replaces directories that receive rows, so clear the emptied ones explicitly.
        emptied_dirs = {
            name for (name,) in target_dirs.df.select(self._folder_name()).collect()
        } - {*observation.get["folders"]}
        empty_df = moves.df.select(TRIPLE_COLUMNS).limit(0)
        write_tasks = (
            partial(
                empty_df.write.parquet, f"{self.path}/{directory}", mode="overwrite"
            )
            for directory in emptied_dirs
        )
        run_concurrently(self.spark, *write_tasks)

    def _storable(self, df: DataFrame) -> DataFrame:
        """Filter to the rows this layout stores and add the derived partition columns."""
        return self._with_levels(df.where(self.takes()))

    def _with_levels(self, df: DataFrame) -> DataFrame:
        return df.withColumns(
            {"p_key": folder_key(F.col("p")), "bucket": self._bucket()}
        )

    def _bucket(self) -> Column:
        return get_bucket_id("s", self.buckets) if self.buckets > 1 else F.lit(0)

    def _overwrite(self, df: DataFrame, overwrite_mode: str) -> None:
        """Overwrite the whole layout (static mode) or only the directories that ``df`` has rows for (dynamic mode)."""
        self._writer(df).option("partitionOverwriteMode", overwrite_mode).parquet(
            self.path, mode="overwrite"
        )

    def _writer(self, df: DataFrame) -> DataFrameWriter:
        return (
            df.select(*self.levels, *TRIPLE_COLUMNS)
            .write.option("compression", TERM_CODEC)
            .partitionBy(self.levels)
        )

    def _folder_name(self) -> Column:
        segments = (
            f"'{level}=' || coalesce(nullif(string({level}), ''), '{_HIVE_DEFAULT_PARTITION}')"
            for level in self.levels
        )
        return F.concat_ws("/", *map(F.expr, segments))

    def _paths(self, partition_filter: DataFrame) -> list[str]:
        """List the matching directories down to the deepest filtered level, pruning subtrees that cannot match."""
        filter_levels = [
            level for level in self.levels if level in partition_filter.columns
        ]
        if not filter_levels:
            return [self.path]
        prefixes = set()
        for row in partition_filter.select(filter_levels).distinct().collect():
            segments = [
                f"{level}={_HIVE_DEFAULT_PARTITION if value == '' else value}"
                for level, value in zip(filter_levels, row)
            ]
            prefixes.update(accumulate(zip(segments)))

        matched_paths = {self.path: ()}
        for level in self.levels[: self.levels.index(filter_levels[-1]) + 1]:
            listings = run_concurrently(
                self.spark,
                *(partial(files.children, self.spark, path) for path in matched_paths),
            )
            matched_paths = {
                f"{path}/{child}": (
                    (*segments, child) if level in filter_levels else segments
                )
                for (path, segments), children in zip(matched_paths.items(), listings)
                for child in children
                if (
                    (*segments, child) in prefixes
                    if level in filter_levels
                    else child.startswith(f"{level}=")
                )
            }
        return list(matched_paths)
