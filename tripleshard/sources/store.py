"""A partitioned triple store: the partition data, the class and node indexes, and the partition sizes."""

import logging
from dataclasses import dataclass
from functools import partial
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tripleshard.execution import files
from tripleshard.execution.concurrency import run_concurrently
from tripleshard.execution.joins import lookup_join
from tripleshard.execution.scratch import Measured, Table, materialize, spill
from tripleshard.functions.terms import (
    RDF_TYPE,
    TRIPLE_COLUMNS,
    digest,
    folder_key,
    is_type,
)
from tripleshard.operators.routing import (
    OVERFLOW_PARTITION,
    TripleRouter,
    explode_partitions,
    get_min_partition_per_class,
    partition_sizes,
    subtract_partition_sizes,
    assign_overflow_partition,
)
from tripleshard.sources.layout import PLACED_SCHEMA, PartitionLayout
from tripleshard.sources.manifest import read_manifest, write_manifest, writing
from tripleshard.sources.text_tables import read_pairs, write_pairs

logger = logging.getLogger(__name__)

# Auxiliary tables that can be stored alongside the partitions. ``partition_sizes`` is CSV; all others are Parquet.
_TABLE_SCHEMAS = {
    "class_index": "cls string, partition_id bigint",
    "node_index": "uri string, cls string",
    "partition_sizes": "partition_id bigint, n_triples bigint",
    "unstored_sizes": "partition_id bigint, n_triples bigint",
    "centroids": "partition_id bigint, centroid string, importance double",
    "fragments": "partition_id bigint, src string, p string, dst string",
    "moves": f"action string, {PLACED_SCHEMA}",
}

# Maximum number of partitions to count during the write, since each one needs its own aggregates.
_MOST_COUNTERS = 256


@dataclass(frozen=True)
class PartitionStore:
    """A store at ``path``, consisting of ``partitions``, their metadata tables and a manifest.

    ``partition_sizes`` includes triples whose predicate is too long to store; ``unstored_sizes`` counts only those.
    A ``lossless`` store supports predicates of any length and keeps unassigned triples in an overflow partition. If
    the store will be updated, use enough ``buckets`` to keep each directory small, since a delete rewrites its directory.
    """

    spark: SparkSession
    path: str
    by_predicate: bool = True
    lossless: bool = False
    buckets: int = 1

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> "PartitionStore":
        """Open an existing store. Raises ``FileNotFoundError`` if it is missing or its write never completed."""
        manifest = cls(spark, path)._manifest()
        return cls(
            spark,
            path,
            manifest["by_predicate"],
            manifest["lossless"],
            manifest.get("buckets", 1),
        )

    @property
    def partitions(self) -> PartitionLayout:
        return PartitionLayout(
            self.spark,
            f"{self.path}/partitions",
            self.by_predicate,
            self.lossless,
            self.buckets,
        )

    @property
    def source_batches(self) -> int:
        """The number of source change batches known to have been applied to the store."""
        return self._manifest()["source_batches"]

    def write(self, router: TripleRouter, **tables: DataFrame) -> None:
        """Overwrite the store with the router's output and any additional tables.

        Triples are routed directly to their files, and the node index is built from the written type triples.
        """
        class_index = router.class_index.df
        layout = {
            "by_predicate": self.by_predicate,
            "lossless": self.lossless,
            "buckets": self.buckets,
        }
        logger.info(
            "writing %s for %d entities with a home", self.path, router.homes.rows
        )
        with writing(self.spark, self.path, **layout, source_batches=0, pending=[]):
            size_tables, class_partitions, *_ = run_concurrently(
                self.spark,
                lambda: self._write_partitions(router),
                lambda: materialize(get_min_partition_per_class(class_index)),
                *self._writers({"class_index": class_index, **tables}),
            )
            node_index = self.members(class_partitions).selectExpr("s AS uri", "cls")
            run_concurrently(
                self.spark, *self._writers({**size_tables, "node_index": node_index})
            )
            if self.lossless:
                self._check_holds(router.graph.triples)

    def members(self, class_partitions: Measured) -> DataFrame:
        """Return (partition_id, cls, s) for the instances of each (partition_id, cls), read from that partition."""
        folder_keys = class_partitions.df.select(
            "partition_id", folder_key(F.lit(RDF_TYPE)).alias("p_key")
        )
        type_triples = (
            self.partitions.read(folder_keys)
            .where(is_type())
            .selectExpr("partition_id", "o AS cls", "s")
        )
        return lookup_join(
            type_triples, class_partitions, ["partition_id", "cls"], "semi"
        )

    def unstored_sizes(self) -> DataFrame:
        """Return the number of triples the layout omits per partition, computing it if the table is missing."""
        if files.exists(self.spark, f"{self.path}/unstored_sizes"):
            return self.read_table("unstored_sizes")
        return subtract_partition_sizes(
            self.read_table("partition_sizes"), partition_sizes(self.partitions.read())
        )

    def update(
        self, moves: Measured, tables: dict[str, DataFrame], **properties: Any
    ) -> None:
        """Apply moves to the partitions and overwrite the given tables.

        Everything goes to a write-ahead journal first. If the job fails after that, ``finish_update`` completes it.
        """
        run_concurrently(
            self.spark, *self._journal._writers({"moves": moves.df, **tables})
        )
        write_manifest(
            self.spark,
            self.path,
            **self._manifest() | properties | {"pending": list(tables)},
        )
        self.finish_update(moves)

    def finish_update(self, moves: Table | None = None) -> None:
        """Apply the pending update from the journal, if there is one."""
        manifest = self._manifest()
        if manifest["pending"]:
            logger.info("carrying out the journalled update of %s", self.path)
            moves = self._journal.read_table("moves") if moves is None else moves
            tables = {
                name: self._journal.read_table(name) for name in manifest["pending"]
            }
            run_concurrently(
                self.spark,
                partial(self.partitions.apply, moves),
                *self._writers(tables),
            )
            write_manifest(self.spark, self.path, **manifest | {"pending": []})

    def write_table(self, name: str, df: DataFrame) -> None:
        df = df.to(StructType.fromDDL(_TABLE_SCHEMAS[name]))
        if name == "partition_sizes":
            write_pairs(df, f"{self.path}/{name}")
        else:
            df.write.parquet(f"{self.path}/{name}", mode="overwrite")

    def read_table(self, name: str) -> DataFrame:
        if name == "partition_sizes":
            return read_pairs(self.spark, f"{self.path}/{name}", _TABLE_SCHEMAS[name])
        return self.spark.read.schema(_TABLE_SCHEMAS[name]).parquet(
            f"{self.path}/{name}"
        )

    @property
    def _journal(self) -> "PartitionStore":
        return PartitionStore(self.spark, f"{self.path}/journal")

    def _manifest(self) -> dict[str, Any]:
        manifest = read_manifest(self.spark, self.path)
        if manifest is None:
            raise FileNotFoundError(f"no complete store at {self.path}")
        return manifest

    def _writers(self, tables: dict[str, DataFrame]) -> list[partial]:
        return [partial(self.write_table, name, df) for name, df in tables.items()]

    def _write_partitions(self, router: TripleRouter) -> dict[str, DataFrame]:
        """Write the routed triples and return both size tables.

        If there are too many partitions to count during the write, the routed triples are spilled and counted afterwards.
        """
        partition_rows = (
            router.class_index.df.select("partition_id")
            .distinct()
            .take(_MOST_COUNTERS + 1)
        )
        routed = (
            assign_overflow_partition(router.triples())
            if self.lossless
            else router.triples()
        )
        size_filters = {
            "partition_sizes": F.lit(True),
            "unstored_sizes": ~self.partitions.takes(),
        }
        if len(partition_rows) > _MOST_COUNTERS:
            spilled = spill(routed)
            self.partitions.write(spilled.df)
            exploded = explode_partitions(spilled.df)
            sizes = {
                name: materialize(partition_sizes(exploded.where(condition))).df
                for name, condition in size_filters.items()
            }
            spilled.release()
            return sizes
        ids = sorted(
            {OVERFLOW_PARTITION, *(row.partition_id for row in partition_rows)}
        )
        counters = {
            f"{name}_{partition}": F.count_if(
                (F.col("partition_id") == partition) & condition
            )
            for name, condition in size_filters.items()
            for partition in ids
        }
        counts = self.partitions.write(routed, **counters)

        def build_size_table(name: str) -> DataFrame:
            sizes = pa.table(
                {
                    "partition_id": ids,
                    "n_triples": [counts[f"{name}_{partition}"] for partition in ids],
                }
            )
            return self.spark.createDataFrame(sizes).where("n_triples > 0").coalesce(1)

        return {name: build_size_table(name) for name in size_filters}

    def _check_holds(self, triples: DataFrame) -> None:
        """Raise ``OSError`` unless the store contains exactly these triples. Only 128-bit digests are shuffled."""
        expected, actual = (
            df.select(digest(*TRIPLE_COLUMNS))
            for df in (triples, self.partitions.read())
        )
        tagged = expected.withColumn("side", F.lit(1)).union(
            actual.withColumn("side", F.lit(2))
        )
        n_unmatched = (
            tagged.groupBy("low", "high")
            .agg(F.bit_or("side").alias("sides"))
            .where("sides != 3")
            .count()
        )
        if n_unmatched:
            raise OSError(
                f"{self.path} differs from its input in {n_unmatched} triples"
            )
