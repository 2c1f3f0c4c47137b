"""End-to-end job that reads RDF files and writes an indexed store organized by partition and predicate."""

import logging
from collections.abc import Collection, Iterator
from contextlib import contextmanager
from dataclasses import KW_ONLY, dataclass
from typing import Any, Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripleshard.execution.joins import union_all
from tripleshard.execution.scratch import materialize
from tripleshard.operators.fragments import index_classes, single_homes
from tripleshard.operators.importance import validate_k
from tripleshard.operators.instance_graph import InstanceGraph
from tripleshard.operators.routing import TripleRouter, get_home_partitions
from tripleshard.operators.schema_graph import EDGE_COLUMNS
from tripleshard.plans.design import PartitionDesign, Mode
from tripleshard.plans.profile import GraphProfile
from tripleshard.sources.dump import INSTANCE_FORMATS, Dump
from tripleshard.sources.store import PartitionStore

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class PartitionJob:
    """Split a dataset into k partitions under ``<base>/<dataset>/<mode>/<k>``, overwriting any existing output.

    derive_schema: infer the schema from the data, for a dump without ``schema_path``.
    single_home: assign each class to only one partition, to reduce replication.
    lossless: keep long predicates, and write unassigned triples to partition -1.
    capacity, exclude: in balanced mode, the size limit in class instances and the classes to leave unassigned.
    centroid_contains: substring that a class must contain to be eligible as a centroid.
    profile_path: where to store the profile, so that runs with a different mode or k can reuse it.
    instance_format: ``parquet`` for an (s, p, o) table instead of RDF text, or ``turtle`` for Turtle files.
    fragments: a custom plan (partition_id, src, p, dst) instead of mode and k; writes to ``<base>/<dataset>/given``.
    """

    spark: SparkSession
    mode: Mode | str | None
    k: int | None
    dataset: str
    base: str
    instance_path: str
    schema_path: str | None = None
    _: KW_ONLY
    derive_schema: bool = False
    single_home: bool = False
    lossless: bool = False
    capacity: int | None = None
    exclude: Collection[str] = ()
    centroid_contains: str = "http"
    profile_path: str | None = None
    instance_format: str = "text"
    fragments: DataFrame | None = None

    @classmethod
    def for_fragments(
        cls,
        fragments: DataFrame,
        dataset: str,
        base: str,
        instance_path: str,
        **options: Any,
    ) -> Self:
        """Create a job from a custom plan, which needs no schema or profile. Plan rows containing nulls are ignored."""
        return cls(
            fragments.sparkSession,
            None,
            None,
            dataset,
            base,
            instance_path,
            fragments=fragments,
            **options,
        )

    def __post_init__(self) -> None:
        missing = [
            name
            for name in ("dataset", "base", "instance_path")
            if not getattr(self, name)
        ]
        if missing:
            raise ValueError(f"missing arguments: {', '.join(missing)}")
        if "/" in self.dataset or self.dataset in (".", ".."):
            raise ValueError(
                f"dataset must be a plain folder name, not {self.dataset!r}"
            )
        if self.instance_format not in INSTANCE_FORMATS:
            raise ValueError(
                f"instance_format must be one of {INSTANCE_FORMATS}, not {self.instance_format!r}"
            )
        if self.fragments is None:
            self._check_design()
        elif (
            (self.mode, self.k, self.capacity) != (None, None, None)
            or self.exclude
            or self.single_home
        ):
            raise ValueError(
                "given fragments take the place of mode, k, capacity, exclude and single_home"
            )

    def _check_design(self) -> None:
        if not self.mode or self.k is None:
            raise ValueError("missing arguments: mode and k, or else fragments")
        validate_k(self.k)
        if bool(self.schema_path) == self.derive_schema:
            raise ValueError("give either schema_path or derive_schema")
        if Mode(self.mode) is Mode.LOCALITY and (
            self.capacity is not None or self.exclude
        ):
            raise ValueError("capacity and exclude apply to balanced mode only")

    @property
    def output(self) -> str:
        design_dir = f"{self.mode}/{self.k}" if self.fragments is None else "given"
        return f"{self.base}/{self.dataset}/{design_dir}"

    def profile(self) -> GraphProfile:
        """Run only the profiling stage and return the saved profile."""
        with self._profiled() as (_, profile):
            return profile

    def run(self) -> PartitionStore:
        """Run the job, or resume an interrupted run."""
        store = PartitionStore(self.spark, self.output, lossless=self.lossless)
        if self.fragments is not None:
            edges = self.fragments.select(
                F.col("partition_id").cast("bigint"), *EDGE_COLUMNS
            )
            fragments = materialize(edges.dropna().distinct()).df
            with self._dump.graph() as graph:
                store.write(
                    TripleRouter(graph, index_classes(fragments)), fragments=fragments
                )
            return store
        with self._profiled() as (graph, profile):
            design = PartitionDesign(
                profile, self.k, centroid_contains=self.centroid_contains
            )
            fragments = materialize(
                design.fragments(self.mode, self.capacity, self.exclude)
            ).df
            class_index = index_classes(fragments)
            if self.single_home:
                class_index = single_homes(class_index, design.centroids)
            store.write(
                TripleRouter(graph, class_index),
                centroids=design.centroids.df,
                fragments=fragments,
            )
        return store

    @property
    def _dump(self) -> Dump:
        return Dump(
            self.spark, self.instance_path, self.schema_path, self.instance_format
        )

    @contextmanager
    def _profiled(self) -> Iterator[tuple[InstanceGraph, GraphProfile]]:
        """Yield the parsed graph and its profile, reusing a saved profile of the same input files where possible."""
        dump = self._dump
        path = self.profile_path or f"{self.output}/profile"
        needs_link_count = self.mode == Mode.BALANCED
        fingerprint = dump.fingerprint()
        with dump.graph() as graph:
            profile = GraphProfile.load(self.spark, path, fingerprint)
            if profile is None or (needs_link_count and profile.n_links is None):
                logger.info("profiling %s into %s", fingerprint, path)
                profile = GraphProfile.compute(
                    graph, dump.schema(), with_link_count=needs_link_count
                )
                profile.save(path, fingerprint)
            else:
                logger.info("reusing the profile in %s", path)
            yield graph, profile


def summarize_store(store: PartitionStore) -> DataFrame:
    """Count the placed triples, stored rows and predicate directories per centroid. Requires a computed design."""
    sizes = _summarize_with_sizes(
        store, [store.read_table("centroids")], "max(centroid) AS centroid"
    )
    return sizes.where("centroid IS NOT NULL")


def take_inventory(store: PartitionStore) -> DataFrame:
    """Return class and entity counts for each partition in the class index, plus the ``summarize_store`` size metrics."""
    class_index = store.read_table("class_index")
    entity_partitions = get_home_partitions(
        store.read_table("node_index"), class_index
    ).selectExpr("uri", "explode(homes) AS partition_id")
    counts = _summarize_with_sizes(
        store,
        [class_index, entity_partitions],
        "count(cls) AS n_classes",
        "count(uri) AS n_entities",
    )
    return counts.where("n_classes > 0")


def _summarize_with_sizes(
    store: PartitionStore, tables: list[DataFrame], *agg_exprs: str
) -> DataFrame:
    stored_counts = (
        store.partitions.read()
        .groupBy("partition_id", "p_key")
        .agg(F.count("*").alias("n_stored"))
    )
    grouped = union_all(
        *tables, store.read_table("partition_sizes"), stored_counts
    ).groupBy("partition_id")
    return grouped.agg(
        *map(F.expr, agg_exprs),
        F.expr("coalesce(sum(n_triples), 0) AS n_placed"),
        F.expr("coalesce(sum(n_stored), 0) AS n_stored"),
        F.expr("count(p_key) AS n_keys"),
    )
