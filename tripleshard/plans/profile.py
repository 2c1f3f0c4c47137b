"""Graph profiling: the instance data statistics needed to design partitions."""

from dataclasses import dataclass
from functools import partial
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripleshard.execution.concurrency import run_concurrently
from tripleshard.execution.scratch import Measured, materialize
from tripleshard.operators.centrality import compute_betweenness
from tripleshard.operators.importance import score_classes
from tripleshard.operators.instance_graph import InstanceGraph
from tripleshard.operators.schema_graph import EDGE_SCHEMA, extract_edges
from tripleshard.operators.statistics import (
    LINK_STATISTICS_SCHEMA,
    compute_class_sizes,
    compute_link_statistics,
    count_links,
)
from tripleshard.sources.dump import Dump
from tripleshard.sources.manifest import read_manifest, writing

# Schemas of the saved profile tables. Each key is both a GraphProfile field and a directory name.
_TABLE_SCHEMAS = {
    "schema_edges": EDGE_SCHEMA,
    "class_metrics": "cls string, n_instances bigint, frequency bigint, betweenness double, importance double",
    "link_statistics": LINK_STATISTICS_SCHEMA,
}


@dataclass(frozen=True)
class GraphProfile:
    """Class-level tables, the schema vertex count and, optionally, the distinct link count."""

    schema_edges: Measured
    class_metrics: Measured
    link_statistics: Measured
    n_vertices: int
    n_links: int | None

    @classmethod
    def compute(
        cls,
        graph: InstanceGraph,
        schema: DataFrame | None = None,
        *,
        with_link_count: bool = False,
        design_only: bool = False,
    ) -> Self:
        """Profile a graph using the given schema triples, or a schema inferred from its links if none are given.

        Only balanced mode needs the link count, which costs an extra shuffle. A ``design_only``
        profile is faster to compute, but may omit link statistics that match no schema edge.
        """
        (edges, metrics, link_stats), n_links = run_concurrently(
            graph.spark,
            lambda: (
                _profile_with_derived_schema(graph)
                if schema is None
                else _profile_with_schema(graph, extract_edges(schema), design_only)
            ),
            lambda: count_links(graph) if with_link_count else None,
        )
        return cls(edges, metrics, link_stats, metrics.observed["n_vertices"], n_links)

    @classmethod
    def load(
        cls, spark: SparkSession, path: str, fingerprint: str | None = None
    ) -> Self | None:
        """Load the profile at ``path``. Return None if it is incomplete or does not match the given fingerprint."""
        manifest = read_manifest(spark, path)
        if manifest is None or fingerprint not in (None, manifest["fingerprint"]):
            return None
        tables = run_concurrently(
            spark,
            *(
                partial(materialize, _read(spark, path, name))
                for name in _TABLE_SCHEMAS
            ),
        )
        return cls(*tables, manifest["n_vertices"], manifest["n_links"])

    def save(self, path: str, fingerprint: str | None = None) -> None:
        """Write the profile to ``path``, overwriting any existing one. The fingerprint identifies the source data."""
        spark = self.class_metrics.spark
        writers = [
            partial(getattr(self, name).df.write.parquet, f"{path}/{name}", "overwrite")
            for name in _TABLE_SCHEMAS
        ]
        with writing(
            spark,
            path,
            n_vertices=self.n_vertices,
            n_links=self.n_links,
            fingerprint=fingerprint,
        ):
            run_concurrently(spark, *writers)

    def schema_instances(self) -> int:
        """Return the total number of type triples for the classes in the schema."""
        schema_classes = self.class_metrics.df.where("importance IS NOT NULL")
        return schema_classes.agg(F.expr("coalesce(sum(n_instances), 0)")).first()[0]


def profile_dump(dump: Dump, output_path: str) -> DataFrame:
    """Profile an RDF dump, save the profile to ``output_path`` for later runs, and return its class metrics."""
    fingerprint = dump.fingerprint()
    with dump.graph() as graph:
        GraphProfile.compute(graph, dump.schema(), with_link_count=True).save(
            output_path, fingerprint
        )
    return _read(dump.spark, output_path, "class_metrics")


def compute_class_metrics(graph: InstanceGraph, schema_edges: DataFrame) -> Measured:
    """Compute only the class metrics, which do not depend on link statistics."""
    betweenness, class_sizes = run_concurrently(
        graph.spark,
        lambda: materialize(compute_betweenness(schema_edges)),
        lambda: materialize(compute_class_sizes(graph)),
    )
    return score_classes(betweenness.df, class_sizes.df)


def _profile_with_schema(
    graph: InstanceGraph, edges: DataFrame, design_only: bool
) -> list[Measured]:
    return run_concurrently(
        graph.spark,
        lambda: materialize(edges),
        lambda: compute_class_metrics(graph, edges),
        lambda: materialize(
            compute_link_statistics(graph, edges if design_only else None)
        ),
    )


def _profile_with_derived_schema(graph: InstanceGraph) -> list[Measured]:
    link_stats = materialize(compute_link_statistics(graph))
    edges = link_stats.select(src="src_class", p="p", dst="dst_class")
    return [edges, compute_class_metrics(graph, edges.df), link_stats]


def _read(spark: SparkSession, path: str, table_name: str) -> DataFrame:
    return spark.read.schema(_TABLE_SCHEMAS[table_name]).parquet(f"{path}/{table_name}")
