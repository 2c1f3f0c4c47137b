"""Build k schema fragments from a graph profile. Reads only class-level tables and computes each step at most once."""

from collections.abc import Collection
from enum import StrEnum

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripleshard.execution.concurrency import locked_cached_property, run_concurrently
from tripleshard.execution.joins import lookup_join, with_join_hint
from tripleshard.execution.scratch import Measured, Table, materialize
from tripleshard.operators.balancing import fill_partitions, ranked_candidates
from tripleshard.operators.fragments import (
    path_edges,
    select_strongest_centroid,
    build_expanded_fragments,
)
from tripleshard.operators.importance import (
    validate_k,
    choose_centroids,
    measure_dependence,
    compute_edge_weights,
)
from tripleshard.operators.paths import find_least_cost_paths
from tripleshard.operators.schema_graph import EDGE_COLUMNS
from tripleshard.plans.profile import GraphProfile


class Mode(StrEnum):
    """Locality mode co-locates neighbouring classes at the cost of replication; balanced mode bounds partition sizes."""

    LOCALITY = "locality"
    BALANCED = "balanced"


def build_weighted_graph(profile: GraphProfile) -> DataFrame:
    edges = profile.schema_edges.df
    link_stats = profile.link_statistics.df
    return compute_edge_weights(
        edges, link_stats, profile.class_metrics, profile.n_vertices
    )


class PartitionDesign:
    """A partitioning of a schema with its k most important classes as centroids.

    Pass precomputed ``known_paths`` to skip the shortest-path search. They must cover this design's
    centroids, as all-pairs paths or the paths for a larger k do.
    """

    def __init__(
        self,
        profile: GraphProfile,
        k: int,
        *,
        centroid_contains: str = "http",
        known_paths: DataFrame | None = None,
    ):
        validate_k(k)
        self.profile, self.k = profile, k
        self._centroid_contains = centroid_contains
        self._known_paths = known_paths

    @locked_cached_property
    def centroids(self) -> Measured:
        return choose_centroids(
            self.profile.class_metrics.df, self.k, self._centroid_contains
        )

    @locked_cached_property
    def paths(self) -> DataFrame:
        if self._known_paths is not None:
            return self._known_paths
        edges, centroids = run_concurrently(
            self.profile.class_metrics.spark,
            lambda: materialize(build_weighted_graph(self.profile)),
            lambda: self.centroids,
        )
        return find_least_cost_paths(edges, centroids.select(source="centroid"))

    @locked_cached_property
    def dependence(self) -> Measured:
        return measure_dependence(self.paths, self.centroids)

    def summary(self) -> DataFrame:
        """Return (src, p, dst, n_centroids, n_links) for the schema edges on the paths between centroids.

        ``n_centroids`` counts the centroids whose path to another centroid uses the edge. ``n_links`` is the
        edge's count in the link statistics.
        """
        paths = lookup_join(
            self.paths,
            self.centroids.select("partition_id", source="centroid"),
            "source",
        )
        paths = lookup_join(
            paths, self.centroids.select(target="centroid"), "target", "semi"
        )
        edges = (
            path_edges(paths, self.profile.schema_edges)
            .groupBy(EDGE_COLUMNS)
            .agg(F.count("*").alias("n_centroids"))
        )
        link_counts = self.profile.link_statistics.select(
            "p", "n_links", src="src_class", dst="dst_class"
        )
        return edges.join(with_join_hint(link_counts), EDGE_COLUMNS, "left").fillna(
            0, "n_links"
        )

    def locality_assignment(self) -> DataFrame:
        return select_strongest_centroid(self.dependence.df)

    def locality_fragments(self) -> DataFrame:
        return build_expanded_fragments(
            self.locality_assignment(), self.centroids.df, self.profile.schema_edges.df
        )

    def balanced_assignment(
        self, capacity: int | None = None, exclude: Collection[str] = ()
    ) -> DataFrame:
        """Return (cls, partition_id, sweep). ``capacity`` is measured in class instances and defaults to n_links // k."""
        if capacity is None and self.profile.n_links is None:
            raise ValueError(
                "balanced mode needs a capacity, or a profile with its link count"
            )
        if capacity is not None and capacity < 0:
            raise ValueError(f"capacity must not be negative, not {capacity}")
        threshold = self.profile.n_links // self.k if capacity is None else capacity
        candidates = ranked_candidates(self.dependence)
        return fill_partitions(
            candidates, self.profile.class_metrics, threshold, self.k, exclude
        )

    def balanced_fragments(self, assignment: Table) -> DataFrame:
        """Return the edges on the paths to the classes in a ``balanced_assignment`` result."""
        assigned_paths = self.dependence.df.join(
            with_join_hint(assignment), ["cls", "partition_id"], "semi"
        )
        return path_edges(assigned_paths, self.profile.schema_edges)

    def fragments(
        self,
        mode: Mode | str,
        capacity: int | None = None,
        exclude: Collection[str] = (),
    ) -> DataFrame:
        """Return the schema fragments (partition_id, src, p, dst). ``capacity`` and ``exclude`` apply to balanced mode only."""
        if Mode(mode) is Mode.LOCALITY:
            return self.locality_fragments()
        return self.balanced_fragments(self.balanced_assignment(capacity, exclude))
