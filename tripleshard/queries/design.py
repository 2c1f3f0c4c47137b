"""Queries for each partition design step, from scored classes to the schema fragments of k partitions."""

from pyspark.sql import DataFrame, SparkSession

from tripleshard.execution.concurrency import run_concurrently
from tripleshard.operators.balancing import ranked_candidates
from tripleshard.operators.fragments import find_incident_edges, path_edges
from tripleshard.operators.importance import (
    validate_k,
    choose_centroids,
    find_unreachable_classes,
    with_closeness,
)
from tripleshard.operators.paths import find_least_cost_paths
from tripleshard.operators.schema_graph import extract_vertices
from tripleshard.operators.statistics import compute_link_statistics
from tripleshard.plans.comparison import compute_balanced_loads, sweep_designs
from tripleshard.plans.design import PartitionDesign, Mode, build_weighted_graph
from tripleshard.plans.profile import compute_class_metrics
from tripleshard.queries.inputs import (
    DEFAULT_K,
    SWEEP_K_VALUES,
    load_all_plan_indexes,
    compute_design_profile,
    load_instance_graph,
    load_schema_graph,
    build_graph_ctes,
)


def top_centroids(spark: SparkSession, data_dir: str, k: int = DEFAULT_K) -> DataFrame:
    """Select the k most important classes as partition centroids.

    Returns (partition_id, centroid, importance), numbered from 0. Only terms that contain ``http`` are eligible.
    """
    validate_k(k)
    metrics = compute_class_metrics(
        load_instance_graph(spark, data_dir), load_schema_graph(spark, data_dir)
    )
    return choose_centroids(metrics.df, k).df


def unreachable_classes(
    spark: SparkSession, data_dir: str, k: int = DEFAULT_K
) -> DataFrame:
    """Find classes with instances that are unreachable from every centroid, which partitioning would drop.

    Returns (cls, reason, n_instances). The reason is ``outside_schema`` or ``disconnected``.
    """
    edges = load_schema_graph(spark, data_dir)
    metrics = compute_class_metrics(load_instance_graph(spark, data_dir), edges).df
    return find_unreachable_classes(choose_centroids(metrics, k), metrics, edges)


def cardinality_closeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each schema edge by its ratio of distinct objects to links.

    Returns (src, p, dst, closeness), where closeness is that ratio plus (1 + C) / C for C schema vertices.
    """
    edges = load_schema_graph(spark, data_dir)
    link_stats, n_vertices = run_concurrently(
        spark,
        lambda: compute_link_statistics(load_instance_graph(spark, data_dir), edges),
        extract_vertices(edges).count,
    )
    return with_closeness(edges, link_stats, n_vertices)


def weighted_schema_graph(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the bidirectional schema graph, with a weight for each direction.

    Returns (src, p, dst, weight), where weight is the destination class's importance divided by the edge's closeness.
    """
    return build_weighted_graph(compute_design_profile(spark, data_dir))


def weighted_shortest_paths(
    spark: SparkSession, data_dir: str, k: int = DEFAULT_K
) -> DataFrame:
    """Find the least-cost path, including its edges, from each centroid to every reachable vertex.

    Returns (source, target, cost, hops, path). Ties are broken by fewest hops, then by the edge list that sorts first.
    """
    return PartitionDesign(compute_design_profile(spark, data_dir), k).paths


def all_pairs_schema_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the least-cost paths from every schema vertex, reusable for any choice of centroids.

    Returns the columns of ``weighted_shortest_paths`` for each ordered pair of connected vertices, so the result
    grows quadratically with the schema size. It can be passed to ``PartitionDesign`` as ``known_paths``.
    """
    profile = compute_design_profile(spark, data_dir)
    vertices = profile.class_metrics.where("importance IS NOT NULL")
    return find_least_cost_paths(
        build_weighted_graph(profile), vertices.select(source="cls")
    )


def schema_summary(spark: SparkSession, data_dir: str, k: int = DEFAULT_K) -> DataFrame:
    """Summarize a graph by the schema edges that connect its k most important classes.

    Returns each edge (src, p, dst) on a least-cost path between two centroids, with the number of source
    centroids whose paths use it (``n_centroids``) and its link count in the data (``n_links``).
    """
    return PartitionDesign(compute_design_profile(spark, data_dir), k).summary()


def centroid_dependence(
    spark: SparkSession, data_dir: str, k: int = DEFAULT_K
) -> DataFrame:
    """Score how strongly each class depends on each centroid that reaches it.

    Returns (centroid, cls, cost, hops, dependence). Dependence ranges from 0 to 1, and is highest for a short,
    low-cost path from an important centroid.
    """
    dependence = PartitionDesign(compute_design_profile(spark, data_dir), k).dependence
    return dependence.df.select("centroid", "cls", "cost", "hops", "dependence")


def assign_classes(spark: SparkSession, data_dir: str, k: int = DEFAULT_K) -> DataFrame:
    """Locality mode: assign each class to the centroid with the highest dependence score.

    Returns (cls, centroid, partition_id, dependence). Centroids and unreachable classes are omitted.
    """
    assignment = PartitionDesign(
        compute_design_profile(spark, data_dir), k
    ).locality_assignment()
    return assignment.select("cls", "centroid", "partition_id", "dependence")


def cluster_edges(spark: SparkSession, data_dir: str, k: int = DEFAULT_K) -> DataFrame:
    """Locality mode: list the schema edges on the paths from each centroid to its assigned classes.

    Returns (partition_id, src, p, dst), with each edge oriented as in the schema.
    """
    design = PartitionDesign(compute_design_profile(spark, data_dir), k)
    return path_edges(design.locality_assignment(), design.profile.schema_edges)


def expand_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expand every partition of every plan by one hop, so that neighbouring classes are co-located.

    Returns (plan_name, partition_id, src, p, dst) for the schema edges incident to a class in the partition.
    """
    return find_incident_edges(
        load_all_plan_indexes(spark, data_dir), load_schema_graph(spark, data_dir)
    )


EXPANDED_CLUSTERS_SQL = f"""{build_graph_ctes()}
SELECT DISTINCT plan_name, partition_id, src, p, dst FROM indexed JOIN edges ON cls IN (src, dst)
"""


def locality_fragments(
    spark: SparkSession, data_dir: str, k: int = DEFAULT_K
) -> DataFrame:
    """Locality mode: build the final schema fragment of each partition. Fragments may overlap.

    Returns (partition_id, src, p, dst) for the edges incident to the centroid or to a path to one of its classes.
    """
    return PartitionDesign(compute_design_profile(spark, data_dir), k).fragments(
        Mode.LOCALITY
    )


def rank_candidates(
    spark: SparkSession, data_dir: str, k: int = DEFAULT_K
) -> DataFrame:
    """Balanced mode: rank each centroid's candidate classes in assignment order.

    Returns (partition_id, centroid, cls, rank, dependence), ranked from 1 by descending dependence.
    """
    ranked = ranked_candidates(
        PartitionDesign(compute_design_profile(spark, data_dir), k).dependence
    )
    return ranked.select("partition_id", "centroid", "cls", "rank", "dependence")


def balanced_assignment(
    spark: SparkSession, data_dir: str, k: int = DEFAULT_K
) -> DataFrame:
    """Balanced mode: assign each class to a partition, recording the sweep in which it was assigned.

    Returns (cls, partition_id, sweep). The size limit starts slightly above n_links / k and is relaxed after each
    sweep, until every reachable class with instances has a partition.
    """
    return PartitionDesign(
        compute_design_profile(spark, data_dir, with_link_count=True), k
    ).balanced_assignment(exclude=())


def balanced_fragments(
    spark: SparkSession, data_dir: str, k: int = DEFAULT_K
) -> DataFrame:
    """Balanced mode: build the final schema fragment of each partition.

    Returns (partition_id, src, p, dst) for the edges on the paths to the assigned classes, without one-hop expansion.
    """
    return PartitionDesign(
        compute_design_profile(spark, data_dir, with_link_count=True), k
    ).fragments(Mode.BALANCED)


def balanced_with_capacity(
    spark: SparkSession, data_dir: str, k: int = DEFAULT_K
) -> DataFrame:
    """Balanced mode: report each partition's load and size, with capacity set to an equal share of the class instances.

    Returns (partition_id, centroid) with the number of assigned classes (``n_assigned``), class instances (``load``)
    and placed triples (``n_triples``).
    """
    profile = compute_design_profile(spark, data_dir)
    return compute_balanced_loads(
        load_instance_graph(spark, data_dir),
        PartitionDesign(profile, k),
        profile.schema_instances() // k,
    )


def partition_count_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute partition sizes for both modes and several values of k from one profile, to help choose a mode and k.

    Returns (mode, k, partition_id, centroid, n_classes, n_triples). No store is written.
    """
    profile = compute_design_profile(spark, data_dir, with_link_count=True)
    return sweep_designs(load_instance_graph(spark, data_dir), profile, SWEEP_K_VALUES)
