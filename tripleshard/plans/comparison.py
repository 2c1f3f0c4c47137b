"""Jobs for comparing partition designs and detecting when a design has become stale."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripleshard.execution.concurrency import run_concurrently
from tripleshard.execution.joins import with_join_hint, union_all
from tripleshard.execution.scratch import materialize
from tripleshard.operators.centrality import compute_betweenness
from tripleshard.operators.fragments import index_classes, single_homes
from tripleshard.operators.importance import choose_centroids, score_classes
from tripleshard.operators.instance_graph import InstanceGraph
from tripleshard.operators.plan_comparison import PlanComparison
from tripleshard.operators.routing import partition_sizes, place
from tripleshard.operators.statistics import compute_class_sizes
from tripleshard.plans.design import PartitionDesign, Mode
from tripleshard.plans.profile import GraphProfile


def sweep_designs(
    graph: InstanceGraph, profile: GraphProfile, k_values: Sequence[int]
) -> DataFrame:
    """Return (mode, k, partition_id, centroid, n_classes, n_triples) for both modes and each k.

    The centroids for a smaller k are a prefix of those for the largest k, so paths are computed only once.
    Partition sizes for all designs are computed in a single pass over the graph.
    """
    paths = materialize(PartitionDesign(profile, max(k_values)).paths).df
    designs = [PartitionDesign(profile, k, known_paths=paths) for k in set(k_values)]

    def build_plan_tables(
        design: PartitionDesign, mode: Mode
    ) -> tuple[DataFrame, DataFrame]:
        plan_name = F.lit(f"{mode}/{design.k}").alias("plan_name")
        centroids = design.centroids.df.select(
            plan_name, F.lit(mode.value).alias("mode"), F.lit(design.k).alias("k"), "*"
        )
        return centroids, materialize(index_classes(design.fragments(mode))).df.select(
            plan_name, "*"
        )

    jobs = [
        partial(build_plan_tables, design, mode) for mode in Mode for design in designs
    ]
    centroids, class_indexes = (
        union_all(*tables) for tables in zip(*run_concurrently(graph.spark, *jobs))
    )
    class_indexes = materialize(class_indexes)
    combined = union_all(
        centroids, class_indexes.df, PlanComparison(graph, class_indexes).sizes()
    )
    totals = combined.groupBy("plan_name", "partition_id").agg(
        *(F.max(name).alias(name) for name in ("mode", "k", "centroid")),
        F.expr("count(cls) AS n_classes"),
        F.expr("coalesce(sum(n_triples), 0) AS n_triples"),
    )
    return totals.select(
        "mode", "k", "partition_id", "centroid", "n_classes", "n_triples"
    )


def build_design_variants(design: PartitionDesign) -> DataFrame:
    """Return the class index (plan_name, cls, partition_id) for a design's locality, single_home and balanced variants."""
    locality, balanced = run_concurrently(
        design.centroids.spark,
        lambda: materialize(index_classes(design.fragments(Mode.LOCALITY))).df,
        lambda: index_classes(design.fragments(Mode.BALANCED)),
    )
    variants = {
        "locality": locality,
        "single_home": single_homes(locality, design.centroids),
        "balanced": balanced,
    }
    return union_all(
        *(
            class_index.withColumn("plan_name", F.lit(name))
            for name, class_index in variants.items()
        )
    )


def compute_balanced_loads(
    graph: InstanceGraph, design: PartitionDesign, capacity: int
) -> DataFrame:
    """Return (partition_id, centroid, n_assigned, load, n_triples) for balanced mode at the given capacity."""
    assignment = materialize(design.balanced_assignment(capacity))
    class_index = materialize(index_classes(design.balanced_fragments(assignment)))
    weights = class_index.df.join(
        with_join_hint(design.profile.class_metrics.select("cls", "n_instances")), "cls"
    )
    combined = union_all(
        design.centroids.df,
        assignment.df,
        weights,
        partition_sizes(place(graph, class_index)),
    )
    return combined.groupBy("partition_id").agg(
        F.expr("max(centroid) AS centroid"),
        F.expr("count(sweep) AS n_assigned"),
        F.expr("coalesce(sum(n_instances), 0) AS load"),
        F.expr("coalesce(sum(n_triples), 0) AS n_triples"),
    )


def compare_importance(
    before: InstanceGraph, after: InstanceGraph, schema_edges: DataFrame, k: int
) -> DataFrame:
    """Return each schema vertex's importance, and its partition if it is a centroid, in two snapshots of the data."""
    spark = before.spark
    betweenness, *snapshot_sizes = run_concurrently(
        spark,
        lambda: materialize(compute_betweenness(schema_edges)).df,
        lambda: materialize(compute_class_sizes(before)).df,
        lambda: materialize(compute_class_sizes(after)).df,
    )

    def score_snapshot(snapshot: str, class_sizes: DataFrame) -> DataFrame:
        scores = score_classes(betweenness, class_sizes).df.where(
            "importance IS NOT NULL"
        )
        centroids = choose_centroids(scores, k).df.selectExpr(
            "centroid AS cls", f"partition_id AS partition_{snapshot}"
        )
        return union_all(
            scores.selectExpr("cls", f"importance AS importance_{snapshot}"), centroids
        )

    snapshots = ("before", "after")
    combined = union_all(
        *run_concurrently(
            spark,
            *(
                partial(score_snapshot, *pair)
                for pair in zip(snapshots, snapshot_sizes)
            ),
        )
    )
    columns = [
        f"{metric}_{snapshot}"
        for metric in ("importance", "partition")
        for snapshot in snapshots
    ]
    return combined.groupBy("cls").agg(*(F.max(name).alias(name) for name in columns))
