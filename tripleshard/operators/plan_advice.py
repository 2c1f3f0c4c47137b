"""Partition plan diagnostics: sources of skew, replication candidates and a hash partitioning baseline."""

from collections.abc import Collection

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripleshard.execution.joins import (
    deduplicate_by,
    lookup_join,
    with_join_hint,
    union_all,
)
from tripleshard.execution.scratch import materialize
from tripleshard.functions.terms import is_link
from tripleshard.operators.importance import validate_k
from tripleshard.operators.instance_graph import InstanceGraph
from tripleshard.operators.routing import TripleRouter, build_node_index

_IS_CUT = (
    "size(s_homes) > 0 AND size(o_homes) > 0 AND NOT arrays_overlap(s_homes, o_homes)"
)


def find_top_hubs(router: TripleRouter, top_n: int) -> DataFrame:
    """Return the ``top_n`` entities assigned to each partition, ranked by links to entities not assigned to it.

    Each task keeps only its local top rows before the ranking shuffle, so no task receives an entire partition.
    """
    external_links = router.link_ends().selectExpr(
        "stack(2, s, array_except(s_homes, o_homes), o, array_except(o_homes, s_homes)) AS (uri, homes)"
    )
    grouped = external_links.selectExpr(
        "explode(homes) AS partition_id", "uri"
    ).groupBy("partition_id", "uri")
    rank = F.row_number().over(
        Window.partitionBy("partition_id").orderBy(F.desc("n_pulled"), "uri")
    )
    ranked = grouped.agg(F.count("*").alias("n_pulled")).select(
        "partition_id", rank.alias("rank"), "uri", "n_pulled"
    )
    return ranked.where(F.col("rank") <= top_n)


def evaluate_replica_candidates(router: TripleRouter) -> DataFrame:
    """Compute the benefit and cost of replicating a class to one more partition.

    Returns (cls, partition_id, n_mended_links, n_new_entities). A link is cut if both endpoints are assigned
    to partitions but have none in common. Replicating a class of one endpoint to a partition of the other
    makes the link local, and adds the class's linked entities that are not yet assigned there. Only classes
    in the plan are evaluated, each independently, and candidates that make no cut link local are omitted.
    """
    cut_endpoints = (
        router.link_ends()
        .where(_IS_CUT)
        .selectExpr("stack(2, s, o_homes, o, s_homes) AS (uri, homes)")
    )
    explode_exprs = ["uri", "explode(homes) AS partition_id"]
    cut_counts = (
        cut_endpoints.selectExpr(*explode_exprs)
        .groupBy("uri", "partition_id")
        .agg(F.count("*").alias("n_cut"))
    )
    assignments = router.homes.df.selectExpr(*explode_exprs, "true AS at_home")

    members = lookup_join(
        build_node_index(router.types()),
        union_all(cut_counts, assignments),
        "uri",
        hot=router.graph.busy_subjects,
    )
    totals = materialize(
        members.groupBy("cls", "partition_id").agg(
            F.sum("n_cut").alias("n_mended_links"),
            F.count("at_home").alias("n_at_home"),
        )
    ).df
    # A class's own partitions hold all of its entities, so the maximum count is the class size.
    class_sizes = totals.groupBy("cls").agg(F.max("n_at_home").alias("n_entities"))
    candidates = totals.where("n_mended_links > 0").join(
        with_join_hint(class_sizes), "cls"
    )
    return candidates.selectExpr(
        "cls",
        "partition_id",
        "n_mended_links",
        "n_entities - n_at_home AS n_new_entities",
    )


def evaluate_hash_partitioning(
    graph: InstanceGraph, partition_counts: Collection[int]
) -> DataFrame:
    """Return (k, n_triples, imbalance, n_links, n_cut_links) for partitioning entities by CRC-32 modulo k.

    Each triple is assigned to its subject's partition. Every k in ``partition_counts`` is evaluated in one pass.
    """
    for k in partition_counts:
        validate_k(k)
    subject_hash, object_hash = (
        F.crc32(F.col(name).cast("binary")) for name in ("s", "o")
    )
    hashed = deduplicate_by(graph.triples, "s").select(
        subject_hash.alias("own"), F.when(is_link(), object_hash).alias("far")
    )
    partitions = hashed.withColumn(
        "k", F.explode(F.lit(sorted(set(partition_counts))))
    ).groupBy("k", F.expr("own % k"))
    sizes = partitions.agg(
        F.expr("count(*) AS size"),
        F.expr("count(far) AS n_links"),
        F.expr("count_if(own % k != far % k) AS n_cut"),
    )
    return sizes.groupBy("k").agg(
        F.expr("sum(size) AS n_triples"),
        F.expr("max(size) / avg(size) AS imbalance"),
        F.expr("sum(n_links) AS n_links"),
        F.expr("sum(n_cut) AS n_cut_links"),
    )
