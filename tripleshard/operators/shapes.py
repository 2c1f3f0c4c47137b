"""Compute predicate co-occurrence and join cardinalities from per-entity counts.

The aggregation state per entity is bounded by the number of predicates, regardless of the entity's triple count.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripleshard.functions.terms import digest, is_link, is_type
from tripleshard.operators.instance_graph import InstanceGraph, group_by_entity


def compute_characteristic_sets(graph: InstanceGraph) -> DataFrame:
    """Return (example, predicates, n_subjects, n_triples), grouping subjects by their exact set of predicates.

    These are the characteristic sets of T. Neumann and G. Moerkotte (2011).
    """
    counts = (
        graph.triples.distinct()
        .groupBy(F.col("s").alias("uri"), "p")
        .agg(F.count("*").alias("n"))
    )
    subjects = group_by_entity(counts).agg(
        F.sort_array(F.collect_list(F.struct("p", "n"))).alias("tallies")
    )
    per_predicate = subjects.select(
        "uri", *digest("tallies.p"), F.inline("tallies")
    ).groupBy("low", "high", "p")
    per_predicate = per_predicate.agg(
        F.min("uri").alias("example"),
        F.count("*").alias("n_subjects"),
        F.sum("n").alias("n"),
    )
    per_set = per_predicate.groupBy("example", "n_subjects").agg(
        F.sort_array(F.collect_list(F.struct("p", "n"))).alias("arms")
    )
    return per_set.selectExpr(
        "example", "arms.p AS predicates", "n_subjects", "arms.n AS n_triples"
    )


def compute_join_sizes(graph: InstanceGraph) -> DataFrame:
    """Return (kind, p_left, p_right, n_pairs, n_left, n_right) for each non-empty star and chain join.

    Each entity contributes the product of two of its counts, so pairs of triples are never materialized.
    ``n_pairs`` is null if it overflows a bigint.
    """
    triples = graph.triples.where(~is_type()).distinct()
    endpoints = triples.withColumn("to", F.when(is_link(), F.col("o"))).selectExpr(
        "p", "stack(2, 'star', s, 'chain', to) AS (kind, uri)"
    )
    counts = (
        endpoints.where("uri IS NOT NULL")
        .groupBy("uri", "kind", "p")
        .agg(F.count("*").alias("n"))
    )
    entities = group_by_entity(counts).agg(
        F.expr("collect_list(struct(kind, p, n)) AS lefts"),
        F.expr("collect_list(if(kind = 'star', struct(p, n), NULL)) AS rights"),
    )
    joins = entities.withColumn("l", F.explode("lefts")).withColumn(
        "r", F.explode("rights")
    )
    joins = joins.where("l.kind = 'chain' OR l.p <= r.p")
    return joins.groupBy(
        "l.kind", F.expr("l.p AS p_left"), F.expr("r.p AS p_right")
    ).agg(
        F.expr("try_cast(sum(CAST(l.n AS decimal(18)) * r.n) AS bigint) AS n_pairs"),
        F.sum("l.n").alias("n_left"),
        F.sum("r.n").alias("n_right"),
    )
