"""Distances from each entity to landmarks, or to the nearest entity that is assigned to a partition."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripleshard.execution.concurrency import run_concurrently
from tripleshard.execution.joins import (
    HotKeys,
    lookup_join,
    matching,
    with_join_hint,
    union_all,
)
from tripleshard.execution.numbering import with_unique_ids
from tripleshard.execution.scratch import Measured, Table, materialize
from tripleshard.functions.scores import DECIMALS, round_score
from tripleshard.operators.instance_graph import InstanceGraph
from tripleshard.operators.relaxation import cheapest, near_cheapest, relax
from tripleshard.operators.traversal import Arcs, breadth_first_search

# When scaled by 10^9, thousands of weights up to this limit still sum exactly in a double.
_MAX_EXACT_WEIGHT = 1000


def find_routes_to_landmarks(
    graph: InstanceGraph, costs: DataFrame, landmarks: DataFrame
) -> DataFrame:
    """Find the least-cost route along links from each entity to each landmark it can reach.

    Returns (landmark, uri, cost, hops, next_p, next_uri). A link's weight is the minimum finite, non-negative
    weight of its predicate in ``costs`` (p, weight); links without one are not traversed. Costs propagate
    backwards from all landmarks (uri) at once, and a final pass over the links selects each entity's next hop.
    The search runs on IDs that preserve term order, so ties still resolve to the smallest predicate and object.
    """
    valid_costs = costs.where(
        "p IS NOT NULL AND weight >= 0 AND weight < double('inf')"
    )
    (weights, scale), entities = run_concurrently(
        graph.spark,
        lambda: _scale_predicate_weights(valid_costs),
        lambda: with_unique_ids(graph.linked.select("uri").orderBy("uri")),
    )
    weighted_links = lookup_join(
        graph.encoded_links(entities),
        weights,
        "p",
        hot=HotKeys(graph.links.select("p")),
    )
    reversed_arcs, landmark_ids = run_concurrently(
        graph.spark,
        lambda: Arcs(
            weighted_links.selectExpr(
                "dst AS src", "src AS dst", "weight", "id AS p_id"
            )
        ),
        lambda: materialize(matching(entities.df, landmarks.select("uri").distinct())),
    )
    with relax(
        reversed_arcs,
        landmark_ids.select(source="id").df,
        near_cheapest if scale == 1 else cheapest,
    ) as routes:
        candidate_hops = reversed_arcs.leaving(materialize(routes)).where(
            "dst != source"
        )

    cost = F.expr("cost + weight")
    best = F.min(
        F.struct(
            round_score(cost) if scale == 1 else cost,
            "hops",
            "p_id",
            "src",
            cost.alias("cost"),
        )
    )
    next_hops = (
        candidate_hops.groupBy("dst", "source")
        .agg(best.alias("best"))
        .select("dst", "source", "best.*")
    )
    decoded = lookup_join(
        materialize(next_hops).df, entities.select(src="id", next_uri="uri"), "src"
    )
    decoded = decoded.join(with_join_hint(entities.select("uri", dst="id")), "dst")
    decoded = lookup_join(decoded, weights.select(p_id="id", next_p="p"), "p_id")
    decoded = lookup_join(
        decoded, landmark_ids.select(source="id", landmark="uri"), "source"
    )
    return decoded.selectExpr(
        "landmark",
        "uri",
        f"cost / {scale} AS cost",
        "hops + 1 AS hops",
        "next_p",
        "next_uri",
    )


def _scale_predicate_weights(costs: DataFrame) -> tuple[Measured, int]:
    """Return (id, p, weight) for each predicate, and the scale factor applied to the weights.

    If no weight has more than nine decimal places or exceeds ``_MAX_EXACT_WEIGHT``, the weights are scaled by
    10^9 to whole numbers, so their sums need no rounding. Otherwise the scale factor is 1.
    """
    weights = with_unique_ids(
        costs.groupBy("p").agg(F.min("weight").alias("weight")).orderBy("p")
    )
    if not weights.df.where(
        (round_score("weight") != F.col("weight"))
        | (F.col("weight") > _MAX_EXACT_WEIGHT)
    ).isEmpty():
        return weights, 1
    scale = 10**DECIMALS
    return (
        weights.view(weights.df.withColumn("weight", F.rint(F.col("weight") * scale))),
        scale,
    )


def nearest_homes(graph: InstanceGraph, class_index: Table) -> DataFrame:
    """Find the nearest partition for each linked entity that is not assigned to one.

    Returns (uri, hops, partition_id), breaking ties by the lowest partition ID. ``hops`` and ``partition_id``
    are null if no assigned entity is reachable. After one pass over all links, the search only traverses
    links between two unassigned entities.
    """
    homes = (
        lookup_join(graph.stated_classes, class_index, "cls")
        .groupBy("uri")
        .agg(F.min("partition_id").alias("home"))
    )
    links = materialize(
        graph.with_ends(homes, "left")
        .where("s_home IS NULL OR o_home IS NULL")
        .drop("p")
    ).df
    endpoints = links.selectExpr(
        "stack(2, s, s_home, o_home, o, o_home, s_home) AS (vertex, own, home)"
    )
    unassigned_links = links.where("s_home IS NULL AND o_home IS NULL").selectExpr(
        "s AS src", "o AS dst"
    )
    unassigned, arcs = run_concurrently(
        graph.spark,
        lambda: materialize(
            endpoints.where("own IS NULL")
            .groupBy("vertex")
            .agg(F.min("home").alias("home"))
        ).df,
        lambda: Arcs.undirected(unassigned_links),
    )
    levels = breadth_first_search(
        arcs, unassigned.where("home IS NOT NULL"), ["home"], "min"
    )
    reached = [
        level.df.withColumn("hops", F.lit(hops))
        for hops, level in enumerate(levels, start=1)
    ]
    by_entity = union_all(
        unassigned.selectExpr("*", "int(NULL) AS hops"), *reached
    ).groupBy(F.col("vertex").alias("uri"))
    return by_entity.agg(
        F.min("hops").alias("hops"), F.min("home").alias("partition_id")
    )
