"""Per-class degree distributions, represented as quantile sketches that can be stored and merged.

Uses KLL sketches from Z. Karnin, K. Lang and E. Liberty, "Optimal Quantile Approximation in Streams" (2016). Each
takes tens of kB regardless of class size and is partially aggregated per task, so a dominant class does not cause skew.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripleshard.execution.joins import lookup_join
from tripleshard.operators.instance_graph import InstanceGraph, group_by_entity

# This size keeps the normalized rank error below 0.1% with 99% confidence. Classes with fewer entities are exact.
SKETCH_SIZE = 4096

QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def compute_entity_degrees(graph: InstanceGraph) -> DataFrame:
    """Return (uri, n_out, n_in): each linked entity's degrees over distinct links. A self-loop counts towards both."""
    endpoints = graph.links.distinct().selectExpr(
        "stack(2, s, true, o, false) AS (uri, leaves)"
    )
    counts = group_by_entity(endpoints).agg(
        F.expr("count_if(leaves) AS n_out"), F.expr("count_if(NOT leaves) AS n_in")
    )
    return counts.drop("uri_hash")


def sketch_degrees(graph: InstanceGraph, sketch_size: int = SKETCH_SIZE) -> DataFrame:
    """Return (cls, direction, n_entities, n_links, max_degree, sketch) per class, including unlinked entities."""
    members = lookup_join(
        graph.memberships.df, compute_entity_degrees(graph), "uri", "left"
    ).fillna(0, ["n_out", "n_in"])
    degrees = members.selectExpr(
        "cls", "stack(2, 'out', n_out, 'in', n_in) AS (direction, degree)"
    )
    return degrees.groupBy("cls", "direction").agg(
        F.count("*").alias("n_entities"),
        F.sum("degree").alias("n_links"),
        F.max("degree").alias("max_degree"),
        F.kll_sketch_agg_bigint("degree", sketch_size).alias("sketch"),
    )


def merge_sketches(sketches: DataFrame, *keys: str) -> DataFrame:
    """Merge sketches by ``keys`` and direction, for example across a group of classes or several graphs.

    An entity is counted once for each input sketch that contains it.
    """
    return sketches.groupBy(*keys, "direction").agg(
        F.sum("n_entities").alias("n_entities"),
        F.sum("n_links").alias("n_links"),
        F.max("max_degree").alias("max_degree"),
        F.kll_merge_agg_bigint("sketch").alias("sketch"),
    )


def estimate_quantiles(
    sketches: DataFrame, quantiles: Mapping[str, float] = QUANTILES
) -> DataFrame:
    """Replace the sketch column with one column per named quantile. Estimates are observed degrees, not interpolated."""
    estimates = {
        name: F.kll_sketch_get_quantile_bigint("sketch", F.lit(quantile))
        for name, quantile in quantiles.items()
    }
    return sketches.withColumns(estimates).drop("sketch")
