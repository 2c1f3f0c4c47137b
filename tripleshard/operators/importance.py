"""Schema graph scoring: class importance, edge weights and the dependence of classes on centroids."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripleshard.execution.joins import lookup_join, with_join_hint, union_all
from tripleshard.execution.numbering import with_dense_ids
from tripleshard.execution.scratch import Measured, Table, materialize
from tripleshard.functions.scores import min_max_scale, round_score
from tripleshard.operators.paths import find_least_cost_paths
from tripleshard.operators.schema_graph import EDGE_COLUMNS, add_reverse_edges


def validate_k(k: int) -> None:
    if isinstance(k, bool) or not isinstance(k, int) or k < 1:
        raise ValueError(f"k must be a whole number of at least 1, not {k!r}")


def score_classes(betweenness: DataFrame, sizes: DataFrame) -> Measured:
    """Return (cls, n_instances, frequency, betweenness, importance) for schema vertices and classes with data.

    Importance is betweenness plus frequency, each min-max scaled to 0..1 over the schema's vertices. Classes
    outside the schema have null betweenness and importance. ``n_vertices`` is available as an observed metric.
    """
    per_class = union_all(betweenness, sizes).groupBy("cls")
    metrics = materialize(
        per_class.agg(
            F.expr("coalesce(max(n_instances), 0) AS n_instances"),
            F.expr("coalesce(max(frequency), 0) AS frequency"),
            F.expr("max(betweenness) AS betweenness"),
        ),
        n_vertices=F.count("betweenness"),
        least_central=F.min("betweenness"),
        most_central=F.max("betweenness"),
        least_used=F.expr("min(if(betweenness IS NULL, NULL, frequency))"),
        most_used=F.expr("max(if(betweenness IS NULL, NULL, frequency))"),
    )
    bounds = metrics.observed
    scaled_betweenness = min_max_scale(
        F.col("betweenness"), bounds["least_central"], bounds["most_central"]
    )
    scaled_frequency = min_max_scale(
        F.col("frequency"), bounds["least_used"], bounds["most_used"]
    )
    importance = F.when(
        F.col("betweenness").isNotNull(), scaled_betweenness + scaled_frequency
    )
    return metrics.view(metrics.df.withColumn("importance", importance))


def choose_centroids(
    scores: DataFrame, k: int, required_substring: str = "http"
) -> Measured:
    """Return (partition_id, centroid, importance) for the top k classes, by descending importance.

    Only terms that contain ``required_substring`` are eligible; the default excludes blank nodes.
    """
    validate_k(k)
    eligible = scores.where(
        F.col("importance").isNotNull() & F.col("cls").contains(required_substring)
    )
    top_k = (
        eligible.select("cls", "importance")
        .orderBy(round_score("importance").desc(), "cls")
        .limit(k)
    )
    return with_dense_ids(top_k).select(
        partition_id="id", centroid="cls", importance="importance"
    )


def find_unreachable_classes(
    centroids: Table, scores: DataFrame, edges: DataFrame
) -> DataFrame:
    """Return (cls, reason, n_instances) for classes that have instances but no path to any centroid."""
    zero_weight_edges = add_reverse_edges(edges).selectExpr(
        *EDGE_COLUMNS, "0D AS weight"
    )
    paths = find_least_cost_paths(
        zero_weight_edges, materialize(centroids).select(source="centroid")
    )
    unreachable = scores.where("n_instances > 0").join(
        with_join_hint(paths.selectExpr("target AS cls")), "cls", "anti"
    )
    return unreachable.selectExpr(
        "cls",
        "nvl2(importance, 'disconnected', 'outside_schema') AS reason",
        "n_instances",
    )


def with_closeness(
    edges: DataFrame, link_stats: DataFrame, n_vertices: int
) -> DataFrame:
    """Deduplicate the edges and add ``closeness``: a constant plus the ratio of distinct objects to links.

    An edge with no links falls back to the ratio of its reverse edge.
    """
    distinct_ratios = link_stats.selectExpr(
        "src_class AS src", "p", "dst_class AS dst", "n_objects / n_links AS variety"
    )
    per_edge = union_all(
        edges.selectExpr(*EDGE_COLUMNS, "true AS wanted"),
        add_reverse_edges(distinct_ratios),
    ).groupBy(EDGE_COLUMNS)
    ratio = F.expr("coalesce(max(if(forward, variety, NULL)), max(variety), 0)")
    closeness = (1 + n_vertices) / max(n_vertices, 1) + ratio
    return (
        per_edge.agg(F.max("wanted").alias("wanted"), closeness.alias("closeness"))
        .where("wanted")
        .drop("wanted")
    )


def compute_edge_weights(
    edges: DataFrame, link_stats: DataFrame, scores: Table, n_vertices: int
) -> DataFrame:
    """Return (src, p, dst, weight) for each edge and its reverse. Weight increases with the destination's importance."""
    bidirectional_edges = with_closeness(
        add_reverse_edges(edges), link_stats, n_vertices
    )
    scored_edges = lookup_join(
        bidirectional_edges, materialize(scores).select("importance", dst="cls"), "dst"
    )
    return scored_edges.selectExpr(*EDGE_COLUMNS, "importance / closeness AS weight")


def measure_dependence(paths: DataFrame, centroids: Table) -> Measured:
    """Return (partition_id, centroid, cls, cost, hops, path, dependence) for each reachable non-centroid class.

    Dependence is the centroid's importance minus the path cost, min-max scaled to 0..1 over all result rows and
    divided by the squared hop count. Paths that do not start at a centroid are ignored.
    """
    centroids = materialize(centroids)
    renamed = paths.selectExpr(
        "source AS centroid", "target AS cls", "cost", "hops", "path"
    )
    reachable = lookup_join(
        lookup_join(renamed, centroids, "centroid"),
        centroids.select(cls="centroid"),
        "cls",
        "anti",
    )
    raw_score = F.expr("importance - cost")
    table = materialize(reachable, weakest=F.min(raw_score), strongest=F.max(raw_score))
    scaled_score = min_max_scale(
        raw_score, table.observed["weakest"], table.observed["strongest"]
    )
    dependence = round_score(scaled_score / F.pow("hops", 2)).alias("dependence")
    return table.view(
        table.df.select(
            "partition_id", "centroid", "cls", "cost", "hops", "path", dependence
        )
    )
