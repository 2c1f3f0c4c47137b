"""Compute instance graph statistics per class, link type and predicate."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripleshard.execution.concurrency import run_concurrently
from tripleshard.execution.joins import HotKeys, lookup_join, with_join_hint
from tripleshard.execution.scratch import materialize
from tripleshard.functions.terms import (
    TRIPLE_COLUMNS,
    digest,
    is_literal,
    is_predicate_too_long,
    is_type,
    predicate_key,
)
from tripleshard.operators.instance_graph import InstanceGraph, group_by_entity
from tripleshard.operators.schema_graph import (
    add_reverse_edges,
    encode_edges,
    assign_vertex_ids,
)

LINK_TYPE_COLUMNS = ["src_class", "p", "dst_class"]
LINK_STATISTICS_SCHEMA = (
    "src_class string, p string, dst_class string, n_links bigint, n_objects bigint"
)

# HyperLogLog sketches with 2^12 registers have a standard error of 1.6%.
_SKETCH_BITS = 12


def count_classes(graph: InstanceGraph) -> DataFrame:
    """Return (cls, n_instances): the number of type triples per class, including duplicates."""
    return graph.types.groupBy(F.col("o").alias("cls")).agg(
        F.count("*").alias("n_instances")
    )


def compute_class_sizes(graph: InstanceGraph) -> DataFrame:
    """Return the ``count_classes`` result plus ``frequency``, the same count restricted to linked entities."""
    linked = graph.linked.selectExpr("uri", "true AS linked")
    memberships, linked = run_concurrently(
        graph.spark, lambda: graph.memberships.df, lambda: materialize(linked)
    )
    flagged_memberships = lookup_join(memberships, linked, "uri", "left")
    return flagged_memberships.groupBy("cls").agg(
        F.expr("sum(n_stated) AS n_instances"),
        F.expr("sum(if(linked, n_stated, 0)) AS frequency"),
    )


def count_links(graph: InstanceGraph) -> int:
    return graph.links.distinct().count()


def compute_link_statistics(
    graph: InstanceGraph, schema_edges: DataFrame | None = None
) -> DataFrame:
    """Count links and distinct objects per link type (src_class, p, dst_class).

    Each distinct link is counted once per pair of type triples of its endpoints. Links are pre-aggregated
    by object before joining the object's classes. This reduces a hub to a few rows, and counting those
    rows gives the number of distinct objects.

    Passing ``schema_edges`` prunes most link types that match none of those edges in either direction.
    """
    if schema_edges is None:
        links = _join_subject_classes(graph)
    else:
        edge_keys = (
            add_reverse_edges(schema_edges)
            .selectExpr("src AS src_class", "p")
            .distinct()
        )
        links, edge_keys = run_concurrently(
            graph.spark,
            lambda: _join_subject_classes(graph),
            lambda: materialize(edge_keys),
        )
        links = lookup_join(links, edge_keys, ["src_class", "p"], "semi")
    per_object = links.groupBy("src_class", "p", "o").agg(F.sum("n_src").alias("n_src"))
    return (
        _join_object_classes(graph, per_object)
        .groupBy(LINK_TYPE_COLUMNS)
        .agg(F.expr("sum(n_src * n_dst) AS n_links"), F.count("*").alias("n_objects"))
    )


def estimate_link_statistics(graph: InstanceGraph) -> DataFrame:
    """Approximate ``compute_link_statistics`` with much less shuffling, using HyperLogLog for ``n_objects``.

    Terms are hashed during the scan: 128 bits for entities, and 64 bits for the far fewer classes and predicates.
    Each link remains a single row until the classes of both endpoints are joined. The class pairs are then
    exploded directly into the sketch aggregation.
    """

    def hash_term(term: str) -> list[Column]:
        return [
            half.alias(f"{term}_{name}")
            for half, name in zip(digest(term), ("low", "high"))
        ]

    # Duplicates are aggregated first, so the map collected per entity is bounded by the number of classes.
    type_counts = graph.types.groupBy(
        *hash_term("s"), F.xxhash64("o").alias("cls")
    ).agg(F.count("*").alias("n"))
    classes = type_counts.groupBy("s_low", "s_high").agg(
        F.expr("map_from_entries(collect_list((cls, n))) AS classes")
    )
    names = graph.triples.where(~is_literal()).select(
        F.when(is_type(), F.col("o")).otherwise(F.col("p")).alias("name")
    )
    classes, names = run_concurrently(
        graph.spark,
        lambda: materialize(classes),
        lambda: materialize(names.distinct().withColumn("id", F.xxhash64("name"))),
    )

    links = graph.links.select(
        *hash_term("s"), F.xxhash64("p").alias("p_id"), *hash_term("o")
    )
    hot_objects = HotKeys(links.select("o_low", "o_high"))
    links = lookup_join(
        links,
        classes.select("s_low", "s_high", sources="classes"),
        ["s_low", "s_high"],
        distinct=True,
    )
    object_classes = classes.select(o_low="s_low", o_high="s_high", targets="classes")
    links = lookup_join(links, object_classes, ["o_low", "o_high"], hot=hot_objects)
    class_pairs = links.selectExpr("*", "explode(sources) AS (src_class_id, n_src)")
    class_pairs = class_pairs.selectExpr(
        "*", "explode(targets) AS (dst_class_id, n_dst)"
    )
    n_links = F.expr("sum(n_src * n_dst)")
    n_objects = F.hll_sketch_estimate(F.hll_sketch_agg("o_low", _SKETCH_BITS))
    link_stats = class_pairs.groupBy("src_class_id", "p_id", "dst_class_id").agg(
        n_links.alias("n_links"), F.least(n_objects, n_links).alias("n_objects")
    )
    for column in LINK_TYPE_COLUMNS:
        link_stats = link_stats.join(
            with_join_hint(names.select(**{f"{column}_id": "id", column: "name"})),
            f"{column}_id",
        )
    return link_stats.select(*LINK_TYPE_COLUMNS, "n_links", "n_objects")


def derive_schema_triples(link_stats: DataFrame) -> DataFrame:
    """Return the schema triples (s, p, o) implied by the data: the grouping keys of ``compute_link_statistics``."""
    return link_stats.select(LINK_TYPE_COLUMNS).toDF(*TRIPLE_COLUMNS)


def check_conformance(graph: InstanceGraph, schema_edges: DataFrame) -> DataFrame:
    """Count each predicate's distinct links, broken down into untyped, declared by the schema, and undeclared.

    Links are grouped by the class sets of their endpoints, and each group is checked once. This avoids a
    cross product of subject and object classes.
    """
    vertices = assign_vertex_ids(schema_edges)
    memberships = lookup_join(
        graph.stated_classes, vertices.select("id", cls="uri"), "cls", "left"
    )
    # Both collected sets contain only schema vertex IDs, so their size is bounded by the schema.
    classes = (
        group_by_entity(memberships)
        .agg(F.sort_array(F.collect_set("id")).alias("classes"))
        .select("uri", "classes")
    )
    targets = (
        encode_edges(schema_edges, vertices)
        .groupBy("src_id", "p")
        .agg(F.collect_set("dst_id").alias("targets"))
    )
    classes, targets = run_concurrently(
        graph.spark, lambda: materialize(classes), lambda: materialize(targets)
    )

    link_counts = (
        graph.with_ends(classes, "left")
        .groupBy("p", "s_classes", "o_classes")
        .agg(F.count("*").alias("n"))
    )
    per_class = lookup_join(
        link_counts.withColumn("src_id", F.explode_outer("s_classes")),
        targets,
        ["src_id", "p"],
        "left",
    )
    status = (
        F.when(F.expr("s_classes IS NULL OR o_classes IS NULL"), "untyped")
        .when(F.bool_or(F.arrays_overlap("targets", "o_classes")), "declared")
        .otherwise("undeclared")
    )
    classified = per_class.groupBy(link_counts.columns).agg(status.alias("standing"))
    return classified.groupBy("p").agg(
        F.expr("sum(n) AS n_links"),
        F.expr("sum(if(standing = 'untyped', n, 0)) AS n_untyped"),
        F.expr("sum(if(standing = 'declared', n, 0)) AS n_declared"),
        F.expr("sum(if(standing = 'undeclared', n, 0)) AS n_undeclared"),
    )


def profile_predicates(graph: InstanceGraph) -> DataFrame:
    """Return each predicate's counts, how many predicates share its directory, and whether it is too long to store."""
    counts = (
        graph.triples.distinct()
        .groupBy("p")
        .agg(
            F.count("*").alias("n_triples"),
            F.count_distinct("s").alias("n_subjects"),
            F.count_distinct("o").alias("n_objects"),
        )
    )
    keyed_counts = materialize(counts.withColumn("p_key", predicate_key(F.col("p")))).df
    predicates_per_key = keyed_counts.groupBy("p_key").agg(
        F.count("*").alias("n_same_key")
    )
    return lookup_join(keyed_counts, predicates_per_key, "p_key").select(
        "p",
        "p_key",
        "n_triples",
        "n_subjects",
        "n_objects",
        "n_same_key",
        is_predicate_too_long(F.col("p")).alias("too_long"),
    )


def _join_subject_classes(graph: InstanceGraph) -> DataFrame:
    classes = graph.memberships.select(s="uri", src_class="cls", n_src="n_stated")
    return lookup_join(graph.links, classes, "s", hot=graph.hubs, distinct=True)


def _join_object_classes(graph: InstanceGraph, links: DataFrame) -> DataFrame:
    classes = graph.memberships.select(o="uri", dst_class="cls", n_dst="n_stated")
    return lookup_join(links, classes, "o", hot=graph.hubs)
