"""Class, link and predicate statistics, and the scores derived from them."""

from pyspark.sql import DataFrame, SparkSession

from tripleshard.execution.scratch import materialize, new_scratch_path
from tripleshard.functions.terms import (
    MAX_PREDICATE_LENGTH,
    TRIPLE_COLUMNS,
    all_not_null,
)
from tripleshard.operators import degrees, shapes, statistics
from tripleshard.operators.centrality import (
    compute_betweenness_per_graph,
    compute_betweenness,
)
from tripleshard.plans.profile import GraphProfile, compute_class_metrics
from tripleshard.queries.inputs import (
    PREDICATE_KEY_SQL,
    load_instance_graph,
    load_schema_graph,
    build_graph_ctes,
)
from tripleshard.sources.metrics import read_metrics, write_metrics
from tripleshard.sources.ntriples import write_schema
from tripleshard.sources.tables import read_table


def class_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count type statements per class, including duplicates.

    Returns (cls, n_instances). The count is used as the class weight in balanced mode.
    """
    return statistics.count_classes(load_instance_graph(spark, data_dir))


CLASS_COUNTS_SQL = f"{build_graph_ctes()} SELECT o AS cls, count(*) AS n_instances FROM types GROUP BY o"


def class_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count type statements per class, considering only entities that appear in a link.

    Returns (cls, frequency) for classes with at least one such entity. Frequency is one of the two components of
    class importance.
    """
    return (
        statistics.compute_class_sizes(load_instance_graph(spark, data_dir))
        .where("frequency > 0")
        .drop("n_instances")
    )


CLASS_FREQUENCY_SQL = f"""{build_graph_ctes()}
SELECT o AS cls, count(*) AS frequency FROM types WHERE s IN (SELECT uri FROM linked) GROUP BY o
"""


def link_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count links and distinct objects by subject class, predicate and object class.

    Returns (src_class, p, dst_class, n_links, n_objects), which is used to compute schema edge costs. Each distinct
    link is counted once per pair of type statements on its subject and object.
    """
    return statistics.compute_link_statistics(load_instance_graph(spark, data_dir))


LINK_STATISTICS_SQL = f"""{build_graph_ctes()}
SELECT a.o AS src_class, l.p, b.o AS dst_class, sum(a.n * b.n)::bigint AS n_links, count(DISTINCT l.o) AS n_objects
FROM links l JOIN classes a ON a.s = l.s JOIN classes b ON b.s = l.o GROUP BY ALL
"""


def approx_link_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute link statistics with approximate distinct counts, for graphs where exact counts are too expensive.

    Returns the same rows as ``link_statistics``. Only ``n_objects`` is approximate, with a standard error of 1.6%.
    """
    return statistics.estimate_link_statistics(load_instance_graph(spark, data_dir))


def derive_schema(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Infer a schema from the links and write it as RDF text that can be used as a schema input.

    Returns (s, p, o) wherever a link with predicate p goes from an entity of class s to an entity of class o.
    """
    schema = materialize(
        statistics.derive_schema_triples(link_statistics(spark, data_dir))
    ).df
    write_schema(schema, output or new_scratch_path(spark, "derived-schema"))
    return schema


DERIVED_SCHEMA_SQL = (
    f"SELECT src_class AS s, p, dst_class AS o FROM ({LINK_STATISTICS_SQL})"
)


def schema_conformance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the links that conform to the schema per predicate, as a measure of how reliable the schema is.

    Returns (p, n_links), with the total broken down into ``n_untyped`` (subject or object has no class),
    ``n_declared`` (matches a schema edge in the same direction) and ``n_undeclared`` (typed, but has no such match).
    """
    return statistics.check_conformance(
        load_instance_graph(spark, data_dir), load_schema_graph(spark, data_dir)
    )


SCHEMA_CONFORMANCE_SQL = f"""{build_graph_ctes()},
checked AS (
    SELECT l.p, bool_or(a.s IS NULL OR b.s IS NULL) AS untyped, bool_or(e.p IS NOT NULL) AS declared
    FROM links l LEFT JOIN classes a ON a.s = l.s LEFT JOIN classes b ON b.s = l.o
    LEFT JOIN edges e ON e.src = a.o AND e.p = l.p AND e.dst = b.o
    GROUP BY l.s, l.p, l.o)
SELECT p, count(*) AS n_links, count(*) FILTER (untyped) AS n_untyped,
    count(*) FILTER (declared) AS n_declared, count(*) FILTER (NOT untyped AND NOT declared) AS n_undeclared
FROM checked GROUP BY p
"""


def predicate_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute cardinalities per predicate, flagging partition key collisions and predicates that would be dropped.

    Returns (p, p_key) with the distinct counts ``n_triples``, ``n_subjects`` and ``n_objects``, the number of
    predicates with that key (``n_same_key``), and whether the predicate is ``too_long`` to store.
    """
    return statistics.profile_predicates(load_instance_graph(spark, data_dir))


PREDICATE_PROFILE_SQL = f"""{build_graph_ctes()}
SELECT *, count(*) OVER (PARTITION BY p_key) AS n_same_key, length(p) >= {MAX_PREDICATE_LENGTH} AS too_long
FROM (
    SELECT p, {PREDICATE_KEY_SQL} AS p_key, count(*) AS n_triples,
        count(DISTINCT s) AS n_subjects, count(DISTINCT o) AS n_objects
    FROM (SELECT DISTINCT * FROM triples) GROUP BY p)
"""


def betweenness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact betweenness centrality of every schema vertex.

    Returns (cls, betweenness), ranging from 0 to 1: the fraction of shortest paths between other vertices that pass
    through the vertex. Edge directions and predicates are ignored.
    """
    return compute_betweenness(load_schema_graph(spark, data_dir))


def vocabulary_betweenness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact betweenness centrality for each schema in a collection of vocabularies.

    Returns (vocab_id, cls, betweenness). Each schema is treated as a separate graph, even if terms are shared.
    """
    triples = read_table(spark, data_dir, "vocabulary_triples").where(
        all_not_null("vocab_id", *TRIPLE_COLUMNS)
    )
    return compute_betweenness_per_graph(
        triples.selectExpr("vocab_id", "s AS src", "o AS dst"), "vocab_id"
    )


def class_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each schema vertex by its centrality and its frequency in the instance data.

    Returns (cls, importance), ranging from 0 to 2: betweenness plus frequency, each normalized across the schema
    vertices.
    """
    metrics = compute_class_metrics(
        load_instance_graph(spark, data_dir), load_schema_graph(spark, data_dir)
    )
    return metrics.df.where("importance IS NOT NULL").select("cls", "importance")


def metrics_io(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Export the class metrics as text and the link statistics as Parquet, then read the metrics back.

    Returns (metric, cls, value) for the count, frequency, betweenness and importance metrics.
    """
    profile = GraphProfile.compute(
        load_instance_graph(spark, data_dir),
        read_table(spark, data_dir, "schema_triples"),
    )
    path = output or new_scratch_path(spark, "metrics")
    write_metrics(profile.class_metrics.df, profile.link_statistics.df, path)
    metrics, link_stats = read_metrics(spark, path)
    if link_stats.count() != profile.link_statistics.rows:
        raise OSError(f"the link statistics in {path} are incomplete")
    return metrics


def characteristic_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group all subjects, typed or untyped, by their exact set of predicates (their characteristic set).

    Returns (example, predicates, n_subjects, n_triples) per set. ``example`` is the smallest subject in the group,
    and ``n_triples`` lists the group's distinct triple count for each predicate.
    """
    return shapes.compute_characteristic_sets(load_instance_graph(spark, data_dir))


CHARACTERISTIC_SETS_SQL = f"""{build_graph_ctes()},
tallies AS (SELECT s, p, count(DISTINCT o) AS n FROM triples GROUP BY ALL),
arms AS (
    SELECT predicates, p, min(s) AS example, count(*) AS n_subjects, sum(n)::bigint AS n
    FROM tallies JOIN (SELECT s, list(p ORDER BY p) AS predicates FROM tallies GROUP BY s) USING (s) GROUP BY ALL)
SELECT example, predicates, n_subjects, list(n ORDER BY p) AS n_triples FROM arms GROUP BY ALL
"""


def predicate_join_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the join cardinality of every predicate pair, to identify selective and high fan-out joins.

    Returns (kind, p_left, p_right, n_pairs, n_left, n_right). A star join matches subject to subject; a chain join
    matches a link's object to the next subject. The last two columns count the matched triples on each side. Type
    statements are excluded.
    """
    return shapes.compute_join_sizes(load_instance_graph(spark, data_dir))


JOIN_SIZES_SQL = f"""{build_graph_ctes()},
leaving AS (SELECT s AS uri, p, count(*) AS n FROM (FROM links UNION FROM literals) GROUP BY ALL),
lefts AS (SELECT 'star' AS kind, * FROM leaving UNION ALL SELECT 'chain', o, p, count(*) FROM links GROUP BY ALL)
SELECT kind, l.p AS p_left, r.p AS p_right,
    sum(l.n * r.n)::bigint AS n_pairs, sum(l.n)::bigint AS n_left, sum(r.n)::bigint AS n_right
FROM lefts l JOIN leaving r USING (uri) WHERE kind = 'chain' OR l.p <= r.p GROUP BY ALL
"""


def class_degree_quantiles(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Summarize the degree distribution per class, exposing skew that class weights in balanced mode do not capture.

    Returns (cls, direction, n_entities, n_links, max_degree, p50, p90, p99) for the out and in directions, computed
    from sketches that are saved for later queries. Only the quantiles are approximate, with a rank error within 0.5%.
    """
    path = output or new_scratch_path(spark, "degrees")
    degrees.sketch_degrees(load_instance_graph(spark, data_dir)).write.parquet(path)
    return degrees.estimate_quantiles(spark.read.parquet(path))
