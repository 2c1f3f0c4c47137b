"""Reports for comparing partition plans before incurring the cost of materializing one."""

from pyspark.sql import DataFrame, SparkSession

from tripleshard.operators.breakdown import build_size_cube
from tripleshard.operators.plan_advice import (
    evaluate_hash_partitioning,
    find_top_hubs,
    evaluate_replica_candidates,
)
from tripleshard.operators.plan_comparison import PlanComparison
from tripleshard.plans.comparison import build_design_variants
from tripleshard.plans.design import PartitionDesign
from tripleshard.plans.patterns import filter_valid_patterns
from tripleshard.queries.inputs import (
    CURRENT_PLAN,
    DEFAULT_K,
    SWEEP_K_VALUES,
    load_all_plan_indexes,
    compute_design_profile,
    load_instance_graph,
    build_plan_router,
    build_graph_ctes,
)
from tripleshard.sources.tables import read_table

TOP_HUBS = 20


def _build_plan_comparison(spark: SparkSession, data_dir: str) -> PlanComparison:
    return PlanComparison(
        load_instance_graph(spark, data_dir), load_all_plan_indexes(spark, data_dir)
    )


def plan_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each plan's coverage, replication factor, skew and edge cut.

    Returns, per ``plan_name``: the triple counts ``n_placed`` and ``n_unplaced``, ``n_copies`` across ``n_partitions``,
    ``replication`` (replicas per placed triple), ``imbalance`` (largest partition size divided by the mean) and
    ``n_cut_links`` (links whose endpoints both have home partitions but none in common).
    """
    return _build_plan_comparison(spark, data_dir).quality()


PLAN_QUALITY_SQL = f"""{build_graph_ctes()},
home_sets AS (SELECT plan_name, uri, list(partition_id) AS ids FROM homes GROUP BY ALL),
cuts AS (
    SELECT a.plan_name, count(*) AS n_cut FROM links
    JOIN home_sets a ON a.uri = s JOIN home_sets b ON b.uri = o AND b.plan_name = a.plan_name
    WHERE NOT list_has_any(a.ids, b.ids) GROUP BY ALL),
totals AS (
    SELECT plan_name, count(DISTINCT (s, p, o)) AS n, count(*) AS n_rows,
        count(DISTINCT partition_id) AS n_used, max(size) AS largest
    FROM (SELECT *, count(*) OVER (PARTITION BY plan_name, partition_id) AS size FROM copies) GROUP BY ALL)
SELECT plan_name, coalesce(n, 0) AS n_placed,
    (SELECT count(DISTINCT (s, p, o)) FROM triples) - coalesce(n, 0) AS n_unplaced,
    coalesce(n_rows, 0) AS n_copies, coalesce(n_used, 0) AS n_partitions, n_rows / n AS replication,
    largest / (n_rows / n_used) AS imbalance, coalesce(n_cut, 0) AS n_cut_links
FROM (SELECT DISTINCT plan_name FROM indexed) LEFT JOIN totals USING (plan_name) LEFT JOIN cuts USING (plan_name)
"""


def design_quality(spark: SparkSession, data_dir: str, k: int = DEFAULT_K) -> DataFrame:
    """Compute the ``plan_quality`` metrics for this library's own designs, for comparison with supplied plans.

    As with a plan, a design with no fragments produces no row.
    """
    design = PartitionDesign(
        compute_design_profile(spark, data_dir, with_link_count=True), k
    )
    return PlanComparison(
        load_instance_graph(spark, data_dir), build_design_variants(design)
    ).quality()


def hash_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate hash partitioning by subject, the baseline a schema-aware plan must beat to justify its replication.

    Returns ``n_triples`` and ``n_links`` for several values of k, with ``imbalance`` and ``n_cut_links`` as defined in
    ``plan_quality``.
    """
    return evaluate_hash_partitioning(
        load_instance_graph(spark, data_dir), SWEEP_K_VALUES
    )


def replication_advice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest classes to replicate to additional partitions of the current plan to reduce the number of cut links.

    Returns (cls, partition_id) with the benefit, ``n_mended_links``, and the cost, ``n_new_entities``.
    """
    return evaluate_replica_candidates(build_plan_router(spark, data_dir))


USEFUL_REPLICAS_SQL = f"""{build_graph_ctes()},
home_sets AS (SELECT uri, list(partition_id) AS ids FROM homes WHERE plan_name = '{CURRENT_PLAN}' GROUP BY uri),
members AS (SELECT DISTINCT s AS uri, o AS cls FROM placed WHERE kind = 'type'),
cut_ends AS (
    SELECT own.uri, unnest(far.ids) AS partition_id FROM (SELECT s, o FROM links UNION ALL SELECT o, s FROM links)
    JOIN home_sets own ON own.uri = s JOIN home_sets far ON far.uri = o WHERE NOT list_has_any(own.ids, far.ids)),
gains AS (SELECT cls, partition_id, count(*) AS n_mended_links FROM cut_ends JOIN members USING (uri) GROUP BY ALL)
SELECT cls, partition_id, n_mended_links, count(*) FILTER (NOT list_contains(ids, partition_id)) AS n_new_entities
FROM gains JOIN members USING (cls) JOIN home_sets USING (uri) GROUP BY cls, partition_id, n_mended_links
"""


def pattern_read_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows that each saved scan or star pattern would read from its cheapest partition under each plan.

    Returns (plan_name, pattern_id, partition_id, n_rows). A plan that lacks the pattern's class produces no row.
    """
    patterns = read_table(spark, data_dir, "saved_patterns").where(
        "shape IN ('scan', 'star')"
    )
    return _build_plan_comparison(spark, data_dir).read_costs(
        filter_valid_patterns(patterns)
    )


def partition_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of partitions that hold replicas of the same triples and are therefore candidates for merging.

    Returns (plan_name, partition_a, partition_b) with ``n_shared``, the number of triples in both, and ``jaccard``,
    the Jaccard similarity of the two partitions.
    """
    return _build_plan_comparison(spark, data_dir).overlap()


PARTITION_OVERLAP_SQL = f"""{build_graph_ctes()},
sized AS (SELECT *, count(*) OVER (PARTITION BY plan_name, partition_id) AS size FROM copies)
SELECT plan_name, a.partition_id AS partition_a, b.partition_id AS partition_b, count(*) AS n_shared,
    count(*) / (max(a.size) + max(b.size) - count(*)) AS jaccard
FROM sized a JOIN sized b USING (plan_name, s, p, o) WHERE a.partition_id < b.partition_id GROUP BY ALL
"""


def two_hop_locality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute, for each plan, the fraction of two-hop walks that stay within a single partition.

    Returns (plan_name, n_walks, n_local, local_share). A higher fraction means fewer cross-partition joins.
    """
    return _build_plan_comparison(spark, data_dir).walk_locality()


WALK_LOCALITY_SQL = f"""{build_graph_ctes()},
total AS (SELECT count(*) AS n FROM links a JOIN links b ON a.o = b.s),
link_sets AS (SELECT plan_name, s, p, o, list(partition_id) AS ids FROM copies WHERE kind = 'link' GROUP BY ALL),
inside AS (
    SELECT a.plan_name, count(*) AS n FROM link_sets a JOIN link_sets b ON a.plan_name = b.plan_name AND a.o = b.s
    WHERE list_has_any(a.ids, b.ids) GROUP BY ALL)
SELECT plan_name, (FROM total) AS n_walks, coalesce(n, 0) AS n_local,
    coalesce(n, 0) / nullif((FROM total), 0) AS local_share
FROM (SELECT DISTINCT plan_name FROM indexed) LEFT JOIN inside USING (plan_name)
"""


def approx_partition_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a cheap estimate of the size of every partition in every plan.

    Returns (plan_name, partition_id, n_triples), with a standard error of 0.6%.
    """
    return _build_plan_comparison(spark, data_dir).estimated_sizes()


def hub_entities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the entities that cause skew by adding the most cross-partition links to each partition.

    Returns the top 20 per partition as (partition_id, rank, uri, n_pulled), where ``n_pulled`` counts the
    entity's links to or from entities that are not assigned to that partition.
    """
    return find_top_hubs(build_plan_router(spark, data_dir), TOP_HUBS)


HUB_ENTITIES_SQL = f"""{build_graph_ctes()},
at_home AS (SELECT partition_id, uri FROM homes WHERE plan_name = '{CURRENT_PLAN}'),
pulls AS (
    SELECT own.partition_id, own.uri, count(*) AS n_pulled
    FROM (SELECT s, o FROM links UNION ALL SELECT o, s FROM links) JOIN at_home own ON own.uri = s
    ANTI JOIN at_home far ON far.uri = o AND far.partition_id = own.partition_id GROUP BY ALL)
SELECT partition_id, (row_number() OVER (PARTITION BY partition_id ORDER BY n_pulled DESC, uri))::int AS rank,
    uri, n_pulled
FROM pulls QUALIFY rank <= {TOP_HUBS}
"""


def partition_contents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down the current plan's partition sizes by class and predicate, as a cube with all subtotals.

    Returns (partition_id, cls, p, split_by, n_triples, n_bytes), where ``split_by`` lists the row's grouping columns.
    A replica is counted under every class of its subject, but only once in a subtotal across all classes.
    """
    return build_size_cube(build_plan_router(spark, data_dir))


CONTENTS_CUBE_SQL = f"""{build_graph_ctes()},
weighed AS (SELECT partition_id, s, p, strlen(s || p || o) AS size FROM placed),
cells AS (
    SELECT partition_id, NULL AS cls, p, grouping(partition_id) = 0 AS by_partition, false AS by_class,
        grouping(p) = 0 AS by_predicate, count(*) AS n_triples, sum(size)::bigint AS n_bytes
    FROM weighed GROUP BY CUBE (partition_id, p)
    UNION ALL
    SELECT partition_id, o, p, grouping(partition_id) = 0, true, grouping(p) = 0, count(*), sum(size)::bigint
    FROM weighed LEFT JOIN classes USING (s) GROUP BY o, CUBE (partition_id, p))
SELECT partition_id, cls, p,
    concat_ws(',', if(by_partition, 'partition_id', NULL), if(by_class, 'cls', NULL), if(by_predicate, 'p', NULL))
        AS split_by,
    n_triples, n_bytes
FROM cells WHERE n_triples > 0
"""
