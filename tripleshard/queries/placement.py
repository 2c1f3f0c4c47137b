"""Queries that assign triples to partitions under a given plan and write them with their indexes."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripleshard.execution.scratch import new_scratch_path
from tripleshard.execution.settings import BUCKET_ROWS
from tripleshard.functions.terms import MAX_PREDICATE_LENGTH, TRIPLE_SCHEMA
from tripleshard.operators.routing import (
    explode_partitions,
    find_unplaced,
    get_home_partitions,
    build_node_index,
    partition_sizes,
)
from tripleshard.plans.partition_job import PartitionJob, take_inventory
from tripleshard.queries.inputs import (
    PREDICATE_KEY_SQL,
    PROPOSED_PLAN,
    load_all_plan_indexes,
    load_instance_graph,
    load_plan_index,
    build_plan_router,
    build_graph_ctes,
)
from tripleshard.sources.ntriples import export_ntriples, parse_lines
from tripleshard.sources.store import PartitionStore
from tripleshard.sources.tables import read_table
from tripleshard.sources.text_tables import read_class_index, write_class_index

# Used to estimate a store's bucket count. A poor estimate affects performance, not correctness.
_TRIPLES_PER_ENTITY = 10
_MIN_BUCKETS = 8


def class_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the class-to-partition mapping of every plan.

    Returns (plan_name, cls, partition_id). A class belongs to every partition whose fragment has an edge on it.
    """
    return load_all_plan_indexes(spark, data_dir).select(
        "plan_name", "cls", "partition_id"
    )


CLASS_INDEX_SQL = f"{build_graph_ctes()} FROM indexed"


def class_index_io(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the current plan's class index as text, then read it back.

    Returns (cls, partition_ids), with the ids in ascending order.
    """
    path = f"{output or new_scratch_path(spark, 'store')}/class_index"
    write_class_index(load_plan_index(spark, data_dir), path)
    return read_class_index(spark, path)


def route_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route each link to the partitions of all classes of both endpoints.

    Returns (partition_id, s, p, o). Only one endpoint needs a home partition, so each partition holds all links of
    its entities.
    """
    return explode_partitions(build_plan_router(spark, data_dir).links())


PLACED_LINKS_SQL = (
    f"{build_graph_ctes()} SELECT partition_id, s, p, o FROM placed WHERE kind = 'link'"
)


def route_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route each type triple of a linked entity to the partitions of the class it asserts.

    Returns (partition_id, s, p, o). The entity's other classes are ignored.
    """
    return explode_partitions(build_plan_router(spark, data_dir).types())


PLACED_TYPES_SQL = (
    f"{build_graph_ctes()} SELECT partition_id, s, p, o FROM placed WHERE kind = 'type'"
)


def route_literals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route each literal triple of a linked entity to the partitions of all the entity's classes.

    Returns (partition_id, s, p, o). Every home partition of an entity holds all of its literal values.
    """
    return explode_partitions(build_plan_router(spark, data_dir).literals())


PLACED_LITERALS_SQL = f"{build_graph_ctes()} SELECT partition_id, s, p, o FROM placed WHERE kind = 'literal'"


def place_triples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every replica of every triple under the current plan.

    Returns (partition_id, s, p, o): the union of ``route_links``, ``route_types`` and ``route_literals``.
    """
    return explode_partitions(build_plan_router(spark, data_dir).triples())


PLACED_TRIPLES_SQL = f"{build_graph_ctes()} SELECT partition_id, s, p, o FROM placed"


def unplaced_triples(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write and return the triples that the current plan would drop, with the reason for each.

    Returns (s, p, o, reason). The reason is unlinked (the subject has no link), untyped (neither endpoint has a class)
    or unindexed (the relevant classes are missing from the plan).
    """
    path = output or new_scratch_path(spark, "unplaced")
    find_unplaced(
        load_instance_graph(spark, data_dir), load_plan_index(spark, data_dir)
    ).write.parquet(path)
    return spark.read.schema(f"{TRIPLE_SCHEMA}, reason string").parquet(path)


UNPLACED_TRIPLES_SQL = f"""{build_graph_ctes()}
SELECT lost.*, CASE
        WHEN s NOT IN (SELECT uri FROM linked) THEN 'unlinked'
        WHEN s IN (SELECT s FROM types) THEN 'unindexed'
        WHEN links.o IN (SELECT s FROM types) THEN 'unindexed'
        ELSE 'untyped'
    END AS reason
FROM (FROM triples EXCEPT SELECT s, p, o FROM placed) lost LEFT JOIN links USING (s, p, o)
"""


def node_index(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the index that maps placed entities to their classes, then read it back.

    Returns one (uri, cls) row for each type triple that the current plan places.
    """
    store = PartitionStore(spark, output or new_scratch_path(spark, "store"))
    store.write_table(
        "node_index", build_node_index(build_plan_router(spark, data_dir).types())
    )
    return store.read_table("node_index")


NODE_INDEX_SQL = f"{build_graph_ctes()} SELECT DISTINCT s AS uri, o AS cls FROM placed WHERE kind = 'type'"


def node_index_io(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the node and class indexes, read both back, and resolve every placed entity to its partitions.

    Returns (uri, partition_id) for each home partition of an entity.
    """
    router = build_plan_router(spark, data_dir)
    store = PartitionStore(spark, output or new_scratch_path(spark, "store"))
    store.write_table("node_index", build_node_index(router.types()))
    store.write_table("class_index", router.class_index.df)
    home_partitions = get_home_partitions(
        store.read_table("node_index"), store.read_table("class_index")
    )
    return home_partitions.selectExpr("uri", "explode(homes) AS partition_id")


ENTITY_PARTITIONS_SQL = f"{build_graph_ctes()} SELECT DISTINCT s AS uri, partition_id FROM placed WHERE kind = 'type'"


def partition_stats(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the triple count of each partition as text, then read it back.

    Returns (partition_id, n_triples). A triple is counted in every partition that holds a replica of it.
    """
    store = PartitionStore(spark, output or new_scratch_path(spark, "store"))
    store.write_table(
        "partition_sizes", partition_sizes(place_triples(spark, data_dir))
    )
    return store.read_table("partition_sizes")


PARTITION_SIZES_SQL = f"{build_graph_ctes()} SELECT partition_id, count(*) AS n_triples FROM placed GROUP BY ALL"


def write_partitions(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the triples under the proposed plan, one directory per partition, then read them back.

    Returns (partition_id, s, p, o). This layout supports predicates of any length.
    """
    layout = PartitionStore(
        spark, output or new_scratch_path(spark, "store"), by_predicate=False
    ).partitions
    layout.write(
        explode_partitions(build_plan_router(spark, data_dir, PROPOSED_PLAN).triples())
    )
    return layout.read()


PROPOSED_PLACEMENT_SQL = f"""{build_graph_ctes()}
SELECT partition_id, s, p, o FROM copies WHERE plan_name = '{PROPOSED_PLAN}'
"""


def export_partitions(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Export each partition of the current plan as gzipped N-Triples, for loading into a separate triple store.

    Returns (partition_id, s, p, o, reason): the reloaded triples, with a null reason, and the triples quarantined
    because a term is not valid N-Triples. Together they make up the rows of ``place_triples``.
    """
    path = output or new_scratch_path(spark, "export")
    quarantined_df = export_ntriples(
        place_triples(spark, data_dir), path, folders_by=["partition_id"], gzip=True
    )
    # Parse the id from the file path, since partition discovery finds no such column in an empty export.
    partition_id_col = F.regexp_extract(
        "_metadata.file_path", r"partition_id=(-?\d+)/[^/]*$", 1
    ).cast("bigint")
    lines_df = (
        spark.read.text(path, recursiveFileLookup=True)
        .select(partition_id_col, "value")
        .toDF("partition_id", "line")
    )
    return quarantined_df.unionByName(
        parse_lines(lines_df, "partition_id"), allowMissingColumns=True
    )


def create_current_store(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    *,
    editable: bool = False,
) -> PartitionStore:
    """Create a store for the current plan, partitioned by predicate or, if ``editable``, bucketed by subject."""
    router = build_plan_router(spark, data_dir)
    num_buckets = (
        router.homes.rows * _TRIPLES_PER_ENTITY // BUCKET_ROWS.of(spark) + _MIN_BUCKETS
        if editable
        else 1
    )
    store = PartitionStore(
        spark,
        output or new_scratch_path(spark, "store"),
        not editable,
        buckets=num_buckets,
    )
    store.write(router)
    return store


def write_predicate_partitions(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the triples partitioned by partition id and predicate, then read them back.

    Returns (partition_id, p_key, s, p, o), where ``p_key`` names the predicate's directory. Triples whose predicate
    is too long for a directory name are dropped.
    """
    layout = PartitionStore(
        spark, output or new_scratch_path(spark, "store")
    ).partitions
    layout.write(build_plan_router(spark, data_dir).triples())
    return layout.read()


PREDICATE_LAYOUT_SQL = f"""{build_graph_ctes()}
SELECT partition_id, {PREDICATE_KEY_SQL} AS p_key, s, p, o FROM placed WHERE length(p) < {MAX_PREDICATE_LENGTH}
"""


def partition_given_plan(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Run the full partition job with the proposed plan instead of a computed design, and summarize the store.

    Returns (partition_id, n_classes, n_entities, n_placed, n_stored, n_keys) for each partition of the plan.
    """
    fragments = read_table(spark, data_dir, "fragment_plans").where(
        F.col("plan_name") == PROPOSED_PLAN
    )
    base_dir = output or new_scratch_path(spark, "warehouse")
    triples_path = f"{data_dir}/instance_triples.parquet"
    job = PartitionJob.for_fragments(
        fragments, "knowledge_base", base_dir, triples_path, instance_format="parquet"
    )
    return take_inventory(job.run())


PROPOSED_INVENTORY_SQL = f"""{build_graph_ctes()},
proposed AS (SELECT * FROM copies WHERE plan_name = '{PROPOSED_PLAN}'),
stock AS (
    SELECT partition_id, count(DISTINCT s) FILTER (kind = 'type') AS n_entities, count(*) AS n_placed,
        count(*) FILTER (length(p) < {MAX_PREDICATE_LENGTH}) AS n_stored,
        count(DISTINCT {PREDICATE_KEY_SQL}) FILTER (length(p) < {MAX_PREDICATE_LENGTH}) AS n_keys
    FROM proposed GROUP BY ALL)
SELECT partition_id, n_classes, coalesce(COLUMNS('n_(entities|placed|stored|keys)'), 0)
FROM (SELECT partition_id, count(*) AS n_classes FROM indexed WHERE plan_name = '{PROPOSED_PLAN}' GROUP BY ALL)
LEFT JOIN stock USING (partition_id)
"""
