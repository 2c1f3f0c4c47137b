"""Input loaders shared by several queries, and their SQL equivalents."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripleshard.functions.terms import RDF_TYPE
from tripleshard.operators.fragments import index_classes
from tripleshard.operators.instance_graph import InstanceGraph
from tripleshard.operators.routing import TripleRouter
from tripleshard.operators.schema_graph import extract_edges
from tripleshard.plans.profile import GraphProfile
from tripleshard.sources.tables import read_table

DEFAULT_K = 4
SWEEP_K_VALUES = (2, 4, 8, 16)
CURRENT_PLAN = "current"
PROPOSED_PLAN = "proposed"


def load_instance_graph(spark: SparkSession, data_dir: str) -> InstanceGraph:
    return InstanceGraph(read_table(spark, data_dir, "instance_triples"))


def load_schema_graph(spark: SparkSession, data_dir: str) -> DataFrame:
    return extract_edges(read_table(spark, data_dir, "schema_triples"))


def compute_design_profile(
    spark: SparkSession, data_dir: str, *, with_link_count: bool = False
) -> GraphProfile:
    schema_triples = read_table(spark, data_dir, "schema_triples")
    return GraphProfile.compute(
        load_instance_graph(spark, data_dir),
        schema_triples,
        with_link_count=with_link_count,
        design_only=True,
    )


def load_all_plan_indexes(spark: SparkSession, data_dir: str) -> DataFrame:
    return index_classes(read_table(spark, data_dir, "fragment_plans"))


def load_plan_index(
    spark: SparkSession, data_dir: str, plan_name: str = CURRENT_PLAN
) -> DataFrame:
    return (
        load_all_plan_indexes(spark, data_dir)
        .where(F.col("plan_name") == plan_name)
        .drop("plan_name")
    )


def build_plan_router(
    spark: SparkSession, data_dir: str, plan_name: str = CURRENT_PLAN
) -> TripleRouter:
    return TripleRouter(
        load_instance_graph(spark, data_dir),
        load_plan_index(spark, data_dir, plan_name),
    )


COMPLETE_TRIPLE_SQL = "s IS NOT NULL AND p IS NOT NULL AND o IS NOT NULL"
PREDICATE_KEY_SQL = "lower(regexp_replace(p, '[^A-Za-z0-9]', '_', 'g'))"


def build_graph_ctes(
    triples_sql: str = f"SELECT s, p, o FROM instance_triples WHERE {COMPLETE_TRIPLE_SQL}",
) -> str:
    """Build a WITH clause defining CTEs for the parts of a graph and its placement under every plan."""
    return f"""
WITH triples AS ({triples_sql}),
types AS (SELECT * FROM triples WHERE p = '{RDF_TYPE}'),
literals AS (SELECT * FROM triples WHERE p <> '{RDF_TYPE}' AND contains(o, '"')),
links AS (SELECT DISTINCT * FROM triples WHERE p <> '{RDF_TYPE}' AND NOT contains(o, '"')),
classes AS (SELECT s, o, count(*) AS n FROM types GROUP BY ALL),
linked AS (SELECT s AS uri FROM links UNION SELECT o FROM links),
edges AS (SELECT DISTINCT s AS src, p, o AS dst FROM schema_triples WHERE {COMPLETE_TRIPLE_SQL}),
indexed AS (
    SELECT DISTINCT plan_name, unnest([src, dst]) AS cls, partition_id FROM fragment_plans
    WHERE partition_id IS NOT NULL AND src IS NOT NULL AND p IS NOT NULL AND dst IS NOT NULL),
homes AS (SELECT DISTINCT plan_name, partition_id, s AS uri FROM types JOIN indexed ON o = cls),
copies AS (
    SELECT plan_name, partition_id, 'link' AS kind, s, p, o FROM links JOIN homes ON s = uri
    UNION SELECT plan_name, partition_id, 'link', s, p, o FROM links JOIN homes ON o = uri
    UNION SELECT plan_name, partition_id, 'type', s, p, o FROM types JOIN indexed ON o = cls
        WHERE s IN (SELECT uri FROM linked)
    UNION SELECT plan_name, partition_id, 'literal', s, p, o FROM literals JOIN homes ON s = uri
        WHERE s IN (SELECT uri FROM linked)),
placed AS (SELECT partition_id, kind, s, p, o FROM copies WHERE plan_name = '{CURRENT_PLAN}')
"""
