"""Schema fragments, the edges (partition_id, src, p, dst) that define partitions, and their class index."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripleshard.execution.joins import lookup_join, with_join_hint
from tripleshard.execution.scratch import Table, materialize
from tripleshard.functions.terms import all_not_null
from tripleshard.operators.schema_graph import EDGE_COLUMNS


def select_strongest_centroid(dependence: DataFrame) -> DataFrame:
    """Return the row with the highest dependence for each class, breaking ties by the smallest centroid term."""
    window = Window.partitionBy("cls").orderBy(F.desc("dependence"), "centroid")
    return (
        dependence.withColumn("place", F.row_number().over(window))
        .where("place = 1")
        .drop("place")
    )


def path_edges(assignments: DataFrame, schema_edges: Table) -> DataFrame:
    """Return the distinct edges on each partition's paths, oriented to match the schema."""
    schema_edges = materialize(schema_edges)
    stated_edges = schema_edges.view(
        schema_edges.df.selectExpr(*EDGE_COLUMNS, "true AS stated")
    )
    traversed_edges = (
        assignments.selectExpr("partition_id", "inline(path)")
        .distinct()
        .join(with_join_hint(stated_edges), EDGE_COLUMNS, "left")
    )
    oriented_cols = ["if(stated, src, dst) AS src", "p", "if(stated, dst, src) AS dst"]
    return traversed_edges.selectExpr("partition_id", *oriented_cols).distinct()


def find_incident_edges(members: DataFrame, schema_edges: DataFrame) -> DataFrame:
    """Return the distinct schema edges incident to each cluster's classes (a single-hop expansion).

    ``members`` contains ``cls`` and the cluster key columns.
    """
    cluster_keys = [name for name in members.columns if name != "cls"]
    incidence = schema_edges.selectExpr(
        "explode(array(src, dst)) AS cls", *EDGE_COLUMNS
    )
    return (
        lookup_join(incidence, members.distinct(), "cls")
        .select(*cluster_keys, *EDGE_COLUMNS)
        .distinct()
    )


def build_expanded_fragments(
    assignments: DataFrame, centroids: DataFrame, schema_edges: DataFrame
) -> DataFrame:
    """Return the edges incident to each centroid or to any vertex on a path to one of its assigned classes."""
    path_vertices = assignments.selectExpr("partition_id", "explode(path.dst) AS cls")
    return find_incident_edges(
        path_vertices.union(centroids.select("partition_id", "centroid")), schema_edges
    )


def index_classes(fragments: DataFrame) -> DataFrame:
    """Map each class to every partition whose fragment contains it. Rows with any null are ignored.

    Non-edge columns are preserved, so several plans can be indexed at once.
    """
    cluster_keys = [name for name in fragments.columns if name not in EDGE_COLUMNS]
    non_null_rows = fragments.where(all_not_null(*fragments.columns))
    return non_null_rows.selectExpr(
        "explode(array(src, dst)) AS cls", *cluster_keys
    ).distinct()


def single_homes(class_index: DataFrame, centroids: Table) -> DataFrame:
    """Deduplicate the index to one partition per class, preferring a centroid's own partition, then the lowest ID."""
    centroid_partitions = materialize(centroids).select(
        cls="centroid", own_id="partition_id"
    )
    primary_partition = F.expr(
        "coalesce(max(if(partition_id = own_id, own_id, NULL)), min(partition_id)) AS partition_id"
    )
    return (
        class_index.join(with_join_hint(centroid_partitions), "cls", "left")
        .groupBy("cls")
        .agg(primary_partition)
    )
