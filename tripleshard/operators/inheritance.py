"""Type inference for entities using the transitive closure of a schema's subclass edges."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripleshard.execution.joins import lookup_join
from tripleshard.execution.scratch import materialize
from tripleshard.functions.terms import RDF_TYPE
from tripleshard.operators.instance_graph import InstanceGraph
from tripleshard.operators.paths import find_least_cost_paths


def with_superclasses(
    graph: InstanceGraph, schema_edges: DataFrame, subclass_predicate: str
) -> DataFrame:
    """Return (uri, cls, hops) for each entity's stated classes and all their superclasses, with the minimum hop count.

    The transitive closure is computed on the classes, so entities need only one join regardless of depth or cycles.
    """
    subclass_edges = materialize(
        schema_edges.where(F.col("p") == subclass_predicate).withColumn(
            "weight", F.lit(1.0)
        )
    )
    closure = find_least_cost_paths(
        subclass_edges, subclass_edges.df.selectExpr("src AS source").distinct()
    )
    expanded = lookup_join(
        graph.stated_classes,
        closure.selectExpr("source AS cls", "target", "hops"),
        "cls",
        "left",
    )
    return expanded.groupBy("uri", F.expr("coalesce(target, cls) AS cls")).agg(
        F.expr("min(coalesce(hops, 0)) AS hops")
    )


def add_inferred_type_triples(graph: InstanceGraph, classes: DataFrame) -> DataFrame:
    """Return the graph's triples plus an ``rdf:type`` triple for each class inferred by ``with_superclasses``."""
    return graph.triples.union(
        classes.where("hops > 0").select("uri", F.lit(RDF_TYPE), "cls")
    )
