"""Entity-level graph algorithms and class prediction."""

import logging

from pyspark.sql import DataFrame, SparkSession

from tripleshard.execution.scratch import new_scratch_path
from tripleshard.operators.centrality import estimate_betweenness
from tripleshard.operators.class_prediction import predict_classes
from tripleshard.operators.components import find_connected_components
from tripleshard.operators.inheritance import (
    add_inferred_type_triples,
    with_superclasses,
)
from tripleshard.operators.nearest import nearest_homes, find_routes_to_landmarks
from tripleshard.queries.inputs import (
    load_instance_graph,
    load_plan_index,
    load_schema_graph,
    build_graph_ctes,
)
from tripleshard.sources.manifest import writing
from tripleshard.sources.tables import read_table

logger = logging.getLogger(__name__)

SUBCLASS_PREDICATE = "<http://kb.example/meta#narrowerThan>"

SAMPLED_SOURCES = 16


def landmark_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the cost, length and next hop of the least-cost path from every entity to each landmark.

    Returns (landmark, uri, cost, hops, next_p, next_uri). Links are directed and weighted by their predicate's cost.
    Links whose predicate has no cost are ignored.
    """
    costs, landmarks = (
        read_table(spark, data_dir, name) for name in ("predicate_costs", "landmarks")
    )
    return find_routes_to_landmarks(
        load_instance_graph(spark, data_dir), costs, landmarks
    )


def entity_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the connected components of the instance graph, which can be stored separately without cutting a link.

    Returns (uri, component, n_entities). Each component is identified by its smallest uri, and links are treated as
    undirected.
    """
    return find_connected_components(load_instance_graph(spark, data_dir))


def nearest_home_partition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Choose a partition for each linked entity that the current plan leaves unassigned, using its nearest neighbours.

    Returns (uri, hops, partition_id): the distance to the nearest entities with a home partition, and the lowest of
    their partition IDs. Both are null if no such entity is reachable.
    """
    return nearest_homes(
        load_instance_graph(spark, data_dir), load_plan_index(spark, data_dir)
    )


def sampled_entity_betweenness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the betweenness centrality of every linked entity from a deterministic sample of source vertices.

    Returns (uri, betweenness). Only the sources are sampled; the whole graph is traversed from each one.
    """
    return estimate_betweenness(load_instance_graph(spark, data_dir), SAMPLED_SOURCES)


def predict_entity_classes(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Predict a class for each untyped or held-out entity.

    Returns (uri, held_out, predicted_cls) and writes the predictions to the output directory. Holdout accuracy and
    the majority-class baseline are logged and recorded in the directory's manifest.
    """
    predictions, metrics = predict_classes(load_instance_graph(spark, data_dir))
    output_dir = output or new_scratch_path(spark, "suggested-classes")
    with writing(spark, output_dir, **metrics._asdict()):
        predictions.write.parquet(f"{output_dir}/suggestions")
    logger.info("class suggestions in %s: %s", output_dir, metrics)
    return predictions


def inherit_classes(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    subclass_predicate: str = SUBCLASS_PREDICATE,
) -> DataFrame:
    """Materialize each entity's superclasses from the subclass edges, since counts, routing and reads do no inference.

    Returns (uri, cls, hops), where an asserted class has 0 hops. The input triples, plus a type triple for each
    inherited class, are written to ``instance_triples.parquet``, to be partitioned instead of the originals.
    """
    graph = load_instance_graph(spark, data_dir)
    output_dir = output or new_scratch_path(spark, "completed")
    with_superclasses(
        graph, load_schema_graph(spark, data_dir), subclass_predicate
    ).write.parquet(f"{output_dir}/classes")
    classes = spark.read.schema("uri string, cls string, hops int").parquet(
        f"{output_dir}/classes"
    )
    add_inferred_type_triples(graph, classes).write.parquet(
        f"{output_dir}/instance_triples.parquet"
    )
    return classes


INHERITED_CLASSES_SQL = f"""{build_graph_ctes().replace("WITH", "WITH RECURSIVE", 1)},
upwards AS (SELECT src, dst FROM edges WHERE p = '{SUBCLASS_PREDICATE}'),
above AS (
    SELECT o AS stated, o AS cls, 0 AS hops FROM types
    UNION SELECT stated, dst, hops + 1 FROM above JOIN upwards ON cls = src WHERE hops < (SELECT count(*) FROM upwards))
SELECT s AS uri, cls, min(hops) AS hops
FROM types JOIN (SELECT stated AS o, cls, min(hops) AS hops FROM above GROUP BY ALL) USING (o) GROUP BY ALL
"""
