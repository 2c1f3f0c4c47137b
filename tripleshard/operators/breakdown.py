"""Partition size breakdown: triple counts and bytes by partition, class and predicate, including replicas."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripleshard.execution.joins import HotKeys, lookup_join
from tripleshard.operators.instance_graph import group_by_entity
from tripleshard.operators.routing import TripleRouter

DIMENSIONS = ["partition_id", "cls", "p"]


def build_size_cube(router: TripleRouter) -> DataFrame:
    """Return (partition_id, cls, p, split_by, n_triples, n_bytes) for every grouping set of the three dimensions.

    ``split_by`` lists the row's grouping columns; the others are null. ``cls`` is a class of the subject, or null if
    it is untyped. A triple counts under each of its subject's classes, but only once in rows not grouped by class.

    Routed triples are pre-aggregated before being exploded by partition and class and expanded into grouping sets.
    """
    graph = router.graph
    classes = group_by_entity(graph.stated_classes).agg(
        F.expr("sort_array(collect_set(cls)) AS classes")
    )
    hot_subjects = HotKeys(graph.triples.select("s"))
    routed = lookup_join(
        router.triples(),
        classes.selectExpr("uri AS s", "classes"),
        "s",
        "left",
        hot=hot_subjects,
    )
    aggregated = routed.groupBy("partitions", "classes", "p").agg(
        F.count("*").alias("n_triples"),
        F.expr("sum(octet_length(s) + octet_length(p) + octet_length(o)) AS n_bytes"),
    )
    per_partition = aggregated.withColumn("partition_id", F.explode("partitions"))
    cube = per_partition.selectExpr(
        "*", "posexplode_outer(classes) AS (nth_class, cls)"
    ).cube(DIMENSIONS)
    split_by = F.concat_ws(
        ",",
        *(F.when(F.grouping(dimension) == 0, dimension) for dimension in DIMENSIONS),
    )
    totals = (
        F.expr(
            f"if(grouping(cls) = 0, sum({metric}), sum(if(nth_class > 0, 0, {metric}))) AS {metric}"
        )
        for metric in ("n_triples", "n_bytes")
    )
    return cube.agg(split_by.alias("split_by"), *totals)
