"""Reconcile a written store against the triples it is expected to contain."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripleshard.execution.joins import union_all
from tripleshard.execution.scratch import materialize
from tripleshard.functions.terms import TRIPLE_COLUMNS, digest
from tripleshard.operators.instance_graph import InstanceGraph
from tripleshard.operators.routing import (
    TripleRouter,
    explode_partitions,
    build_node_index,
)
from tripleshard.sources.store import PartitionStore

_COUNT_COLUMNS = ["n_expected", "n_found", "n_missing", "n_extra"]


def audit_store(store: PartitionStore, graph: InstanceGraph) -> DataFrame:
    """Compare the store with a recomputed placement of the graph, without modifying the store.

    Returns (part, partition_id, n_expected, n_found, n_missing, n_extra). ``part`` is ``partitions`` or
    ``partition_sizes``, each with one row per partition, or ``node_index``, which has no partition ID.
    Duplicate stored rows count as extra. The store is consistent if no rows are missing or extra.
    """
    router = TripleRouter(graph, store.read_table("class_index"))
    layout = store.partitions
    placements = explode_partitions(router.triples(), keep_unplaced=store.lossless)
    # Recorded sizes include triples that the layout does not store, so those are counted separately.
    expected_and_found = placements.withColumn(
        "storable", layout.takes()
    ), layout.read().withColumn("storable", F.lit(True))
    triple_diff = materialize(
        _compare_rows(*expected_and_found, TRIPLE_COLUMNS, ["partition_id", "storable"])
    ).df

    recorded_sizes = store.read_table("partition_sizes").selectExpr(
        "partition_id", "n_triples AS found"
    )
    sizes = union_all(
        triple_diff.selectExpr("partition_id", "n_expected AS expected"), recorded_sizes
    )
    diffs = {
        "partitions": triple_diff.where("storable").drop("storable"),
        "partition_sizes": _compare_counts(sizes, [], ["partition_id"]),
        "node_index": _compare_rows(
            build_node_index(router.types()),
            store.read_table("node_index"),
            ["uri", "cls"],
            [],
        ),
    }
    report = union_all(
        *(diff.withColumn("part", F.lit(part)) for part, diff in diffs.items())
    )
    return report.select("part", "partition_id", *_COUNT_COLUMNS).fillna(
        0, _COUNT_COLUMNS
    )


def _compare_rows(
    expected: DataFrame,
    found: DataFrame,
    term_columns: list[str],
    group_columns: list[str],
) -> DataFrame:
    """Compare two tables as multisets of rows, shuffling 128-bit digests instead of the term columns."""
    sides = {"expected": expected, "found": found}
    counts = (
        df.select(*group_columns, *digest(*term_columns), F.lit(1).alias(side))
        for side, df in sides.items()
    )
    # Matching rows come from different tasks, so map-side aggregation would only buffer and spill them all.
    return _compare_counts(
        union_all(*counts).repartition("low"), ["low", "high"], group_columns
    )


def _compare_counts(
    counts: DataFrame, key_columns: list[str], group_columns: list[str]
) -> DataFrame:
    """Return each group's ``expected`` and ``found`` totals, and the sums of its per-key missing and extra counts."""
    per_key = counts.groupBy(*group_columns, *key_columns).agg(
        F.expr("coalesce(sum(expected), 0) AS expected"),
        F.expr("coalesce(sum(found), 0) AS found"),
    )
    return per_key.groupBy(group_columns).agg(
        F.expr("sum(expected) AS n_expected"),
        F.expr("sum(found) AS n_found"),
        F.expr("sum(greatest(expected - found, 0)) AS n_missing"),
        F.expr("sum(greatest(found - expected, 0)) AS n_extra"),
    )
