"""Memory use, shuffle volume and output layout of the steps that scan every triple. All RDF terms are synthetic."""

import gzip
from itertools import groupby
from unittest.mock import Mock

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.helpers import (
    assert_same_rows,
    configured,
    get_executed_plan,
    collect_rows,
    table,
    work_done,
)
from tests.made_up_data import iri, link_triple, type_triple
from tripleshard.execution import joins
from tripleshard.execution.joins import matching, without
from tripleshard.execution.scratch import materialize
from tripleshard.execution.settings import (
    BROADCAST_BYTES,
    HOT_KEY_ROWS,
    MIB,
    TASK_BYTES,
)
from tripleshard.operators import routing
from tripleshard.operators.instance_graph import InstanceGraph
from tripleshard.operators.plan_advice import evaluate_hash_partitioning
from tripleshard.operators.traversal import Arcs
from tripleshard.plans import audit, patterns
from tripleshard.queries import placement
from tripleshard.sources.history import TripleHistory
from tripleshard.sources.layout import PartitionLayout
from tripleshard.sources.store import PartitionStore
from tripleshard.sources.triple_table import TripleTable

# The limit is too low to broadcast 2,000 keys or their hashes, but high enough for a Bloom filter of them.
LOW_BROADCAST_CONF = {
    BROADCAST_BYTES.key: 10_000,
    "spark.sql.autoBroadcastJoinThreshold": -1,
}


def test_semi_and_anti_joins_avoid_full_shuffle_when_keys_exceed_broadcast_limit(spark):
    df = spark.range(40_000).selectExpr("if(id = 0, NULL, 'key ' || id) AS key", "id")
    keys_df = df.where("id % 20 = 0").select("key")
    match_condition = "id % 20 = 0 AND id > 0"
    for join_fn, condition in (
        (matching, match_condition),
        (without, f"NOT ({match_condition})"),
    ):
        with configured(spark, LOW_BROADCAST_CONF), work_done(spark) as metrics:
            actual = join_fn(df, keys_df).toArrow()
        assert_same_rows(actual, df.where(condition))
        assert metrics["rows_shuffled"] < 10_000


def generate_large_triples_df(spark):
    """Generate 40,000 distinct links, ten per subject, with each subject's rows spread far apart."""
    return spark.range(40_000).selectExpr(
        "'<s' || id % 4000 || '>' AS s", "'<p>' AS p", "'<o' || id || '>' AS o"
    )


def get_plan_before_first_shuffle(df):
    return get_executed_plan(df).rpartition("Exchange")[2]


def test_audit_does_not_aggregate_digests_before_shuffle(spark):
    triples = generate_large_triples_df(spark)
    comparison_df = audit._compare_rows(
        triples, triples.where("s != '<s0>'"), triples.columns, []
    )
    assert "Aggregate" not in get_plan_before_first_shuffle(comparison_df)
    assert_same_rows(comparison_df, [(40_000, 39_990, 10, 0)])


def to_delete_changes(triples):
    return triples.selectExpr(
        "*",
        "'delete' AS op",
        "timestamp_seconds(0) AS changed_at",
        "xxhash64(o) AS change_id",
    )


def test_deduplicate_by_spreads_hot_key_and_removes_duplicates(spark):
    df = spark.range(60_000).selectExpr(
        "'<hub>' AS s", "lpad(least(id, 30000), 100) AS o"
    )
    with configured(spark, {HOT_KEY_ROWS.key: 1000, TASK_BYTES.key: MIB}):
        rows_per_task = collect_rows(
            joins.deduplicate_by(df, "s").groupBy(F.spark_partition_id()).count()
        )
    assert (
        sum(n for _, n in rows_per_task) == 30_001
        and max(n for _, n in rows_per_task) < 12_000
    )


def count_subject_runs(directory):
    """Count runs of consecutive rows with the same subject in the Parquet files under a directory."""
    subjects_per_file = (
        pq.ParquetFile(file).read()["s"].to_pylist()
        for file in directory.rglob("*.parquet")
    )
    return sum(1 for subjects in subjects_per_file for _ in groupby(subjects))


def test_store_is_zstd_compressed_and_clustered_by_subject(spark, tmp_path):
    layout = PartitionLayout(spark, str(tmp_path), by_predicate=False, buckets=2)
    layout.write(generate_large_triples_df(spark).withColumn("partition_id", F.lit(0)))
    assert count_subject_runs(tmp_path) == 4000 and layout.read().count() == 40_000
    for file in tmp_path.rglob("*.parquet"):
        assert pq.read_metadata(file).row_group(0).column(0).compression == "ZSTD"


@pytest.mark.parametrize(("n_partitions", "by_lists"), [(130, False), (600, True)])
def test_home_partitions_are_aggregated_without_sorting_triples(
    spark, monkeypatch, n_partitions, by_lists
):
    ids = [1000 * n - 5 for n in range(n_partitions)]
    index = [
        *((iri("A"), n) for n in ids[::2]),
        *((iri("B"), n) for n in ids[1::2]),
        (iri("C"), None),
    ]
    triples = [
        type_triple("x", "A"),
        type_triple("x", "B"),
        type_triple("y", "B"),
        type_triple("z", "C"),
        link_triple("x", "y"),
        link_triple("z", "w"),
    ]
    monkeypatch.setattr(routing, "materialize", Mock(wraps=routing.materialize))
    graph = InstanceGraph(table(spark, triples))
    home_partitions = routing.get_linked_entity_homes(
        graph, table(spark, index, "cls string, partition_id bigint")
    )
    assert_same_rows(home_partitions.df, [(iri("x"), ids), (iri("y"), ids[1::2])])
    assert (
        "collect_set" in get_executed_plan(routing.materialize.call_args.args[0])
    ) == by_lists


def test_history_is_clustered_by_subject(spark, tmp_path):
    triples = generate_large_triples_df(spark)
    history = TripleHistory.write(
        triples, to_delete_changes(triples.where("o = '<o7>'")), str(tmp_path)
    )
    assert count_subject_runs(tmp_path) == 4001 and history.periods().count() == 40_000


def test_triple_table_create_respects_task_size_limit(spark, tmp_path):
    triples = generate_large_triples_df(spark).withColumn("o", F.lpad("o", 250, "x"))
    with configured(spark, {TASK_BYTES.key: MIB}):
        TripleTable.create(triples.union(triples.where("s = '<s0>'")), str(tmp_path))
    rows_per_file = [
        pq.read_metadata(file).num_rows for file in tmp_path.rglob("*.parquet")
    ]
    assert sum(rows_per_file) == 40_000 and 250 * max(rows_per_file) < MIB


def test_triple_table_is_clustered_by_subject(spark, tmp_path):
    TripleTable.create(generate_large_triples_df(spark), str(tmp_path))
    assert count_subject_runs(tmp_path) == 4000


def test_hash_partitioning_baseline_does_not_aggregate_before_shuffle(spark):
    triples = generate_large_triples_df(spark)
    quality_df = evaluate_hash_partitioning(InstanceGraph(triples.union(triples)), [1])
    assert "Aggregate" not in get_plan_before_first_shuffle(quality_df)
    assert_same_rows(quality_df, [(1, 40_000, 1.0, 40_000, 0)])


def test_match_chains_does_not_aggregate_replicas_before_shuffle(
    spark, tmp_path, monkeypatch
):
    store = PartitionStore(spark, str(tmp_path))
    plans = []
    index = table(
        spark, [(iri("A"), 0), (iri("A"), 1)], "cls string, partition_id bigint"
    )
    store.write(
        routing.TripleRouter(
            InstanceGraph(
                table(spark, [type_triple("a", "A"), link_triple("a", "b", "p")])
            ),
            index,
        )
    )

    def record_plan_and_spill(df, original_spill=patterns.spill):
        plans.append(get_plan_before_first_shuffle(df))
        return original_spill(df)

    monkeypatch.setattr(patterns, "spill", record_plan_and_spill)
    chains = table(
        spark,
        [(1, iri("A"), [iri("p")])],
        "pattern_id bigint, cls string, predicates array<string>",
    )
    assert_same_rows(patterns.match_chains(store, chains), [(1, iri("a"), 1, 1)])
    assert plans and not any("Aggregate" in plan for plan in plans)


def test_traversal_step_shuffles_only_arcs_leaving_frontier(spark):
    with configured(spark, LOW_BROADCAST_CONF):
        arcs = Arcs(spark.range(40_000).selectExpr("id AS src", "id + 1 AS dst"))
        frontier = materialize(spark.range(2000).toDF("vertex"))
        with work_done(spark) as metrics:
            outgoing_arcs = arcs.leaving(frontier).toArrow()
        assert_same_rows(outgoing_arcs, [(n, n + 1) for n in range(2000)])
        assert metrics["rows_shuffled"] < 10_000
        assert_same_rows(
            arcs.leaving(frontier, materialize(spark.range(5, 7).toDF("vertex"))),
            [(4, 5), (5, 6)],
        )


def test_export_writes_gzip_files_within_line_limit(
    spark, odd_dir, tmp_path, monkeypatch
):
    monkeypatch.setattr(
        "tripleshard.sources.ntriples._LINES_PER_GZIP_FILE", 50, raising=False
    )
    exported_df = placement.export_partitions(
        spark, odd_dir, f"{tmp_path}/export"
    ).where("reason IS NULL")
    file_contents = [
        gzip.decompress(file.read_bytes())
        for file in tmp_path.glob("export/partition_id=*/part-*")
    ]
    line_counts = [content.count(b"\n") for content in file_contents]
    assert sum(line_counts) == exported_df.count() > 0 and max(line_counts) <= 50


def test_predicate_partition_column_is_not_shuffled(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(
        PartitionLayout,
        "_overwrite",
        lambda _, rows, scope: plans.append(get_plan_before_first_shuffle(rows)),
    )
    plans = []
    triples = generate_large_triples_df(spark).withColumn("p", F.substring("o", 1, 3))
    PartitionLayout(spark, str(tmp_path)).write(
        triples.withColumn("partition_id", F.lit(0))
    )
    assert plans and "p_key" not in plans[0]
