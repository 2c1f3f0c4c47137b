"""Check built-in queries against brute force on edge-case and empty tables, and against reference SQL on sample data."""

import inspect

import pytest

from tests.checking import check_result
from tests.expected import ExpectedResults
from tests.helpers import (
    NO_BROADCAST_CONF,
    assert_same_rows,
    configured,
    leaving_no_scratch,
    run_duckdb_query,
)
from tests.made_up_data import generate_edge_case_tables, write_tables
from tripleshard.execution.settings import BROADCAST_BYTES
from tripleshard.queries import (
    design,
    entities,
    graphs,
    history,
    placement,
    plan_reports,
    profiling,
    reads,
)
from tripleshard.queries.catalog import QUERIES

SQL_BY_QUERY = {
    graphs.ntriples_validate: graphs.FAULTY_LINES_SQL,
    graphs.normalize_terms: graphs.NORMALIZED_TRIPLES_SQL,
    graphs.classify_triples: graphs.TRIPLE_KINDS_SQL,
    graphs.graph_to_triples: graphs.ATTRIBUTE_TRIPLES_SQL,
    graphs.instance_graph_io: graphs.SAVED_GRAPH_TRIPLES_SQL,
    profiling.class_counts: profiling.CLASS_COUNTS_SQL,
    profiling.class_frequency: profiling.CLASS_FREQUENCY_SQL,
    profiling.link_statistics: profiling.LINK_STATISTICS_SQL,
    profiling.derive_schema: profiling.DERIVED_SCHEMA_SQL,
    profiling.schema_conformance: profiling.SCHEMA_CONFORMANCE_SQL,
    profiling.predicate_profile: profiling.PREDICATE_PROFILE_SQL,
    profiling.characteristic_sets: profiling.CHARACTERISTIC_SETS_SQL,
    profiling.predicate_join_sizes: profiling.JOIN_SIZES_SQL,
    entities.inherit_classes: entities.INHERITED_CLASSES_SQL,
    placement.partition_given_plan: placement.PROPOSED_INVENTORY_SQL,
    design.expand_clusters: design.EXPANDED_CLUSTERS_SQL,
    placement.class_index: placement.CLASS_INDEX_SQL,
    placement.route_links: placement.PLACED_LINKS_SQL,
    placement.route_types: placement.PLACED_TYPES_SQL,
    placement.route_literals: placement.PLACED_LITERALS_SQL,
    placement.place_triples: placement.PLACED_TRIPLES_SQL,
    placement.unplaced_triples: placement.UNPLACED_TRIPLES_SQL,
    placement.node_index: placement.NODE_INDEX_SQL,
    placement.node_index_io: placement.ENTITY_PARTITIONS_SQL,
    placement.partition_stats: placement.PARTITION_SIZES_SQL,
    placement.write_partitions: placement.PROPOSED_PLACEMENT_SQL,
    placement.write_predicate_partitions: placement.PREDICATE_LAYOUT_SQL,
    plan_reports.plan_quality: plan_reports.PLAN_QUALITY_SQL,
    plan_reports.replication_advice: plan_reports.USEFUL_REPLICAS_SQL,
    plan_reports.partition_overlap: plan_reports.PARTITION_OVERLAP_SQL,
    plan_reports.two_hop_locality: plan_reports.WALK_LOCALITY_SQL,
    plan_reports.hub_entities: plan_reports.HUB_ENTITIES_SQL,
    plan_reports.partition_contents: plan_reports.CONTENTS_CUBE_SQL,
    reads.read_pruned: reads.SCAN_MATCHES_SQL,
    reads.star_patterns: reads.STAR_MATCHES_SQL,
    reads.chain_patterns: reads.CHAIN_MATCHES_SQL,
    reads.describe_entities: reads.ENTITY_DESCRIPTIONS_SQL,
    history.triple_history: history.PRESENCE_PERIODS_SQL,
    history.route_lookups_as_of: history.HOMES_WHEN_ASKED_SQL,
    history.schema_history: history.SCHEMA_PERIODS_SQL,
    history.peak_lookup_load: history.BUSIEST_HOURS_SQL,
}


@pytest.fixture(scope="module")
def no_instances_dir(spark, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("no_instances")
    write_tables(
        data_dir,
        generate_edge_case_tables(seed=1)
        | {"instance_triples": [], "instance_lines": [], "vocabulary_triples": []},
    )
    return str(data_dir)


@pytest.fixture(scope="module")
def reversed_dir(spark, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("reversed")
    write_tables(
        data_dir,
        {name: rows[::-1] for name, rows in generate_edge_case_tables(seed=1).items()},
    )
    return str(data_dir)


@pytest.mark.parametrize("query", QUERIES.values())
def test_query_matches_brute_force_on_edge_cases(spark, odd_dir, odd, tmp_path, query):
    """Queries that write files are passed an output directory."""
    if "output" in inspect.signature(query).parameters:
        check_result(
            query.__name__, query(spark, odd_dir, output=f"{tmp_path}/kept"), odd
        )
        assert any(tmp_path.glob("kept/**/part-*"))
    else:
        check_result(query.__name__, query(spark, odd_dir), odd)


@pytest.mark.parametrize(
    "query", [placement.class_index_io, placement.write_partitions]
)
def test_overwriting_output_preserves_unrelated_files(spark, odd_dir, tmp_path, query):
    (tmp_path / "notes.txt").write_text("kept")
    query(spark, odd_dir, str(tmp_path))
    assert (tmp_path / "notes.txt").read_text() == "kept"


def test_landmark_paths_cleans_up_scratch_tables(spark, odd_dir, odd):
    with configured(spark, {BROADCAST_BYTES.key: 2000}), leaving_no_scratch(spark):
        check_result("landmark_paths", entities.landmark_paths(spark, odd_dir), odd)


@pytest.mark.parametrize("query", QUERIES.values())
def test_query_handles_graph_without_instances(spark, no_instances_dir, query):
    check_result(
        query.__name__,
        query(spark, no_instances_dir),
        ExpectedResults(no_instances_dir),
    )


@pytest.mark.parametrize(
    "query",
    [
        profiling.schema_conformance,
        design.locality_fragments,
        plan_reports.replication_advice,
    ],
)
def test_results_are_independent_of_row_order_and_spark_config(
    spark, reversed_dir, odd, query
):
    with configured(
        spark,
        NO_BROADCAST_CONF
        | {"spark.sql.shuffle.partitions": 3, "spark.sql.adaptive.enabled": "false"},
    ):
        check_result(query.__name__, query(spark, reversed_dir), odd)


@pytest.mark.parametrize("query", SQL_BY_QUERY)
def test_query_matches_reference_sql(spark, data_root, query):
    data_dir = f"{data_root}/sf0.001"
    result = query(spark, data_dir)
    expected = run_duckdb_query(data_dir, SQL_BY_QUERY[query])
    assert result.columns == expected.column_names
    assert_same_rows(result, expected)


@pytest.mark.parametrize("query", SQL_BY_QUERY)
def test_reference_sql_matches_brute_force_on_edge_cases(odd_dir, odd, query):
    check_result(query.__name__, run_duckdb_query(odd_dir, SQL_BY_QUERY[query]), odd)
