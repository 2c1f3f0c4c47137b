"""Properties of the physical plans that decide how the jobs scale and recover."""

import re

import pyarrow.parquet as pq
import pytest

from tests.checking import check_result
from tests.helpers import NO_BROADCAST_CONF, configured, get_executed_plan, work_done
from tripleshard.execution import scratch
from tripleshard.execution.settings import BROADCAST_BYTES, HOT_KEY_ROWS
from tripleshard.queries import entities, placement, plan_reports, profiling


def test_counting_classes_pushes_its_filter_to_the_scan(spark, odd_dir):
    with configured(spark, {"spark.sql.maxMetadataStringLength": 1000}):
        assert re.search(
            r"PushedFilters: \[[^]]*EqualTo\(p,",
            get_executed_plan(profiling.class_counts(spark, odd_dir)),
        )


def test_placement_shuffles_attributes_once_and_links_twice(spark, data_root):
    """The limit lets the class index be broadcast, but not the entities' homes."""
    with configured(spark, {BROADCAST_BYTES.key: 100_000}):
        plan = get_executed_plan(placement.place_triples(spark, f"{data_root}/sf0.01"))
    assert plan.count("FileScan") == 2
    assert plan.count("ShuffledHashJoin") == 3
    # Three shuffles of triples, and one of homes that serves all three joins.
    assert len(re.findall(r"- Exchange hashpartitioning", plan)) == 4
    assert not re.search("NestedLoop|Cartesian|Python|Arrow|SinglePartition", plan)


@pytest.mark.parametrize(
    "query", [placement.place_triples, placement.write_predicate_partitions]
)
def test_all_jobs_of_a_salted_placement_read_the_triples_three_times(
    spark, data_root, query
):
    data_dir = f"{data_root}/sf0.01"
    triples, plans = (
        pq.read_metadata(f"{data_dir}/{name}.parquet")
        for name in ("instance_triples", "fragment_plans")
    )
    with configured(spark, NO_BROADCAST_CONF | {HOT_KEY_ROWS.key: 200}), work_done(
        spark
    ) as work:
        result = query(spark, data_dir)
        if query is placement.place_triples:
            assert "_salt" in get_executed_plan(result)
    assert triples.num_rows < work["rows_read"] <= 3 * triples.num_rows + plans.num_rows


def test_hubs_are_cut_to_the_top_before_the_ranking_shuffle(spark, odd_dir):
    assert re.search(
        r"WindowGroupLimit .*Partial",
        get_executed_plan(plan_reports.hub_entities(spark, odd_dir)),
    )


@pytest.mark.parametrize(
    "query", [entities.entity_components, entities.nearest_home_partition]
)
def test_loops_need_nothing_that_an_executor_holds(
    spark, odd_dir, odd, monkeypatch, query
):
    context = spark.sparkContext._jsc
    measure = scratch._measurements

    def measure_then_lose_all_shuffle_files(*arguments):
        environment = context.sc().env()
        environment.mapOutputTracker().removeOutputsOnExecutor(environment.executorId())
        assert context.getPersistentRDDs().isEmpty()
        return measure(*arguments)

    monkeypatch.setattr(scratch, "_measurements", measure_then_lose_all_shuffle_files)
    with configured(spark, NO_BROADCAST_CONF):
        check_result(query.__name__, query(spark, odd_dir), odd)
