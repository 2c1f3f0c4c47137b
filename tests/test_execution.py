"""Tests for materialized table statistics, size-aware joins under skew, and row numbering."""

import time
from collections import Counter
from pathlib import Path
from unittest.mock import Mock

import pytest
from pyspark.sql import functions as F

from tests.helpers import (
    NO_BROADCAST_CONF,
    assert_same_rows,
    configured,
    get_executed_plan,
    collect_rows,
    table,
)
from tripleshard.execution import files
from tripleshard.execution.concurrency import locked_cached_property, run_concurrently
from tripleshard.execution.joins import lookup_join, matching, without
from tripleshard.execution.numbering import with_dense_ids, with_rank
from tripleshard.execution.scratch import (
    freeing_shuffles,
    materialize,
    scratch_folder,
    get_scratch_dir,
    spill,
)
from tripleshard.execution.settings import BROADCAST_BYTES, HOT_KEY_ROWS, TASK_BYTES

SHUFFLE_JOIN_CONF = NO_BROADCAST_CONF | {
    HOT_KEY_ROWS.key: 1000,
    "spark.sql.shuffle.partitions": 16,
    "spark.sql.adaptive.enabled": "false",
}


@pytest.fixture
def facts(spark):
    """Return a skewed fact table in which key 0 holds a third of the rows."""
    return spark.range(30_000).selectExpr(
        "int(if(id % 3 = 0, 0, id % 5000)) AS key", "id AS fact"
    )


def test_materialize_and_spill_collect_table_statistics(spark):
    df = table(
        spark,
        [("x" * 1000, [("y" * 500,)] * 2), (None, None)],
        "a string, b array<struct<c:string>>",
    )
    for persist_fn in (materialize, spill):
        persisted = persist_fn(df, filled=F.count("a"))
        assert (persisted.rows, persisted.observed) == (2, {"filled": 1})
        assert 2000 < persisted.bytes < 2300
        assert_same_rows(persisted.df, df)


def test_spilled_table_stays_in_scratch_dir_until_released(spark):
    spilled = spill(spark.range(3))
    assert spilled.path.startswith(get_scratch_dir(spark))
    assert spark.conf.get("spark.checkpoint.dir", "") in spilled.path
    spilled.select("id").release()
    assert files.exists(spark, spilled.path)
    spilled.release()
    assert not files.exists(spark, spilled.path)


def test_scratch_folder_is_deleted_on_exception(spark):
    with pytest.raises(InterruptedError), scratch_folder(spark, "work") as path:
        files.write_text(spark, f"{path}/file", "")
        raise InterruptedError
    assert not files.exists(spark, path)


def test_freeing_shuffles_deletes_shuffle_files(spark):
    local_dirs = (
        spark.sparkContext._jsc.sc()
        .env()
        .blockManager()
        .diskBlockManager()
        .localDirsString()
    )

    def list_shuffle_files():
        return {
            file
            for local_dir in local_dirs
            for file in Path(local_dir).glob("*/shuffle_*.data")
        }

    initial_files = list_shuffle_files()
    with freeing_shuffles(spark):
        materialized = materialize(spark.range(100).repartition(3, "id"))
    deadline = time.monotonic() + 10
    while list_shuffle_files() - initial_files and time.monotonic() < deadline:
        time.sleep(0.05)
    assert not list_shuffle_files() - initial_files and materialized.df.count() == 100


def test_directory_listing_preserves_special_characters(spark, tmp_path):
    directory = tmp_path / "a, b"
    names = ["a,b", "c d", "p_key=é", "{x}"]
    directory.mkdir()
    assert (
        files.children(spark, str(directory))
        == files.children(spark, f"{directory}/missing")
        == []
    )
    for name in names:
        (directory / name).mkdir()
    assert files.children(spark, str(directory)) == names


def test_small_heap_lowers_only_default_broadcast_limit(spark, monkeypatch):
    monkeypatch.setattr(
        "tripleshard.execution.settings._heap_bytes", lambda _: 640 << 20
    )
    assert BROADCAST_BYTES.of(spark) == 10 << 20
    with configured(spark, {BROADCAST_BYTES.key: 1 << 30}):
        assert BROADCAST_BYTES.of(spark) == 1 << 30


def test_always_shuffled_table_is_not_broadcast(spark, facts):
    keys = materialize(spark.range(100)).always_shuffled().select(key="id")
    assert "Broadcast" not in get_executed_plan(lookup_join(facts, keys, "key"))


def test_configured_scratch_dir_overrides_current_one(spark, tmp_path, monkeypatch):
    get_scratch_dir(spark)
    monkeypatch.setattr(type(spark.conf), "get", lambda *_: str(tmp_path))
    scratch_dir = get_scratch_dir(spark)
    assert scratch_dir.startswith(f"file:{tmp_path}/")
    assert get_scratch_dir(spark) == scratch_dir


def test_checkpoint_dir_is_optional_only_in_local_mode(monkeypatch):
    def mock_session(master):
        spark = Mock(conf={"spark.sql.warehouse.dir": "warehouse"})
        spark.sparkContext.configure_mock(master=master, getCheckpointDir=lambda: None)
        return spark

    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_scratch_dir(mock_session("yarn"))
    monkeypatch.delenv("TRIPLESHARD_SCRATCH_DIR", raising=False)
    for expected in ("warehouse/_scratch", "named"):
        get_scratch_dir(local_session := mock_session("local[2]"))
        local_session.sparkContext.setCheckpointDir.assert_called_once_with(expected)
        monkeypatch.setenv("TRIPLESHARD_SCRATCH_DIR", "named")


@pytest.mark.parametrize(
    ("settings", "method"),
    [
        ({}, "BroadcastHashJoin"),
        ({BROADCAST_BYTES.key: 100}, "ShuffledHashJoin"),
        ({BROADCAST_BYTES.key: 100, TASK_BYTES.key: 100}, "SortMergeJoin"),
    ],
)
def test_join_strategy_depends_on_measured_size(spark, facts, settings, method):
    with configured(spark, settings):
        assert method in get_executed_plan(
            lookup_join(facts, spark.range(100).toDF("key"), "key")
        )


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_salted_join_matches_unsalted_join(spark, facts, how):
    lookup_df = spark.range(8000).selectExpr("id DIV 2 AS key", "id AS value")
    with configured(spark, SHUFFLE_JOIN_CONF):
        assert_same_rows(
            lookup_join(facts, lookup_df, "key", how), facts.join(lookup_df, "key", how)
        )


@pytest.mark.parametrize("distinct", [False, True])
def test_hot_key_is_spread_across_tasks(spark, facts, distinct):
    with configured(spark, SHUFFLE_JOIN_CONF):
        joined_df = lookup_join(
            facts,
            spark.range(5000).selectExpr("int(id) AS key"),
            "key",
            distinct=distinct,
        )
        rows_per_task = Counter(collect_rows(joined_df.select(F.spark_partition_id())))
    assert rows_per_task.total() == 30_000
    assert max(rows_per_task.values()) < 2 * 30_000 / 16


def test_lookup_size_estimate_includes_salted_replicas(spark, facts):
    lookup_df = spark.range(50).selectExpr(
        "id AS key", "repeat('x', if(id = 0, 10000, 1)) AS value"
    )
    with configured(spark, SHUFFLE_JOIN_CONF | {TASK_BYTES.key: 2000}):
        unskewed_df = facts.where("key > 0")
        assert "ShuffledHashJoin" in get_executed_plan(
            lookup_join(unskewed_df, lookup_df, "key").select("fact")
        )
        assert "SortMergeJoin" in get_executed_plan(
            lookup_join(facts, lookup_df, "key").select("fact")
        )


def test_distinct_join_deduplicates_without_extra_shuffle(spark, facts):
    keys = spark.range(5000).selectExpr("int(id) AS key")
    with configured(spark, SHUFFLE_JOIN_CONF):
        assert (
            lookup_join(facts.union(facts), keys, "key", distinct=True).count()
            == 30_000
        )
        assert (
            get_executed_plan(
                lookup_join(facts.where("key > 0"), keys, "key", distinct=True)
            ).count("Exchange")
            == 2
        )


def test_distinct_join_rescans_only_for_heavily_duplicated_rows(spark, facts):
    keys = spark.range(5000).selectExpr("int(id) AS key")
    duplicated_df = facts.selectExpr("key", "if(key = 0, 0, fact) AS fact")
    with configured(spark, SHUFFLE_JOIN_CONF):
        assert (
            get_executed_plan(lookup_join(facts, keys, "key", distinct=True)).count(
                "Range ("
            )
            == 1
        )
        assert (
            get_executed_plan(
                lookup_join(duplicated_df, keys, "key", distinct=True)
            ).count("Range (")
            == 2
        )
        assert_same_rows(
            lookup_join(duplicated_df, keys, "key", distinct=True),
            duplicated_df.distinct(),
        )


@pytest.mark.parametrize(
    "limit", [1 << 20, 3000, -1], ids=["keys_broadcast", "hashes_broadcast", "shuffled"]
)
def test_semi_and_anti_joins_are_complementary(spark, limit):
    df = spark.range(500).selectExpr("repeat('k', 50) || id AS key", "id")
    keys = df.where("id % 5 = 0").select("key")
    with configured(spark, {BROADCAST_BYTES.key: limit}):
        assert_same_rows(matching(df, keys), df.where("id % 5 = 0"))
        assert_same_rows(without(df, keys), df.where("id % 5 != 0"))


def test_dense_ids_skip_empty_partitions_and_preserve_order(spark):
    df = (
        spark.range(0, 1000, numPartitions=10)
        .where("id % 7 = 0 AND id NOT BETWEEN 200 AND 499")
        .toDF("value")
    )
    assert_same_rows(
        with_dense_ids(df).df, enumerate(value for (value,) in collect_rows(df))
    )


def test_rank_restarts_in_each_group(spark, either_method):
    ranked_df = with_rank(
        spark.range(90).selectExpr("id % 3 AS g", "id AS value"), "g", [F.desc("value")]
    )
    assert_same_rows(
        ranked_df, [(value % 3, value, 30 - value // 3) for value in range(90)]
    )


def test_concurrent_jobs_compute_cached_property_once_and_propagate_errors(spark):
    class CallCounter:
        runs = 0

        @locked_cached_property
        def value(self):
            self.runs += 1
            return spark.range(5).count()

    counter = CallCounter()
    assert run_concurrently(spark, *[lambda: counter.value] * 3) == [5, 5, 5]
    assert counter.runs == 1
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, lambda: 1, lambda: 1 / 0)
