"""Tests for text tables, partition directory layouts and incremental batch writes."""

import shutil
from unittest.mock import Mock

import pytest

from tests.brute_force import by_predicate
from tests.helpers import assert_same_rows, configured, table
from tests.made_up_data import EDGE_CASE_CLASSES, EDGE_CASE_PREDICATES, iri
from tripleshard.execution import files
from tripleshard.sources.layout import PLACED_COLUMNS, PLACED_SCHEMA, PartitionLayout
from tripleshard.sources.manifest import read_manifest, writing
from tripleshard.sources.text_tables import (
    read_class_index,
    read_pairs,
    write_class_index,
    write_pairs,
)

EDGE_CASE_TERMS = [*EDGE_CASE_CLASSES, '"', '""', 'a\\"b\\', "#x", "null"]
EDGE_CASE_TERMS += ["two\nlines", "a\r\nb", "cr\r", "\t", "\ufeffx", "a\x00b"]


def test_text_pairs_round_trip_edge_case_terms(spark, tmp_path):
    pairs = [(term, 1 / (n + 3)) for n, term in enumerate(EDGE_CASE_TERMS)]
    write_pairs(
        table(spark, pairs, "cls string, value double").repartition(64), str(tmp_path)
    )
    assert_same_rows(
        read_pairs(spark, str(tmp_path), "cls string, value double"), pairs
    )


def test_class_index_has_one_line_per_class(spark, tmp_path):
    schema = "cls string, partition_id bigint"
    write_class_index(table(spark, [("<old>", 1)], schema), str(tmp_path))
    write_class_index(
        table(spark, [("<a,b>", 10), ("<a,b>", 9), ("<a,b>", 9)], schema), str(tmp_path)
    )
    assert (
        "".join(part.read_text() for part in tmp_path.glob("*.csv")) == '"<a,b>",9 10\n'
    )
    assert_same_rows(read_class_index(spark, str(tmp_path)), [("<a,b>", [9, 10])])


def test_predicates_are_preserved_when_partition_keys_collide_or_are_truncated(
    spark, tmp_path, either_join
):
    rows = [(0, "<s>", p, "<o>") for p in EDGE_CASE_PREDICATES]
    strict_layout = PartitionLayout(spark, f"{tmp_path}/a")
    lenient_layout = PartitionLayout(spark, f"{tmp_path}/b", keep_long_predicates=True)
    for layout in (strict_layout, lenient_layout):
        layout.write(table(spark, rows, PLACED_SCHEMA))
    assert len(by_predicate(rows)) == len(rows) - 1
    assert_same_rows(strict_layout.read(), by_predicate(rows))
    assert_same_rows(lenient_layout.read().select(PLACED_COLUMNS), rows)


def test_overwrite_removes_stale_partitions_even_in_dynamic_mode(spark, tmp_path):
    layout = PartitionLayout(spark, str(tmp_path), by_predicate=False)
    with configured(spark, {"spark.sql.sources.partitionOverwriteMode": "dynamic"}):
        for partition_id in (3, 11):
            layout.write(
                table(spark, [(partition_id, "<s>", "<p>", "<o>")], PLACED_SCHEMA)
            )
    assert [directory.name for directory in tmp_path.glob("partition_id=*")] == [
        "partition_id=11"
    ]


def test_read_prunes_to_requested_partitions(spark, tmp_path):
    layout = PartitionLayout(spark, str(tmp_path))
    layout.write(
        table(
            spark,
            [(n, "<s>", p, "<o>") for n in (0, 1) for p in ("<a>", "<b>", "")],
            PLACED_SCHEMA,
        )
    )

    def get_scanned_dirs(rows, schema):
        return {
            "/".join(path.split("/")[-3:-1])
            for path in layout.read(table(spark, rows, schema)).inputFiles()
        }

    assert get_scanned_dirs(
        [(1, "_a_"), (7, "_a_")], "partition_id long, p_key string"
    ) == {"partition_id=1/p_key=_a_"}
    assert len(get_scanned_dirs([("",)], "p_key string")) == 2
    assert len(get_scanned_dirs([(0,)], "partition_id long")) == 3
    assert not get_scanned_dirs([("unknown",)], "p_key string")


def test_read_with_thousands_of_keys_prunes_and_lists_each_partition_once(
    spark, tmp_path, monkeypatch
):
    layout = PartitionLayout(spark, str(tmp_path))
    layout.write(
        table(
            spark,
            [(n, "<s>", p, "<o>") for n in (0, 1, 99) for p in ("<a>", "<b>")],
            PLACED_SCHEMA,
        )
    )
    partition_keys = [(1, "_a_"), *((n % 50, f"absent_{n}") for n in range(10_000))]
    monkeypatch.setattr(files, "resolve", Mock(wraps=files.resolve))
    df = layout.read(table(spark, partition_keys, "partition_id long, p_key string"))
    assert files.resolve.call_count == 3 and len(df.inputFiles()) == 1
    assert_same_rows(df, [(1, "_a_", "<s>", "<a>", "<o>")])


@pytest.mark.parametrize("buckets", [1, 4])
@pytest.mark.parametrize("split", [False, True], ids=["by_partition", "by_predicate"])
def test_moves_rewrite_only_affected_partitions_and_are_idempotent(
    spark, tmp_path, split, buckets
):
    def make_row(partition_id, name):
        return partition_id, iri(name), "<p>", "<o>"

    layout = PartitionLayout(spark, str(tmp_path), by_predicate=split, buckets=buckets)
    layout.write(
        table(
            spark,
            [make_row(0, "a"), make_row(1, "a"), make_row(1, "b"), make_row(2, "a")],
            PLACED_SCHEMA,
        )
    )
    unaffected_files = set(tmp_path.glob("partition_id=0/**/*.parquet"))
    moves = [
        ("remove", *make_row(1, "a")),
        ("copy", *make_row(1, "c")),
        ("remove", *make_row(2, "a")),
        ("copy", *make_row(3, "a")),
    ]
    for _ in range(2):
        layout.apply(table(spark, moves, f"action string, {PLACED_SCHEMA}"))
        assert_same_rows(
            layout.read().select(PLACED_COLUMNS),
            [make_row(0, "a"), make_row(1, "b"), make_row(1, "c"), make_row(3, "a")],
        )
    assert set(tmp_path.glob("partition_id=0/**/*.parquet")) == unaffected_files


def test_copies_are_appended_without_uncommitted_files_from_failed_append(
    spark, tmp_path
):
    existing_row = (0, "<a>", "<p>", "<o>")
    new_row = (0, "<b>", "<p>", "<o>")
    layout = PartitionLayout(spark, str(tmp_path), by_predicate=False)
    layout.write(table(spark, [existing_row], PLACED_SCHEMA))
    existing_files = set(tmp_path.glob("partition_id=0/*.parquet"))
    table(spark, [new_row[1:]]).write.parquet(
        f"{tmp_path}/_temporary/0/task_0/partition_id=0"
    )
    layout.apply(
        table(
            spark,
            [("copy", *existing_row), ("copy", *new_row)],
            f"action string, {PLACED_SCHEMA}",
        )
    )
    assert_same_rows(layout.read(), [existing_row, new_row])
    assert existing_files < set(tmp_path.glob("partition_id=0/*.parquet"))


def test_manifest_exists_only_after_successful_write(spark, tmp_path):
    with writing(spark, str(tmp_path), version=1):
        assert read_manifest(spark, str(tmp_path)) is None
    assert read_manifest(spark, str(tmp_path)) == {"version": 1}
    with pytest.raises(InterruptedError), writing(spark, str(tmp_path), version=2):
        raise InterruptedError
    assert read_manifest(spark, str(tmp_path)) is None
