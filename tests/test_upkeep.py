"""Tests for merging changes into a triple table and for writing, auditing and updating partition stores."""

from collections import Counter

import pytest

from tests.brute_force import TYPE, Graph, edited
from tests.helpers import assert_same_rows, table
from tests.made_up_data import (
    CHAIN_TRIPLES,
    change_record,
    iri,
    link_triple,
    type_triple,
)
from tripleshard.operators.instance_graph import InstanceGraph
from tripleshard.operators.routing import TripleRouter
from tripleshard.plans.audit import audit_store
from tripleshard.sources.layout import PLACED_COLUMNS
from tripleshard.sources.store import PartitionStore
from tripleshard.sources.tables import CHANGE_SCHEMA
from tripleshard.sources.triple_table import TripleTable

INDEX = {iri("A"): {0}, iri("B"): {1}, iri("C"): {1, 2}, iri("E"): {3}}
LONG_PREDICATE = iri("long/" * 40)
LITERAL_TRIPLES = [
    (iri(name), p, '"x"')
    for name in ("idle", "a1", "b1", "d1", "e2")
    for p in (iri("label"), LONG_PREDICATE)
]
TRIPLES = [*CHAIN_TRIPLES, type_triple("idle", "B"), *LITERAL_TRIPLES]
BUCKETED_LAYOUT = {"by_predicate": False, "buckets": 4}
CHANGE_FEED = [
    change_record(1, "add", link_triple("idle", "stranger"), 0),
    change_record(2, "delete", type_triple("a1", "A"), 0),
    change_record(3, "add", type_triple("d1", "C"), 0),
    change_record(4, "delete", link_triple("d3", "e2"), 0),
    change_record(5, "delete", link_triple("d4", "e2"), 0),
]


def create_index_df(spark, index):
    return table(
        spark,
        [(cls, n) for cls in index for n in index[cls]],
        "cls string, partition_id bigint",
    )


def assert_store_matches(store, triples, index):
    routed_rows = Graph(triples).place(index)
    assert_same_rows(
        store.read_table("node_index"),
        {(s, o) for _, s, p, o in routed_rows if p == TYPE},
    )
    assert_same_rows(
        store.read_table("class_index"), create_index_df(store.spark, index)
    )
    if store.lossless:
        routed_rows |= {
            (-1, *triple) for triple in set(triples) - {row[1:] for row in routed_rows}
        }
    assert_same_rows(
        store.read_table("partition_sizes"),
        Counter(row[0] for row in routed_rows).items(),
    )
    stored_rows = [
        row
        for row in routed_rows
        if row[2] != LONG_PREDICATE or store.lossless or not store.by_predicate
    ]
    assert_same_rows(store.partitions.read().select(PLACED_COLUMNS), stored_rows)
    assert_same_rows(
        store.unstored_sizes(),
        Counter(row[0] for row in routed_rows - set(stored_rows)).items(),
    )


@pytest.fixture
def store(spark, tmp_path, request):
    store = PartitionStore(
        spark, f"{tmp_path}/store", **getattr(request, "param", BUCKETED_LAYOUT)
    )
    store.write(
        TripleRouter(
            InstanceGraph(table(spark, TRIPLES)), create_index_df(spark, INDEX)
        )
    )
    return store


@pytest.fixture
def source(spark, tmp_path):
    source = TripleTable.create(table(spark, TRIPLES), f"{tmp_path}/source")
    source.merge(table(spark, CHANGE_FEED, CHANGE_SCHEMA))
    return source


@pytest.mark.parametrize(
    "n_counters", [256, 1], ids=["counted_while_written", "counted_afterwards"]
)
def test_write_creates_indexes_and_partition_sizes(
    spark, tmp_path, monkeypatch, n_counters
):
    monkeypatch.setattr("tripleshard.sources.store._MOST_COUNTERS", n_counters)
    store = PartitionStore(spark, str(tmp_path))
    for triples in (TRIPLES, []):
        store.write(
            TripleRouter(
                InstanceGraph(table(spark, triples)), create_index_df(spark, INDEX)
            )
        )
        assert_store_matches(store, triples, INDEX)


@pytest.mark.parametrize(
    "store", [{}, {"lossless": True}], ids=["by_predicate", "lossless"], indirect=True
)
def test_audit_detects_missing_and_duplicate_files(spark, store, tmp_path):
    def find_mismatches():
        report_df = audit_store(store, InstanceGraph(table(spark, TRIPLES)))
        return report_df.where("n_missing + n_extra > 0").drop("n_expected", "n_found")

    assert find_mismatches().isEmpty()
    (file_to_delete,), (file_to_copy,) = (
        tmp_path.glob(f"store/partitions/partition_id={n}/*_type_/*.parquet")
        for n in (3, 0)
    )
    file_to_delete.unlink()
    file_to_copy.with_name("copy.parquet").write_bytes(file_to_copy.read_bytes())
    assert_same_rows(
        find_mismatches(), [("partitions", 3, 2, 0), ("partitions", 0, 0, 1)]
    )


def test_late_and_replayed_changes_do_not_overwrite_newer_ones(spark, tmp_path):
    a = link_triple("a", "x")
    b = link_triple("b", "x")
    c = link_triple("c", "x")
    invalid_changes = [
        change_record(8, "ADD", c, 9),
        change_record(9, "add", (None, *c[1:]), 9),
    ]
    first_batch = [
        change_record(1, "delete", a, 5),
        change_record(3, "add", b, 5),
        *invalid_changes,
    ]
    late_batch = [
        change_record(4, "add", a, 4, 60),
        change_record(2, "delete", b, 5, 60),
        change_record(5, "delete", c, 1),
    ]
    triple_table = TripleTable.create(
        table(spark, [a, a, link_triple("d", "x")]), str(tmp_path)
    )
    for batch in (first_batch, late_batch, first_batch, late_batch):
        triple_table.merge(table(spark, batch, CHANGE_SCHEMA))
        assert_same_rows(triple_table.read(), [b, link_triple("d", "x")])
    assert_same_rows(triple_table.quarantine.read(), invalid_changes)
    with pytest.raises(FileExistsError):
        TripleTable.create(table(spark, []), str(tmp_path))
