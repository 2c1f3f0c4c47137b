"""End-to-end tests of the partition job on text files: options, reruns, restarts and the command line."""

from dataclasses import replace

import pytest

from tests.brute_force import Graph, ReferencePartitioning, by_predicate
from tests.helpers import assert_same_rows, table
from tests.made_up_data import (
    CHAIN_TRIPLES,
    CHAIN_SCHEMA,
    to_ntriples,
    iri,
    link_triple,
    type_triple,
)
from tripleshard.operators.routing import explode_partitions
from tripleshard.plans.partition_job import (
    PartitionJob,
    summarize_store,
    take_inventory,
)
from tripleshard.plans.profile import GraphProfile, profile_dump
from tripleshard.sources.dump import Dump
from tripleshard.sources.layout import PartitionLayout
from tripleshard.sources.store import PartitionStore


@pytest.fixture
def job(spark, tmp_path):
    for name, triples in (("instances", CHAIN_TRIPLES), ("schema", CHAIN_SCHEMA)):
        (tmp_path / name).mkdir()
        (tmp_path / name / "part.nt").write_text(to_ntriples(triples))
    return PartitionJob(
        spark,
        "locality",
        2,
        "chain",
        f"{tmp_path}/out",
        f"{tmp_path}/instances",
        f"{tmp_path}/schema",
    )


@pytest.fixture
def odd_job(job, odd, tmp_path):
    for name, source_table in (
        ("instances", "instance_lines"),
        ("schema", "schema_lines"),
    ):
        (tmp_path / name / "part.nt").write_text(
            "".join(f"{row[2]}\n" for row in odd.table(source_table)), "utf-8"
        )
    return replace(job, k=4)


@pytest.mark.parametrize(
    ("name", "options"),
    [
        ("partition_locality", {}),
        ("partition_balanced", {"mode": "balanced"}),
        ("partition_single_home", {"single_home": True}),
        ("partition_lossless", {"lossless": True}),
        (
            "partition_derived_schema",
            {"mode": "balanced", "schema_path": None, "derive_schema": True},
        ),
    ],
)
def test_each_variant_matches_brute_force_on_edge_cases(
    spark, odd_job, odd, name, options
):
    store = PartitionStore.open(spark, replace(odd_job, **options).run().path)
    assert_same_rows(store.partitions.read(), getattr(odd, name)())


def test_job_reuses_precomputed_profile(spark, odd_job, odd, tmp_path, monkeypatch):
    profile_path = f"{tmp_path}/profile"
    assert_same_rows(
        profile_dump(
            Dump(spark, odd_job.instance_path, odd_job.schema_path), profile_path
        ),
        odd.graph_profile(),
    )
    expected = [
        (*key, *counts) for key, counts in odd.text_split.graph.link_kinds.items()
    ]
    assert_same_rows(
        GraphProfile.load(spark, profile_path).link_statistics.df, expected
    )

    monkeypatch.delattr(GraphProfile, "compute")
    assert_same_rows(
        summarize_store(replace(odd_job, profile_path=profile_path).run()),
        odd.partition_resume(),
    )


def test_explicit_fragments_overwrite_previous_plan(spark, job, tmp_path):
    def run_with_plan(plan):
        fragments_df = table(
            spark, plan, "partition_id int, src string, p string, dst string"
        )
        return PartitionJob.for_fragments(
            fragments_df, "chain", job.base, job.instance_path
        ).run()

    run_with_plan([(3, *link_triple("A", "B")), (5, *link_triple("D", "E"))])
    store = run_with_plan(
        [
            (7, *link_triple("A", "A")),
            (7, *link_triple("A", "A")),
            (9, *link_triple("X", "Y")),
            (None, *link_triple("C", "D")),
        ]
    )
    assert_same_rows(
        store.partitions.read(),
        by_predicate(Graph(CHAIN_TRIPLES).place({iri("A"): {7}})),
    )
    assert_same_rows(take_inventory(store), [(7, 1, 1, 6, 6, 2), (9, 2, 0, 0, 0, 0)])
    assert [
        directory.name
        for directory in tmp_path.glob("out/chain/given/partitions/partition_id=*")
    ] == ["partition_id=7"]
    assert take_inventory(run_with_plan([])).isEmpty()
    with pytest.raises(ValueError, match="take the place"):
        replace(job, fragments=store.read_table("fragments"))


def test_interrupted_run_resumes_from_saved_profile(spark, job, monkeypatch):
    original_write = PartitionLayout.write

    def write_then_interrupt(layout, placed, **counters):
        original_write(
            layout,
            explode_partitions(placed).selectExpr(
                "partition_id + 1 AS partition_id", "s", "p", "o"
            ),
        )
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(PartitionLayout, "write", write_then_interrupt)
        job.run()
    with pytest.raises(FileNotFoundError):
        PartitionStore.open(spark, job.output)

    monkeypatch.delattr(GraphProfile, "compute")
    store = replace(job).run()
    assert store.path.endswith("/out/chain/locality/2")
    assert_same_rows(
        summarize_store(store), [(0, iri("B"), 21, 21, 2), (1, iri("D"), 30, 30, 2)]
    )
    assert (
        store.read_table("class_index").count(),
        store.read_table("node_index").count(),
    ) == (7, 13)


def test_rerun_recomputes_profile_when_input_changes(job, tmp_path):
    job.run()
    new_triples = [
        triple
        for n in range(3, 40)
        for triple in (type_triple(f"e{n}", "E"), link_triple("d1", f"e{n}"))
    ]
    (tmp_path / "instances" / "more.nt").write_text(to_ntriples(new_triples))
    expected = ReferencePartitioning(
        Graph(CHAIN_TRIPLES + new_triples), CHAIN_SCHEMA, 2
    )
    assert iri("E") in expected.centroids
    assert_same_rows(
        job.run().partitions.read(), by_predicate(expected.place("locality"))
    )


def test_lossless_store_is_not_committed_when_a_triple_is_missing(
    spark, job, monkeypatch
):
    original_write = PartitionLayout.write

    def write_with_missing_triple(layout, placed, **counters):
        return original_write(layout, placed.where(placed.s != iri("e1")), **counters)

    monkeypatch.setattr(PartitionLayout, "write", write_with_missing_triple)
    with pytest.raises(OSError, match="in 1 triples"):
        replace(job, lossless=True).run()
    with pytest.raises(FileNotFoundError):
        PartitionStore.open(spark, job.output)


@pytest.mark.parametrize(
    "options",
    [
        {"k": 0},
        {"mode": None},
        {"mode": "fastest"},
        {"dataset": ""},
        {"dataset": "../other"},
        {"base": None},
        {"instance_path": ""},
        {"schema_path": None},
        {"derive_schema": True},
        {"capacity": 5},
    ],
    ids=str,
)
def test_invalid_arguments_are_rejected_at_construction(job, options):
    with pytest.raises(ValueError):
        replace(job, **options)
