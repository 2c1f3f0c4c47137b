"""Tests for stateful streaming: per-batch cost, hot key handling and watermark-based state eviction."""

import random
from datetime import timedelta

import pyarrow.parquet as pq

from tests import brute_force as brute
from tests.helpers import to_arrow_table, assert_same_rows, table, work_done
from tests.made_up_data import START_TIME, iri, link_triple, type_triple
from tripleshard.streaming.lookup_sessions import LookupSessionizer
from tripleshard.streaming.state import (
    partial_deduplicate,
    prune_old_versions,
    compute_partial_sums,
)

INDEX = {iri("A"): {0}, iri("B"): {1}}


def generate_chain_triples(n_entities):
    return [
        triple
        for n in range(n_entities)
        for triple in (type_triple(n, "A"), link_triple(n, n + 1))
    ]


def feed(job, base_dir, rows):
    """Run one micro-batch and return its metrics: rows read from files, rows shuffled and state store accesses."""
    input_dir = base_dir / "inbox"
    input_dir.mkdir(exist_ok=True)
    pq.write_table(
        to_arrow_table(rows, job.source_schema),
        input_dir / f"{len(list(input_dir.iterdir()))}.parquet",
    )
    with work_done(job.spark) as metrics:
        query = job.watch(str(input_dir))
        query.awaitTermination()
    for operator in (
        operator
        for progress in query.recentProgress
        for operator in progress.stateOperators
    ):
        for name in (
            "rocksdbGetCount",
            "rocksdbPutCount",
            "rocksdbTotalBytesReadThroughIterator",
        ):
            metrics[name] += operator.customMetrics[name]
    return metrics


def assert_work_does_not_grow(baseline_metrics, scaled_metrics):
    assert (
        baseline_metrics["rocksdbGetCount"] >= 1000
        and baseline_metrics["rocksdbPutCount"] >= 1000
    )
    assert all(
        value <= 1.2 * baseline_metrics[name] for name, value in scaled_metrics.items()
    ), (baseline_metrics, scaled_metrics)


def compute_expected_metrics(triples):
    graph = brute.Graph(triples)
    return [(cls, n, graph.frequency[cls]) for cls, n in graph.counts.items()]


def test_expired_windows_are_evicted_and_late_events_still_merge_sessions(
    spark, tmp_path
):
    def at_minute(minute):
        return START_TIME + timedelta(minutes=minute)

    job = LookupSessionizer(spark, f"{tmp_path}/job", delay=timedelta(hours=1))
    feed(
        job,
        tmp_path,
        [
            (0, at_minute(5), None),
            *((minute, at_minute(minute), "<a>") for minute in (1, 2, 50, 80, 1000)),
        ],
    )
    later_sessions = [
        ("<a>", 1, at_minute(80), at_minute(80)),
        ("<a>", 1, at_minute(1000), at_minute(1000)),
    ]
    assert_same_rows(
        job.read(),
        [
            ("<a>", 2, at_minute(1), at_minute(2)),
            ("<a>", 1, at_minute(50), at_minute(50)),
            *later_sessions,
        ],
    )
    assert spark.read.format("statestore").load(f"{job.path}/progress").count() == 1

    feed(job, tmp_path, [(25, at_minute(25), "<a>"), (995, at_minute(995), "<a>")])
    assert_same_rows(job.late.read(), [(25, at_minute(25), "<a>")])
    assert_same_rows(
        job.read(),
        [
            ("<a>", 4, at_minute(1), at_minute(50)),
            later_sessions[0],
            ("<a>", 2, at_minute(995), at_minute(1000)),
        ],
    )


def test_hot_keys_are_pre_aggregated_before_shuffle(spark):
    df = spark.range(30_000, numPartitions=2).selectExpr(
        "if(id < 29999, 'hub', NULL) AS key", "id AS n"
    )
    assert partial_deduplicate(df.select("key")).count() <= 5
    sums_df = compute_partial_sums(df, "n")
    versions_df = prune_old_versions(df, ["key"], ["n"])
    assert sums_df.count() <= 5 and versions_df.count() <= 5
    assert_same_rows(sums_df.groupBy("key").sum(), df.groupBy("key").sum())
    assert_same_rows(versions_df.groupBy("key").max(), df.groupBy("key").max())
