"""Tests for sliding window aggregations against a pure Python reference."""

import random

import pytest
from pyspark.sql import functions as F

from tests.brute_force import group_by_key
from tests.helpers import assert_same_rows, configured, table
from tripleshard.execution.settings import HOT_KEY_ROWS
from tripleshard.operators.frames import find_peak_totals, compute_rolling_totals

AMOUNTS_SCHEMA = "key string, at int, total int"


@pytest.mark.parametrize("span", [1, 7, 10**12])
def test_rolling_totals_and_peaks_with_nulls_duplicates_and_skew(
    spark, either_join, span
):
    rng = random.Random(1)
    keys = ["hot"] * 6 + ["a", "", None]
    times = [None, *range(-40, 90)]
    rows = [
        (rng.choice(keys), rng.choice(times), rng.choice([None, -2, 0, 1, 1, 5]))
        for _ in range(400)
    ]
    rows += rows[:30]
    events_by_key = group_by_key(
        (key, (at, amount or 0)) for key, at, amount in rows if at is not None
    )
    expected = {
        (key, end, sum(amount for at, amount in events if end - span < at <= end))
        for key, events in events_by_key.items()
        for end, _ in events
    }
    totals = compute_rolling_totals(
        table(spark, rows, AMOUNTS_SCHEMA).repartition(3),
        ["key"],
        at="at",
        span=span,
        amount="total",
    )
    assert_same_rows(totals, expected)
    groups = group_by_key((row[0], row) for row in expected).values()
    assert_same_rows(
        find_peak_totals(totals, ["key"]),
        [min(group, key=lambda row: (-row[2], row[1])) for group in groups],
    )


def test_single_key_windows_are_spread_across_tasks(spark):
    with configured(
        spark,
        {
            HOT_KEY_ROWS.key: 1000,
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        },
    ):
        totals = compute_rolling_totals(spark.range(60_000), [], at="id", span=25_000)
        mismatch_count = F.expr("count_if(total != least(at + 1, 25000))")
        task_stats = (
            totals.groupBy(F.spark_partition_id())
            .agg(F.count("*"), mismatch_count)
            .collect()
        )
    assert sum(row[1] for row in task_stats) == 60_000
    assert all(
        n_rows < 30_000 and not n_mismatches for _, n_rows, n_mismatches in task_stats
    )


def test_accepts_empty_input_and_rejects_zero_span(spark):
    empty_df = table(spark, [], AMOUNTS_SCHEMA)
    assert find_peak_totals(
        compute_rolling_totals(empty_df, ["key"], at="at", span=5), ["key"]
    ).isEmpty()
    with pytest.raises(ValueError, match="at least 1"):
        compute_rolling_totals(empty_df, ["key"], at="at", span=0)
