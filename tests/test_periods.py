"""Tests for window functions over range-sliced keys and for period operators, checked against plain Python."""

import random
from itertools import accumulate, groupby

import pytest
from pyspark.sql import functions as F

from tests.brute_force import group_by_key
from tests.helpers import assert_same_rows, configured, get_executed_plan, table
from tripleshard.execution.settings import HOT_KEY_ROWS
from tripleshard.execution.windows import (
    Ordering,
    lead_non_null,
    lag_non_null,
    running_total,
)
from tripleshard.operators import periods
from tripleshard.operators.periods import (
    as_of_join,
    merge_periods,
    overlap_join,
    build_periods,
)

PERIODS_SCHEMA = "key string, valid_from int, valid_to int"
EARLIEST, LATEST = -1, 1000


@pytest.fixture(params=[{}, {HOT_KEY_ROWS.key: 8}], ids=["whole_keys", "sliced"])
def either_window(spark, request):
    with configured(spark, request.param):
        yield


def random_skewed_key(rng):
    return rng.choice(["hot"] * 6 + ["a", "b", "", None])


def generate_periods(seed, count):
    rng = random.Random(seed)
    for _ in range(count):
        start = rng.choice([rng.randrange(900), rng.randrange(400, 410)])
        bounds = start, start + rng.choice([0, 1, 1, 2, 5, 40])
        yield random_skewed_key(rng), *(
            None if rng.random() < 0.02 else bound for bound in bounds
        )


def period_to_instants(start, end):
    return set(
        range(EARLIEST if start is None else start, LATEST if end is None else end)
    )


def instants_to_periods(instants):
    for _, run in groupby(
        enumerate(sorted(instants)), key=lambda pair: pair[1] - pair[0]
    ):
        run = [instant for _, instant in run]
        yield None if run[0] == EARLIEST else run[0], (
            None if run[-1] == LATEST - 1 else run[-1] + 1
        )


@pytest.mark.parametrize("keys", [["key"], []], ids=["by_key", "one_group"])
def test_running_total_lag_and_lead_span_slice_boundaries(spark, either_join, keys):
    rng, times = random.Random(1), [None, *range(600)]
    rows = [
        (
            random_skewed_key(rng),
            at,
            rng.randrange(9) if at is None or at % 200 < 60 else None,
        )
        for at in times
    ]
    expected = []
    for group in group_by_key((row[: len(keys)], row) for row in rows).values():
        values = [value for *_, value in group]
        for n, (row, total) in enumerate(
            zip(group, accumulate(value or 0 for value in values))
        ):
            frames = (reversed(values[:n]), values[n + 1 :])
            expected.append(
                (
                    *row,
                    total,
                    *(
                        next((v for v in frame if v is not None), None)
                        for frame in frames
                    ),
                )
            )
    input_df = table(
        spark, rng.sample(rows, len(rows)), "key string, at int, value int"
    ).repartition(3)
    window_functions = {
        "total": running_total("value"),
        "before": lag_non_null("value"),
        "after": lead_non_null("value"),
    }
    assert_same_rows(
        Ordering(keys, ["at"]).sliced_for(input_df).apply(input_df, **window_functions),
        expected,
    )


def test_hot_key_is_distributed_across_tasks(spark):
    df = spark.range(60_000).selectExpr("if(id % 10 = 0, id, 1) AS key", "id AS at")
    with configured(
        spark,
        {
            HOT_KEY_ROWS.key: 1000,
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        },
    ):
        numbered_df = (
            Ordering(["key"], ["at"]).sliced_for(df).apply(df, n=running_total("1"))
        )
        task_stats = (
            numbered_df.groupBy(F.spark_partition_id())
            .agg(F.count("n"), F.max("n"))
            .collect()
        )
    assert (
        max(row[1] for row in task_stats) < 30_000
        and max(row[2] for row in task_stats) == 54_000
    )


def test_builds_periods_from_change_points(spark, either_window):
    rng = random.Random(2)
    points = [
        (random_skewed_key(rng), at, rng.random() < 0.5) for at in [None, *range(300)]
    ]
    expected = []
    for key, changes in group_by_key(
        (key, (at, present)) for key, at, present in points
    ).items():
        spans = zip(changes, [at for at, _ in changes[1:]] + [None])
        instants = set().union(
            *(
                period_to_instants(start, end)
                for (start, present), end in spans
                if present
            )
        )
        expected += [
            (key, version, *period)
            for version, period in enumerate(instants_to_periods(instants), start=1)
        ]
    assert_same_rows(
        build_periods(
            table(spark, points, "key string, at int, present boolean"), ["key"]
        ),
        expected,
    )


def test_merge_handles_overlapping_adjacent_duplicate_and_empty_periods(
    spark, either_window
):
    rows = [
        row for row in generate_periods(3, 300) if row[0] != "hot" or None not in row
    ] * 2
    instants_by_key = group_by_key(
        (key, period_to_instants(start, end)) for key, start, end in rows
    )
    expected = [
        (key, *period)
        for key, instant_sets in instants_by_key.items()
        for period in instants_to_periods(set().union(*instant_sets))
    ]
    assert len(expected) > 20
    assert_same_rows(
        merge_periods(table(spark, rows, PERIODS_SCHEMA), ["key"]), expected
    )


@pytest.mark.parametrize("inclusive", [True, False])
def test_as_of_join_returns_version_valid_at_row_time(spark, either_window, inclusive):
    rng = random.Random(4)
    times = [None, *range(60)]
    versions = {
        (random_skewed_key(rng), rng.choice(times)): rng.choice([None, 1, 2, 3])
        for _ in range(40)
    }
    rows = (
        [(random_skewed_key(rng), rng.choice(times)) for _ in range(300)]
        + [("hot", 30)] * 100
        + [("unknown", 5)]
    )

    def sort_key(time):
        return EARLIEST if time is None else time

    def get_value_as_of(key, at):
        candidates = [
            since
            for version_key, since in versions
            if version_key == key and sort_key(since) < sort_key(at) + inclusive
        ]
        return (
            versions[key, max(candidates, key=sort_key)]
            if candidates and key is not None
            else None
        )

    versions_df = table(
        spark,
        [(*key, value) for key, value in versions.items()],
        "key string, since int, value int",
    )
    lookups_df = table(spark, rows, "key string, at int").repartition(4)
    joined_df = as_of_join(
        lookups_df, versions_df, ["key"], at="at", since="since", inclusive=inclusive
    )
    assert_same_rows(joined_df, [(*row, get_value_as_of(*row)) for row in rows])
    assert "NestedLoop" not in get_executed_plan(joined_df)


@pytest.mark.parametrize("n_periods", [0, 20, 300])
def test_overlap_join(spark, either_window, n_periods):
    left_rows = [
        (*row, n // 2)
        for n, row in enumerate([*generate_periods(5, 200), *[("hot", None, None)] * 2])
    ]
    right_rows = [(*row, n) for n, row in enumerate(generate_periods(6, n_periods))]
    expected = [
        (left_key, *period, left_value, right_value)
        for left_key, left_start, left_end, left_value in left_rows
        for right_key, right_start, right_end, right_value in right_rows
        if left_key == right_key and left_key is not None
        for period in instants_to_periods(
            period_to_instants(left_start, left_end)
            & period_to_instants(right_start, right_end)
        )
    ]
    joined_df = overlap_join(
        table(spark, left_rows, f"{PERIODS_SCHEMA}, a int"),
        table(spark, right_rows, f"{PERIODS_SCHEMA}, b int"),
        ["key"],
    )
    assert_same_rows(joined_df, expected)


def test_overlap_join_avoids_all_pairs_comparison_for_hot_key(spark, monkeypatch):
    # All periods except the last are tightly clustered, so equal-width bins would not separate them.
    skewed_df = spark.range(20_000).selectExpr(
        "'hub' AS key", "if(id < 19999, 3 * id, 1e15BD::bigint) AS valid_from"
    )
    skewed_df = skewed_df.withColumn("valid_to", F.col("valid_from") + 2)
    pair_counts = []
    original_join = periods._overlapping

    def count_and_join(left, right, keys, hot):
        pair_counts.append(left.select(keys).join(right.df.select(keys), keys).count())
        return original_join(left, right, keys, hot)

    monkeypatch.setattr(periods, "_overlapping", count_and_join)
    assert overlap_join(skewed_df, skewed_df, ["key"]).count() == 20_000
    assert sum(pair_counts) < 20 * 20_000
