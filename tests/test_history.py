"""Tests for the stored triple history and the placements derived from it, on a multi-day change feed."""

import random
from datetime import timedelta

import pytest

from tests import brute_force as brute
from tests.checking import check_result
from tests.expected import ExpectedResults
from tests.helpers import (
    NO_BROADCAST_CONF,
    assert_same_rows,
    configured,
    table,
    work_done,
)
from tests.made_up_data import (
    START_TIME,
    change_record,
    iri,
    link_triple,
    generate_edge_case_tables,
    type_triple,
    write_tables,
)
from tripleshard.operators.schema_evolution import compute_schema_periods
from tripleshard.queries import history
from tripleshard.sources.history import TripleHistory
from tripleshard.sources.tables import CHANGE_SCHEMA

MINUTES_PER_DAY = 24 * 60
QUERIES = [
    history.triple_history,
    history.route_lookups_as_of,
    history.partition_growth,
    history.schema_history,
    history.peak_lookup_load,
]


def timestamp_at_minute(minute):
    return START_TIME + timedelta(minutes=minute)


def write_multi_day_feed(data_dir, n_flickers):
    """Write the edge-case tables with changes and lookups around day boundaries.

    The feed includes an entity whose only link is alternately added and deleted, in ``n_flickers`` changes.
    """
    rng = random.Random(7)
    tables = generate_edge_case_tables(seed=2)
    minutes = [
        day * MINUTES_PER_DAY + offset
        for day in (-21_000, 0, 1, 2, 5)
        for offset in (-1, 0, 1, 600)
    ]
    unique_changes = {row[0]: row for row in tables["triple_changes"]}.values()
    changes = [
        change_record(row[0], row[1], row[2:5], rng.choice(minutes))
        for row in unique_changes
    ]
    changes += [
        change_record(
            1000 + n, ["add", "delete"][n % 2], link_triple("flicker", "e1"), 100 * n
        )
        for n in range(n_flickers)
    ]
    changes += [
        change_record(
            2000, "delete", link_triple("never", "there"), 9 * MINUTES_PER_DAY
        ),
        change_record(2001, "ADD", link_triple(1, 2), 11 * MINUTES_PER_DAY),
    ]
    lookup_uris = [uri for *_, uri in tables["entity_lookups"]] + [iri("flicker")] * 30
    tables["instance_triples"] += [
        type_triple("flicker", "Gone"),
        (iri("flicker"), iri("p0"), '"1"'),
    ]
    tables["triple_changes"] = changes + rng.choices(changes, k=30)
    tables["entity_lookups"] = [
        (n, timestamp_at_minute(rng.choice(minutes)), rng.choice(lookup_uris))
        for n in range(600)
    ]
    write_tables(data_dir, tables)
    return str(data_dir)


@pytest.mark.parametrize("query", QUERIES)
def test_dates_and_timestamps_use_utc(spark, tmp_path, query):
    data_dir = write_multi_day_feed(tmp_path, n_flickers=80)
    with configured(spark, {"spark.sql.session.timeZone": "Pacific/Auckland"}):
        result = query(spark, data_dir)
        result.write.parquet(f"{tmp_path}/result")
    check_result(
        query.__name__,
        spark.read.parquet(f"{tmp_path}/result"),
        ExpectedResults(data_dir),
    )


@pytest.mark.parametrize("query", QUERIES[1:])
def test_salted_joins_and_hot_key_splitting_preserve_results(spark, tmp_path, query):
    data_dir = write_multi_day_feed(tmp_path, n_flickers=20)
    with configured(spark, NO_BROADCAST_CONF):
        check_result(query.__name__, query(spark, data_dir), ExpectedResults(data_dir))


def test_partition_growth_on_sample_tables(spark, data_root):
    data_dir = f"{data_root}/sf0.001"
    check_result(
        "partition_growth",
        history.partition_growth(spark, data_dir),
        ExpectedResults(data_dir),
    )


def test_schema_edge_requires_link_and_both_type_periods_to_overlap(spark):
    predicate = link_triple(0, "hub")[1]
    hub_type_periods = [(10 * n, 10 * n + 5) for n in range(60)]
    rows = [
        (*triple, None, None)
        for n in range(200)
        for triple in (type_triple(n, "A"), link_triple(n, "hub"))
    ]
    rows += [(*type_triple("hub", "B"), *period) for period in hub_type_periods]
    # Each type period overlaps the link's period, but the two type periods are only adjacent to each other.
    rows += [
        (*link_triple("x", "y"), None, None),
        (*type_triple("x", "C"), None, 5),
        (*type_triple("y", "D"), 5, None),
    ]
    # One link's period starts exactly when the other's ends, so they merge into one schema period.
    rows += [(*type_triple(n, "E"), None, None) for n in "uv"] + [
        (*link_triple("u", "v"), 1, 4),
        (*link_triple("v", "u"), 4, None),
    ]
    expected = [
        (iri("A"), predicate, iri("B"), n, *period)
        for n, period in enumerate(hub_type_periods, start=1)
    ]
    periods = table(
        spark, rows, "s string, p string, o string, valid_from int, valid_to int"
    )
    assert_same_rows(
        compute_schema_periods(periods),
        [*expected, (iri("E"), predicate, iri("E"), 1, 1, None)],
    )


def test_point_in_time_snapshots_and_diffs(spark, tmp_path):
    rng = random.Random(8)
    triples = [link_triple(n, n + 1) for n in range(2000)]
    candidate_triples = [*triples[:10], *(link_triple("new", n) for n in range(10))]
    changes = [
        change_record(
            n,
            rng.choice(["add", "delete"]),
            rng.choice(candidate_triples),
            rng.randrange(6),
        )
        for n in range(80)
    ]
    triple_history = TripleHistory.write(
        table(spark, triples), table(spark, changes, CHANGE_SCHEMA), str(tmp_path)
    )
    snapshots = {
        n: brute.edited(
            triples, [row for row in changes if row[5] <= timestamp_at_minute(n)]
        )
        for n in (-1, 2, 2.5, 9)
    }
    for n, snapshot in snapshots.items():
        assert_same_rows(triple_history.at(timestamp_at_minute(n)), snapshot)
    with work_done(spark) as metrics:
        expected = [
            ("add" if triple in snapshots[9] else "delete", *triple)
            for triple in snapshots[2] ^ snapshots[9]
        ]
        assert_same_rows(
            triple_history.difference(timestamp_at_minute(2), timestamp_at_minute(9)),
            expected,
        )
    assert expected and metrics["rows_read"] < 100


def test_missing_history_raises_and_write_overwrites_existing(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="no complete history"):
        TripleHistory(spark, str(tmp_path)).periods()
    for changes in ([change_record(1, "add", link_triple(3, 4), 0)], []):
        triple_history = TripleHistory.write(
            table(spark, [link_triple(1, 2)]),
            table(spark, changes, CHANGE_SCHEMA),
            str(tmp_path),
        )
    assert_same_rows(triple_history.periods(), [(*link_triple(1, 2), 1, None, None)])
