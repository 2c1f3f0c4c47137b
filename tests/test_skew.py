"""Skew tests on graphs with a hub node that has too many walks through it to enumerate."""

import random

import pytest
from pyspark.sql import functions as F

from tests.brute_force import group_by_key
from tests.helpers import assert_same_rows, collect_rows, table
from tests.made_up_data import iri, link_triple, type_triple
from tripleshard.execution.scratch import materialize
from tripleshard.operators import walks
from tripleshard.operators.instance_graph import InstanceGraph
from tripleshard.operators.plan_comparison import PlanComparison
from tripleshard.operators.routing import RoutingStats, TripleRouter
from tripleshard.plans.patterns import match_stars
from tripleshard.sources.store import PartitionStore

FAN_OUT = 100_000
STEP_SCHEMA = "pattern_id bigint, s string, o string, last boolean"


def step(spark, edge_exprs, is_last):
    edges = spark.range(FAN_OUT).selectExpr(
        f"stack({len(edge_exprs)}, {', '.join(edge_exprs)}) AS (s, o)"
    )
    return edges.withColumns({"pattern_id": F.lit(1), "last": F.lit(is_last)})


def test_counts_ten_billion_two_hop_walks(spark):
    links = spark.range(FAN_OUT).selectExpr(
        f"stack(2, 'in' || id, 'p', '{iri('hub')}', '{iri('hub')}', 'p', 'out' || id)"
    )
    graph = InstanceGraph(table(spark, [type_triple("hub", "H")]).union(links))
    index = table(
        spark,
        [("a", iri("H"), 1), ("b", iri("X"), 1)],
        "plan_name string, cls string, partition_id long",
    )
    assert_same_rows(
        PlanComparison(graph, index).walk_locality(),
        [("a", FAN_OUT**2, FAN_OUT**2, 1.0), ("b", FAN_OUT**2, 0, 0.0)],
    )


@pytest.mark.parametrize(("subject", "copied"), [("'s' || id", False), ("'s'", True)])
def test_routing_stats_detect_hot_keys_and_distinguish_duplicates_from_distinct_links(
    spark, subject, copied
):
    triples = spark.range(2 * FAN_OUT).selectExpr(
        f"stack(2, {subject}, 'p', 'hub', 'busy', 'p', '\"' || id) AS (s, p, o)"
    )
    stats = RoutingStats(
        InstanceGraph(triples),
        materialize(table(spark, [], "cls string, partition_id long")),
    )
    entities = table(spark, [("hub",), ("busy",), ("s1",)], "uri string")
    for hot_keys, expected_uri in [(stats.hubs, "hub"), (stats.busy_subjects, "busy")]:
        assert collect_rows(hot_keys.mark(entities, ["uri"]).dropna()) == [
            (expected_uri, 16)
        ]
    assert (stats.hubs.has_hot_rows, stats.busy_subjects.has_hot_rows) == (
        copied,
        False,
    )


def test_chains_through_a_hub_share_its_ends(spark):
    """Each subject reaches all of the hub's endpoints, one of them twice, plus one endpoint unique to that subject."""
    first_hop = step(spark, ["'s' || id, 'hub'", "'s' || id, 'm' || id"], False)
    second_hop = step(
        spark,
        ["'hub', 'e' || id", "'m' || id, 'e' || id", "'m' || id, 'own' || id"],
        True,
    )
    counts = (
        walks.count_walks([first_hop, second_hop]).groupBy("n_walks", "n_ends").count()
    )
    assert collect_rows(counts) == [(FAN_OUT + 2, FAN_OUT + 1, FAN_OUT)]


def test_hub_endpoints_are_not_duplicated_per_token_set(spark, monkeypatch):
    """Same as above, but each subject's intermediate node is also a token, so every subject has a distinct token set."""
    monkeypatch.setattr(walks, "_MOST_INLINE_ITEMS", 1)
    test_chains_through_a_hub_share_its_ends(spark)


def test_multiple_shared_hubs_are_resolved_once(spark, monkeypatch):
    """Each subject reaches two hubs that share half of their endpoints, plus one token unique to that subject."""
    monkeypatch.setattr(walks, "_MOST_INLINE_ITEMS", 1)
    first_hop = step(
        spark,
        ["'s' || id, 'hub'", "'s' || id, 'other hub'", "'s' || id, 'm' || id"],
        False,
    )
    hub_edge_exprs = ["'hub', 'e' || id", f"'other hub', 'e' || (id + {FAN_OUT // 2})"]
    second_hop = step(
        spark,
        [
            *hub_edge_exprs,
            f"'m' || id, 'e' || (id + {FAN_OUT // 2})",
            "'m' || id, 'own' || id",
        ],
        True,
    )
    counts = (
        walks.count_walks([first_hop, second_hop]).groupBy("n_walks", "n_ends").count()
    )
    assert collect_rows(counts) == [(2 * FAN_OUT + 2, FAN_OUT * 3 // 2 + 1, FAN_OUT)]


def test_walk_counts_with_nested_tokens_match_brute_force(
    spark, monkeypatch, either_join
):
    monkeypatch.setattr(walks, "_MOST_INLINE_ITEMS", 2)
    rng = random.Random(5)
    pattern_lengths = {1: 3, 2: 2, 3: 1}
    steps = [
        {
            (pid, *rng.choices("abcdefghijkl", k=2), hop == pattern_lengths[pid] - 1)
            for pid in [1, 2, 3][: 3 - hop] * 28
        }
        for hop in range(3)
    ]
    endpoints = group_by_key(((pid, s), o) for pid, s, o, _ in steps[0])
    for step_index in (1, 2):
        successors = group_by_key(((pid, s), o) for pid, s, o, _ in steps[step_index])
        for (pid, s), terms in endpoints.items():
            endpoints[pid, s] = (
                [o for term in terms for o in successors[pid, term]]
                if step_index < pattern_lengths[pid]
                else terms
            )
    expected = [
        (*start, len(terms), len(set(terms)))
        for start, terms in endpoints.items()
        if terms
    ]
    assert_same_rows(
        walks.count_walks([table(spark, rows, STEP_SCHEMA) for rows in steps]), expected
    )


def test_star_match_count_is_null_on_bigint_overflow(spark, tmp_path):
    triples = [
        type_triple("hub", "H"),
        *(link_triple("hub", n, f"p{arm}") for arm in range(7) for n in range(600)),
    ]
    store = PartitionStore(spark, str(tmp_path))
    index = table(spark, [(iri("H"), 0)], "cls string, partition_id long")
    store.write(TripleRouter(InstanceGraph(table(spark, triples)), index))
    star_patterns = [
        (n, iri("H"), [iri(f"p{arm}") for arm in range(n)]) for n in (6, 7)
    ]
    matches = match_stars(
        store,
        table(
            spark,
            star_patterns,
            "pattern_id long, cls string, predicates array<string>",
        ),
    )
    assert_same_rows(matches, [(6, iri("hub"), 600**6), (7, iri("hub"), None)])
