"""Check the single-task and distributed implementations of each graph algorithm against brute force."""

import random

import pytest

from tests import brute_force as brute
from tests.helpers import (
    NO_BROADCAST_CONF,
    assert_same_rows,
    configured,
    collect_rows,
    table,
    work_done,
)
from tests.made_up_data import iri, link_triple, type_triple
from tripleshard.operators import balancing, centrality, components, nearest, paths
from tripleshard.operators.instance_graph import InstanceGraph
from tripleshard.operators.schema_graph import EDGE_SCHEMA


def find_paths(spark, weights, sources):
    edges = table(
        spark,
        [(*edge, weight) for edge, weight in weights.items()],
        f"{EDGE_SCHEMA}, weight double",
    )
    return paths.find_least_cost_paths(
        edges, table(spark, zip(sources), "source string")
    )


def generate_edges(seed, n_vertices, n_edges):
    rng = random.Random(seed)
    return [
        (
            str(rng.randrange(n_vertices)),
            rng.choice("pq"),
            str(rng.randrange(n_vertices)),
        )
        for _ in range(n_edges)
    ]


@pytest.mark.parametrize(
    "task_bytes", [1 << 20, 1000], ids=["all_in_tasks", "largest_by_joins"]
)
def test_betweenness_per_graph(spark, task_bytes, monkeypatch):
    monkeypatch.setattr(centrality, "_JOIN_CELLS", 1 << 10)
    graphs = {
        "dense": generate_edges(1, 40, 130),
        "sparse": generate_edges(2, 12, 9),
        "loop": [("0", "p", "0")],
        "pair": [("0", "p", "1"), ("1", "q", "0")],
    }
    edges = table(
        spark,
        [(name, *edge) for name in graphs for edge in graphs[name]],
        f"name string, {EDGE_SCHEMA}",
    )
    with configured(spark, {"spark.tripleshard.taskBytes": task_bytes}):
        scores = centrality.compute_betweenness_per_graph(edges, "name")
    assert_same_rows(
        scores,
        [
            (name, *score)
            for name in graphs
            for score in brute.betweenness(graphs[name]).items()
        ],
    )


def test_betweenness_sums_across_source_batches(spark):
    edges = generate_edges(3, 400, 1600)
    assert_same_rows(
        centrality.compute_betweenness(table(spark, edges, EDGE_SCHEMA)),
        brute.betweenness(edges).items(),
    )


def test_paths_break_ties_by_hops_then_edges(spark, either_method):
    rng = random.Random(4)
    weights = {
        edge: rng.choice([0.0, 0.1, 0.2, 0.3]) for edge in generate_edges(4, 12, 50)
    }
    sources = ["0", "5", "5", "nowhere"]
    expected = [
        (s, t, *best)
        for s in set(sources)
        for t, best in brute.find_shortest_paths(weights, s).items()
    ]
    assert_same_rows(find_paths(spark, weights, sources), expected)


def test_prefix_with_higher_rounded_cost_can_extend_to_best_path(spark, either_method):
    weights = {
        ("s", "p", "m"): 0.6e-9,
        ("s", "p", "x"): 0.4e-9,
        ("x", "p", "m"): 0.0,
        ("m", "p", "t"): 0.5e-9,
    }
    hops = dict(
        collect_rows(find_paths(spark, weights, ["s"]).select("target", "hops"))
    )
    assert hops == {"s": 0, "x": 1, "m": 2, "t": 2}


def test_path_cost_rounds_half_up(spark, either_method):
    weights = {
        ("s", "p", "t"): 0.0009765625,
        ("s", "p", "m"): 0.000976562,
        ("m", "p", "t"): 0.0,
    }
    assert dict(
        collect_rows(find_paths(spark, weights, ["s"]).select("target", "hops"))
    ) == {"s": 0, "m": 1, "t": 2}


def test_multi_source_paths_shuffle_edges_once_per_task(spark):
    weights = {
        (f"v{n}", f"p{label}", f"v{n ^ 1}"): 1.0
        for n in range(2000)
        for label in range(5)
    }
    with work_done(spark) as metrics:
        paths_df = find_paths(spark, weights, [f"v{n}" for n in range(2000)])
        partition_ids = collect_rows(paths_df.selectExpr("spark_partition_id()"))
    assert len(partition_ids) == 4000 and 1 < len(set(partition_ids)) <= 16
    assert metrics["rows_shuffled"] == len(set(partition_ids)) * len(weights) + 2000


def test_paths_have_no_hop_limit(spark, either_method):
    weights = {(f"{n:02}", "p", f"{n + 1:02}"): 1 / 3 for n in range(32)}
    expected = [
        ("00", target, *best)
        for target, best in brute.find_shortest_paths(weights, "00").items()
    ]
    assert_same_rows(find_paths(spark, weights, ["00"]), expected)


@pytest.mark.parametrize(("seed", "threshold"), [(1, 14), (2, 0)])
def test_fill_partitions_matches_sequential_assignment(
    spark, seed, threshold, either_method, monkeypatch
):
    monkeypatch.setattr(balancing, "_RANK_BLOCK_BITS", 2)
    rng = random.Random(seed)
    classes = list("abcdefghi")
    class_sizes = {cls: rng.choice([0, 0, 1, 3, 9]) for cls in classes} | {"0": 2}
    rankings = {
        n: [(cls, {str(n), rng.choice(classes), cls}) for cls in rng.sample(classes, 7)]
        for n in (0, 1)
    }
    rows = [
        (n, str(n), rank, cls, [("", "", vertex) for vertex in vertices - {str(n)}])
        for n in rankings
        for rank, (cls, vertices) in enumerate(rankings[n], start=1)
    ]
    candidates = table(
        spark,
        rows,
        f"partition_id long, centroid string, rank int, cls string, path {paths.PATH_TYPE}",
    )
    counts = table(spark, class_sizes.items(), "cls string, n_instances long")
    expected = brute.assign_partitions(rankings, class_sizes, threshold, 2)[0]
    assert_same_rows(
        balancing.fill_partitions(candidates, counts, threshold, 2),
        [(cls, *assignment) for cls, assignment in expected.items()],
    )


def test_connected_components_of_chain_star_and_isolated_vertices(spark, either_method):
    triples = [link_triple(n, n + 1) for n in range(60)] + [
        link_triple("hub", f"leaf{n}") for n in range(30)
    ]
    triples += [
        link_triple("loop", "loop"),
        type_triple("alone", "C"),
        type_triple("hub", "C"),
    ]
    components_df = components.find_connected_components(
        InstanceGraph(table(spark, triples))
    )
    assert_same_rows(components_df, brute.Graph(triples).components())


@pytest.mark.parametrize("cheap", [0.1, 1 / 30], ids=["coarse_weights", "fine_weights"])
def test_landmark_routes_prefer_lower_cost_over_fewer_hops(spark, cheap):
    triples = [link_triple(f"n{n}", "goal", "dear") for n in range(60)] + [
        link_triple("n0", "goal", "cheap")
    ]
    triples += [link_triple(f"n{n + 1}", f"n{n}", "cheap") for n in range(3)]
    triples += [
        link_triple("n3", "z", "free"),
        link_triple("z", "n3", "free"),
        link_triple("far", "goal", "unpriced"),
    ]
    costs = [(iri("dear"), 5.0), (iri("cheap"), cheap), (iri("free"), 0.0)]
    with configured(spark, NO_BROADCAST_CONF):
        routes = nearest.find_routes_to_landmarks(
            InstanceGraph(table(spark, triples)),
            table(spark, costs, "p string, weight double"),
            table(spark, [(iri("goal"),)], "uri string"),
        )
        assert_same_rows(
            routes, brute.Graph(triples).landmark_routes(costs, [iri("goal")])
        )


def test_sampling_every_source_gives_exact_betweenness(spark, either_join):
    triples = generate_edges(6, 20, 60)
    scores = centrality.estimate_betweenness(InstanceGraph(table(spark, triples)), 99)
    assert_same_rows(scores, brute.betweenness(triples).items())
