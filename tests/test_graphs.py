"""Tests for the schema graph, the instance graph and their statistics, using three people, one with two classes."""

import pytest

from tests.brute_force import TYPE
from tests.helpers import assert_same_rows, collect_rows, table
from tripleshard.operators import property_graph, schema_graph, statistics
from tripleshard.operators.importance import choose_centroids, score_classes
from tripleshard.operators.instance_graph import InstanceGraph, StagedGraph
from tripleshard.sources.graph_tables import INSTANCE_GRAPH, SCHEMA_GRAPH

TYPE_TRIPLES = [("<Ada>", TYPE, "<Person>"), ("<Ada>", TYPE, "<Glass Blower>")]
LINK_TRIPLES = [
    ("<Ada>", "<knows>", "<Bo>"),
    ("<Ada>", "<knows>", "<Cy>"),
    ("<Bo>", "<teaches>", "<Cy>"),
]


@pytest.fixture
def people(spark):
    return table(spark, TYPE_TRIPLES + LINK_TRIPLES)


def test_schema_graph_maps_terms_to_vertices_and_triples_to_edges(
    spark, people, tmp_path
):
    edges = schema_graph.extract_edges(people.union(people))
    vertices = schema_graph.assign_vertex_ids(edges)
    assert sorted(row.id for row in vertices.df.collect()) == [0, 1, 2, 3, 4]
    for _ in range(2):
        SCHEMA_GRAPH.write(
            vertices.df, schema_graph.encode_edges(edges, vertices), str(tmp_path)
        )
    reloaded = property_graph.decode_edges(*SCHEMA_GRAPH.read(spark, str(tmp_path)))
    assert_same_rows(
        reloaded.select("src", "p", "dst", "weight"),
        [(*triple, 0.0) for triple in TYPE_TRIPLES + LINK_TRIPLES],
    )


@pytest.mark.parametrize("build", [InstanceGraph, StagedGraph])
def test_instance_graph_treats_classes_as_attributes_not_vertices(people, build):
    graph = build(people)
    expected = [
        ("<Ada>", ["<Glass Blower>", "<Person>"], []),
        ("<Bo>", [], []),
        ("<Cy>", [], []),
    ]
    assert_same_rows(
        property_graph.build_property_vertices(graph).df.drop("id"), expected
    )
    assert_same_rows(
        property_graph.build_property_edges(graph).select("src", "p", "dst"),
        LINK_TRIPLES,
    )
    assert_same_rows(
        statistics.compute_class_sizes(graph),
        [("<Person>", 1, 1), ("<Glass Blower>", 1, 1)],
    )


def test_instance_graph_round_trip_deduplicates_links_but_not_attributes(
    spark, tmp_path, either_join
):
    attributes = [*TYPE_TRIPLES, ("<Cy>", "<age>", '"7"'), ("<Di>", "<age>", '"7"')] * 2
    graph = InstanceGraph(table(spark, attributes + LINK_TRIPLES * 9))
    vertices = property_graph.build_property_vertices(graph)
    INSTANCE_GRAPH.write(
        vertices.df, property_graph.build_property_edges(graph, vertices), str(tmp_path)
    )
    reloaded = INSTANCE_GRAPH.read(spark, str(tmp_path))
    assert_same_rows(
        property_graph.flatten_property_graph(*reloaded), attributes + LINK_TRIPLES
    )


def test_duplicate_types_multiply_link_counts_but_not_object_counts(spark, either_join):
    graph = InstanceGraph(
        table(
            spark,
            [TYPE_TRIPLES[0], *LINK_TRIPLES, ("<Bo>", TYPE, "<K>")] * 2
            + [("<Cy>", TYPE, "<K>")],
        )
    )
    expected = [("<Person>", "<knows>", "<K>", 6, 2), ("<K>", "<teaches>", "<K>", 2, 1)]
    assert_same_rows(statistics.compute_link_statistics(graph), expected)
    assert_same_rows(statistics.estimate_link_statistics(graph), expected)


def test_importance_is_computed_for_schema_vertices_only(spark):
    betweenness = table(
        spark,
        [("<A>", 0.8), ("<B>", 0.4), ("<C>", 0.4)],
        "cls string, betweenness double",
    )
    sizes = table(
        spark,
        [("<A>", 1, 1), ("<B>", 2, 2), ("<Z>", 9, 9)],
        "cls string, n_instances long, frequency long",
    )
    scores = score_classes(betweenness, sizes).df
    assert dict(collect_rows(scores.select("cls", "importance"))) == {
        "<A>": 1.5,
        "<B>": 1.0,
        "<C>": 0.0,
        "<Z>": None,
    }
    assert choose_centroids(scores, 2).rows == 0
    assert_same_rows(
        choose_centroids(scores, 9, "").df,
        [(0, "<A>", 1.5), (1, "<B>", 1.0), (2, "<C>", 0.0)],
    )
