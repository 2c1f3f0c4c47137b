"""Tests for class inheritance over subclass edges with multiple parents, shortcut edges and cycles."""

from tests.helpers import assert_same_rows, table
from tests.made_up_data import iri, link_triple, type_triple
from tripleshard.operators.inheritance import (
    add_inferred_type_triples,
    with_superclasses,
)
from tripleshard.operators.instance_graph import InstanceGraph
from tripleshard.operators.schema_graph import extract_edges


def test_superclasses_are_inferred_once_with_minimum_hop_count(spark, either_method):
    subclass_triples = [
        link_triple(a, b, "below")
        for a, b in ("AB", "BC", "CD", "AD", "DB", "CC", "ZA")
    ]
    schema = extract_edges(table(spark, [*subclass_triples, link_triple("A", "Other")]))
    graph = InstanceGraph(
        table(
            spark,
            [
                type_triple(1, "A"),
                type_triple(2, "A"),
                type_triple(2, "C"),
                type_triple(2, "C"),
                type_triple(3, "X"),
            ],
        )
    )
    hops = {
        1: {"A": 0, "B": 1, "C": 2, "D": 1},
        2: {"A": 0, "B": 1, "C": 0, "D": 1},
        3: {"X": 0},
    }
    expected = [
        (iri(entity), iri(cls), n) for entity in hops for cls, n in hops[entity].items()
    ]

    classes_df = with_superclasses(graph, schema, iri("below"))
    assert_same_rows(classes_df, expected)
    rerun_df = with_superclasses(
        InstanceGraph(add_inferred_type_triples(graph, classes_df)),
        schema,
        iri("below"),
    )
    assert_same_rows(rerun_df, [(uri, cls, 0) for uri, cls, _ in expected])
