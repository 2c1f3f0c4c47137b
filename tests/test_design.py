"""Partition design tests, from graph profile to fragments, on a five-class chain with hand-computed results."""

import pytest

from tests.brute_force import TYPE
from tests.helpers import collect_rows, table
from tests.made_up_data import (
    CHAIN_TRIPLES,
    CHAIN_SCHEMA,
    iri,
    link_triple,
    type_triple,
)
from tripleshard.operators.fragments import index_classes, single_homes
from tripleshard.operators.importance import with_closeness
from tripleshard.operators.instance_graph import InstanceGraph
from tripleshard.operators.routing import partition_sizes, place
from tripleshard.plans.design import PartitionDesign, Mode
from tripleshard.plans.profile import GraphProfile


def simplify_rows(df):
    """Collect rows into a sorted list, shortening class IRIs to one letter and rounding floats to six decimals."""

    def simplify_value(value):
        return (
            round(value, 6)
            if isinstance(value, float)
            else value[-2] if isinstance(value, str) else value
        )

    return sorted(tuple(map(simplify_value, row)) for row in collect_rows(df))


def classes_by_partition(index):
    pairs = simplify_rows(index.select("partition_id", "cls"))
    return [
        "".join(cls for n, cls in pairs if n == partition)
        for partition in sorted({n for n, _ in pairs})
    ]


def compute_profile(spark, triples, schema):
    return GraphProfile.compute(
        InstanceGraph(table(spark, triples)), table(spark, schema), with_link_count=True
    )


@pytest.fixture(scope="module")
def chain(spark):
    return PartitionDesign(compute_profile(spark, CHAIN_TRIPLES, CHAIN_SCHEMA), 2)


def test_class_metrics(chain):
    assert simplify_rows(chain.profile.class_metrics.df) == [
        ("A", 1, 1, 0, 0),
        ("B", 5, 5, 0.5, 1.75),
        ("C", 1, 1, 0.666667, 1),
        ("D", 4, 4, 0.5, 1.5),
        ("E", 2, 2, 0, 0.25),
    ]
    assert simplify_rows(chain.centroids.df) == [(0, "B", 1.75), (1, "D", 1.5)]
    assert (
        chain.profile.n_vertices,
        chain.profile.n_links,
        chain.profile.schema_instances(),
    ) == (5, 18, 13)


def test_closeness(chain):
    edges = with_closeness(
        chain.profile.schema_edges.df, chain.profile.link_statistics.df, 5
    )
    assert simplify_rows(edges.select("src", "closeness")) == [
        ("A", 2.2),
        ("B", 1.4),
        ("C", 2.2),
        ("D", 1.7),
    ]


def test_dependence(chain):
    assert simplify_rows(
        chain.dependence.df.select("centroid", "cls", "cost", "hops", "dependence")
    ) == [
        ("B", "A", 0, 1, 1),
        ("B", "C", 0.714286, 1, 0.634551),
        ("B", "E", 1.543163, 3, 0.023386),
        ("D", "A", 1.704545, 3, 0),
        ("D", "C", 0.454545, 1, 0.639535),
        ("D", "E", 0.147059, 1, 0.796854),
    ]


@pytest.mark.parametrize(
    ("mode", "classes", "sizes"),
    [
        ("locality", ["ABC", "BCDE"], [(0, 21), (1, 30)]),
        ("balanced", ["ABC", "DE"], [(0, 21), (1, 14)]),
    ],
)
def test_fragments_and_sizes(spark, chain, mode, classes, sizes, either_join):
    index = index_classes(chain.fragments(mode))
    assert classes_by_partition(index) == classes
    assert (
        simplify_rows(
            partition_sizes(place(InstanceGraph(table(spark, CHAIN_TRIPLES)), index))
        )
        == sizes
    )


def test_single_homes_assigns_centroid_to_its_own_partition(chain):
    index = index_classes(chain.fragments(Mode.LOCALITY))
    assert classes_by_partition(single_homes(index, chain.centroids)) == ["ABC", "DE"]
    three_partition_design = PartitionDesign(chain.profile, 3)
    index = index_classes(three_partition_design.fragments(Mode.LOCALITY))
    assert classes_by_partition(
        single_homes(index, three_partition_design.centroids)
    ) == ["AB", "DE", "C"]


def test_capacity_bound_is_exclusive(chain):
    """With the default capacity of 13, adding E would bring the first partition to exactly 13."""
    assert simplify_rows(chain.balanced_assignment()) == [
        ("A", 0, 1),
        ("C", 0, 1),
        ("E", 1, 1),
    ]
    assert simplify_rows(chain.balanced_assignment(capacity=10)) == [
        ("A", 0, 1),
        ("C", 0, 1),
        ("E", 0, 1),
    ]


def test_zero_capacity_grows_until_classes_are_assigned(chain):
    assert simplify_rows(chain.balanced_assignment(capacity=0)) == [
        ("A", 0, 1),
        ("C", 0, 7),
        ("E", 1, 1),
    ]


def test_excluded_class_can_still_appear_on_path(chain):
    assignment = chain.balanced_assignment(capacity=10, exclude=[iri("C")])
    assert simplify_rows(assignment) == [("A", 0, 1), ("E", 0, 1)]
    assert classes_by_partition(
        index_classes(chain.balanced_fragments(assignment))
    ) == ["ABCDE"]


def test_centroids_keep_incident_edges_when_all_classes_are_centroids(chain):
    design = PartitionDesign(chain.profile, 9)
    assert design.dependence.rows == 0
    assert classes_by_partition(index_classes(design.fragments("locality"))) == [
        "ABC",
        "CDE",
        "BCD",
        "DE",
        "AB",
    ]
    assert design.fragments("balanced").isEmpty()


def test_component_without_centroid_is_excluded(spark):
    triples = [
        *CHAIN_TRIPLES,
        type_triple("x", "X"),
        type_triple("y", "Y"),
        link_triple("x", "y"),
    ]
    design = PartitionDesign(
        compute_profile(spark, triples, [*CHAIN_SCHEMA, link_triple("X", "Y")]), 2
    )
    for mode in Mode:
        assert set(
            "".join(classes_by_partition(index_classes(design.fragments(mode))))
        ) == set("ABCDE")


def test_equal_scores_normalize_to_zero_despite_floating_point_error(spark):
    ring_schema = [
        link_triple(n, (n + step) % 23) for n in range(23) for step in (1, 5)
    ]
    design = PartitionDesign(
        compute_profile(spark, [(iri("x"), TYPE, iri("elsewhere"))], ring_schema), 3
    )
    assert collect_rows(design.centroids.df) == [
        (0, iri(0), 0),
        (1, iri(10), 0),
        (2, iri(11), 0),
    ]


@pytest.mark.parametrize("k", [0, -1, None, 2.5, True])
def test_k_must_be_positive_integer(chain, k):
    with pytest.raises(ValueError, match="k must"):
        PartitionDesign(chain.profile, k)
