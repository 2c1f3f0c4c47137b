"""The instance graph as a property graph, whose vertices have numeric IDs and arrays of classes and literals.

Each vertex is a single row, however many values its entity has. Profiling and routing do not use this representation.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripleshard.execution.joins import HotKeys, lookup_join
from tripleshard.execution.numbering import with_dense_ids
from tripleshard.execution.scratch import Measured, Table, materialize
from tripleshard.functions.terms import RDF_TYPE, TRIPLE_COLUMNS, is_type
from tripleshard.operators.instance_graph import (
    ENTITY_KEY,
    InstanceGraph,
    group_by_entity,
)

_ATTRIBUTE_COLUMNS = ["types", "literals"]


def build_property_vertices(graph: InstanceGraph) -> Measured:
    """Return (id, uri, types, literals) for every entity, with IDs from 0 to n - 1."""
    entities = _collect_attribute_lists(graph).join(graph.linked, ENTITY_KEY, "full")
    return with_dense_ids(
        entities.selectExpr(
            "uri",
            *(f"coalesce({name}, array()) AS {name}" for name in _ATTRIBUTE_COLUMNS),
        )
    )


def build_property_edges(
    graph: InstanceGraph, vertices: Table | None = None
) -> DataFrame:
    """Return the distinct links as (src, p, dst, src_id, dst_id), using IDs from ``vertices`` or generating new ones."""
    vertices = (
        with_dense_ids(graph.entities) if vertices is None else materialize(vertices)
    )
    links = graph.with_ends(vertices.select("uri", "id"))
    return links.selectExpr(
        "s AS src", "p", "o AS dst", "s_id AS src_id", "o_id AS dst_id"
    )


def get_links_with_attributes(graph: InstanceGraph) -> DataFrame:
    """Return each distinct link with the classes and literals of both endpoints, defaulting to empty arrays."""
    prefixes = {"s": "src", "o": "dst"}
    attribute_exprs = [
        f"coalesce({end}_{name}, array()) AS {prefixes[end]}_{name}"
        for name in _ATTRIBUTE_COLUMNS
        for end in prefixes
    ]
    links = graph.with_ends(
        _collect_attribute_lists(graph).select("uri", *_ATTRIBUTE_COLUMNS), "left"
    )
    return links.selectExpr("s AS src", "p", "o AS dst", *attribute_exprs)


def get_attribute_triples(graph: InstanceGraph) -> DataFrame:
    """Return the distinct type and literal triples of entities that have both a class and a link."""
    typed_entities = graph.types.selectExpr(
        "xxhash64(s) AS uri_hash", "s AS uri"
    ).distinct()
    subjects = typed_entities.join(
        graph.linked.hint("merge"), ENTITY_KEY, "semi"
    ).selectExpr("uri AS s")
    return lookup_join(
        graph.attributes, subjects, "s", "semi", hot=graph.busy_subjects, distinct=True
    )


def flatten_property_graph(vertices: DataFrame, edges: DataFrame) -> DataFrame:
    """Convert vertices from ``build_property_vertices`` and edges (src_id, p, dst_id) back to triples."""
    types = vertices.select("uri", F.lit(RDF_TYPE), F.explode("types"))
    literals = vertices.select("uri", F.inline("literals"))
    return (
        decode_edges(vertices, edges)
        .select("src", "p", "dst")
        .union(types)
        .union(literals)
        .toDF(*TRIPLE_COLUMNS)
    )


def decode_edges(vertices: DataFrame, edges: DataFrame) -> DataFrame:
    """Add ``src`` and ``dst`` by looking up ``src_id`` and ``dst_id`` in ``vertices`` (id, uri)."""
    uri_lookup = materialize(vertices.select("id", "uri"))
    hot_keys = HotKeys(edges.selectExpr("explode(array(src_id, dst_id))"))
    edges = lookup_join(
        edges, uri_lookup.select(src_id="id", src="uri"), "src_id", hot=hot_keys
    )
    return lookup_join(
        edges, uri_lookup.select(dst_id="id", dst="uri"), "dst_id", hot=hot_keys
    )


def _collect_attribute_lists(graph: InstanceGraph) -> DataFrame:
    """Collect sorted ``types`` and ``literals`` arrays for each entity with attributes, preserving duplicates."""
    return group_by_entity(graph.attributes.withColumnRenamed("s", "uri")).agg(
        F.sort_array(F.collect_list(F.when(is_type(), F.col("o")))).alias("types"),
        F.sort_array(F.collect_list(F.when(~is_type(), F.struct("p", "o")))).alias(
            "literals"
        ),
    )
