"""Build the schema graph, in which every subject and object is a vertex and every distinct triple is an edge.

Only explicit triples are used. Nothing is inferred from domains, ranges or subclasses.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripleshard.execution.joins import lookup_join
from tripleshard.execution.numbering import with_dense_ids
from tripleshard.execution.scratch import Measured
from tripleshard.functions.terms import TRIPLE_COLUMNS, all_not_null

EDGE_COLUMNS = ["src", "p", "dst"]
EDGE_SCHEMA = "src string, p string, dst string"


def extract_edges(triples: DataFrame) -> DataFrame:
    """Return the distinct edges (src, p, dst) of the schema triples, keeping self-loops and parallel edges."""
    return (
        triples.where(all_not_null(*TRIPLE_COLUMNS))
        .selectExpr("s AS src", "p", "o AS dst")
        .distinct()
    )


def extract_vertices(edges: DataFrame) -> DataFrame:
    return edges.selectExpr("explode(array(src, dst)) AS uri").distinct()


def assign_vertex_ids(edges: DataFrame) -> Measured:
    """Return (id, uri) for each vertex, with dense IDs from 0 to n - 1."""
    return with_dense_ids(extract_vertices(edges))


def encode_edges(edges: DataFrame, vertices: Measured) -> DataFrame:
    """Add source and destination vertex IDs and an initial weight of 0 to each edge."""
    edges = lookup_join(edges, vertices.select(src="uri", src_id="id"), "src")
    edges = lookup_join(edges, vertices.select(dst="uri", dst_id="id"), "dst")
    return edges.select(*EDGE_COLUMNS, "src_id", "dst_id", F.lit(0.0).alias("weight"))


def add_reverse_edges(edges: DataFrame) -> DataFrame:
    """Return each edge and its reverse, distinguished by the ``forward`` flag. Other columns are copied to both."""
    other_columns = [name for name in edges.columns if name not in ("src", "dst")]
    return edges.selectExpr(
        "stack(2, src, dst, true, dst, src, false) AS (src, dst, forward)",
        *other_columns
    )
