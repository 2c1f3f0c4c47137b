"""Connected components by randomized graph contraction, in a logarithmic number of passes.

Follows H. Bögeholz, M. Brand and R. Todor, "In-database connected component analysis"
(2020): each vertex is labelled with the first vertex of its closed neighbourhood in a pseudo-random order,
and the edges between different labels form the smaller graph for the next pass.
"""

import logging

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripleshard.execution.joins import HotKeys, lookup_join, with_join_hint
from tripleshard.execution.numbering import with_unique_ids
from tripleshard.execution.scratch import Measured, materialize, spill
from tripleshard.execution.tasks import register_pickle_by_value
from tripleshard.operators.instance_graph import InstanceGraph
from tripleshard.operators.traversal import to_undirected_edges

logger = logging.getLogger(__name__)

register_pickle_by_value(__name__)

# At or below this edge count, finishing in a single task is faster than running more contraction passes.
_MAX_SINGLE_TASK_EDGES = 50_000


def find_connected_components(graph: InstanceGraph) -> DataFrame:
    """Return (uri, component, n_entities) for every entity. Each component is identified by its smallest URI."""
    entities = with_unique_ids(graph.entities)
    labels = label_components(graph.encoded_links(entities).select("src", "dst"))
    labelled = entities.df.join(
        with_join_hint(labels.select("label", id="vertex")), "id", "left"
    )
    labelled = materialize(
        labelled.selectExpr("uri", "coalesce(label, id) AS label")
    ).df
    labels.release()
    components = labelled.groupBy("label").agg(
        F.min("uri").alias("component"), F.count("*").alias("n_entities")
    )
    return lookup_join(labelled, components, "label").drop("label")


def label_components(edges: DataFrame) -> Measured:
    """Return (vertex, label) for each vertex ID in the edges (src, dst). The label is an arbitrary ID in its component."""
    graph, label_mappings = spill(edges), []
    while (
        not label_mappings
        or graph.rows > _MAX_SINGLE_TASK_EDGES
        or not graph.fits_one_task
    ):
        logger.info("contracting a graph of %d edges", graph.rows)
        neighbours = graph.df.selectExpr(
            "stack(4, src, src, src, dst, dst, dst, dst, src) AS (vertex, label)"
        )
        representative = F.min_by(
            "label", F.xxhash64(F.lit(len(label_mappings)), "label")
        )
        label_mappings.append(
            spill(neighbours.groupBy("vertex").agg(representative.alias("label")))
        )
        previous_graph = graph
        graph = spill(_contract_edges(graph.df, label_mappings[-1]))
        previous_graph.release()

    labels = materialize(
        graph.df.groupBy().applyInArrow(
            _label_remaining_components, "vertex bigint, label bigint"
        )
    )
    graph.release()
    for mapping in reversed(label_mappings):
        joined = lookup_join(
            mapping.df, labels.select(label="vertex", final="label"), "label", "left"
        )
        previous_labels = labels
        labels = spill(joined.selectExpr("vertex", "coalesce(final, label) AS label"))
        previous_labels.release()
        mapping.release()
    return labels


def _contract_edges(edges: DataFrame, labels: Measured) -> DataFrame:
    """Replace each edge's endpoints with their labels and drop the resulting self-loops."""
    hot_keys = HotKeys(edges.selectExpr("explode(array(src, dst))"))
    edges = lookup_join(
        edges, labels.select(src="vertex", src_label="label"), "src", hot=hot_keys
    )
    edges = lookup_join(
        edges, labels.select(dst="vertex", dst_label="label"), "dst", hot=hot_keys
    )
    return to_undirected_edges(
        edges.selectExpr("src_label AS src", "dst_label AS dst").where("src != dst")
    )


def _label_remaining_components(edges: pa.Table) -> pa.Table:
    """Label components with vectorized union-find, linking larger roots to smaller ones and compressing paths."""
    vertices, endpoints = np.unique(
        np.stack([edges["src"].to_numpy(), edges["dst"].to_numpy()]),
        return_inverse=True,
    )
    parent = np.arange(vertices.size)
    endpoints = endpoints.reshape(2, -1)
    while endpoints.size:
        np.minimum.at(parent, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(grandparent := parent[parent], parent):
            parent = grandparent
        endpoints = parent[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    return pa.table({"vertex": vertices, "label": vertices[parent]})
