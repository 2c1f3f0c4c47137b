"""Betweenness centrality on undirected, unweighted graphs.

Both implementations follow U. Brandes, "A Faster Algorithm for Betweenness Centrality" (2001): count shortest
paths with a BFS from each source, then accumulate each vertex's dependency (``share``) back towards the source.

A schema graph whose measured size fits in one task is replicated to several tasks, each handling a batch of sources.
Larger schema graphs and all instance graphs are traversed with joins, so no task has to hold the whole graph.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tripleshard.execution.concurrency import run_concurrently
from tripleshard.execution.joins import lookup_join, with_join_hint, union_all
from tripleshard.execution.numbering import with_dense_ids, with_unique_ids
from tripleshard.execution.scratch import Measured, materialize, total_bytes
from tripleshard.execution.settings import TASK_BYTES
from tripleshard.execution.tasks import (
    get_default_parallelism,
    register_pickle_by_value,
)
from tripleshard.operators.instance_graph import InstanceGraph
from tripleshard.operators.traversal import (
    Arcs,
    breadth_first_search,
    to_undirected_edges,
)

register_pickle_by_value(__name__)

# Edges per additional source batch within one graph, and per additional task across all graphs.
_EDGES_PER_BATCH = 512
_EDGES_PER_TASK = 1_000_000

# Limits on BFS state (concurrent sources times graph size): per task in memory, and per core when using joins.
_MAX_CELLS_PER_TASK = 1 << 19
_JOIN_CELLS = 1 << 26

# The join-based BFS packs this many sources into a bundle: one row per vertex, with one column per source.
_SOURCES_PER_BUNDLE = 16
_CELL_KEY = ["vertex", "bundle"]


def compute_betweenness(edges: DataFrame) -> DataFrame:
    """Return (cls, betweenness) for each vertex of the edges (src, dst). Scores are exact and normalized to 0..1."""
    return compute_betweenness_per_graph(
        edges.withColumn("graph", F.lit(0)), "graph"
    ).drop("graph")


def compute_betweenness_per_graph(edges: DataFrame, key: str) -> DataFrame:
    """Apply ``compute_betweenness`` to multiple graphs in one job, grouped by the ``key`` column."""
    undirected_edges = to_undirected_edges(
        edges.withColumnRenamed(key, "graph"), "graph"
    )
    max_bytes = TASK_BYTES.of(edges.sparkSession)
    sizes = materialize(
        undirected_edges.groupBy("graph").agg(
            F.count("*").alias("n_edges"),
            (total_bytes(undirected_edges) <= max_bytes).alias("fits"),
        ),
        n_large=F.expr("count_if(NOT fits)"),
        n_edges=F.expr("coalesce(sum(n_edges), 0)"),
    )
    undirected_edges = lookup_join(undirected_edges, sizes, "graph")
    dependencies = [
        _compute_dependencies_in_tasks(
            undirected_edges.where("fits"), sizes.observed["n_edges"]
        )
    ]
    if sizes.observed["n_large"]:
        dependencies.append(
            _compute_dependencies_by_joins(
                undirected_edges.where("NOT fits").select("graph", "src", "dst")
            )
        )
    scores = (
        union_all(*dependencies)
        .groupBy("graph", "cls")
        .agg(F.expr("least(sum(share), 1) AS betweenness"))
    )
    return scores.withColumnRenamed("graph", key)


def estimate_betweenness(graph: InstanceGraph, n_sources: int) -> DataFrame:
    """Return (uri, betweenness) for each linked entity, estimated from a sample of source vertices.

    The sources are the entities with the smallest MD5 digests, so the sample is deterministic.
    """
    entities = with_unique_ids(graph.linked.select("uri"))
    by_digest = entities.df.withColumn("digest", F.md5("uri")).orderBy("digest", "uri")
    arcs, sources = run_concurrently(
        graph.spark,
        lambda: Arcs.undirected(graph.encoded_links(entities)),
        lambda: materialize(by_digest.limit(n_sources)),
    )
    n = entities.rows
    scale = n / (sources.rows * (n - 1) * (n - 2)) if n >= 3 else 0.0
    scored = entities.df.join(
        with_join_hint(
            _compute_dependencies(arcs, sources.df).withColumnRenamed("vertex", "id")
        ),
        "id",
        "left",
    )
    return scored.select(
        "uri", (F.coalesce("share", F.lit(0.0)) * scale).alias("betweenness")
    )


def _compute_dependencies(arcs: Arcs, sources: DataFrame) -> DataFrame:
    """Return (vertex, share): each vertex's Brandes dependency, summed over the sources (id).

    Vertices that no shortest path from these sources passes through are omitted.
    """
    count_cols = [f"paths_{i}" for i in range(_SOURCES_PER_BUNDLE)]
    initial_counts = [
        f"if(id % {_SOURCES_PER_BUNDLE} = {i}, 1D, NULL) AS {name}"
        for i, name in enumerate(count_cols)
    ]
    indexed_sources = with_dense_ids(sources.selectExpr("id AS vertex")).df
    seeds = indexed_sources.selectExpr(
        f"id DIV {_SOURCES_PER_BUNDLE} AS bundle", "vertex", *initial_counts
    )
    levels = list(breadth_first_search(arcs, seeds, count_cols, "sum"))[1:]
    dependencies = union_all(
        seeds.selectExpr("vertex", "0D AS share"),
        *_backpropagate_dependencies(arcs, levels, count_cols),
    )
    return (
        dependencies.where("share > 0")
        .groupBy("vertex")
        .agg(F.sum("share").alias("share"))
    )


def _backpropagate_dependencies(
    arcs: Arcs, levels: list[Measured], count_cols: list[str]
) -> Iterator[DataFrame]:
    """Yield (vertex, share) for each BFS level except the deepest. ``count_cols`` hold the shortest-path counts.

    Each vertex sends the message (1 + share) / paths to its parents, and its share is its path count times the
    sum of its incoming messages. The outgoing message therefore simplifies to 1 / paths plus that sum.
    """
    if not levels:
        return
    message_sums = [F.expr(f"sum({name}) AS offered_{name}") for name in count_cols]
    message_exprs = [
        f"1 / {name} + coalesce(offered_{name}, 0) AS {name}" for name in count_cols
    ]
    dependency_expr = " + ".join(
        f"coalesce({name} * offered_{name}, 0)" for name in count_cols
    )
    *upper_levels, deepest = levels
    children = deepest.view(
        deepest.df.selectExpr(
            *_CELL_KEY, *(f"1 / {name} AS {name}" for name in count_cols)
        )
    )
    for level in reversed(upper_levels):
        messages = arcs.leaving(children.select(*_CELL_KEY, *count_cols), towards=level)
        received = messages.groupBy(F.expr("dst AS vertex"), "bundle").agg(
            *message_sums
        )
        scored = level.df.join(received.hint("merge"), _CELL_KEY, "left")
        children = materialize(
            scored.selectExpr(*_CELL_KEY, *message_exprs, f"{dependency_expr} AS share")
        )
        yield children.df.select("vertex", "share")


def _compute_dependencies_by_joins(edges: DataFrame) -> DataFrame:
    """Compute normalized dependencies from every vertex, batching the sources to limit the size of the BFS state."""
    edges = materialize(edges)
    vertices = with_unique_ids(
        edges.df.selectExpr("graph", "explode(array(src, dst)) AS cls").distinct()
    )
    encoded = edges.df
    for endpoint in ("src", "dst"):
        encoded = lookup_join(
            encoded,
            vertices.select("graph", **{endpoint: "cls", f"{endpoint}_id": "id"}),
            ["graph", endpoint],
        )
    arcs = Arcs.undirected(encoded.selectExpr("src_id AS src", "dst_id AS dst"))

    n_batches = (
        vertices.rows
        * edges.rows
        // (_JOIN_CELLS * get_default_parallelism(edges.spark))
        + 1
    )
    n_batches = min(n_batches, vertices.rows)
    source_batch = F.pmod(F.xxhash64("id"), F.lit(n_batches))
    totals = vertices.df.selectExpr("id AS vertex", "0D AS share")
    for batch in range(n_batches):
        dependencies = _compute_dependencies(
            arcs, vertices.df.where(source_batch == batch)
        )
        totals = materialize(
            totals.union(dependencies)
            .groupBy("vertex")
            .agg(F.sum("share").alias("share"))
        ).df

    decoded = lookup_join(
        totals, vertices.select("graph", "cls", vertex="id"), "vertex"
    )
    with_counts = lookup_join(
        decoded,
        vertices.df.groupBy("graph").agg(F.expr("double(count(*)) AS n")),
        "graph",
    )
    return with_counts.selectExpr(
        "graph", "cls", "share / greatest((n - 1) * (n - 2), 1) AS share"
    )


def _compute_dependencies_in_tasks(edges: DataFrame, n_edges: int) -> DataFrame:
    """Compute normalized dependencies in memory, replicating each graph's edges once per batch of sources."""
    max_batches = 2 * get_default_parallelism(edges.sparkSession)
    n_tasks = min(
        n_edges // _EDGES_PER_BATCH + 1, max_batches + n_edges // _EDGES_PER_TASK
    )
    n_batches_expr = (
        f"int(least(n_edges DIV {_EDGES_PER_BATCH} + 1, {max_batches})) AS n_batches"
    )
    batches = edges.selectExpr("graph", "src", "dst", n_batches_expr)
    batches = batches.withColumn("batch", F.expr("explode(sequence(0, n_batches - 1))"))
    # Assign a graph's batches to consecutive tasks so that no task gets two batches of the same graph.
    with_task_id = batches.withColumn(
        "task", F.expr(f"(pmod(hash(graph), {n_tasks}) + batch) % {n_tasks}")
    )
    schema = (
        StructType([edges.schema["graph"]]).add("cls", "string").add("share", "double")
    )
    return (
        with_task_id.repartitionById(n_tasks, "task")
        .groupBy("task", "graph")
        .applyInArrow(_score_batch, schema)
    )


def _score_batch(edges: pa.Table) -> pa.Table:
    """Compute one graph's partial betweenness scores for a single batch of sources."""
    endpoints = pa.concat_arrays(edges["src"].chunks + edges["dst"].chunks)
    terms = pc.unique(endpoints).sort()
    n = len(terms)
    edge_index = (
        pc.index_in(endpoints, terms).to_numpy().astype(np.int64).reshape(2, -1)
    )
    edge_index = edge_index[:, edge_index[0] != edge_index[1]]
    tails, heads = np.concatenate([edge_index, edge_index[::-1]], axis=1)
    heads = heads[np.lexsort((heads, tails))]
    degree = np.bincount(tails, minlength=n)

    sources = np.arange(edges["batch"][0].as_py(), n, edges["n_batches"][0].as_py())
    chunk_size = _MAX_CELLS_PER_TASK // (n + heads.size) + 1
    dependencies = np.zeros(n)
    for start in range(0, sources.size, chunk_size):
        dependencies += _compute_source_dependencies(
            sources[start : start + chunk_size], heads, degree
        )
    normalized = dependencies / max((n - 1) * (n - 2), 1)
    return pa.table(
        {"graph": pa.repeat(edges["graph"][0], n), "cls": terms, "share": normalized}
    )


def _compute_source_dependencies(
    sources: np.ndarray, heads: np.ndarray, degree: np.ndarray
) -> np.ndarray:
    """Sum per-vertex dependencies with a vectorized multi-source BFS. State is indexed by source_index * n + vertex."""
    n, end_offsets = degree.size, np.cumsum(degree)
    n_paths, dependency = np.zeros((2, sources.size * n))
    seen_at = np.empty(n_paths.size, np.int64)
    frontier = np.arange(sources.size) * n + sources
    n_paths[frontier] = 1
    level_edges = []
    while frontier.size:
        vertex = frontier % n
        fanout = degree[vertex]
        arc_index = np.arange(fanout.sum()) + np.repeat(
            end_offsets[vertex] - np.cumsum(fanout), fanout
        )
        parent = np.repeat(frontier, fanout)
        child = np.repeat(frontier - vertex, fanout) + heads[arc_index]
        unvisited = n_paths[child] == 0
        parent = parent[unvisited]
        child = child[unvisited]
        np.add.at(n_paths, child, n_paths[parent])
        level_edges.append((parent, child))
        seen_at[child] = position = np.arange(child.size)
        frontier = child[seen_at[child] == position]
    for parent, child in reversed(level_edges[1:]):
        np.add.at(
            dependency,
            parent,
            n_paths[parent] / n_paths[child] * (1 + dependency[child]),
        )
    return dependency.reshape(-1, n).sum(axis=0)
