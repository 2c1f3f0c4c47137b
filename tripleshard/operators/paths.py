"""Least-cost paths with their labelled edges, for graphs with non-negative weights.

Paths are ranked by cost rounded to nine decimal places, then by number of edges, then lexicographically by
edge list.
"""

import heapq
import math
from collections.abc import Iterator
from fractions import Fraction

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripleshard.execution.joins import union_all
from tripleshard.execution.scratch import Measured, Table, materialize
from tripleshard.execution.tasks import (
    get_default_parallelism,
    register_pickle_by_value,
)
from tripleshard.functions.scores import DECIMALS, ROUNDING_TOLERANCE, round_score
from tripleshard.operators.relaxation import near_cheapest, relax
from tripleshard.operators.schema_graph import EDGE_COLUMNS
from tripleshard.operators.traversal import Arcs

register_pickle_by_value(__name__)

PATH_TYPE = "array<struct<src:string,p:string,dst:string>>"
PATH_SCHEMA = f"source string, target string, cost double, hops int, path {PATH_TYPE}"

# The amount of work (sources times edges) that justifies a separate task.
_STEPS_PER_TASK = 50_000


def find_least_cost_paths(edges: Table, sources: Table) -> DataFrame:
    """Find the best path along edges (src, p, dst, weight) from each ``source`` to every reachable vertex.

    Returns (source, target, cost, hops, path); a source reaches itself by the empty path. If the measured
    size of the edges fits in one task, they are replicated to every task, and each task runs Dijkstra's
    algorithm from each of its sources. Larger graphs use join-based Bellman-Ford relaxation.
    """
    edges = materialize(edges)
    sources = materialize(sources)
    return (
        _find_paths_in_tasks(edges, sources)
        if edges.fits_one_task
        else _find_paths_by_joins(edges.df, sources.df)
    )


def _find_paths_by_joins(edges: DataFrame, sources: DataFrame) -> DataFrame:
    seeds = sources.selectExpr("source", f"CAST(array() AS {PATH_TYPE}) AS path")
    best = F.min(F.struct(round_score("cost"), "hops", "path", "cost")).alias("best")
    with relax(
        Arcs(edges),
        seeds,
        near_cheapest,
        path=F.array_append("path", F.struct(EDGE_COLUMNS)),
    ) as routes:
        best_paths = routes.groupBy("source", F.expr("vertex AS target")).agg(best)
        return materialize(
            best_paths.select("source", "target", "best.cost", "best.hops", "best.path")
        ).df


def _find_paths_in_tasks(edges: Measured, sources: Measured) -> DataFrame:
    n_tasks = max(
        1,
        min(
            sources.rows,
            sources.rows * edges.rows // _STEPS_PER_TASK,
            4 * get_default_parallelism(edges.spark),
        ),
    )
    task_edges = edges.df.selectExpr(
        *EDGE_COLUMNS, "weight", f"explode(sequence(0, {n_tasks - 1})) AS task"
    )
    task_sources = sources.df.selectExpr(
        "source", f"pmod(hash(source), {n_tasks}) AS task"
    )
    return (
        union_all(task_edges, task_sources)
        .repartitionById(n_tasks, "task")
        .mapInArrow(_search_from_sources, PATH_SCHEMA)
    )


def _search_from_sources(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield the best paths from each source in a task's input.

    Edge IDs follow the sort order of the edges, so paths can be compared as tuples of integers.
    """
    if not (batches := list(batches)):
        return
    rows = pa.concat_batches(batches)
    edges = rows.filter(rows["src"].is_valid()).sort_by(
        [(name, "ascending") for name in EDGE_COLUMNS]
    )
    adjacency: dict[str, list] = {}
    for edge_id, edge in enumerate(edges.select(["src", "dst", "weight"]).to_pylist()):
        adjacency.setdefault(edge["src"], []).append(
            (edge_id, edge["dst"], edge["weight"])
        )
    edge_structs = edges.select(EDGE_COLUMNS).to_struct_array()
    for source in rows["source"].drop_null().unique().to_pylist():
        sources, targets, costs, hops, edge_ids = zip(*_search(source, adjacency))
        edge_ids = pa.array(edge_ids, pa.list_(pa.int64()))
        yield pa.record_batch(
            {
                "source": pa.array(sources, pa.string()),
                "target": pa.array(targets, pa.string()),
                "cost": pa.array(costs, pa.float64()),
                "hops": pa.array(hops, pa.int32()),
                "path": pa.ListArray.from_arrays(
                    edge_ids.offsets, edge_structs.take(edge_ids.values)
                ),
            }
        )


def _search(source: str, adjacency: dict[str, list]) -> list[tuple]:
    """Run Dijkstra's algorithm, retaining the same candidate paths per vertex as ``near_cheapest``."""
    candidates: dict[str, list] = {}
    queue = [(0.0, 0, (), source)]
    while queue:
        cost, hops, path, vertex = heapq.heappop(queue)
        known_paths = candidates.setdefault(vertex, [])
        if known_paths and (
            cost > known_paths[0][0] + ROUNDING_TOLERANCE
            or (hops, path) >= known_paths[-1][1:]
        ):
            continue
        known_paths.append((cost, hops, path))
        for edge_id, neighbor, weight in adjacency.get(vertex, ()):
            if (
                neighbor not in candidates
                or cost + weight <= candidates[neighbor][0][0] + ROUNDING_TOLERANCE
            ):
                heapq.heappush(
                    queue, (cost + weight, hops + 1, (*path, edge_id), neighbor)
                )
    return [
        (source, vertex, *(min(paths, key=_route_sort_key) if paths[1:] else paths[0]))
        for vertex, paths in candidates.items()
    ]


def _route_sort_key(route: tuple) -> tuple:
    """Return a sort key with the cost rounded like ``round_score``: half up, on its shortest decimal representation."""
    cost, *tie_breakers = route
    if math.isfinite(cost):
        cost = (
            math.floor(Fraction(repr(cost)) * 10**DECIMALS + Fraction(1, 2))
            / 10**DECIMALS
        )
    return cost, *tie_breakers
