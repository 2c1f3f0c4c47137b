"""Traverse a graph of any size using iterative joins, materializing each step."""

import logging
from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripleshard.execution.joins import (
    HotKeys,
    lookup_join,
    prefilter_by_keys,
    union_all,
)
from tripleshard.execution.scratch import Measured, materialize
from tripleshard.execution.settings import get_shuffle_partitions

logger = logging.getLogger(__name__)


class Arcs:
    """Directed arcs (src, dst, ...), materialized once and scanned once for hot keys.

    Arcs are range-partitioned by (dst, src), so messages to a vertex can be combined before a shuffle,
    while the incoming arcs of a hub can still be spread across multiple tasks.
    """

    def __init__(self, arcs: DataFrame):
        self.table = materialize(
            arcs.repartitionByRange(
                get_shuffle_partitions(arcs.sparkSession), "dst", "src"
            )
        )
        self._hubs = HotKeys(self.table.df.select("src"))

    @classmethod
    def undirected(cls, edges: DataFrame) -> "Arcs":
        """Build arcs in both directions for every edge, dropping duplicates and self-loops."""
        pairs = to_undirected_edges(edges.where("src != dst"))
        return cls(pairs.selectExpr("stack(2, src, dst, dst, src) AS (src, dst)"))

    def leaving(self, frontier: Measured, towards: Measured | None = None) -> DataFrame:
        """Join each frontier row to the outgoing arcs of its ``vertex``, which is renamed to ``src``.

        If ``towards`` is given, arcs whose destination is not a ``vertex`` in that table may be pruned.
        """
        arcs = self.table.df
        sources = frontier.view(frontier.df.withColumnRenamed("vertex", "src"))
        if towards is not None:
            arcs = prefilter_by_keys(arcs, towards.select(dst="vertex"))
        if not sources.broadcastable:
            arcs = prefilter_by_keys(arcs, sources.select("src"))
        return lookup_join(arcs, sources, "src", hot=self._hubs)


def to_undirected_edges(edges: DataFrame, *keys: str) -> DataFrame:
    """Normalize edges so that src <= dst and deduplicate them."""
    return edges.selectExpr(
        *keys, "least(src, dst) AS src", "greatest(src, dst) AS dst"
    ).distinct()


def breadth_first_search(
    arcs: Arcs, seeds: DataFrame, search_columns: list[str], aggregate: str
) -> Iterator[Measured]:
    """Yield the frontier at each level of a batched BFS over undirected arcs, starting with the seeds.

    Each row has a ``vertex`` and up to 63 ``search_columns``, one per independent search. A column is null
    unless its search first reaches the vertex at this level, so one row per arc advances all the searches.
    A vertex's value is the SQL ``aggregate`` of its neighbours' values in the previous level. Any other
    columns identify independent groups of searches.

    An undirected arc can only lead back to the last two levels, so older levels are never read again.
    """
    group_columns = [
        name
        for name in seeds.columns
        if name != "vertex" and name not in search_columns
    ]
    visited_mask = " + ".join(
        f"nvl2({column}, {1 << bit}L, 0L)" for bit, column in enumerate(search_columns)
    )
    first_visit_exprs = [
        F.expr(
            f"if(getbit(bit_or(visited), {bit}) = 1, NULL, {aggregate}({column})) AS {column}"
        )
        for bit, column in enumerate(search_columns)
    ]
    frontier, recent_levels = materialize(seeds), []
    while frontier.rows:
        logger.info("the search goes on from a level of %d rows", frontier.rows)
        yield frontier
        recent_levels = [
            *recent_levels[-1:],
            frontier.df.selectExpr(
                *group_columns, "vertex", f"{visited_mask} AS visited"
            ),
        ]
        neighbours = arcs.leaving(frontier).selectExpr(
            *group_columns, "dst AS vertex", *search_columns
        )
        merged = (
            union_all(neighbours, *recent_levels)
            .groupBy(*group_columns, "vertex")
            .agg(*first_visit_exprs)
        )
        frontier = materialize(
            merged.where(f"coalesce({', '.join(search_columns)}) IS NOT NULL")
        )
