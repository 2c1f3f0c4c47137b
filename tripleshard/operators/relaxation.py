"""Join-based, multi-source Bellman-Ford for finding least-cost routes in graphs of any size.

A route is a row (vertex, source, cost, hops, ...), flagged as ``fresh`` in the iteration that discovers it.
"""

import logging
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripleshard.execution.joins import matching, union_all
from tripleshard.execution.scratch import Measured, materialize, spill, total_bytes
from tripleshard.functions.scores import ROUNDING_TOLERANCE
from tripleshard.operators.traversal import Arcs

logger = logging.getLogger(__name__)

# Recent routes are stored as a separate delta while the base table has more than this many times as many rows.
_TRICKLE = 8

_ROUTE_KEY = ["vertex", "source"]


@contextmanager
def relax(
    arcs: Arcs,
    seeds: DataFrame,
    prune: Callable[[DataFrame], DataFrame],
    **extended: Column,
) -> Iterator[DataFrame]:
    """Extend routes along arcs (src, dst, weight) until no fresh route remains after ``prune``.

    ``seeds`` has a ``source`` column and optional extra columns, for which ``extended`` gives the value after
    traversing one more arc. The result contains all routes that survive pruning, and may also contain
    duplicates and dominated routes. It is released on exit from the ``with`` block.
    """
    seed_exprs = [
        "source AS vertex",
        "source",
        "0D AS cost",
        "0 AS hops",
        *extended,
        "true AS fresh",
    ]
    step_columns = [
        F.expr(sql)
        for sql in (
            "dst AS vertex",
            "source",
            "cost + weight AS cost",
            "hops + 1 AS hops",
        )
    ]
    step_columns += [value.alias(name) for name, value in extended.items()]
    base = frontier = materialize(seeds.selectExpr(*seed_exprs))
    deltas: list[Measured] = []
    while frontier.rows:
        logger.info("extending %d fresh routes", frontier.rows)
        candidates = arcs.leaving(frontier).select(*step_columns, "fresh")
        known_routes = [
            table.df.withColumn("fresh", F.lit(False)) for table in (base, *deltas)
        ]
        large = not base.broadcastable
        if (
            large
            and max(table.rows for table in (frontier, *deltas)) * _TRICKLE < base.rows
        ):
            # Few routes are still improving, so scan the base table for matching keys instead of rewriting it.
            candidates = materialize(prune(candidates))
            base_matches = matching(known_routes[0], candidates.select(*_ROUTE_KEY))
            merged, frontier = _store_routes(
                prune(union_all(base_matches, *known_routes[1:], candidates.df)),
                large=False,
            )
            deltas = [merged]
        else:
            merged, frontier = _store_routes(
                prune(union_all(*known_routes, candidates)), large=large
            )
            base.release()
            base, deltas = merged, []
    try:
        yield union_all(*(table.df for table in (base, *deltas))).drop("fresh")
    finally:
        base.release()


def cheapest(routes: DataFrame) -> DataFrame:
    """Keep the least-cost route per (vertex, source), for costs that sum exactly.

    Ties resolve to the route found earlier, which has fewer hops.
    """
    is_improved = "coalesce(min(cost) < min(if(fresh, NULL, cost)), true)"
    return routes.groupBy(_ROUTE_KEY).agg(
        F.expr("min(cost) AS cost"),
        F.expr(f"if({is_improved}, max(hops), max(if(fresh, NULL, hops))) AS hops"),
        F.expr(f"{is_improved} AS fresh"),
    )


def near_cheapest(routes: DataFrame) -> DataFrame:
    """Prune routes whose costs are compared after rounding, breaking ties by hops and any extra columns.

    Two costs that round to different values can round to the same value after one more arc, and vice versa.
    Each (vertex, source) therefore keeps every route within the rounding tolerance of its minimum cost that
    would win a tie-break against all cheaper routes.
    """
    tie_breakers = [
        name for name in routes.columns if name not in (*_ROUTE_KEY, "cost")
    ]
    best_per_cost = routes.groupBy(*_ROUTE_KEY, "cost").agg(
        F.min(F.struct(tie_breakers)).alias("route")
    )
    # Spark also applies a rank limit before the shuffle, so the many routes into a hub never all reach one task.
    band_rank = F.dense_rank().over(
        Window.partitionBy(_ROUTE_KEY).orderBy(
            F.rint(F.col("cost") / ROUNDING_TOLERANCE)
        )
    )
    window = Window.partitionBy(_ROUTE_KEY).orderBy("cost")
    is_viable = (F.col("cost") <= F.min("cost").over(window) + ROUNDING_TOLERANCE) & (
        F.col("route") == F.min("route").over(window)
    )
    candidates = best_per_cost.withColumn("band", band_rank).where("band <= 2")
    return (
        candidates.withColumn("wins", is_viable)
        .where("wins")
        .select(*_ROUTE_KEY, "cost", "route.*")
    )


def _store_routes(routes: DataFrame, *, large: bool) -> tuple[Measured, Measured]:
    """Materialize the routes and return the full table and its fresh subset, each with its own size statistics."""
    is_fresh = F.col("fresh")
    table = (spill if large else materialize)(
        routes, n_fresh=F.count_if(is_fresh), size=total_bytes(routes, is_fresh)
    )
    return table, Measured(
        table.df.where(is_fresh), table.observed["n_fresh"], table.observed["size"], {}
    )
