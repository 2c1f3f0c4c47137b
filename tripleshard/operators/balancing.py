"""Balanced mode: greedily assign classes and their paths to partitions under an increasing load bound.

Each sweep iterates over the partitions in order and evaluates their candidates by rank. Assigning a candidate
adds the path vertices missing from the partition. A candidate is admitted if it adds no vertices, if the partition's
load is still 0, or if the load stays below the bound. Sweeps repeat while any candidate with instances is unassigned.

Each assignment depends on all previous ones, so candidates are processed sequentially in a single task when their
measured size allows it. Larger inputs use joins to find the longest run of candidates that fits and assign it as a batch.
"""

from collections import defaultdict
from collections.abc import Collection
from dataclasses import dataclass, replace

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripleshard.execution.joins import lookup_join, with_join_hint, union_all
from tripleshard.execution.numbering import with_rank
from tripleshard.execution.scratch import Measured, Table, materialize, spill
from tripleshard.execution.tasks import register_pickle_by_value

register_pickle_by_value(__name__)

ASSIGNMENT_SCHEMA = "cls string, partition_id bigint, sweep int"

# The cutoff rank is found in two passes: first over blocks of ranks, then within the matching block.
_RANK_BLOCK_BITS = 16


@dataclass(frozen=True)
class Sweep:
    """A single pass over the partitions and the load bound that applies to it."""

    number: int
    threshold: int
    slack: int
    k: int

    @classmethod
    def first(cls, threshold: int, k: int) -> "Sweep":
        return cls(1, threshold, threshold // k, k)

    @property
    def bound(self) -> int:
        return self.threshold + self.slack

    def next_above(self, load: int) -> "Sweep":
        """Return the next sweep whose bound exceeds ``load``. Loads only grow, so skipped sweeps would admit nothing."""
        number, slack = self.number, self.slack
        while number == self.number or self.threshold + slack <= load:
            number = number + 1
            slack = slack + max(1, slack // self.k)
        return replace(self, number=number, slack=slack)


def ranked_candidates(dependence: Table) -> DataFrame:
    """Rank each partition's classes starting at 1, by descending dependence and then by term."""
    return with_rank(dependence, "partition_id", [F.desc("dependence"), F.asc("cls")])


def fill_partitions(
    candidates: DataFrame,
    class_counts: Table,
    threshold: int,
    k: int,
    exclude: Collection[str] = (),
) -> DataFrame:
    """Assign ``ranked_candidates`` to partitions and return (cls, partition_id, sweep) for each assigned class.

    A vertex's weight is its ``n_instances``. Excluded classes are never candidates, but may appear on a path.
    """
    weights = materialize(class_counts).select(vertex="cls", weight="n_instances")
    path_vertices = candidates.where(~F.col("cls").isin(list(exclude))).selectExpr(
        "partition_id",
        "rank",
        "cls",
        "explode(array_prepend(path.dst, centroid)) AS vertex",
    )
    steps = materialize(
        lookup_join(path_vertices, weights, "vertex", "left").fillna(0, "weight")
    )
    sweep = Sweep.first(threshold, k)
    if steps.fits_one_task:
        return steps.df.groupBy().applyInArrow(
            lambda table: _fill_in_task(table, sweep), ASSIGNMENT_SCHEMA
        )
    return _fill_by_joins(steps.df, sweep)


def _fill_in_task(steps: pa.Table, sweep: Sweep) -> pa.Table:
    weights, path_vertices = {}, defaultdict(set)
    for step in steps.to_pylist():
        weights[step["vertex"]] = step["weight"]
        path_vertices[step["partition_id"], step["rank"], step["cls"]].add(
            step["vertex"]
        )

    members = defaultdict(set)
    loads = defaultdict(int)
    assignments = {}
    pending = sorted(path_vertices)
    while any(weights[cls] for _, _, cls in pending):
        rejected_loads = []
        for partition, rank, cls in pending:
            if cls in assignments:
                continue
            new_vertices = path_vertices[partition, rank, cls] - members[partition]
            new_load = loads[partition] + sum(
                weights[vertex] for vertex in new_vertices
            )
            if new_vertices and loads[partition] and new_load >= sweep.bound:
                rejected_loads.append(new_load)
                continue
            members[partition] |= new_vertices
            loads[partition] = new_load
            assignments[cls] = {
                "cls": cls,
                "partition_id": partition,
                "sweep": sweep.number,
            }
        pending = [
            candidate for candidate in pending if candidate[2] not in assignments
        ]
        sweep = sweep.next_above(min(rejected_loads, default=0))
    schema = pa.schema(
        {"cls": pa.string(), "partition_id": pa.int64(), "sweep": pa.int32()}
    )
    return pa.Table.from_pylist(list(assignments.values()), schema)


def _fill_by_joins(steps: DataFrame, sweep: Sweep) -> DataFrame:
    """Assign candidates using joins. Pending path steps are flagged ``new`` until their vertex is in the partition."""
    loads = {
        row.partition_id: 0 for row in steps.select("partition_id").distinct().collect()
    }
    pending = _spill_pending(steps.withColumn("new", F.lit(True)))
    assignments = [steps.sparkSession.createDataFrame([], ASSIGNMENT_SCHEMA)]
    while pending.observed["has_weight"]:
        for partition in sorted(loads):
            while (
                run := _find_next_admitted_run(
                    pending.df, partition, loads[partition], sweep.bound
                )
            ) is not None:
                new_vertices = (
                    run.where("new")
                    .select("partition_id", "vertex", "weight")
                    .distinct()
                )
                new_vertices = materialize(
                    new_vertices, weight=F.expr("coalesce(sum(weight), 0)")
                )
                loads[partition] += new_vertices.observed["weight"]
                admitted = run.where("vertex = cls").selectExpr(
                    "cls", "partition_id", f"{sweep.number} AS sweep"
                )
                assignments.append(admitted)
                previous = pending
                pending = _remove_admitted(pending.df, admitted, new_vertices)
                previous.release()
        min_weights = (
            _compute_marginal_weights(pending.df)
            .groupBy("partition_id")
            .min("extra")
            .collect()
        )
        sweep = sweep.next_above(
            min(
                (loads[partition] + extra for partition, extra in min_weights),
                default=0,
            )
        )
    pending.release()
    return union_all(*assignments)


def _spill_pending(steps: DataFrame) -> Measured:
    return spill(steps, has_weight=F.expr("bool_or(vertex = cls AND weight > 0)"))


def _remove_admitted(
    pending: DataFrame, admitted: DataFrame, new_vertices: Measured
) -> Measured:
    remaining = lookup_join(pending, admitted.select("cls"), "cls", "anti")
    join_keys = ["partition_id", "vertex"]
    flagged = lookup_join(
        remaining, new_vertices.select(*join_keys, joined="weight"), join_keys, "left"
    )
    return _spill_pending(
        flagged.withColumn("new", F.expr("new AND joined IS NULL")).drop("joined")
    )


def _compute_marginal_weights(steps: DataFrame) -> DataFrame:
    return steps.groupBy("partition_id", "rank").agg(
        F.expr("sum(if(new, weight, 0)) AS extra"), F.expr("bool_or(new) AS brings_any")
    )


def _find_next_admitted_run(
    pending: DataFrame, partition: int, load: int, bound: int
) -> DataFrame | None:
    """Return the path steps of the next run of candidates admitted to a partition, or None if no more fit.

    A candidate that does not fit now cannot fit later in the same sweep, so these are filtered out up front.
    Among the rest, each new vertex's weight is attributed to the first candidate that adds it.
    """
    steps = pending.where(F.col("partition_id") == partition)
    eligible = _compute_marginal_weights(steps).where(
        f"{load} = 0 OR NOT brings_any OR {load} + extra < {bound}"
    )
    eligible = materialize(eligible.select("rank"))
    if not eligible.rows:
        return None
    steps = steps.join(with_join_hint(eligible), "rank", "semi")
    vertex_weights = (
        steps.where("new").groupBy("vertex", "weight").agg(F.min("rank").alias("rank"))
    )
    cutoff = _find_cutoff_rank(
        materialize(vertex_weights).df, max(bound - load, 1) if load else 1
    )
    if cutoff is not None:
        # The first candidate to give a partition a nonzero load is admitted regardless of its weight.
        steps = steps.where(F.col("rank") < cutoff if load else F.col("rank") <= cutoff)
    return materialize(steps).df


def _find_cutoff_rank(vertex_weights: DataFrame, amount: int) -> int | None:
    """Return the first rank at which the running total of ``weight`` reaches ``amount``, or None if it never does."""
    for bits in (_RANK_BLOCK_BITS, 0):
        block = F.shiftright("rank", bits)
        for block_id, weight in sorted(
            vertex_weights.groupBy(block).sum("weight").collect()
        ):
            if weight >= amount:
                break
            amount -= weight
        else:
            return None
        vertex_weights = vertex_weights.where(block == block_id)
    return block_id
