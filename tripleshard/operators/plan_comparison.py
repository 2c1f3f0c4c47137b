"""Evaluate multiple partition plans against a graph in a single routing pass."""

from pyspark.sql import DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from tripleshard.execution.concurrency import locked_cached_property
from tripleshard.execution.joins import HotKeys, lookup_join, with_join_hint, union_all
from tripleshard.execution.numbering import with_dense_ids
from tripleshard.execution.scratch import Measured, Table, materialize
from tripleshard.functions.terms import (
    RDF_TYPE,
    TRIPLE_COLUMNS,
    folder_key,
    is_link,
    is_predicate_too_long,
    is_type,
)
from tripleshard.operators.instance_graph import InstanceGraph
from tripleshard.operators.routing import TripleRouter, class_homes

# A slot encodes its plan ID in the high bits, shifted left by this amount.
_SLOT_BITS = 32

# HyperLogLog sketches with 2^15 registers have a standard error of 0.6%.
_SKETCH_BITS = 15

_PARTITION_KEY = ["plan_name", "partition_id"]


def _plan_id_expr(slot_expr: str) -> str:
    return f"({slot_expr} >> {_SLOT_BITS})"


def _distinct_plan_ids_expr(slots_expr: str) -> str:
    return f"array_distinct(transform({slots_expr}, slot -> {_plan_id_expr('slot')}))"


class PlanComparison:
    """Metrics for the plans in a class index (plan_name, cls, partition_id), applied to a graph.

    Each partition of each plan gets a globally unique ID, its *slot*, and triples are routed to slots. Most
    metrics then need only the triple count per distinct set of slots, an aggregate whose size depends on the
    plans rather than on the size of the graph.
    """

    def __init__(self, graph: InstanceGraph, class_index: Table):
        self.graph = graph
        index_df = materialize(class_index).df
        partitions = with_dense_ids(index_df.select(_PARTITION_KEY).distinct())
        slots = partitions.df.withColumn(
            "plan", F.min("id").over(Window.partitionBy("plan_name"))
        )
        self._slots = partitions.view(
            slots.selectExpr(
                *_PARTITION_KEY, "plan", f"(plan << {_SLOT_BITS}) + id AS slot"
            )
        )
        self._slot_index = materialize(
            lookup_join(index_df, self._slots, _PARTITION_KEY).selectExpr(
                "cls", "slot AS partition_id"
            )
        )

    def sizes(self) -> DataFrame:
        """Return (plan_name, partition_id, n_triples) for every partition, including empty ones."""
        return self._per_partition(self._slot_sizes())

    def estimated_sizes(self) -> DataFrame:
        """Approximate ``sizes`` using HyperLogLog sketches.

        Sketches ignore duplicates, so triples need no deduplication and each endpoint can add a link
        independently. Entities and triples are hashed at scan time, so no RDF terms are shuffled.
        """
        graph = self.graph
        triple_hash = F.xxhash64(*TRIPLE_COLUMNS).alias("triple")
        subject_hash = F.xxhash64("s")
        endpoint_hashes = F.array(F.xxhash64("s"), F.xxhash64("o"))
        linked_entities = graph.links.select(
            F.explode(endpoint_hashes).alias("entity")
        ).distinct()
        types = lookup_join(
            graph.types.select(subject_hash.alias("entity"), triple_hash, "o"),
            linked_entities,
            "entity",
            "semi",
        )
        class_slots = class_homes(self._slot_index).select("homes", o="cls")
        types = materialize(
            lookup_join(
                types, class_slots, "o", hot=HotKeys(graph.types.select("o"))
            ).drop("o")
        ).df
        types = types.withColumn("slot", F.explode("homes"))

        entity_slots = types.groupBy("entity").agg(F.collect_set("slot").alias("homes"))
        entity_hash = F.explode(
            F.when(is_link(), endpoint_hashes).otherwise(F.array(subject_hash))
        )
        mentions = graph.triples.where(~is_type()).select(
            entity_hash.alias("entity"), triple_hash
        )
        non_type_triples = lookup_join(mentions, entity_slots, "entity").selectExpr(
            "explode(homes) AS slot", "triple"
        )
        estimate = F.hll_sketch_estimate(
            F.hll_sketch_agg("triple", _SKETCH_BITS)
        ).alias("n_triples")
        return self._per_partition(
            non_type_triples.union(types.select("slot", "triple"))
            .groupBy("slot")
            .agg(estimate)
        )

    def quality(self) -> DataFrame:
        """Return the coverage, replication factor, imbalance and number of cut links for each plan.

        A link is cut if both endpoints are assigned to partitions but have none in common.
        """
        assigned_plans = f"array_intersect({_distinct_plan_ids_expr('s_homes')}, {_distinct_plan_ids_expr('o_homes')})"
        cut_plans = f"array_except({assigned_plans}, {_distinct_plan_ids_expr('array_intersect(s_homes, o_homes)')})"
        placed = self._tally.df.selectExpr(
            f"explode({_distinct_plan_ids_expr('slots')}) AS plan",
            "n",
            f"{cut_plans} AS cutting",
        )
        sizes = self._slot_sizes().selectExpr(
            f"{_plan_id_expr('slot')} AS plan", "n_triples"
        )
        totals = self._per_plan(placed, sizes).agg(
            F.expr("max(plan_name) AS plan_name"),
            F.expr("coalesce(sum(n), 0) AS n_placed"),
            F.expr("coalesce(sum(n_triples), 0) AS n_copies"),
            F.expr("count(n_triples) AS n_partitions"),
            F.expr("max(n_triples) AS largest"),
            F.expr("sum(if(array_contains(cutting, plan), n, 0)) AS n_cut_links"),
        )
        return totals.selectExpr(
            "plan_name",
            "n_placed",
            f"{self._tally.observed['n_triples']} - n_placed AS n_unplaced",
            "n_copies",
            "n_partitions",
            "try_divide(n_copies, n_placed) AS replication",
            "largest / try_divide(n_copies, n_partitions) AS imbalance",
            "n_cut_links",
        )

    def overlap(self) -> DataFrame:
        """Return the shared triple count and Jaccard similarity of each overlapping pair of partitions in a plan.

        Pairs are generated once per distinct set of slots rather than per triple.
        """
        slot_sets = self._tally.df.groupBy(F.sort_array("slots").alias("slots")).agg(
            F.sum("n").alias("n")
        )
        later_slots = f"filter(slots, slot -> slot > a AND {_plan_id_expr('slot')} = {_plan_id_expr('a')})"
        pairs = slot_sets.selectExpr("*", "explode(slots) AS a").selectExpr(
            "a", f"explode({later_slots}) AS b", "n"
        )
        overlaps = pairs.groupBy("a", "b").agg(F.sum("n").alias("n_shared"))
        sizes = materialize(
            self._slot_sizes().join(with_join_hint(self._slots), "slot")
        )
        overlaps = overlaps.join(
            with_join_hint(
                sizes.select(
                    "plan_name", a="slot", id_a="partition_id", n_a="n_triples"
                )
            ),
            "a",
        )
        overlaps = overlaps.join(
            with_join_hint(
                sizes.select(b="slot", id_b="partition_id", n_b="n_triples")
            ),
            "b",
        )
        return overlaps.selectExpr(
            "plan_name",
            "least(id_a, id_b) AS partition_a",
            "greatest(id_a, id_b) AS partition_b",
            "n_shared",
            "n_shared / (n_a + n_b - n_shared) AS jaccard",
        )

    def walk_locality(self) -> DataFrame:
        """Count the two-hop walks and, for each plan, the local ones whose links share a partition.

        Walks are counted without being enumerated. At each intermediate entity, incoming and outgoing links
        are counted by the slots that could make a walk local, and the counts are multiplied. If a plan assigns
        the intermediate entity to a partition, every walk through it is local, so the neighbors' slots in
        that plan are left out of the grouping key.
        """
        endpoints = self._router.link_ends().selectExpr(
            "stack(2, o, o_homes, s_homes, true, s, s_homes, o_homes, false) AS (uri, own, far, incoming)"
        )
        unassigned_in_plan = f"NOT exists(own, home -> {_plan_id_expr('home')} = {_plan_id_expr('slot')})"
        slots = F.expr(
            f"concat(own, filter(array_except(far, own), slot -> {unassigned_in_plan})) AS slots"
        )
        degree_aggs = F.expr("count_if(incoming) AS n_in"), F.expr(
            "count_if(NOT incoming) AS n_out"
        )
        degrees = materialize(endpoints.groupBy("uri", slots).agg(*degree_aggs))

        in_degrees = degrees.df.where("n_in > 0").drop("n_out")
        walks = lookup_join(
            in_degrees,
            degrees.where("n_out > 0").select("uri", "n_out", onward="slots"),
            "uri",
        )
        walks = walks.groupBy(F.expr("array_intersect(slots, onward) AS shared")).agg(
            F.expr("sum(n_in * n_out) AS n")
        )
        walks = materialize(walks, n_walks=F.expr("coalesce(sum(n), 0)"))
        totals = self._per_plan(
            walks.df.selectExpr(
                f"explode({_distinct_plan_ids_expr('shared')}) AS plan", "n"
            )
        ).agg(
            F.expr("max(plan_name) AS plan_name"),
            F.expr(f"{walks.observed['n_walks']}L AS n_walks"),
            F.expr("coalesce(sum(n), 0) AS n_local"),
        )
        return totals.drop("plan").withColumn(
            "local_share", F.try_divide("n_local", "n_walks")
        )

    def read_costs(self, patterns: DataFrame) -> DataFrame:
        """Find the cheapest partition in each plan for single-class read patterns (pattern_id, cls, predicates).

        Returns (plan_name, pattern_id, partition_id, n_rows) for the partition of the class with the fewest rows
        to scan. A read scans the directories of its predicates and of type triples. Plans that do not contain
        the class produce no row.
        """
        stored_triples = self._router.triples().where(
            ~is_predicate_too_long(F.col("p"))
        )
        predicate_counts = (
            stored_triples.selectExpr("explode(partitions) AS slot", "p")
            .groupBy("slot", "p")
            .count()
        )
        folder_counts = predicate_counts.select(
            "slot", folder_key(F.col("p")).alias("p_key"), "count"
        )

        folder_keys = F.array_distinct(
            F.transform(F.array_append("predicates", RDF_TYPE), folder_key)
        )
        required_folders = patterns.select(
            "pattern_id", "cls", F.explode(folder_keys).alias("p_key")
        )
        candidates = lookup_join(
            required_folders, self._slot_index.select("cls", slot="partition_id"), "cls"
        )
        costs = lookup_join(
            candidates, folder_counts, ["slot", "p_key"], "left"
        ).groupBy("pattern_id", "slot")
        costs = lookup_join(
            costs.agg(F.expr("coalesce(sum(count), 0) AS n_rows")), self._slots, "slot"
        )
        cheapest = costs.groupBy("plan_name", "pattern_id").agg(
            F.expr("min(struct(n_rows, partition_id)) AS best")
        )
        return cheapest.select(
            "plan_name", "pattern_id", "best.partition_id", "best.n_rows"
        )

    @locked_cached_property
    def _router(self) -> TripleRouter:
        return TripleRouter(self.graph, self._slot_index)

    @locked_cached_property
    def _tally(self) -> Measured:
        """Triple counts by endpoint slots, as (s_homes, o_homes, slots, n). Attribute triples have empty ``o_homes``."""
        attributes = self._router.attributes().selectExpr("partitions", "array()")
        grouped = (
            self._router.link_ends()
            .select("s_homes", "o_homes")
            .union(attributes)
            .groupBy("s_homes", "o_homes")
        )
        counts = grouped.agg(F.count("*").alias("n")).withColumn(
            "slots", F.array_union("s_homes", "o_homes")
        )
        return materialize(counts, n_triples=F.expr("coalesce(sum(n), 0)"))

    def _slot_sizes(self) -> DataFrame:
        by_slot = self._tally.df.selectExpr("explode(slots) AS slot", "n").groupBy(
            "slot"
        )
        return by_slot.agg(F.sum("n").alias("n_triples"))

    def _per_partition(self, slot_sizes: DataFrame) -> DataFrame:
        sizes = self._slots.df.join(with_join_hint(slot_sizes), "slot", "left")
        return sizes.selectExpr(*_PARTITION_KEY, "coalesce(n_triples, 0) AS n_triples")

    def _per_plan(self, *metrics: DataFrame) -> GroupedData:
        return union_all(self._slots.df.select("plan", "plan_name"), *metrics).groupBy(
            "plan"
        )
