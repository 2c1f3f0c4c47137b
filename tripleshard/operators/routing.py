"""Route triples to partitions using a class index (cls, partition_id).

An entity's *home partitions* (``homes``) are the partitions of all its classes. A link is routed to the home
partitions of both endpoints. For an entity with at least one link, literal triples are routed to its home
partitions, and each type triple to the partitions of that class only. All other triples are left unassigned.

Partition IDs are carried as one short array per triple and exploded only in the last step, so replication
never increases shuffle volume and the replicas need no further deduplication.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripleshard.execution.joins import PrecomputedHotKeys, HotKeys, lookup_join
from tripleshard.execution.scratch import Measured, Table, materialize, total_bytes
from tripleshard.execution.settings import HOT_KEY_ROWS
from tripleshard.functions.terms import TRIPLE_COLUMNS, is_link, is_type
from tripleshard.operators.instance_graph import (
    ENTITY_KEY,
    InstanceGraph,
    group_by_entity,
)

# Partition ID for unassigned triples, when they are retained.
OVERFLOW_PARTITION = -1

# The aggregation state per entity is bounded by the class index size, regardless of the entity's row count.
_MERGE_HOMES_EXPR = "sort_array(array_distinct(flatten(collect_set(homes)))) AS homes"

# Maximum partition count for which an entity's home partitions are aggregated as a bitmask.
_MAX_HOME_BITS = 512


def class_homes(class_index: Measured) -> Measured:
    """Return (cls, homes): the class index aggregated to one row per class."""
    return class_index.view(
        class_index.df.groupBy("cls").agg(
            F.expr("sort_array(collect_set(partition_id)) AS homes")
        )
    )


def get_min_partition_per_class(class_index: DataFrame) -> DataFrame:
    """Return (cls, partition_id) with each class's lowest partition ID. Any of its partitions has all its stored data."""
    return class_index.groupBy("cls").agg(F.min("partition_id").alias("partition_id"))


def get_home_partitions(memberships: DataFrame, class_index: Table) -> DataFrame:
    """Return (uri, homes) for each entity in ``memberships`` (uri, cls) that has an indexed class."""
    membership_homes = lookup_join(
        memberships, class_homes(materialize(class_index)), "cls"
    )
    return (
        group_by_entity(membership_homes)
        .agg(F.expr(_MERGE_HOMES_EXPR))
        .select("uri", "homes")
    )


def get_linked_entity_homes(graph: InstanceGraph, class_index: Table) -> Measured:
    """Return (uri, homes) for entities that have both a home partition and a link."""
    return RoutingStats(graph, materialize(class_index)).homes


class RoutingStats:
    """Graph statistics required for routing, computed in a single pass over the triples.

    ``homes`` holds (uri, homes) for entities with both a home partition and a link. ``hubs``, ``busy_subjects`` and
    ``common_classes`` are the hot keys of the routing joins, based on exact counts. A null class represents
    literal triples.
    """

    def __init__(self, graph: InstanceGraph, class_index: Measured):
        # Give each distinct triple a hash-based weight with a magnitude between 1 and 2 and a pseudorandom sign.
        # When summed, distinct triples tend to cancel out, while duplicates of the same triple accumulate.
        weight = F.hash(*TRIPLE_COLUMNS) / 2.0**31
        mentions = graph.mentions.select(
            "uri",
            _class_column(),
            is_link().cast("bigint").alias("n_links"),
            (~is_link()).cast("bigint").alias("n_attributes"),
            (weight + F.signum(weight)).alias("pile"),
        )
        sums = [F.sum(name).alias(name) for name in ("n_links", "n_attributes", "pile")]
        if not class_index.broadcastable:
            mentions = materialize(mentions.groupBy("uri", "cls").agg(*sums)).df
        entities = _aggregate_by_entity(mentions, class_index, sums)
        is_routable = "n_links > 0 AND size(homes) > 0"
        is_hot = f"greatest(n_links, n_attributes) >= {HOT_KEY_ROWS.of(graph.spark)}"
        counts_expr = (
            f"if({is_hot}, struct(n_links, n_attributes, pile), NULL) AS counts"
        )
        entities = entities.where(f"{is_routable} OR {is_hot}").selectExpr(
            "uri", f"if({is_routable}, homes, NULL) AS homes", counts_expr
        )
        entities = materialize(entities, size=total_bytes(entities.drop("counts")))

        def build_hot_keys(counts: DataFrame, key: str, count_column: str) -> HotKeys:
            duplicate_estimate = (
                "abs(pile) - 8 * sqrt(n_links + n_attributes) AS n_copies"
            )
            return PrecomputedHotKeys(
                counts.selectExpr(key, f"{count_column} AS n_rows", duplicate_estimate),
                [key],
            )

        homes = entities.df.where("homes IS NOT NULL").drop("counts")
        self.homes = Measured(homes, entities.rows, entities.observed["size"], {})
        self.hubs = build_hot_keys(
            entities.df.select("uri", "counts.*"), "uri", "n_links"
        )
        self.busy_subjects = build_hot_keys(
            entities.df.select("uri", "counts.*"), "uri", "n_attributes"
        )
        self.common_classes = build_hot_keys(
            mentions.groupBy("cls").agg(*sums), "cls", "n_attributes"
        )


class TripleRouter:
    """Route the distinct triples of a graph. The routing methods return (s, p, o, partitions).

    Routing all triples scans the graph three times: for routing statistics, links and attributes. Pass ``homes``
    to replace the statistics pass when the graph is only a subset of the data, such as an incremental batch.
    """

    def __init__(
        self, graph: InstanceGraph, class_index: Table, homes: Table | None = None
    ):
        self.class_index = materialize(class_index)
        if homes is None:
            stats = RoutingStats(graph, self.class_index)
            self.graph = graph.knowing(stats.hubs, stats.busy_subjects)
            self.homes = stats.homes
            self._common_classes = stats.common_classes
        else:
            self.graph, self.homes = graph, materialize(homes)
            self._common_classes = HotKeys(graph.attributes.select(_class_column()))

    def link_ends(self) -> DataFrame:
        """Return (s, p, o, s_homes, o_homes) for each distinct link."""
        home_exprs = [
            f"coalesce({endpoint}_homes, array()) AS {endpoint}_homes"
            for endpoint in ("s", "o")
        ]
        return self.graph.with_ends(self.homes, "left").selectExpr(
            *TRIPLE_COLUMNS, *home_exprs
        )

    def links(self) -> DataFrame:
        return self.link_ends().selectExpr(
            *TRIPLE_COLUMNS, "array_union(s_homes, o_homes) AS partitions"
        )

    def types(self) -> DataFrame:
        return self._by_subject(self.graph.types)

    def literals(self) -> DataFrame:
        return self._by_subject(self.graph.literals)

    def attributes(self) -> DataFrame:
        """Route type and literal triples in a single pass."""
        return self._by_subject(self.graph.attributes)

    def triples(self) -> DataFrame:
        return self.links().union(self.attributes())

    def _by_subject(self, triples: DataFrame) -> DataFrame:
        subject_homes = self.homes.select(s="uri", s_homes="homes")
        with_homes = lookup_join(
            triples,
            subject_homes,
            "s",
            "left",
            hot=self.graph.busy_subjects,
            distinct=True,
        )
        homes_by_class = class_homes(self.class_index).select(
            "cls", class_homes="homes"
        )
        routed = lookup_join(
            with_homes.select("*", _class_column()),
            homes_by_class,
            "cls",
            "left",
            hot=self._common_classes,
        )
        partitions = F.when(
            is_type(), F.expr("nvl2(s_homes, class_homes, NULL)")
        ).otherwise(F.col("s_homes"))
        return routed.select(
            *TRIPLE_COLUMNS, F.coalesce(partitions, F.array()).alias("partitions")
        )


def _aggregate_by_entity(
    mentions: DataFrame, class_index: Measured, aggregates: list[Column]
) -> DataFrame:
    """Return (uri, homes) plus the given aggregates for every entity in ``mentions`` (uri, cls).

    Bitmasks are used where possible because they support hash aggregation. Collecting lists makes Spark sort
    all rows in each task.
    """
    distinct_partitions = class_index.df.select("partition_id").dropna().distinct()
    partition_ids = sorted(
        row.partition_id for row in distinct_partitions.take(_MAX_HOME_BITS + 1)
    )
    if not 0 < len(partition_ids) <= _MAX_HOME_BITS:
        return group_by_entity(
            lookup_join(mentions, class_homes(class_index), "cls", "left")
        ).agg(F.expr(_MERGE_HOMES_EXPR), *aggregates)

    id_array = F.array(
        *(
            F.lit(partition).cast(distinct_partitions.schema[0].dataType)
            for partition in partition_ids
        )
    )
    mask_columns = [f"homes_{word}" for word in range((len(partition_ids) + 63) // 64)]
    bit_positions = class_index.df.withColumn(
        "n", (F.array_position(id_array, F.col("partition_id")) - 1).cast("int")
    )
    bitmasks = (
        F.expr(f"bit_or(if(n DIV 64 = {word}, shiftleft(1L, n), 0L)) AS {name}")
        for word, name in enumerate(mask_columns)
    )
    mentions = lookup_join(
        mentions,
        class_index.view(bit_positions.groupBy("cls").agg(*bitmasks)),
        "cls",
        "left",
    )
    entities = mentions.groupBy("uri").agg(
        F.array(*map(F.bit_or, mask_columns)).alias("words"), *aggregates
    )
    homes = F.filter(
        id_array, lambda _, i: F.getbit(F.get("words", F.shiftright(i, 6)), i % 64) == 1
    )
    return entities.withColumn("homes", homes).drop("words")


def _class_column() -> Column:
    return F.when(is_type(), F.col("o")).alias("cls")


def assign_overflow_partition(routed: DataFrame) -> DataFrame:
    """Assign routed triples that have no partition to the overflow partition."""
    return routed.withColumn(
        "partitions",
        F.expr(f"if(size(partitions) > 0, partitions, array({OVERFLOW_PARTITION}))"),
    )


def explode_partitions(routed: DataFrame, *, keep_unplaced: bool = False) -> DataFrame:
    """Return one row (partition_id, s, p, o) per routed triple and partition."""
    routed = assign_overflow_partition(routed) if keep_unplaced else routed
    return routed.selectExpr("explode(partitions) AS partition_id", *TRIPLE_COLUMNS)


def place(
    graph: InstanceGraph, class_index: Table, *, keep_unplaced: bool = False
) -> DataFrame:
    """Return (partition_id, s, p, o) for every replica of every distinct triple."""
    return explode_partitions(
        TripleRouter(graph, class_index).triples(), keep_unplaced=keep_unplaced
    )


def partition_sizes(placements: DataFrame) -> DataFrame:
    return placements.groupBy("partition_id").agg(F.count("*").alias("n_triples"))


def subtract_partition_sizes(sizes: DataFrame, removed_counts: DataFrame) -> DataFrame:
    """Subtract ``removed_counts`` (partition_id, n_triples) from the sizes, keeping only non-empty partitions."""
    signed_counts = sizes.union(removed_counts.selectExpr("partition_id", "-n_triples"))
    return (
        signed_counts.groupBy("partition_id")
        .agg(F.sum("n_triples").alias("n_triples"))
        .where("n_triples > 0")
    )


def build_node_index(routed: DataFrame) -> DataFrame:
    """Return (uri, cls) for each routed type triple that is assigned to a partition."""
    return routed.where(is_type() & (F.size("partitions") > 0)).selectExpr(
        "s AS uri", "o AS cls"
    )


def find_unplaced(graph: InstanceGraph, class_index: DataFrame) -> DataFrame:
    """Return the distinct triples not assigned to any partition, with the first applicable ``reason``.

    The reasons are ``unlinked`` (the subject has no link), ``untyped`` (no endpoint has a class) and
    ``unindexed`` (the relevant classes are missing from the index).
    """
    indexed_classes = materialize(
        class_index.selectExpr("cls AS o", "true AS indexed").distinct()
    )
    types = lookup_join(graph.types, indexed_classes, "o", "left")
    typed_entities = group_by_entity(types.withColumnRenamed("s", "uri")).agg(
        F.expr("bool_or(indexed IS NOT NULL) AS homed")
    )
    status = F.expr(
        "CASE homed WHEN true THEN 'homed' WHEN false THEN 'unindexed' ELSE 'untyped' END"
    )
    entities = graph.linked.join(typed_entities.hint("merge"), ENTITY_KEY, "left")
    entities = materialize(entities.select("uri", status.alias("standing")))

    unassigned_entities = entities.where("standing != 'homed'")
    links = graph.with_ends(unassigned_entities).selectExpr(
        *TRIPLE_COLUMNS, "if(s_standing = 'untyped', o_standing, s_standing) AS reason"
    )
    subjects = entities.select("standing", s="uri")
    attributes = lookup_join(
        graph.attributes, subjects, "s", "left", hot=graph.busy_subjects, distinct=True
    )
    reason = (
        F.when(F.expr("standing IS NULL"), "unlinked")
        .when(F.expr("standing != 'homed'"), F.col("standing"))
        .when(is_type() & F.expr("indexed IS NULL"), "unindexed")
    )
    attributes = lookup_join(attributes, indexed_classes, "o", "left").select(
        *TRIPLE_COLUMNS, reason.alias("reason")
    )
    return links.union(attributes.where("reason IS NOT NULL"))
