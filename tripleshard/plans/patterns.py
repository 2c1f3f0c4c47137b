"""Pattern queries over a partitioned store, using partition pruning to read only the required directories.

Patterns are rows of (pattern_id, cls, predicates) and are evaluated in a single batch. Type triples
are used only to select subjects and never match a pattern predicate.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripleshard.execution.concurrency import run_concurrently
from tripleshard.execution.joins import (
    HotKeys,
    deduplicate_by,
    lookup_join,
    with_join_hint,
)
from tripleshard.execution.scratch import Measured, materialize, spill
from tripleshard.functions.terms import RDF_TYPE, TRIPLE_COLUMNS, folder_key, is_type
from tripleshard.operators.routing import get_min_partition_per_class
from tripleshard.operators.walks import count_walks
from tripleshard.sources.store import PartitionStore

_SUBJECT_KEY = ["partition_id", "s"]


def filter_valid_patterns(patterns: DataFrame) -> DataFrame:
    """Keep only patterns that have a class, at least one predicate and no null predicates."""
    return patterns.where(
        "cls IS NOT NULL AND size(predicates) > 0 AND forall(predicates, p -> p IS NOT NULL)"
    )


def scan(store: PartitionStore, patterns: DataFrame) -> DataFrame:
    """Return (pattern_id, s, p, o) for triples that match a pattern's subject class and any of its predicates."""
    pattern_predicates, subjects, triples = _load_single_partition_inputs(
        store, patterns
    )
    lookup_keys = lookup_join(subjects.df, pattern_predicates, "cls").select(
        *_SUBJECT_KEY, "p", "pattern_id"
    )
    return lookup_join(triples, lookup_keys, [*_SUBJECT_KEY, "p"]).select(
        "pattern_id", *TRIPLE_COLUMNS
    )


def match_stars(store: PartitionStore, patterns: DataFrame) -> DataFrame:
    """Return (pattern_id, s, n_matches) for entities of a pattern's class that have all of its predicates.

    ``n_matches`` is the cardinality of the star join, computed by multiplying per-predicate counts instead of
    joining the objects. It is null on bigint overflow.
    """
    pattern_predicates, subjects, triples = _load_single_partition_inputs(
        store, patterns
    )
    predicate_counts = (
        triples.groupBy(*_SUBJECT_KEY, "p")
        .agg(F.count("*").alias("n"))
        .join(with_join_hint(subjects), _SUBJECT_KEY)
    )
    grouped = lookup_join(predicate_counts, pattern_predicates, ["cls", "p"]).groupBy(
        F.xxhash64("s"), "s", "pattern_id", "n_predicates"
    )
    full_matches = grouped.agg(F.collect_list("n").alias("arms")).where(
        "size(arms) = n_predicates"
    )
    return full_matches.selectExpr(
        "pattern_id",
        "s",
        "aggregate(arms, 1L, (m, n) -> try_multiply(m, n)) AS n_matches",
    )


def match_chains(store: PartitionStore, patterns: DataFrame) -> DataFrame:
    """Return (pattern_id, s, n_walks, n_ends) for walks that follow a pattern's predicates in order from its class's entities."""
    assigned_patterns = _assign_pattern_partitions(store, patterns)
    steps = assigned_patterns.df.selectExpr("*", "posexplode(predicates) AS (step, p)")
    steps = materialize(
        steps.selectExpr(
            "pattern_id", "cls", "step", "p", "step = size(predicates) - 1 AS last"
        ),
        longest=F.expr("coalesce(max(step), 0) + 1"),
    )

    def load_deduplicated_triples() -> Measured:
        stored_triples = store.partitions.read(
            steps.df.select(folder_key(F.col("p")).alias("p_key"))
        )
        return spill(
            deduplicate_by(stored_triples.where(~is_type()).select(TRIPLE_COLUMNS), "s")
        )

    subjects, spilled_triples = run_concurrently(
        store.spark,
        lambda: _subjects(store, assigned_patterns),
        load_deduplicated_triples,
    )
    triples = spilled_triples.df
    first_hop = lookup_join(
        lookup_join(triples, subjects.select("s", "cls"), "s"),
        steps.where("step = 0"),
        ["cls", "p"],
    )
    hot_predicates = HotKeys(triples.select("p"))
    later_hops = [
        lookup_join(triples, steps.where(f"step = {n}"), "p", hot=hot_predicates)
        for n in range(1, steps.observed["longest"])
    ]
    walks = count_walks([first_hop, *later_hops])
    spilled_triples.release()
    return walks


def describe(store: PartitionStore, lookups: DataFrame) -> DataFrame:
    """Return (s, p, o, n_lookups) for all stored triples about each requested ``uri`` found in the node index.

    Each home partition holds all of an entity's links and literals, and the node index holds its type triples,
    so only one replica of each triple needs to be read.
    """
    lookup_counts = lookups.groupBy("uri").agg(F.count("*").alias("n_lookups"))
    classes = store.read_table("node_index").join(with_join_hint(lookup_counts), "uri")
    classes = lookup_join(
        classes, get_min_partition_per_class(store.read_table("class_index")), "cls"
    )
    classes = materialize(classes.withColumnRenamed("uri", "s")).df
    home_partitions = materialize(
        classes.groupBy("s", "n_lookups").agg(
            F.min("partition_id").alias("partition_id")
        )
    )
    stored_triples = store.partitions.read(
        home_partitions.df.select("partition_id")
    ).where(~is_type())
    type_triples = classes.select("s", F.lit(RDF_TYPE), "cls", "n_lookups")
    return (
        lookup_join(stored_triples, home_partitions, _SUBJECT_KEY)
        .select(*TRIPLE_COLUMNS, "n_lookups")
        .union(type_triples)
    )


def _assign_pattern_partitions(store: PartitionStore, patterns: DataFrame) -> Measured:
    """Assign each valid pattern to the lowest partition that holds its class, dropping patterns with no partition."""
    valid_patterns = filter_valid_patterns(patterns).select(
        "pattern_id", "cls", "predicates"
    )
    return materialize(
        lookup_join(
            valid_patterns,
            get_min_partition_per_class(store.read_table("class_index")),
            "cls",
        )
    )


def _subjects(store: PartitionStore, assigned_patterns: Measured) -> Measured:
    """Return (partition_id, cls, s) for the entities of the patterns' classes."""
    return materialize(
        store.members(
            assigned_patterns.view(
                assigned_patterns.df.select("partition_id", "cls").distinct()
            )
        )
    )


def _load_single_partition_inputs(
    store: PartitionStore, patterns: DataFrame
) -> tuple[Measured, Measured, DataFrame]:
    """Return the exploded pattern predicates, the candidate subjects and the triples in the matching directories."""
    assigned_patterns = _assign_pattern_partitions(store, patterns)
    with_distinct_predicates = assigned_patterns.df.withColumn(
        "predicates", F.array_distinct("predicates")
    )
    exploded = with_distinct_predicates.selectExpr(
        "pattern_id",
        "cls",
        "partition_id",
        "size(predicates) AS n_predicates",
        "explode(predicates) AS p",
    )
    pattern_predicates, subjects, stored_triples = run_concurrently(
        store.spark,
        lambda: materialize(exploded.drop("partition_id")),
        lambda: _subjects(store, assigned_patterns),
        lambda: store.partitions.read(
            exploded.select("partition_id", folder_key(F.col("p")).alias("p_key"))
        ),
    )
    return (
        pattern_predicates,
        subjects,
        stored_triples.where(~is_type()).select("partition_id", *TRIPLE_COLUMNS),
    )
