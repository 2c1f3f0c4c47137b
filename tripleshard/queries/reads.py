"""Saved pattern queries and entity lookups, run against a store written with the current plan."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripleshard.functions.terms import MAX_PREDICATE_LENGTH
from tripleshard.plans import patterns
from tripleshard.queries.inputs import build_graph_ctes
from tripleshard.queries.placement import create_current_store
from tripleshard.sources.tables import read_table

_STORE_CTES = f"""{build_graph_ctes().replace("WITH", "WITH RECURSIVE", 1)},
stored AS (SELECT DISTINCT kind, s, p, o FROM placed WHERE length(p) < {MAX_PREDICATE_LENGTH}),
facts AS (SELECT s, p, o FROM stored WHERE kind <> 'type'),
subjects AS (
    SELECT pattern_id, shape, predicates, s FROM saved_patterns JOIN stored ON kind = 'type' AND o = cls
    WHERE len(predicates) > 0 AND list_count(predicates) = len(predicates))
"""


def _load_saved_patterns(spark: SparkSession, data_dir: str, shape: str) -> DataFrame:
    return read_table(spark, data_dir, "saved_patterns").where(F.col("shape") == shape)


def read_pruned(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the triples matching each pattern's class and predicates, using partition pruning.

    Returns (pattern_id, s, p, o) for saved patterns with shape ``scan``.
    """
    return patterns.scan(
        create_current_store(spark, data_dir),
        _load_saved_patterns(spark, data_dir, "scan"),
    )


SCAN_MATCHES_SQL = f"""{_STORE_CTES}
SELECT pattern_id, s, p, o FROM subjects JOIN facts USING (s) WHERE shape = 'scan' AND list_contains(predicates, p)
"""


def star_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the entities of a class that have all of a pattern's predicates, matching within a single partition.

    Returns (pattern_id, s, n_matches) for saved patterns with shape ``star``. A match binds one object to each
    predicate. The count is null if it overflows a bigint.
    """
    return patterns.match_stars(
        create_current_store(spark, data_dir),
        _load_saved_patterns(spark, data_dir, "star"),
    )


STAR_MATCHES_SQL = f"""{_STORE_CTES},
arms AS (
    SELECT pattern_id, list_unique(predicates) AS n_wanted, s, p, count(*) AS n
    FROM subjects JOIN facts USING (s) WHERE shape = 'star' AND list_contains(predicates, p) GROUP BY ALL)
SELECT pattern_id, s, try_cast(product(n) AS bigint) AS n_matches
FROM arms GROUP BY pattern_id, n_wanted, s HAVING count(*) = n_wanted
"""


def chain_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Traverse predicate chains across partitions, starting from the entities of a class.

    Returns (pattern_id, s, n_walks, n_ends) for saved patterns with shape ``chain``: the number of complete walks
    from each subject and the number of distinct objects they end at.
    """
    return patterns.match_chains(
        create_current_store(spark, data_dir),
        _load_saved_patterns(spark, data_dir, "chain"),
    )


CHAIN_MATCHES_SQL = f"""{_STORE_CTES},
walks AS (
    SELECT pattern_id, predicates, s, s AS term, 0 AS n_steps FROM subjects WHERE shape = 'chain'
    UNION ALL
    SELECT pattern_id, predicates, walks.s, o, n_steps + 1
    FROM walks JOIN facts ON facts.s = term AND p = predicates[n_steps + 1])
SELECT pattern_id, s, count(*) AS n_walks, count(DISTINCT term) AS n_ends
FROM walks WHERE n_steps = len(predicates) GROUP BY ALL
"""


def describe_entities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up all stored triples for the requested entities, using the node and class indexes.

    Returns (s, p, o, n_lookups): one row per distinct triple, with the number of lookups for its subject.
    """
    return patterns.describe(
        create_current_store(spark, data_dir),
        read_table(spark, data_dir, "entity_lookups"),
    )


ENTITY_DESCRIPTIONS_SQL = f"""{_STORE_CTES}
SELECT s, p, o, n_lookups
FROM stored JOIN (SELECT uri AS s, count(*) AS n_lookups FROM entity_lookups GROUP BY uri) USING (s)
WHERE s IN (SELECT s FROM stored WHERE kind = 'type')
"""
