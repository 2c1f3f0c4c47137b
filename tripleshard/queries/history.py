"""Point-in-time queries over the graph, its schema and its partitions, and peak partition load."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripleshard.execution.concurrency import run_concurrently
from tripleshard.execution.joins import lookup_join
from tripleshard.execution.scratch import materialize, new_scratch_path
from tripleshard.functions.terms import RDF_TYPE, TRIPLE_COLUMNS
from tripleshard.functions.times import utc_date
from tripleshard.operators.changes import is_valid_change
from tripleshard.operators.frames import find_peak_totals, compute_rolling_totals
from tripleshard.operators.routing import get_linked_entity_homes
from tripleshard.operators.schema_evolution import compute_schema_periods
from tripleshard.plans.time_travel import PlacementHistory
from tripleshard.queries.inputs import (
    COMPLETE_TRIPLE_SQL,
    CURRENT_PLAN,
    load_instance_graph,
    load_plan_index,
    load_schema_graph,
    build_graph_ctes,
)
from tripleshard.sources.history import TripleHistory
from tripleshard.sources.tables import read_table

_MICROS_PER_HOUR = 3_600_000_000


def _build_triple_history(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> TripleHistory:
    triples, changes = (
        read_table(spark, data_dir, name)
        for name in ("instance_triples", "triple_changes")
    )
    return TripleHistory.write(
        triples, changes, output or new_scratch_path(spark, "history")
    )


def _build_placement_history(spark: SparkSession, data_dir: str) -> PlacementHistory:
    return PlacementHistory(
        *run_concurrently(
            spark,
            lambda: _build_triple_history(spark, data_dir),
            lambda: materialize(load_plan_index(spark, data_dir)),
        )
    )


# All valid changes, plus the initial snapshot represented as adds with a null timestamp.
_EDITS_SQL = f"""
edits AS (
    SELECT * FROM (
        SELECT s, p, o, op = 'add' AS present, make_timestamp(epoch_us(changed_at)) AS moment, change_id
        FROM triple_changes WHERE op IN ('add', 'delete')
        UNION SELECT s, p, o, true, NULL, NULL FROM instance_triples)
    WHERE {COMPLETE_TRIPLE_SQL})
"""


def triple_history(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write each triple's validity periods (SCD Type 2) from the change feed to support point-in-time reads.

    Returns (s, p, o, version, valid_from, valid_to) for each maximal validity period. The start is inclusive, and
    null for the initial snapshot; the end is exclusive, and null while the triple is still present. If a triple has
    several changes with the same timestamp, only the one with the highest change_id applies.
    """
    return _build_triple_history(spark, data_dir, output).periods()


PRESENCE_PERIODS_SQL = f"""WITH {_EDITS_SQL},
points AS (
    SELECT * FROM edits QUALIFY row_number() OVER (PARTITION BY s, p, o, moment ORDER BY change_id DESC) = 1),
flips AS (
    SELECT * FROM points
    QUALIFY present <> lag(present, 1, false) OVER (PARTITION BY s, p, o ORDER BY moment NULLS FIRST))
SELECT s, p, o, (sum(present::int) OVER in_time)::int AS version,
    moment AS valid_from, lead(moment) OVER in_time AS valid_to
FROM flips WINDOW in_time AS (PARTITION BY s, p, o ORDER BY moment NULLS FIRST) QUALIFY present
"""


def route_lookups_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each lookup to its entity's partitions as of the request time, and flag stale index entries.

    Returns (lookup_id, partition_ids, stale) for every request. The ids are sorted ascending, and empty unless the
    entity had an indexed class and a link at that time. ``stale`` is true if the initial snapshot gives different ids.
    """
    routed_lookups = _build_placement_history(spark, data_dir).route(
        read_table(spark, data_dir, "entity_lookups")
    )
    return routed_lookups.selectExpr("lookup_id", "homes AS partition_ids", "stale")


HOMES_WHEN_ASKED_SQL = f"""{build_graph_ctes()}, {_EDITS_SQL},
mentions AS (
    SELECT s AS uri, * FROM edits WHERE p = '{RDF_TYPE}' OR NOT contains(o, '"')
    UNION SELECT o, * FROM edits WHERE p <> '{RDF_TYPE}' AND NOT contains(o, '"')),
known AS (
    SELECT lookup_id, p, o FROM entity_lookups JOIN mentions USING (uri)
    WHERE moment IS NULL OR epoch_us(moment) <= epoch_us(asked_at)
    QUALIFY present AND row_number() OVER (
        PARTITION BY lookup_id, s, p, o ORDER BY moment DESC NULLS LAST, change_id DESC) = 1),
fresh AS (
    SELECT lookup_id, list_sort(list(DISTINCT partition_id)) AS ids FROM known JOIN indexed ON o = cls
    WHERE p = '{RDF_TYPE}' AND plan_name = '{CURRENT_PLAN}'
        AND lookup_id IN (SELECT lookup_id FROM known WHERE p <> '{RDF_TYPE}')
    GROUP BY ALL),
unedited AS (
    SELECT uri, list_sort(list(partition_id)) AS ids FROM homes SEMI JOIN linked USING (uri)
    WHERE plan_name = '{CURRENT_PLAN}' GROUP BY ALL)
SELECT lookup_id, coalesce(fresh.ids, []) AS partition_ids, fresh.ids IS DISTINCT FROM unedited.ids AS stale
FROM entity_lookups LEFT JOIN fresh USING (lookup_id) LEFT JOIN unedited USING (uri)
"""


def partition_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each partition's daily size and churn to show when the current plan becomes skewed.

    Returns (day, partition_id, n_triples, n_entered, n_left) for every partition and every UTC day with a valid
    change. The counts compare end-of-day placements between successive such days, so an unchanged triple is also
    counted if its entity gains or loses a class, gains its first link or loses its last.
    """
    changes = read_table(spark, data_dir, "triple_changes").where(is_valid_change())
    return _build_placement_history(spark, data_dir).growth(
        changes.select(utc_date("changed_at").alias("day"))
    )


def schema_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the validity periods of each class-to-class edge observed in the data to detect schema drift.

    Returns (s, p, o, version, valid_from, valid_to, declared) for each maximal period in which a link with predicate
    p connected an entity of class s to one of class o, with all three triples valid at the same time. Period bounds
    follow ``triple_history``, and ``declared`` is true if the schema contains the edge.
    """
    edge_periods = compute_schema_periods(
        _build_triple_history(spark, data_dir).periods()
    )
    declared_edges = load_schema_graph(spark, data_dir).selectExpr(
        "src AS s", "p", "dst AS o", "true AS declared"
    )
    return lookup_join(edge_periods, declared_edges, TRIPLE_COLUMNS, "left").fillna(
        False, "declared"
    )


SCHEMA_PERIODS_SQL = f"""WITH periods AS (
    SELECT s, p, o, coalesce(valid_from, '-infinity') AS since, coalesce(valid_to, 'infinity') AS till
    FROM ({PRESENCE_PERIODS_SQL})),
support AS (
    SELECT src.o AS s, link.p, dst.o,
        greatest(link.since, src.since, dst.since) AS since, least(link.till, src.till, dst.till) AS till
    FROM periods link JOIN periods src ON src.s = link.s JOIN periods dst ON dst.s = link.o
    WHERE src.p = '{RDF_TYPE}' AND dst.p = '{RDF_TYPE}' AND link.p <> '{RDF_TYPE}' AND NOT contains(link.o, '"')),
steps AS (SELECT s, p, o, unnest([since, till]) AS moment, unnest([1, -1]) AS step FROM support WHERE since < till),
points AS (
    SELECT DISTINCT s, p, o, moment, sum(step) OVER (PARTITION BY s, p, o ORDER BY moment) > 0 AS present FROM steps),
flips AS (SELECT * FROM points QUALIFY present <> lag(present, 1, false) OVER (PARTITION BY s, p, o ORDER BY moment))
SELECT s, p, o, (sum(present::int) OVER in_time)::int AS version, nullif(moment, '-infinity') AS valid_from,
    nullif(lead(moment) OVER in_time, 'infinity') AS valid_to, listed IS NOT NULL AS declared
FROM flips LEFT JOIN (SELECT DISTINCT s, p, o, true AS listed FROM schema_triples) USING (s, p, o)
WINDOW in_time AS (PARTITION BY s, p, o ORDER BY moment) QUALIFY present
"""


def peak_lookup_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each partition's busiest one-hour rolling window per day, since servers are sized for peak load.

    Returns (day, partition_id, peak_at, n_lookups), where ``peak_at`` is the earliest request of that UTC day with the
    highest request count in the hour up to and including it. The window may start on the previous day. A request for
    a linked entity counts toward each of its home partitions under the current plan, based on the initial snapshot.
    """
    home_partitions = get_linked_entity_homes(
        load_instance_graph(spark, data_dir), load_plan_index(spark, data_dir)
    )
    lookups = lookup_join(
        read_table(spark, data_dir, "entity_lookups").select("uri", "asked_at"),
        home_partitions,
        "uri",
    )
    routed_lookups = lookups.selectExpr("explode(homes) AS partition_id", "asked_at")
    rolling_counts = compute_rolling_totals(
        routed_lookups,
        ["partition_id"],
        at="unix_micros(asked_at)",
        span=_MICROS_PER_HOUR,
    )
    rolling_counts = rolling_counts.withColumn(
        "at", F.timestamp_micros("at")
    ).withColumn("day", utc_date("at"))
    return find_peak_totals(rolling_counts, ["day", "partition_id"]).withColumnsRenamed(
        {"at": "peak_at", "total": "n_lookups"}
    )


BUSIEST_HOURS_SQL = f"""{build_graph_ctes()},
routed AS (
    SELECT partition_id, epoch_us(asked_at) AS micros
    FROM entity_lookups JOIN homes USING (uri) SEMI JOIN linked USING (uri) WHERE plan_name = '{CURRENT_PLAN}'),
hourly AS (
    SELECT partition_id, make_timestamp(micros) AS peak_at, count(*) OVER last_hour AS n_lookups FROM routed
    WINDOW last_hour AS (PARTITION BY partition_id ORDER BY micros RANGE {_MICROS_PER_HOUR - 1} PRECEDING))
SELECT peak_at::date AS day, * FROM hourly
QUALIFY row_number() OVER (PARTITION BY day, partition_id ORDER BY n_lookups DESC, peak_at) = 1
"""
