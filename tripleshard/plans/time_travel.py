"""Point-in-time partition placement of entities and triples over a graph's history, for a fixed class index.

The initial snapshot is routed as usual. Validity periods are computed only for what the edits can affect: the home
partitions of entities that gain or lose a class or a link, and the replicas of the edited triples and of those
entities' triples. The cost therefore scales with the number of edits, not the number of days or timestamps queried.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripleshard.execution.concurrency import locked_cached_property, run_concurrently
from tripleshard.execution.joins import (
    HotKeys,
    lookup_join,
    matching,
    union_all,
    without,
)
from tripleshard.execution.scratch import Measured, Table, materialize
from tripleshard.execution.windows import Ordering, running_total
from tripleshard.functions.terms import TRIPLE_COLUMNS, is_link, is_literal, is_type
from tripleshard.functions.times import utc_date
from tripleshard.operators.instance_graph import InstanceGraph
from tripleshard.operators.periods import (
    PERIOD_COLUMNS,
    as_of_join,
    merge_periods,
    overlap_join,
    find_change_points,
)
from tripleshard.operators.routing import (
    TripleRouter,
    class_homes,
    explode_partitions,
    partition_sizes,
)
from tripleshard.sources.history import TripleHistory


class PlacementHistory:
    def __init__(self, history: TripleHistory, class_index: Table):
        self.history = history
        self.class_index = materialize(class_index)

    def homes_over_time(self) -> DataFrame:
        """Return (uri, since, homes, stale): each entity's sorted home partitions from ``since`` on, while it has a link.

        ``since`` is null for the initial snapshot, and ``stale`` is true when the home partitions differ from the
        initial ones. An entity has no home partitions before its first row.
        """
        initial_homes, periods = run_concurrently(
            self.history.spark, lambda: self._router.homes, lambda: self._home_periods
        )
        boundaries = periods.df.select(
            "uri", F.explode(F.array(PERIOD_COLUMNS)).alias("since")
        )
        change_times = materialize(boundaries.where("since IS NOT NULL").distinct()).df
        point_intervals = change_times.selectExpr(
            "*", "since AS valid_from", "since + INTERVAL 1 MICROSECOND AS valid_to"
        )
        active_homes = union_all(
            change_times,
            overlap_join(point_intervals, periods, ["uri"]).drop(*PERIOD_COLUMNS),
        )
        updated_homes = materialize(
            active_homes.groupBy("uri", "since").agg(
                F.expr("sort_array(collect_set(partition_id)) AS homes")
            )
        )
        updated_homes = lookup_join(
            updated_homes.df, initial_homes.select("uri", first="homes"), "uri", "left"
        )
        updated_homes = updated_homes.selectExpr(
            "uri", "since", "homes", "homes != coalesce(first, array()) AS stale"
        )
        return union_all(
            updated_homes, initial_homes.df.withColumn("stale", F.lit(False))
        )

    def route(self, requests: DataFrame, *, at: str = "asked_at") -> DataFrame:
        """Add the ``homes`` of each requested ``uri`` as of the request time, and whether its initial homes are ``stale``."""
        routed = as_of_join(
            requests, self.homes_over_time(), ["uri"], at=at, since="since"
        )
        return routed.withColumn("homes", F.coalesce("homes", F.array())).fillna(
            False, "stale"
        )

    def copy_periods(self) -> DataFrame:
        """Return (partition_id, s, p, o, valid_from, valid_to) for every triple whose partitions ever change.

        The periods of a replica may overlap or be adjacent, since either endpoint of a link can place it in a partition.
        """
        moved_entities = (
            self._home_periods.df.where("coalesce(valid_from, valid_to) IS NOT NULL")
            .select("uri")
            .distinct()
        )
        periods = self.history.periods()
        moved_triples = matching(
            _explode_periods_by_entity(periods), moved_entities, self._hubs
        ).select(periods.columns)
        entity_triples = _explode_periods_by_entity(
            materialize(
                moved_triples.union(self.history.limited_periods()).distinct()
            ).df
        )

        unchanged_homes = matching(
            self._router.homes.df,
            without(entity_triples.select("uri").distinct(), self._touched),
        )
        home_periods = union_all(
            self._home_periods.df,
            unchanged_homes.selectExpr("uri", "explode(homes) AS partition_id"),
        )
        class_partitions = class_homes(self.class_index).select("cls", own="homes")
        entity_triples = lookup_join(
            entity_triples.withColumn("cls", F.when(is_type(), F.col("o"))),
            class_partitions,
            "cls",
            "left",
        )
        replicas = overlap_join(entity_triples, home_periods, ["uri"], hot=self._hubs)
        replicas = replicas.where(
            ~is_type() | F.array_contains("own", F.col("partition_id"))
        )
        return replicas.select("partition_id", *TRIPLE_COLUMNS, *PERIOD_COLUMNS)

    def growth(self, days: DataFrame) -> DataFrame:
        """Return (day, partition_id, n_triples, n_entered, n_left) for every partition at the end of each UTC ``day``.

        ``days`` must include every day on which the history changes. Changes reverted within the same day are not counted.
        """

        def compute_daily_deltas() -> DataFrame:
            daily_periods = self.copy_periods().withColumns(
                {col_name: utc_date(col_name) for col_name in PERIOD_COLUMNS}
            )
            changes = find_change_points(
                daily_periods, ["partition_id", *TRIPLE_COLUMNS]
            ).where("at IS NOT NULL")
            return changes.selectExpr(
                "at AS day", "partition_id", "present", "if(present, 1L, -1L) AS gain"
            )

        def compute_initial_sizes() -> DataFrame:
            sizes = partition_sizes(explode_partitions(self._router.triples()))
            return materialize(sizes.withColumnRenamed("n_triples", "gain")).df

        def build_date_spine() -> DataFrame:
            date_array = F.array(
                *(F.lit(day) for (day,) in days.select("day").distinct().collect())
            ).cast("array<date>")
            return (
                self.class_index.df.select("partition_id")
                .distinct()
                .withColumn("day", F.explode(date_array))
            )

        combined = union_all(
            *run_concurrently(
                self.history.spark,
                compute_daily_deltas,
                compute_initial_sizes,
                build_date_spine,
            )
        )
        daily_totals = combined.groupBy("day", "partition_id").agg(
            F.sum("gain").alias("gain"),
            F.expr("count_if(present) AS n_entered"),
            F.expr("count_if(NOT present) AS n_left"),
        )
        # The initial sizes have a null day, so they sort first and seed the running total.
        sizes = Ordering(["partition_id"], ["day"]).apply(
            daily_totals, n_triples=running_total("gain")
        )
        return sizes.where("day IS NOT NULL").select(
            "day", "partition_id", "n_triples", "n_entered", "n_left"
        )

    @locked_cached_property
    def _router(self) -> TripleRouter:
        return TripleRouter(InstanceGraph(self.history.outset()), self.class_index)

    @locked_cached_property
    def _hubs(self) -> HotKeys:
        return HotKeys(_explode_periods_by_entity(self.history.periods()).select("uri"))

    @locked_cached_property
    def _touched(self) -> Measured:
        """The entities (uri) that gain or lose a class or a link."""
        return materialize(
            InstanceGraph(self.history.limited_periods().where(~is_literal())).entities
        )

    @locked_cached_property
    def _home_periods(self) -> Measured:
        """The periods (uri, partition_id, valid_from, valid_to) in which a changed entity has that home partition and a link."""
        entity_periods = matching(
            _explode_periods_by_entity(self.history.periods().where(~is_literal())),
            self._touched,
            self._hubs,
        )
        entity_periods = materialize(
            entity_periods.select(
                "uri", F.when(is_type(), F.col("o")).alias("cls"), *PERIOD_COLUMNS
            ).distinct()
        ).df
        partition_periods, link_periods = run_concurrently(
            self.history.spark,
            lambda: materialize(
                merge_periods(
                    lookup_join(entity_periods, self.class_index, "cls"),
                    ["uri", "partition_id"],
                )
            ),
            lambda: materialize(
                merge_periods(entity_periods.where("cls IS NULL"), ["uri"])
            ),
        )
        return materialize(overlap_join(partition_periods.df, link_periods, ["uri"]))


def _explode_periods_by_entity(periods: DataFrame) -> DataFrame:
    """Emit each triple period with its subject as ``uri`` and, for links, a second row with the object as ``uri``."""
    return periods.withColumn(
        "uri", F.explode(F.when(is_link(), F.array("s", "o")).otherwise(F.array("s")))
    )
