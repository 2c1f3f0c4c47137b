"""Sessionize entity lookups to estimate how long a cache would need to retain each entity."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripleshard.execution.concurrency import run_concurrently
from tripleshard.execution.joins import lookup_join, union_all
from tripleshard.execution.scratch import materialize
from tripleshard.execution.windows import Ordering, lag_non_null, running_total
from tripleshard.sources.batches import MergedTable, unchanged
from tripleshard.sources.tables import LOOKUP_SCHEMA
from tripleshard.streaming.job import StreamJob

_WINDOW_KEY = ["uri", "opens_at"]
_WINDOW_SCHEMA = "uri string, opens_at timestamp, n_lookups bigint, first_at timestamp, last_at timestamp"


class LookupSessionizer(StreamJob):
    """Group each entity's lookups into sessions separated by at least ``gap`` of inactivity.

    Lookups are aggregated in the state store by tumbling windows of length ``gap``, since a single window cannot span
    two sessions. The watermark evicts a window once it is ``delay`` behind the latest lookup, which keeps the state
    bounded. Lookups that arrive after eviction are stored in the ``late`` table and can still extend a session or
    merge two sessions. Lookups with a null URI are ignored.
    """

    source_schema = LOOKUP_SCHEMA
    output_mode = "update"

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        gap: timedelta = timedelta(minutes=30),
        delay: timedelta = timedelta(hours=6),
    ):
        super().__init__(spark, path)
        self._gap, self._delay = (
            f"{duration // timedelta(microseconds=1)} microseconds"
            for duration in (gap, delay)
        )
        self.late = MergedTable(spark, f"{path}/late", LOOKUP_SCHEMA, unchanged)
        self._windows = MergedTable(
            spark, f"{path}/windows", _WINDOW_SCHEMA, _get_latest_totals
        )

    def transform(self, stream: DataFrame) -> DataFrame:
        """Return the union of each micro-batch's updated window totals and its raw lookups."""
        lookups = stream.where("uri IS NOT NULL")
        return union_all(
            self._by_window(lookups.withWatermark("asked_at", self._delay)), lookups
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        batch_df = materialize(batch_df)
        updated_windows = batch_df.where("n_lookups IS NOT NULL")
        lookups = batch_df.df.where("n_lookups IS NULL").withColumn(
            "opens_at", F.window("asked_at", self._gap)["start"]
        )
        # Spark silently drops late lookups from the aggregation, so detect them as those whose window was not updated.
        late_lookups = lookup_join(
            lookups, updated_windows.select(*_WINDOW_KEY), _WINDOW_KEY, "anti"
        )
        run_concurrently(
            self.spark,
            lambda: self._windows.upsert(
                batch_id, updated_windows.df.drop("lookup_id", "asked_at")
            ),
            lambda: self.late.upsert(
                batch_id, late_lookups.select("lookup_id", "asked_at", "uri")
            ),
        )

    def read(self) -> DataFrame:
        """Return (uri, n_lookups, first_at, last_at) for each session, including all late lookups."""
        windows = self._windows.read().unionByName(self._by_window(self.late.read()))
        windows = materialize(_aggregate_totals(windows, *_WINDOW_KEY)).df
        ordering = Ordering(["uri"], ["opens_at"]).sliced_for(windows)
        is_new_session = (
            f"int(before IS NULL OR before + INTERVAL {self._gap} <= first_at)"
        )
        sessionized = ordering.apply(
            ordering.apply(windows, before=lag_non_null("last_at")),
            session=running_total(is_new_session),
        )
        return _aggregate_totals(sessionized, "uri", "session").drop("session")

    def _by_window(self, lookups: DataFrame) -> DataFrame:
        totals = lookups.groupBy("uri", F.window("asked_at", self._gap)).agg(
            F.count("*").alias("n_lookups"),
            F.min("asked_at").alias("first_at"),
            F.max("asked_at").alias("last_at"),
        )
        return totals.selectExpr(
            "uri", "window.start AS opens_at", "n_lookups", "first_at", "last_at"
        )


def _get_latest_totals(windows: DataFrame) -> DataFrame:
    latest = F.max(F.struct("n_lookups", "first_at", "last_at")).alias("latest")
    return windows.groupBy(_WINDOW_KEY).agg(latest).select(*_WINDOW_KEY, "latest.*")


def _aggregate_totals(totals: DataFrame, *keys: str) -> DataFrame:
    return totals.groupBy(*keys).agg(
        F.sum("n_lookups").alias("n_lookups"),
        F.min("first_at").alias("first_at"),
        F.max("last_at").alias("last_at"),
    )
