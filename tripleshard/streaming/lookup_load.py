"""Track the daily read load per partition from single-entity lookups."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripleshard.execution.joins import prune_lookup_table, with_join_hint
from tripleshard.execution.scratch import Table, materialize
from tripleshard.functions.times import utc_date
from tripleshard.sources.batches import MergedTable, SeenKeys, summed_by
from tripleshard.sources.tables import LOOKUP_SCHEMA
from tripleshard.streaming.job import StreamJob


class LookupLoadTracker(StreamJob):
    """Maintains (day, partition_id, n_lookups, n_entities), routing lookups by ``home_partitions`` (uri, homes).

    The entities seen each day are persisted as state, so distinct counts stay exact however late a lookup arrives.
    Each batch reads only the state for the days it contains.
    """

    source_schema = LOOKUP_SCHEMA

    def __init__(self, home_partitions: Table, path: str):
        self._homes = materialize(home_partitions)
        super().__init__(self._homes.spark, path)
        self._seen = SeenKeys(self.spark, f"{path}/seen", "day date, uri string")
        self._load = MergedTable(
            self.spark,
            f"{path}/load",
            "day date, partition_id bigint, n_lookups bigint, n_entities bigint",
            summed_by("day", "partition_id"),
            snapshot=True,
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        grouped = batch_df.where("uri IS NOT NULL").groupBy(
            utc_date("asked_at").alias("day"), "uri"
        )
        counts = grouped.agg(
            F.count("*").alias("n_lookups"), F.expr("0L AS n_entities")
        )
        daily_lookups = materialize(counts, days=F.expr("collect_set(string(day))"))
        day_filter = F.col("day").isin(
            [F.lit(day).cast("date") for day in daily_lookups.observed["days"]]
        )
        new_entities = self._seen.first_seen(
            batch_id, daily_lookups, day_filter
        ).selectExpr("day", "uri", "0L", "1L")
        increments = daily_lookups.df.union(new_entities).join(
            with_join_hint(
                prune_lookup_table(self._homes, daily_lookups.df.select("uri"))
            ),
            "uri",
        )
        increments = increments.selectExpr(
            "day", "explode(homes) AS partition_id", "n_lookups", "n_entities"
        )
        self._load.upsert(batch_id, self._load.fold(increments))

    def read(self) -> DataFrame:
        return self._load.read()
