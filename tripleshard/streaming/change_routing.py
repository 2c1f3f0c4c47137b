"""Route a change stream to per-partition change logs."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripleshard.execution.concurrency import run_concurrently
from tripleshard.execution.joins import HotKeys, lookup_join, prune_lookup_table
from tripleshard.execution.scratch import Table, materialize
from tripleshard.functions.terms import TRIPLE_COLUMNS, TRIPLE_SCHEMA, is_link, is_type
from tripleshard.operators.changes import is_valid_change
from tripleshard.operators.instance_graph import InstanceGraph
from tripleshard.operators.routing import class_homes, get_home_partitions
from tripleshard.sources.batches import GrowingTable
from tripleshard.sources.tables import CHANGE_SCHEMA
from tripleshard.streaming.job import StreamJob

_LOG_SCHEMA = f"partition_id bigint, change_id bigint, op string, {TRIPLE_SCHEMA}, changed_at timestamp"


class ChangeRouter(StreamJob):
    """Appends each valid change exactly once to the log of every partition it affects.

    A type triple is routed to the partitions of its class, a literal triple to its subject's home partitions, and a
    link to those of both its subject and object. Home partitions come from a static graph. Changes that are invalid
    or match no partition go to ``quarantine``, partitioned by reason.
    """

    source_schema = CHANGE_SCHEMA

    def __init__(self, graph: InstanceGraph, class_index: Table, path: str):
        super().__init__(graph.spark, path)
        class_index = materialize(class_index)
        self._class_homes = class_homes(class_index).select(
            o="cls", class_homes="homes"
        )
        self._homes = materialize(
            get_home_partitions(graph.stated_classes, class_index)
        )
        self.logs = GrowingTable(
            self.spark, f"{path}/logs", _LOG_SCHEMA, "partition_id", ["change_id"]
        )
        self.quarantine = GrowingTable(
            self.spark,
            f"{path}/quarantine",
            f"reason string, {CHANGE_SCHEMA}",
            "reason",
            ["change_id"],
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        home_partitions = prune_lookup_table(
            self._homes, InstanceGraph(batch_df).entities
        )
        hot_keys = {column: HotKeys(batch_df, [column]) for column in ("s", "o")}
        joined = lookup_join(
            batch_df,
            home_partitions.select(s="uri", s_homes="homes"),
            "s",
            "left",
            hot=hot_keys["s"],
            distinct=True,
        )
        joined = lookup_join(
            joined,
            home_partitions.select(o="uri", o_homes="homes"),
            "o",
            "left",
            hot=hot_keys["o"],
        )
        joined = lookup_join(joined, self._class_homes, "o", "left", hot=hot_keys["o"])
        partitions = (
            F.when(~is_valid_change(), None)
            .when(is_type(), F.col("class_homes"))
            .when(
                is_link(),
                F.coalesce(F.array_union("s_homes", "o_homes"), "s_homes", "o_homes"),
            )
            .otherwise(F.col("s_homes"))
        )
        routed = materialize(
            joined.select(*batch_df.columns, partitions.alias("partitions"))
        ).df
        log_entries = routed.selectExpr(
            "explode(partitions) AS partition_id",
            "change_id",
            "op",
            *TRIPLE_COLUMNS,
            "changed_at",
        )
        reason = (
            F.when(is_valid_change(), "no_partition")
            .otherwise("invalid")
            .alias("reason")
        )
        rejected = routed.where("partitions IS NULL").select(reason, *batch_df.columns)
        run_concurrently(
            self.spark,
            lambda: self.logs.add(batch_id, log_entries),
            lambda: self.quarantine.add(batch_id, rejected),
        )

    def read(self) -> DataFrame:
        return self.logs.read()
