"""A persistent triple table updated from a change feed of adds and deletes."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripleshard.execution.joins import deduplicate_by, without
from tripleshard.execution.scratch import Measured, materialize
from tripleshard.functions.terms import (
    TERM_CODEC,
    TRIPLE_COLUMNS,
    TRIPLE_SCHEMA,
    all_not_null,
)
from tripleshard.operators.changes import (
    DECISION_SCHEMA,
    deciding_changes,
    is_valid_change,
    latest,
)
from tripleshard.sources.batches import MergedTable, without_repeats
from tripleshard.sources.tables import CHANGE_SCHEMA


class TripleTable:
    """A merge-on-read table of immutable base triples plus the latest change to each modified triple.

    Deletes are kept as timestamped tombstones, so a late or duplicate change never overrides a newer one.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path
        self.decisions = MergedTable(spark, f"{path}/changes", DECISION_SCHEMA, latest)
        self.quarantine = MergedTable(
            spark, f"{path}/quarantine", CHANGE_SCHEMA, without_repeats
        )

    @classmethod
    def create(cls, triples: DataFrame, path: str) -> "TripleTable":
        """Create a table from the distinct triples that contain no nulls, clustered by subject."""
        table = cls(triples.sparkSession, path)
        if table.decisions.n_batches:
            raise FileExistsError(f"{path} already holds an edited table")
        deduplicated = deduplicate_by(
            triples.where(all_not_null(*TRIPLE_COLUMNS)).select(TRIPLE_COLUMNS), "s"
        )
        clustered = deduplicated.sortWithinPartitions(F.hash("s"))
        clustered.write.parquet(
            f"{path}/base", mode="overwrite", compression=TERM_CODEC
        )
        return table

    def base(self) -> DataFrame:
        return self.spark.read.schema(TRIPLE_SCHEMA).parquet(f"{self.path}/base")

    def merge(self, changes: DataFrame, batch_id: int | None = None) -> Measured:
        """Merge a batch of changes, quarantine its invalid rows, and return its latest change per triple."""
        batch_id = self.decisions.n_batches if batch_id is None else batch_id
        latest_changes = materialize(deciding_changes(changes))
        self.quarantine.upsert(batch_id, changes.where(~is_valid_change()).distinct())
        self.decisions.upsert(batch_id, latest_changes.df)
        return latest_changes

    def read(self, before_batch: int | None = None) -> DataFrame:
        """Return the current triples, or the snapshot just before ``before_batch`` if given."""
        changed = materialize(
            self.decisions.read(before_batch).select(*TRIPLE_COLUMNS, "present")
        )
        return without(self.base(), changed.select(*TRIPLE_COLUMNS)).union(
            changed.df.where("present").select(TRIPLE_COLUMNS)
        )
