"""Storage for graph history, recorded as the validity periods of each triple."""

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripleshard.functions.terms import TERM_CODEC, TRIPLE_COLUMNS, TRIPLE_SCHEMA
from tripleshard.operators.changes import presence_periods
from tripleshard.operators.periods import is_valid_at
from tripleshard.sources.manifest import read_manifest, writing

HISTORY_SCHEMA = (
    f"{TRIPLE_SCHEMA}, version int, valid_from timestamp, valid_to timestamp"
)


@dataclass(frozen=True)
class TripleHistory:
    """A history table (SCD Type 2) with one row per triple and contiguous validity period.

    Most triples never change. They are partitioned separately from periods that have a start or an end, so change
    queries scan only the latter. Rows are clustered by subject so they can be partially aggregated before a shuffle.
    """

    spark: SparkSession
    path: str

    @classmethod
    def write(
        cls, triples: DataFrame, changes: DataFrame, path: str
    ) -> "TripleHistory":
        """Build the history from an initial snapshot and a change feed, overwriting any history at ``path``."""
        periods = presence_periods(triples, changes)
        span = F.expr("if(coalesce(valid_from, valid_to) IS NULL, 'always', 'limited')")
        sorted_periods = periods.withColumn("span", span).sortWithinPartitions(
            "span", F.hash("s")
        )
        with writing(triples.sparkSession, path):
            writer = sorted_periods.write.option("partitionOverwriteMode", "static")
            writer.parquet(
                f"{path}/periods",
                mode="overwrite",
                partitionBy="span",
                compression=TERM_CODEC,
            )
        return cls(triples.sparkSession, path)

    def periods(self) -> DataFrame:
        """Return (s, p, o, version, valid_from, valid_to). Raises ``FileNotFoundError`` for an incomplete history."""
        return self._scan().drop("span")

    def limited_periods(self) -> DataFrame:
        """Return the periods that have a start or an end timestamp."""
        return self._scan().where("span = 'limited'").drop("span")

    def outset(self) -> DataFrame:
        """Return the initial snapshot: the triples present before any changes."""
        return self.periods().where("valid_from IS NULL").select(TRIPLE_COLUMNS)

    def at(self, timestamp: datetime) -> DataFrame:
        """Return the snapshot as of ``timestamp``, including changes made at exactly that time."""
        return (
            self.periods().where(is_valid_at(F.lit(timestamp))).select(TRIPLE_COLUMNS)
        )

    def difference(self, start: datetime, end: datetime) -> DataFrame:
        """Return the net adds and deletes (op, s, p, o) that turn the ``start`` snapshot into the ``end`` snapshot."""
        delta = is_valid_at(F.lit(end)).cast("int") - is_valid_at(F.lit(start)).cast(
            "int"
        )
        net_changes = (
            self.limited_periods()
            .where(delta != 0)
            .groupBy(TRIPLE_COLUMNS)
            .agg(F.sum(delta).alias("gain"))
        )
        return net_changes.where("gain != 0").selectExpr(
            "if(gain > 0, 'add', 'delete') AS op", *TRIPLE_COLUMNS
        )

    def _scan(self) -> DataFrame:
        if read_manifest(self.spark, self.path) is None:
            raise FileNotFoundError(f"no complete history at {self.path}")
        return self.spark.read.schema(f"{HISTORY_SCHEMA}, span string").parquet(
            f"{self.path}/periods"
        )
