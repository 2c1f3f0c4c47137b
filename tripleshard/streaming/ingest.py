"""Incrementally ingest RDF text files as they arrive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripleshard.functions.terms import TRIPLE_COLUMNS, TRIPLE_SCHEMA
from tripleshard.sources.batches import MergedTable, summed_by
from tripleshard.sources.ntriples import parse_lines
from tripleshard.streaming.job import StreamJob


class TripleIngest(StreamJob):
    """Maintains a table (s, p, o, n_lines) of distinct triples and the number of input lines containing each."""

    source_format = "text"
    source_schema = "line string"

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path)
        self.table = MergedTable(
            spark,
            f"{path}/triples",
            f"{TRIPLE_SCHEMA}, n_lines bigint",
            summed_by(*TRIPLE_COLUMNS),
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        self.table.upsert(
            batch_id,
            parse_lines(batch_df)
            .groupBy(TRIPLE_COLUMNS)
            .agg(F.count("*").alias("n_lines")),
        )

    def read(self) -> DataFrame:
        return self.table.read()
