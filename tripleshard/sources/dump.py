"""Raw input datasets: RDF text files with instance data and, usually, a schema."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripleshard.execution.joins import union_all
from tripleshard.execution.scratch import materialize
from tripleshard.operators.instance_graph import InstanceGraph, StagedGraph
from tripleshard.sources.ntriples import read_ntriples, read_schema
from tripleshard.sources.turtle import read_turtle

INSTANCE_FORMATS = ("text", "parquet", "turtle")


@dataclass(frozen=True)
class Dump:
    """An RDF dataset made up of instance data and an optional schema.

    Each path points to a text file or a directory of text files. The instance data may also be a ``parquet`` table
    (s, p, o). With the ``turtle`` format, both inputs are parsed as Turtle and must be well-formed.
    """

    spark: SparkSession
    instance_path: str
    schema_path: str | None = None
    instance_format: str = "text"

    def graph(self) -> InstanceGraph:
        """Load the instance graph. Text input is staged so that it is parsed only once."""
        if self.instance_format == "parquet":
            return InstanceGraph(self.spark.read.parquet(self.instance_path))
        if self.instance_format == "turtle":
            with read_turtle(self.spark, self.instance_path) as triples:
                return StagedGraph(triples)
        return StagedGraph(read_ntriples(self.spark, self.instance_path))

    def schema(self) -> DataFrame | None:
        if self.schema_path and self.instance_format == "turtle":
            with read_turtle(self.spark, self.schema_path) as triples:
                return materialize(triples).df
        return read_schema(self.spark, self.schema_path) if self.schema_path else None

    def fingerprint(self) -> str:
        """Return a digest of the file paths, sizes and modification times, without reading file contents."""
        paths = [path for path in (self.instance_path, self.schema_path) if path]
        listings = [
            self.spark.read.load(path, "binaryFile").withColumn("input", F.lit(path))
            for path in paths
        ]
        digest_expr = F.bit_xor(
            F.xxhash64("input", "path", "length", "modificationTime")
        )
        n_files, digest = union_all(*listings).agg(F.count("*"), digest_expr).first()
        return f"{' and '.join(paths)}: {n_files} files, digest {digest}"
