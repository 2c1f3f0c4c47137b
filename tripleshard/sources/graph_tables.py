"""Graphs stored as two Parquet tables: vertices, and edges that reference vertex ids."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tripleshard.execution.concurrency import run_concurrently


@dataclass(frozen=True)
class GraphFormat:
    """The vertex and edge schemas of a stored graph. Any other columns are dropped on write."""

    vertex_schema: str
    edge_schema: str

    def write(self, vertices: DataFrame, edges: DataFrame, path: str) -> None:
        def write_table(df: DataFrame, schema: str, table_name: str) -> None:
            df.select(StructType.fromDDL(schema).names).write.parquet(
                f"{path}/{table_name}", mode="overwrite"
            )

        run_concurrently(
            vertices.sparkSession,
            lambda: write_table(vertices, self.vertex_schema, "vertices"),
            lambda: write_table(edges, self.edge_schema, "edges"),
        )

    def read(self, spark: SparkSession, path: str) -> tuple[DataFrame, DataFrame]:
        """Read the graph at ``path`` as (vertices, edges)."""
        return (
            spark.read.schema(self.vertex_schema).parquet(f"{path}/vertices"),
            spark.read.schema(self.edge_schema).parquet(f"{path}/edges"),
        )


SCHEMA_GRAPH = GraphFormat(
    "id bigint, uri string", "src_id bigint, dst_id bigint, p string, weight double"
)

INSTANCE_GRAPH = GraphFormat(
    "id bigint, uri string, types array<string>, literals array<struct<p:string,o:string>>",
    "src_id bigint, dst_id bigint, p string",
)
