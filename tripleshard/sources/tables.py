"""Read the Parquet tables in a data directory using their declared schemas."""

from pyspark.sql import DataFrame, SparkSession

from tripleshard.functions.terms import TRIPLE_SCHEMA

LINE_SCHEMA = "file_name string, line_no bigint, line string"
CHANGE_SCHEMA = f"change_id bigint, op string, {TRIPLE_SCHEMA}, changed_at timestamp, published_at timestamp"
LOOKUP_SCHEMA = "lookup_id bigint, asked_at timestamp, uri string"

SCHEMAS = {
    "instance_triples": TRIPLE_SCHEMA,
    "schema_triples": TRIPLE_SCHEMA,
    "instance_lines": LINE_SCHEMA,
    "schema_lines": LINE_SCHEMA,
    "triple_changes": CHANGE_SCHEMA,
    "fragment_plans": "plan_name string, partition_id bigint, src string, p string, dst string",
    "saved_patterns": "pattern_id bigint, shape string, cls string, predicates array<string>",
    "entity_lookups": LOOKUP_SCHEMA,
    "vocabulary_triples": f"vocab_id bigint, {TRIPLE_SCHEMA}",
    "predicate_costs": "p string, weight double",
    "landmarks": "uri string",
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")
