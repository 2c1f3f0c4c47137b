"""Read and write headerless two-column CSV, used for metrics, partition sizes and the class index."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# RFC 4180 quoting with no whitespace trimming, so that every term round-trips unchanged.
_CSV_OPTIONS = {
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def write_pairs(pairs: DataFrame, path: str) -> None:
    # Records starting with the comment character get quoted, which stops readers from stripping a leading U+FEFF (BOM).
    pairs.write.options(**_CSV_OPTIONS, comment=chr(0xFEFF)).csv(path, mode="overwrite")


def read_pairs(spark: SparkSession, path: str, schema: str) -> DataFrame:
    reader = spark.read.options(**_CSV_OPTIONS, multiLine=True, mode="FAILFAST").schema(
        schema
    )
    # Nulls are never written, so any null read back represents an empty string.
    return reader.csv(path).fillna("")


def write_class_index(class_index: DataFrame, path: str) -> None:
    """Write one record per class: the class, followed by its space-separated partition ids."""
    partition_ids = F.expr("array_join(sort_array(collect_set(partition_id)), ' ')")
    write_pairs(class_index.groupBy("cls").agg(partition_ids), path)


def read_class_index(spark: SparkSession, path: str) -> DataFrame:
    """Read the class index as (cls, partition_ids), with the ids in ascending order."""
    records = read_pairs(spark, path, "cls string, ids string")
    return records.selectExpr(
        "cls", "CAST(split(ids, ' ') AS array<bigint>) AS partition_ids"
    )
