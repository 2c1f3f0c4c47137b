"""Graph profile export for other tools: class metrics as text and link statistics as Parquet."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripleshard.execution.concurrency import run_concurrently
from tripleshard.execution.joins import union_all
from tripleshard.operators.statistics import LINK_STATISTICS_SCHEMA
from tripleshard.sources.text_tables import read_pairs, write_pairs

# Maps each metric's directory name to its class metrics column and a filter for the classes that have the metric.
_METRICS = {
    "count": ("n_instances", "n_instances > 0"),
    "frequency": ("frequency", "frequency > 0"),
    "betweenness": ("betweenness", "betweenness IS NOT NULL"),
    "importance": ("importance", "importance IS NOT NULL"),
}


def write_metrics(
    class_metrics: DataFrame, link_statistics: DataFrame, path: str
) -> None:
    metric_writers = [
        partial(
            write_pairs,
            class_metrics.where(condition).select("cls", column),
            f"{path}/{metric}",
        )
        for metric, (column, condition) in _METRICS.items()
    ]
    link_stats_writer = partial(
        link_statistics.write.parquet, f"{path}/link_statistics", mode="overwrite"
    )
    run_concurrently(class_metrics.sparkSession, link_stats_writer, *metric_writers)


def read_metrics(spark: SparkSession, path: str) -> tuple[DataFrame, DataFrame]:
    """Return the class metrics as (metric, cls, value), along with the link statistics."""
    metric_dfs = [
        read_pairs(spark, f"{path}/{metric}", "cls string, value double").select(
            F.lit(metric).alias("metric"), "*"
        )
        for metric in _METRICS
    ]
    return union_all(*metric_dfs), spark.read.schema(LINK_STATISTICS_SCHEMA).parquet(
        f"{path}/link_statistics"
    )
