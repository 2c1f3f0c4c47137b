"""Helpers for the few steps that run Python code on executors."""

import sys

from pyspark import cloudpickle
from pyspark.sql import SparkSession


def register_pickle_by_value(module_name: str) -> None:
    """Pickle a module's functions by value, so that executors do not need this package installed."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])


def get_default_parallelism(spark: SparkSession) -> int:
    return spark.sparkContext.defaultParallelism
