"""Registry of all predefined queries, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tripleshard.queries import (
    design,
    entities,
    graphs,
    history,
    placement,
    plan_reports,
    profiling,
    reads,
    upkeep,
)

# Register every public function defined in these modules that is annotated to return a DataFrame.
QUERIES: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: function
    for module in (
        graphs,
        profiling,
        design,
        placement,
        plan_reports,
        reads,
        upkeep,
        history,
        entities,
    )
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
    if inspect.signature(function).return_annotation is DataFrame
}
