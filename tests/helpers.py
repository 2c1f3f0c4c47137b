"""Helpers for building small test tables and comparing results."""

import json
import math
from collections import Counter
from contextlib import contextmanager
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tripleshard.execution import files
from tripleshard.execution.scratch import get_scratch_dir
from tripleshard.execution.settings import BROADCAST_BYTES, HOT_KEY_ROWS, TASK_BYTES
from tripleshard.functions.terms import TRIPLE_SCHEMA
from tripleshard.sources.tables import SCHEMAS

# Configs that force small inputs through the code paths intended for large data.
NO_BROADCAST_CONF = {
    BROADCAST_BYTES.key: -1,
    HOT_KEY_ROWS.key: 8,
    "spark.sql.autoBroadcastJoinThreshold": -1,
}
NO_TASK_MEMORY_CONF = {TASK_BYTES.key: 0}


def to_arrow_table(rows, schema):
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
    )


def table(spark, rows, schema=TRIPLE_SCHEMA):
    return spark.createDataFrame(to_arrow_table(rows, schema), schema)


@contextmanager
def configured(spark, settings):
    original_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


@contextmanager
def work_done(spark):
    """Sum ``rows_read`` (from files), ``rows_shuffled`` and ``bytes_shuffled`` over all Spark jobs run in the block."""

    def get_flushed_event_log():
        spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
        return next(Path(spark.conf.get("spark.eventLog.dir")).glob("local-*"))

    totals = Counter()
    start_offset = get_flushed_event_log().stat().st_size
    yield totals
    with get_flushed_event_log().open() as log:
        log.seek(start_offset)
        stages = [
            json.loads(line)
            for line in log
            if line.startswith('{"Event":"SparkListenerStageCompleted"')
        ]
    for stage in stages:
        metrics = {
            metric["Name"]: metric["Value"]
            for metric in stage["Stage Info"]["Accumulables"]
        }
        totals["rows_read"] += metrics.get("internal.metrics.input.recordsRead", 0)
        totals["bytes_shuffled"] += metrics.get(
            "internal.metrics.shuffle.write.bytesWritten", 0
        )
        totals["rows_shuffled"] += metrics.get(
            "internal.metrics.shuffle.write.recordsWritten", 0
        )


@contextmanager
def leaving_no_scratch(spark):
    """Assert that the block leaves nothing in the scratch directory except checkpoints, which Spark cleans up itself."""
    existing_names = set(files.children(spark, get_scratch_dir(spark)))
    yield
    assert all(
        name in existing_names or name.startswith("rdd-")
        for name in files.children(spark, get_scratch_dir(spark))
    )


def plain(value):
    if isinstance(value, dict):
        value = list(value.values())
    return tuple(map(plain, value)) if isinstance(value, (list, tuple)) else value


def collect_rows(rows):
    """Collect the rows of a DataFrame, an Arrow table or any iterable as nested tuples."""
    if isinstance(rows, DataFrame):
        rows = rows.toArrow()
    return [
        plain(row) for row in (rows.to_pylist() if isinstance(rows, pa.Table) else rows)
    ]


def assert_same_rows(actual, expected):
    """Assert that the rows are equal as multisets, with a tolerance for floating-point rounding."""

    def sort_key(row):
        return repr([str(value) for value in row if not isinstance(value, float)])

    def is_close(a, b):
        return (
            math.isclose(a, b, rel_tol=1e-10, abs_tol=1e-12)
            if isinstance(a, float) and b is not None
            else a == b
        )

    actual, expected = (
        sorted(collect_rows(rows), key=sort_key) for rows in (actual, expected)
    )
    for actual_row, expected_row in zip(actual, expected):
        rows_match = len(actual_row) == len(expected_row) and all(
            map(is_close, actual_row, expected_row)
        )
        assert (
            rows_match
        ), f"{actual_row} instead of {expected_row}, in {len(actual)} rows instead of {len(expected)}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def get_executed_plan(df):
    """Run the query and return its final physical plan as text, after adaptive query execution."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def run_duckdb_query(data_dir, sql):
    """Run a DuckDB SQL query over the Parquet tables in ``data_dir`` and return an Arrow table."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        result = pa.table(connection.sql(sql).arrow())
    utc_timestamp_type = pa.timestamp("us", "UTC")
    fields = [
        (
            field.with_type(utc_timestamp_type)
            if pa.types.is_timestamp(field.type)
            else field
        )
        for field in result.schema
    ]
    return result.cast(pa.schema(fields))
