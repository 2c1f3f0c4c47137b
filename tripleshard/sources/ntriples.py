"""Lenient parsing, validation and writing of line-based RDF text (N-Triples)."""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripleshard.execution.concurrency import run_concurrently
from tripleshard.execution.joins import with_join_hint
from tripleshard.execution.scratch import spill
from tripleshard.functions.lines import (
    decode_term,
    encode_term,
    format_line,
    is_comment,
    get_line_error,
    split_fields,
    get_strict_validation_error,
    strict_form,
    trim,
    strip_trailing_dot,
)
from tripleshard.functions.terms import TRIPLE_COLUMNS, normalize_term

_LINES_PER_GZIP_FILE = 1_000_000

QUARANTINE_SCHEMA = "file_name string, line_no bigint, reason string, line string"

_ENCODING_MARKER = "# In this file, <urn:x-encoded-term:...> stands for the term that it holds in URL encoding."


def parse_lines(lines: DataFrame, *passthrough_columns: str) -> DataFrame:
    """Parse the ``line`` column of a batch or streaming DataFrame into (s, p, o) plus any ``passthrough_columns``.

    Duplicates are kept. Comments and lines with fewer than three fields are dropped, and missing trailing dots and
    angle brackets are tolerated. Nothing is unescaped or validated; use ``validate_lines`` to catch lines that would
    be parsed incorrectly.
    """
    return _extract_triples(_split_fields(lines), *passthrough_columns)


def read_ntriples(spark: SparkSession, path: str) -> DataFrame:
    """Read triples from a text file or a directory of text files."""
    return parse_lines(spark.read.text(path).selectExpr("value AS line"))


def read_schema(spark: SparkSession, path: str) -> DataFrame:
    """Read triples like ``read_ntriples``, decoding terms in files that have the ``write_schema`` encoding marker."""
    lines = spark.read.text(path).selectExpr(
        "value AS line", "_metadata.file_path AS file"
    )
    encoded_files = [
        row.file
        for row in lines.where(F.col("line") == _ENCODING_MARKER)
        .select("file")
        .collect()
    ]
    if not encoded_files:
        return parse_lines(lines)
    encoded = parse_lines(lines.where(F.col("file").isin(encoded_files)))
    decoded = encoded.select(
        [decode_term(F.col(name)).alias(name) for name in TRIPLE_COLUMNS]
    )
    return decoded.union(parse_lines(lines.where(~F.col("file").isin(encoded_files))))


def write_schema(triples: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write triples as text that round-trips losslessly through ``read_schema``, whatever their terms contain.

    Terms that the parser would split or alter are encoded, and each file starts with an encoding marker comment.
    """
    line = format_line(*(encode_term(F.col(name)) for name in TRIPLE_COLUMNS))
    is_first_row = F.expr(
        "monotonically_increasing_id() = shiftleft(bigint(spark_partition_id()), 33)"
    )
    lines = triples.select(
        F.concat(F.when(is_first_row, f"{_ENCODING_MARKER}\n").otherwise(""), line)
    )
    lines.write.save(path, "text", mode, maxRecordsPerFile=0)


def export_ntriples(
    triples: DataFrame, path: str, folders_by: Sequence[str] = (), *, gzip: bool = False
) -> DataFrame:
    """Write valid N-Triples to a new directory, partitioned by ``folders_by``, and return the quarantined rows.

    Invalid terms are never repaired. Their rows are written to the ``_quarantine`` Parquet table instead, with
    a ``reason`` of invalid_subject, invalid_predicate or invalid_object.

    With ``gzip``, the output is compressed. Gzip files are not splittable, so the number of lines per file is capped.
    """
    terms = [F.col(name) for name in TRIPLE_COLUMNS]
    quarantine_path = f"{path}/_quarantine/triples"
    validated = spill(
        triples.select(
            *folders_by,
            *TRIPLE_COLUMNS,
            get_strict_validation_error(*terms).alias("reason"),
        )
    )
    lines = validated.df.where("reason IS NULL").select(
        *folders_by, format_line(*map(strict_form, terms))
    )
    options = (
        {"compression": "gzip", "maxRecordsPerFile": _LINES_PER_GZIP_FILE}
        if gzip
        else {}
    )
    lines.write.options(**options).partitionBy(*folders_by).text(path)
    validated.df.where("reason IS NOT NULL").write.parquet(quarantine_path)
    validated.release()
    return triples.sparkSession.read.schema(validated.df.schema).parquet(
        quarantine_path
    )


@contextmanager
def numbered_lines(spark: SparkSession, path: str) -> Iterator[DataFrame]:
    """Yield the lines of text files as (file_name, line_no, line), numbered from 1 within each file.

    Large files are read as parallel blocks, and only the per-block line counts are sorted. This requires a temporary
    copy of the lines, which is released when the context manager exits.
    """
    block_keys = ["file_name", "block"]
    lines = spill(
        spark.read.text(path).select(
            F.col("_metadata.file_path").alias("file_name"),
            F.col("_metadata.file_block_start").alias("block"),
            F.monotonically_increasing_id().alias("position"),
            F.col("value").alias("line"),
        )
    )
    block_stats = lines.df.groupBy(block_keys).agg(
        F.count("*").alias("n_lines"), F.max("position").alias("last")
    )
    cumulative_lines = F.sum("n_lines").over(
        Window.partitionBy("file_name").orderBy("block")
    )
    offsets = block_stats.select(
        *block_keys, (cumulative_lines - F.col("last")).alias("shift")
    )
    try:
        yield lines.df.join(with_join_hint(offsets), block_keys).selectExpr(
            "file_name", "position + shift AS line_no", "line"
        )
    finally:
        lines.release()


def validate_lines(
    lines: DataFrame,
    triples_path: str,
    quarantine_path: str,
    mode: str = "errorifexists",
) -> DataFrame:
    """Write the triples from valid lines, and quarantine malformed lines with their location and error reason.

    ``lines`` must have the columns file_name, line_no and line, and ``mode`` is a Spark save mode. Returns the
    quarantine table.
    """
    spark = lines.sparkSession
    reason = get_line_error(*map(F.col, ["trimmed", *TRIPLE_COLUMNS]))
    validated = _add_column_without_inlining(
        _split_fields(lines), "reason", reason
    ).where("trimmed != ''")
    valid_triples = _extract_triples(validated.where("reason IS NULL"))
    invalid_lines = validated.where("reason IS NOT NULL").select(
        "file_name", "line_no", "reason", "line"
    )
    run_concurrently(
        spark,
        lambda: valid_triples.write.parquet(triples_path, mode=mode),
        lambda: invalid_lines.write.parquet(quarantine_path, mode=mode),
    )
    return spark.read.schema(QUARANTINE_SCHEMA).parquet(quarantine_path)


def _split_fields(lines: DataFrame) -> DataFrame:
    """Drop comment lines and tokenize the rest, adding the ``trimmed``, ``body``, ``fields``, s, p and o columns."""
    lines = lines.where(~is_comment(F.col("line"))).withColumn(
        "trimmed", trim(F.col("line"))
    )
    lines = lines.withColumn("body", strip_trailing_dot(F.col("trimmed")))
    lines = _add_column_without_inlining(lines, "fields", split_fields(F.col("body")))
    return lines.withColumns(
        {
            name: trim(F.get("fields", index))
            for index, name in enumerate(TRIPLE_COLUMNS)
        }
    )


def _extract_triples(split_lines: DataFrame, *passthrough_columns: str) -> DataFrame:
    terms = F.struct(
        [normalize_term(F.col(name)).alias(name) for name in TRIPLE_COLUMNS]
    )
    return _add_column_without_inlining(
        split_lines.where("size(fields) = 3"), "terms", terms
    ).select("terms.*", *passthrough_columns)


def _add_column_without_inlining(df: DataFrame, name: str, value: Column) -> DataFrame:
    """Add a column through ``explode``, which stops Catalyst from inlining its expression into downstream filters."""
    return df.withColumn(name, F.explode(F.array(value)))
