"""Column expressions for RDF terms and triples. Terms are opaque strings compared by exact match."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F

RDF_TYPE = "<http://www.w3.org/1999/02/22-rdf-syntax-ns#type>"

TRIPLE_COLUMNS = ["s", "p", "o"]
TRIPLE_SCHEMA = "s string, p string, o string"

# Compression codec for Parquet files of terms. Spark's default codec produces much larger files.
TERM_CODEC = "zstd"

# Predicates with at least this many code points are too long to use as directory names.
MAX_PREDICATE_LENGTH = 150


def is_quoted(term: Column) -> Column:
    """Check whether a term is a literal."""
    return term.contains('"')


def normalize_term(term: Column) -> Column:
    """Add any missing angle brackets to a non-literal term."""
    has_open = term.startswith("<")
    has_close = term.endswith(">")
    bracketed = F.concat(
        F.when(has_open, "").otherwise("<"), term, F.when(has_close, "").otherwise(">")
    )
    return F.when((has_open & has_close) | is_quoted(term), term).otherwise(bracketed)


def is_type() -> Column:
    """Check whether the row is an ``rdf:type`` triple."""
    return F.col("p") == RDF_TYPE


def is_literal() -> Column:
    """Check whether the row is a non-type triple with a literal object."""
    return ~is_type() & is_quoted(F.col("o"))


def is_link() -> Column:
    """Check whether the row is a triple that links two entities."""
    # Spark would propagate a filter on ``o`` alone to any table joined on that column, which would prevent it
    # from reusing one shuffle or broadcast of that table for both the subject and object joins.
    return ~is_type() & (triple_kind() == "link")


def triple_kind() -> Column:
    return (
        F.when(is_type(), "type")
        .when(is_quoted(F.col("o")), "literal")
        .otherwise("link")
    )


def all_not_null(*columns: str) -> Column:
    """Build a filter equivalent to ``dropna`` that Spark can push down to the scan."""
    return F.expr(" AND ".join(f"{column} IS NOT NULL" for column in columns))


def digest(*columns: str) -> list[Column]:
    """Return a 128-bit hash of the columns as two 64-bit columns, ``low`` and ``high``."""
    return [
        F.xxhash64(F.lit(seed), *columns).alias(name)
        for seed, name in enumerate(("low", "high"))
    ]


def get_bucket_id(term_col: str, n_buckets: int) -> Column:
    """Return a term's hash bucket. If m divides n, its ID with m buckets is its ID with n buckets modulo m."""
    return F.pmod(F.xxhash64(term_col), F.lit(n_buckets)).cast("int")


def predicate_key(predicate: Column) -> Column:
    """Lowercase a predicate and replace everything except ASCII letters and digits with underscores."""
    # Only ASCII remains, so use ``translate``: the first call to ``lower`` takes seconds to load Unicode tables.
    return F.translate(
        F.regexp_replace(predicate, "[^A-Za-z0-9]", "_"),
        ascii_uppercase,
        ascii_lowercase,
    )


def folder_key(predicate: Column) -> Column:
    """Return a predicate's directory name: its key, truncated to fit file system limits."""
    return predicate_key(F.substring(predicate, 1, MAX_PREDICATE_LENGTH - 1))


def is_predicate_too_long(predicate: Column) -> Column:
    """Check whether a predicate is too long for a directory name. The cheap byte-length check rules out most."""
    return (F.octet_length(predicate) >= MAX_PREDICATE_LENGTH) & (
        F.length(predicate) >= MAX_PREDICATE_LENGTH
    )
