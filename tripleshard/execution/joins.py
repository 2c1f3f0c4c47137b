"""Join helpers that choose a strategy from measured table sizes and salt hot keys to handle skew."""

from collections.abc import Callable
from dataclasses import replace

from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from tripleshard.execution.concurrency import locked_cached_property, run_concurrently
from tripleshard.execution.scratch import Measured, Table, materialize, total_bytes
from tripleshard.execution.settings import (
    BROADCAST_BYTES,
    HOT_KEY_ROWS,
    MIB,
    TASK_BYTES,
    get_shuffle_partitions,
)
from tripleshard.execution.tasks import get_default_parallelism

# In-memory size of a row containing a single hash.
_BYTES_PER_HASH = 24

# The Bloom filter is stored as a table with this many 64-bit words per row. Each key sets three bits in one word.
_FILTER_WORDS = 16
_BYTES_PER_FILTER_ROW = 8 * (_FILTER_WORDS + 2)

# The target bits per key give a false positive rate of about 1%. At the minimum, the rate is about 50%.
_BITS_PER_KEY = 16
_MIN_BITS_PER_KEY = 2

# Expected sample count and number of salt buckets for a key right at the hot key threshold.
_SAMPLE_HITS = 100
_MIN_SALTS = 8

# Caps the hot key broadcast at 24 MB. Any key beyond this limit accounts for under a millionth of the rows.
_MAX_HOT_KEYS = 1_000_000


class HotKeys:
    """Detects a table's hot (skewed) keys lazily, when a shuffle join first needs them.

    The key consists of the ``on`` columns, or all columns by default. Hot keys are estimated from a sample.
    Misclassifying a key affects only performance, not correctness: every key is still joined.
    """

    def __init__(self, rows: DataFrame, on: list[str] | None = None):
        self._rows, self._on = rows, on or rows.columns

    @property
    def found(self) -> bool:
        return self._salts.rows > 0

    @property
    def has_hot_rows(self) -> bool:
        """Whether duplicates of a single row are enough to reach the hot key threshold."""
        return bool(self._salts.observed["has_hot_rows"])

    def mark(self, rows: DataFrame, columns: list[str]) -> DataFrame:
        """Add ``_n_salts``: the number of salt buckets for the row's key, or null if the key is not hot."""
        join_condition = F.expr(f"{_hash_sql(rows.select(columns))} = _hash")
        return rows.join(F.broadcast(self._salts.df), join_condition, "left").drop(
            "_hash"
        )

    def copied_to_salts(self, table: Measured, columns: list[str]) -> Measured:
        """Replicate each row once per ``_salt`` of its key and recompute the table size without materializing it."""
        exploded_salt = F.expr("explode(sequence(0, coalesce(_n_salts, 1) - 1))")
        replicated_df = (
            self.mark(table.df, columns)
            .withColumn("_salt", exploded_salt)
            .drop("_n_salts")
        )
        n_rows, n_bytes = replicated_df.agg(
            F.count("*"), total_bytes(replicated_df)
        ).first()
        return replace(table.view(replicated_df), rows=n_rows, bytes=n_bytes)

    @locked_cached_property
    def _salts(self) -> Measured:
        spark = self._rows.sparkSession
        n_salts = F.expr(
            f"int(least(heat * {_MIN_SALTS}, {_MIN_SALTS * get_shuffle_partitions(spark)}))"
        )
        hot = (
            self._heat(HOT_KEY_ROWS.of(spark))
            .where("heat >= 1")
            .withColumn("_n_salts", n_salts)
        )
        hot = materialize(
            hot.orderBy(F.desc("heat")).limit(_MAX_HOT_KEYS),
            has_hot_rows=F.max("row_heat") >= 1,
        )
        return hot.select("_hash", "_n_salts")

    def _heat(self, threshold: int) -> DataFrame:
        """Estimate the skew of each key as (_hash, heat, row_heat).

        ``heat`` is the key's row count and ``row_heat`` is the count of its most frequent row, both as
        multiples of ``threshold``.
        """
        fraction = min(1.0, _SAMPLE_HITS / threshold)
        key_hash = F.expr(_hash_sql(self._rows.select(self._on)))
        row_hash = F.expr(_hash_sql(self._rows))
        counts_df = (
            self._rows.sample(fraction=fraction, seed=1)
            .groupBy(key_hash.alias("_hash"), row_hash.alias("_row"))
            .count()
        )
        skew_ratio = F.col("count") / (fraction * threshold)
        return counts_df.groupBy("_hash").agg(
            F.sum(skew_ratio).alias("heat"), F.max(skew_ratio).alias("row_heat")
        )


class PrecomputedHotKeys(HotKeys):
    """Derives hot keys from existing counts, avoiding an extra table scan.

    The counts have one row per key, with its row count (``n_rows``) and the approximate count of its most
    frequent row (``n_copies``).
    """

    def _heat(self, threshold: int) -> DataFrame:
        hash_expr = f"{_hash_sql(self._rows.select(self._on))} AS _hash"
        return self._rows.selectExpr(
            hash_expr,
            f"n_rows / {threshold} AS heat",
            f"n_copies / {threshold} AS row_heat",
        )


def with_join_hint(table: Table) -> DataFrame:
    """Return the right side of a join, hinted with the cheapest strategy its measured size allows.

    Prefers a broadcast join, then a shuffle hash join if each partition fits in memory, then a sort-merge join.
    Use this directly when the left side has few rows per key; otherwise use ``lookup_join``.
    """
    table = materialize(table)
    if table.broadcastable:
        return F.broadcast(table.df)
    fits_in_memory = table.bytes <= TASK_BYTES.of(table.spark) * get_shuffle_partitions(
        table.spark
    )
    return table.df.hint("shuffle_hash" if fits_in_memory else "merge")


def lookup_join(
    fact_df: DataFrame,
    table: Table,
    on: str | list[str],
    how: str = "inner",
    *,
    hot: HotKeys | None = None,
    distinct: bool = False,
) -> DataFrame:
    """Join a potentially skewed ``fact_df`` to a lookup table with few rows per key.

    ``how`` is inner, left, semi or anti. A small lookup table is broadcast. Otherwise each hot key is
    salted in proportion to its row count, and the lookup rows for that key are replicated to every
    salt bucket. Pass ``hot`` when the keys are cheaper to read than ``fact_df`` itself.

    ``distinct`` deduplicates the fact rows first, reusing the join's shuffle.
    """
    table = materialize(table)
    keys = [on] if isinstance(on, str) else list(on)
    if table.broadcastable:
        return (fact_df.distinct() if distinct else fact_df).join(
            with_join_hint(table), keys, how
        )

    if hot is None:
        hot = HotKeys(fact_df if distinct else fact_df.select(keys), keys)
    if hot.found:
        fact_df = _add_salt(fact_df, keys, hot, copies_must_meet=distinct)
        table = hot.copied_to_salts(table, keys)
        keys.append("_salt")
    if distinct:
        fact_df = fact_df.repartition(*keys).distinct()
    return fact_df.join(with_join_hint(table), keys, how).drop("_salt")


def matching(rows: DataFrame, keys: Table, hot: HotKeys | None = None) -> DataFrame:
    """Semi-join a large table to a comparatively small key set, on all columns of ``keys``.

    If the keys are too large to broadcast, the rows are prefiltered by key hash or Bloom filter so that only
    candidate matches are shuffled. Pass ``hot`` unless the table has few rows per key.
    """
    keys = materialize(keys)
    if not keys.broadcastable and (key_filter := _build_key_filter(keys)):
        rows = key_filter(rows, "semi")
    if hot is None:
        return rows.join(with_join_hint(keys), keys.df.columns, "semi")
    return lookup_join(rows, keys, keys.df.columns, "semi", hot=hot)


def without(rows: DataFrame, keys: Table) -> DataFrame:
    """Anti-join a table with few rows per key to ``keys``. This is the complement of ``matching``."""
    keys = materialize(keys)
    if keys.broadcastable or not (key_filter := _build_key_filter(keys)):
        return rows.join(with_join_hint(keys), keys.df.columns, "anti")
    false_positives_df = key_filter(rows, "semi").join(
        with_join_hint(keys), keys.df.columns, "anti"
    )
    return false_positives_df.unionByName(key_filter(rows, "anti"))


def prefilter_by_keys(rows: DataFrame, keys: Measured) -> DataFrame:
    """Approximate ``matching`` without shuffling the rows. The result may include false positives."""
    key_filter = _build_key_filter(keys)
    return key_filter(rows, "semi") if key_filter else rows


def prune_lookup_table(table: Measured, keys: DataFrame) -> Measured:
    """Prune a large lookup table to a few keys, so it is scanned rather than shuffled. Small tables are unchanged."""
    return (
        table
        if table.broadcastable
        else materialize(matching(table.df, keys.distinct()))
    )


def group_by_high_cardinality(
    rows: DataFrame, columns: list[str], key: str
) -> GroupedData:
    """Group a large table by high-cardinality columns. Callers should drop any ``_salt`` column from the result.

    A plain ``groupBy`` would partially aggregate each task's entire input in a hash table for no benefit. Instead,
    the rows are measured and shuffled unaggregated into enough partitions to keep each one small. ``key`` must be
    one of ``columns``; rows sharing a key stay in one partition unless it is hot. Scans the table up to four times.
    """
    spark = rows.sparkSession
    hot = HotKeys(rows, [key])
    (n_bytes,), is_skewed = run_concurrently(
        spark, rows.agg(total_bytes(rows)).first, lambda: hot.found
    )
    n_partitions = max(
        n_bytes // max(TASK_BYTES.of(spark), MIB) + 1,
        min(n_bytes // MIB, get_default_parallelism(spark)),
    )
    rows = (
        _add_salt(rows, [key], hot, copies_must_meet=True, by=columns)
        if is_skewed
        else rows
    )
    salt_columns = ["_salt"] * is_skewed
    return rows.repartition(n_partitions, key, *salt_columns).groupBy(
        *columns, *salt_columns
    )


def deduplicate_by(rows: DataFrame, key: str) -> DataFrame:
    """Drop exact duplicate rows from a large, mostly unique table using ``group_by_high_cardinality``."""
    return (
        group_by_high_cardinality(rows, rows.columns, key)
        .agg(F.count("*").alias("_copies"))
        .select(rows.columns)
    )


def union_all(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    if len(dfs) == 1:
        return dfs[0]
    mid = len(dfs) // 2
    return union_all(*dfs[:mid]).unionByName(
        union_all(*dfs[mid:]), allowMissingColumns=True
    )


def _add_salt(
    df: DataFrame,
    keys: list[str],
    hot: HotKeys,
    *,
    copies_must_meet: bool,
    by: list[str] | None = None,
) -> DataFrame:
    """Add a ``_salt`` that is deterministic across task retries, hashed from the ``by`` columns (default: all)."""
    marked_df = hot.mark(df, keys)
    if copies_must_meet and hot.has_hot_rows:
        # Duplicate rows share a salt, so deduplicate them before the shuffle, at the cost of a second scan.
        marked_df = marked_df.where("_n_salts IS NULL").union(
            marked_df.where("_n_salts IS NOT NULL").distinct()
        )
    # Spark cannot hash map columns, so cast them to strings.
    dtypes = (df.select(by) if by else df).dtypes
    hash_inputs = [
        f"string(`{name}`)" if "map<" in dtype else f"`{name}`"
        for name, dtype in dtypes
    ]
    if not copies_must_meet:
        hash_inputs.append("spark_partition_id()")
    salt = F.expr(f"coalesce(pmod(hash({', '.join(hash_inputs)}), _n_salts), 0)")
    return marked_df.withColumn("_salt", salt).drop("_n_salts")


def _build_key_filter(keys: Measured) -> Callable[[DataFrame, str], DataFrame] | None:
    """Build a broadcast join filter that keeps possible key matches (semi) or definite non-matches (anti).

    Returns None if there are too many keys to broadcast either their hashes or a Bloom filter.
    """
    broadcast_limit = BROADCAST_BYTES.of(keys.spark)
    key_hash = _hash_sql(keys.df)
    hashes_df = keys.df.selectExpr(f"{key_hash} AS _hash")
    if keys.rows * _BYTES_PER_HASH <= broadcast_limit:
        return lambda rows, how: rows.join(
            F.broadcast(hashes_df), F.expr(f"{key_hash} = _hash"), how
        )

    bits_per_block = 64 * _FILTER_WORDS
    n_blocks = min(
        keys.rows * _BITS_PER_KEY // bits_per_block + 1,
        broadcast_limit // _BYTES_PER_FILTER_ROW,
    )
    if n_blocks * bits_per_block < keys.rows * _MIN_BITS_PER_KEY:
        return None
    block_index = f"pmod(_hash >> 24, {n_blocks})"
    word_index = f"pmod(_hash >> 18, {_FILTER_WORDS})"
    bitmask = " | ".join(
        f"shiftleft(1L, int((_hash >> {shift}) & 63))" for shift in (0, 6, 12)
    )
    word_aggs = (
        F.expr(f"bit_or(if({word_index} = {n}, {bitmask}, 0L)) AS _word_{n}")
        for n in range(_FILTER_WORDS)
    )
    # Repartition before aggregating; otherwise every task would shuffle a full-size partial filter.
    bloom_df = (
        hashes_df.withColumn("_block", F.expr(block_index))
        .repartition("_block")
        .groupBy("_block")
        .agg(*word_aggs)
    )
    bloom_df = F.broadcast(materialize(bloom_df).df)
    word_cases = " ".join(f"WHEN {n} THEN _word_{n}" for n in range(_FILTER_WORDS))
    might_contain = F.expr(
        f"{block_index} = _block AND (({bitmask}) & ~(CASE {word_index} {word_cases} END)) = 0"
    )
    return (
        lambda rows, how: rows.withColumn("_hash", F.expr(key_hash))
        .join(bloom_df, might_contain, how)
        .drop("_hash")
    )


def _hash_sql(keys: DataFrame) -> str:
    """Return a SQL expression that hashes all columns of ``keys``.

    Integers of different widths can compare equal in a join, so they are cast to bigint to hash identically.
    """
    columns = (
        (
            f"bigint(`{field.name}`)"
            if isinstance(field.dataType, IntegralType)
            else f"`{field.name}`"
        )
        for field in keys.schema
    )
    return f"xxhash64({', '.join(columns)})"
