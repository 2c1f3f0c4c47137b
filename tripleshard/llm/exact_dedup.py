"""Exact deduplication: group by a 128-bit content hash, then verify each group by comparing bytes.

Grouping shuffles only one narrow row per document. Texts are read a second time, and only those in multi-row groups
are compared. Identical texts are deduplicated map-side before the shuffle, however many there are.

Null text is treated as empty. Each group keeps the row with the longest original text, breaking ties by smallest id
with nulls last. Exactly one of a set of identical rows is kept. An empty table gives an empty result.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripleshard.execution.joins import HotKeys, lookup_join, matching
from tripleshard.execution.scratch import Measured, materialize
from tripleshard.llm.documents import select_keyed_texts, drop_documents

Normalizer = Callable[[Column], Column]

HASH_BYTES = 16


def without_white_space(text: Column) -> Column:
    return F.regexp_replace(text, r"[\x20\x09-\x0D]+", "")


def find_exact_duplicates(
    docs: DataFrame,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    normalize: Normalizer = without_white_space,
    hash_bytes: int = HASH_BYTES,
) -> DataFrame:
    """Return (id, keep_id, group_size, kept, sha256) for every row. Other columns are ignored.

    Texts are duplicates if they are identical after ``normalize``, and ``sha256`` is the digest of the normalized
    text. Its first ``hash_bytes`` bytes are the grouping key; a shorter key is slower but never changes the result.
    Very long texts are hashed and compared without truncation.
    """
    df = _assign_duplicate_groups(
        select_keyed_texts(docs, id_col, text_col), normalize, hash_bytes
    )
    return df.select(
        F.col("doc.id").alias(id_col),
        F.expr("keeper.id AS keep_id"),
        "group_size",
        "kept",
        "sha256",
    )


def drop_exact_duplicates(
    docs: DataFrame,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    normalize: Normalizer = without_white_space,
) -> DataFrame:
    """Return the rows that ``find_exact_duplicates`` marks as kept, with all their columns."""
    to_drop = _assign_duplicate_groups(
        select_keyed_texts(docs, id_col, text_col), normalize, HASH_BYTES
    ).where("NOT kept")
    return drop_documents(
        docs,
        to_drop.selectExpr("doc", "doc = keeper AS one_stays").distinct(),
        id_col,
        text_col,
    )


def _assign_duplicate_groups(
    texts: DataFrame, normalize: Normalizer, hash_bytes: int
) -> DataFrame:
    """Return (doc, sha256, keeper, group_size, kept) for each (doc, text) input row."""
    content = normalize(F.col("text")).cast("binary")
    digests = texts.select(
        "doc",
        F.length("text").alias("length"),
        F.unhex(F.sha2(content, 256)).alias("sha256"),
        F.monotonically_increasing_id().alias("row"),
    )
    hashed_df = materialize(digests).df.withColumn(
        "group", F.substring("sha256", 1, hash_bytes)
    )
    groups = _aggregate_duplicate_groups(hashed_df)

    if groups.rows:
        candidates = (
            lookup_join(hashed_df, groups.select("group"), "group", "semi")
            .select("doc")
            .distinct()
        )
        contents = matching(texts, candidates, HotKeys(hashed_df.select("doc"))).select(
            "doc", content.alias("content")
        )
        # Identical contents have identical hashes, so more distinct contents than groups implies a hash collision.
        if contents.select("content").distinct().count() > groups.rows:
            hashed_df = _regroup_by_content(hashed_df, contents)
            groups = _aggregate_duplicate_groups(hashed_df)

    return lookup_join(hashed_df, groups, "group", "left").selectExpr(
        "doc",
        "sha256",
        "coalesce(best.doc, doc) AS keeper",
        "coalesce(group_size, 1) AS group_size",
        "coalesce(best.row = row, true) AS kept",
    )


def _aggregate_duplicate_groups(df: DataFrame) -> Measured:
    best_row = F.min(F.struct(-F.col("length"), "doc", "row")).alias("best")
    return materialize(
        df.groupBy("group")
        .agg(best_row, F.count("*").alias("group_size"))
        .where("group_size > 1")
    )


def _regroup_by_content(df: DataFrame, contents: DataFrame) -> DataFrame:
    """Resolve hash collisions by setting each row's group to the smallest document key with identical content."""
    first_docs = contents.groupBy("content").agg(F.min("doc").alias("first"))
    members = (
        lookup_join(contents, first_docs, "content").select("doc", "first").distinct()
    )
    return materialize(
        lookup_join(df, members, "doc", "left").withColumn(
            "group", F.coalesce("first", "doc")
        )
    ).df
