"""The document model shared by the operators, and helpers for applying their results to the source rows.

A document is an (id, text) pair, with null text treated as empty. Rows with the same id but different texts are
distinct documents; rows with the same id and text are duplicates. Documents are ordered by id, nulls last.
Operators use only these two columns, so other input columns cannot collide with their internal ones.
"""

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripleshard.execution.joins import HotKeys, lookup_join
from tripleshard.execution.scratch import materialize
from tripleshard.llm.batches import SLICE_BYTES, text_slices


def text_or_empty(text: Column | str) -> Column:
    return F.coalesce(text, F.lit(""))


def document_key(id_col: str, text_col: str) -> Column:
    """Build the ``doc`` key column: a non-null struct that identifies a document and sorts in document order."""
    text_hash = F.xxhash64(text_or_empty(text_col)).alias("text_hash")
    return F.struct(
        F.isnull(id_col).alias("lacks_id"), F.col(id_col).alias("id"), text_hash
    ).alias("doc")


def select_keyed_texts(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Return (doc, text) for each row."""
    return docs.select(
        document_key(id_col, text_col), text_or_empty(text_col).alias("text")
    )


class HotDocumentKeys(HotKeys):
    """Hot keys of the ``doc`` column. The full key depends on the text, which is read only if some id is hot."""

    def __init__(self, rows: DataFrame):
        super().__init__(rows.select("doc"))

    def _heat(self, hot_rows: int) -> DataFrame:
        return (
            super()
            ._heat(hot_rows)
            .where(F.lit(HotKeys(self._rows.select("doc.id")).found))
        )


def map_texts(
    text: Column | str,
    func: Callable[[pa.Array], pa.Array],
    result_type: str,
    slice_bytes: int = SLICE_BYTES,
) -> Column:
    """Apply ``func`` as an Arrow UDF to size-bounded batches of whole texts, passed as non-null UTF-8 bytes."""

    @F.arrow_udf(result_type)
    def map_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for batch_slice in text_slices(texts, slice_bytes):
                yield func(texts[batch_slice])

    return map_batches(text_or_empty(text).cast("binary"))


def deterministic_sample(rows: DataFrame, key: Column, size: int) -> DataFrame:
    """Return the ``size`` rows with the lowest ``key`` hash, regardless of row order or partitioning."""
    normalized_hash = F.abs(F.xxhash64(key) / 2.0**63)
    fraction = (1.2 * size + 100) / max(rows.count(), 1)
    return rows.where(normalized_hash <= fraction).orderBy(normalized_hash).limit(size)


def drop_documents(
    docs: DataFrame, to_drop: DataFrame, id_col: str, text_col: str
) -> DataFrame:
    """Drop the documents listed in ``to_drop`` (doc, one_stays), keeping one row of each where ``one_stays`` is true.

    All other rows and all columns are preserved.
    """
    to_drop = materialize(to_drop, any_stays=F.max("one_stays"))
    keyed_rows = docs.select(document_key(id_col, text_col), F.struct("*").alias("row"))
    hot_keys = HotDocumentKeys(keyed_rows)
    retained = lookup_join(
        keyed_rows, to_drop.select("doc"), "doc", "anti", hot=hot_keys
    )
    if to_drop.observed["any_stays"]:
        duplicates = lookup_join(
            keyed_rows,
            to_drop.where("one_stays").select("doc"),
            "doc",
            "semi",
            hot=hot_keys,
        )
        retained = retained.union(
            duplicates.groupBy("doc").agg(
                F.min_by("row", F.md5(F.col("row").cast("string")))
            )
        )
    return retained.select("row.*")
