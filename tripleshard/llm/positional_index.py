"""A positional inverted index over all words in a corpus, for phrase and proximity search.

The index is partitioned by document and stored as a Parquet table with one row per segment (a few MB of text)::

    docs        array<struct<doc, n_words>>   the segment's documents; word positions are consecutive across them
    terms       array<binary>                 the segment's distinct words, with A-Z lower-cased
    positions   array<array<int>>             the posting list of each term

All posting lists needed for a match are therefore in one row. Building the index does not shuffle postings, and
frequent terms are spread across all segments instead of forming one skewed list.

A search scans the index once, regardless of the number of queries. Small query sets are broadcast. For large ones,
only a Bloom filter of bounded size is broadcast: the scan keeps the postings of the documents that pass the filter,
and a join routes each query to the candidate segments it could match.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tripleshard.execution.joins import lookup_join, with_join_hint
from tripleshard.execution.numbering import with_unique_ids
from tripleshard.execution.scratch import Measured, materialize, scratch_folder
from tripleshard.execution.windows import Ordering, running_total
from tripleshard.llm.batches import (
    TokenizedTexts,
    sizes_to_offsets,
    broadcast_model,
    text_slices,
)
from tripleshard.llm.documents import select_keyed_texts, text_or_empty
from tripleshard.llm.postings import (
    QueryBlock,
    tokenize_for_index,
    build_posting_lists,
    reconstruct_words,
)
from tripleshard.llm.query_routing import (
    NgramBloomFilter,
    build_bloom_filter,
    extract_query_ngrams,
    select_text_words,
)

SEGMENT_BYTES = 4 << 20

# Searching a segment for the windows of this much query text costs less than reading the segment.
QUERY_BLOCK_BYTES = 1 << 20

# Rows are large, so row groups are flushed early. Parquet writer v2 delta-encodes the posting lists.
_PARQUET_OPTIONS = {
    "parquet.block.size": 8 << 20,
    "parquet.page.size.row.check.min": 1,
    "parquet.page.size.row.check.max": 1,
    "parquet.writer.version": "v2",
    "parquet.enable.dictionary": False,
}


@dataclass(frozen=True)
class PositionalIndex:
    """A Parquet-backed positional index.

    A word is a sequence of ASCII letters, ASCII digits and non-ASCII characters. Null texts have no words.
    """

    segments: DataFrame

    @classmethod
    def build(
        cls,
        docs: DataFrame,
        path: str,
        *,
        id_col: str = "doc_id",
        text_col: str = "text",
        segment_bytes: int = SEGMENT_BYTES,
    ) -> "PositionalIndex":
        """Index all rows, including duplicates, and write the index to a new directory.

        A text larger than ``segment_bytes`` gets its own segment.
        """
        texts = select_keyed_texts(docs, id_col, text_col)

        def build_segments(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for rows in (
                batch[chunk]
                for batch in batches
                for chunk in text_slices(batch["text"], segment_bytes)
            ):
                yield _build_segment(rows["doc"], tokenize_for_index(rows["text"]))

        doc_type = texts.schema["doc"].dataType.simpleString()
        docs_type = f"array<struct<doc: {doc_type}, n_words: bigint>>"
        schema = f"docs {docs_type}, terms array<binary>, positions array<array<int>>"
        texts.mapInArrow(build_segments, schema).write.options(
            **_PARQUET_OPTIONS
        ).parquet(path)
        return cls.open(docs.sparkSession, path)

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> "PositionalIndex":
        return cls(spark.read.parquet(path))

    def documents(self) -> DataFrame:
        """Return (doc, n_words) for each indexed row, where ``doc.id`` is the document id."""
        return self.segments.select(F.inline("docs"))

    def search(
        self,
        queries: DataFrame,
        *,
        id_col: str = "item_id",
        text_col: str = "text",
        window: int | None = None,
        slop: int = 0,
        block_bytes: int = QUERY_BLOCK_BYTES,
    ) -> DataFrame:
        """Return (doc, query_id, start, end) for every match, as zero-based word offsets with ``end`` exclusive.

        A match contains the query's words in order, with at most ``slop`` intervening words in total. If ``window``
        is set, any query n-gram of that length matches, and overlapping matches of the same query are merged.
        A query with no words matches nothing. Duplicate queries and documents each produce their own matches.

        Queries are broadcast if their measured size is at most ``block_bytes``, and routed to segments otherwise.
        """
        if slop < 0 or (window is not None and window < 1):
            raise ValueError(
                "slop must not be negative, and a window needs at least one word"
            )
        queries = with_unique_ids(
            queries.select(
                F.col(id_col).alias("query_id"), text_or_empty(text_col).alias("text")
            )
        )
        key_types = [
            self.documents().schema["doc"].dataType,
            queries.df.schema["query_id"].dataType,
        ]
        schema = "doc {}, query_id {}, start bigint, end bigint".format(
            *(dtype.simpleString() for dtype in key_types)
        )

        if queries.bytes <= block_bytes:
            return self._search_for_few(queries, window, slop, schema)
        with scratch_folder(queries.spark, "suspects") as path:
            return materialize(
                self._search_for_many(queries, window, slop, schema, block_bytes, path)
            ).df

    def _search_for_few(
        self, queries: Measured, window: int | None, slop: int, schema: str
    ) -> DataFrame:
        ids, texts = (
            column.combine_chunks()
            for column in queries.df.select("query_id", "text").toArrow().columns
        )
        broadcast_block = broadcast_model(
            queries.spark, QueryBlock(ids, texts, window, slop)
        )

        def search_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for segment in _iter_array_rows(batches):
                yield from _search_segment(broadcast_block.value, *segment)

        matches = materialize(self.segments.mapInArrow(search_partition, schema)).df
        broadcast_block.unpersist()
        return matches

    def _search_for_many(
        self,
        queries: Measured,
        window: int | None,
        slop: int,
        schema: str,
        block_bytes: int,
        path: str,
    ) -> DataFrame:
        ngrams = extract_query_ngrams(queries.df, window, slop)
        candidates = self._suspects(build_bloom_filter(ngrams), path)
        routes = lookup_join(
            candidates.selectExpr("segment", "explode(runs) AS run"), ngrams, "run"
        ).select("segment", "id")
        routed_queries = materialize(
            lookup_join(materialize(routes.distinct()).df, queries, "id")
        ).df
        segment_ordering = Ordering(["segment"], ["id"]).sliced_for(routed_queries)
        with_running_bytes = segment_ordering.apply(
            routed_queries, load=running_total("octet_length(text) + 32")
        )
        blocks = with_running_bytes.groupBy(
            "segment", F.expr(f"load DIV {block_bytes} AS block")
        )
        blocks = blocks.agg(
            F.collect_list(F.struct("query_id", "text")).alias("queries")
        )

        def search_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for *segment, block_queries in _iter_array_rows(batches):
                yield from _search_segment(
                    QueryBlock(*block_queries.flatten(), window, slop), *segment
                )

        joined = candidates.join(with_join_hint(blocks), "segment").select(
            *self.segments.columns, "queries"
        )
        return joined.mapInArrow(search_partition, schema)

    def _suspects(self, bloom_filter: NgramBloomFilter, path: str) -> DataFrame:
        """Rebuild the segments with only the documents that pass the Bloom filter.

        Each row gets a unique ``segment`` id and a ``runs`` column with the n-grams that passed the filter.
        """
        spark = self.segments.sparkSession
        broadcast_filter = broadcast_model(spark, bloom_filter)

        def filter_segments(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for docs, terms, positions in _iter_array_rows(batches):
                words = reconstruct_words(
                    terms, positions, sizes_to_offsets(docs.field("n_words").to_numpy())
                )
                doc_idx, ngrams = broadcast_filter.value.sift(words)
                if doc_idx.size:
                    yield _build_segment(
                        docs.field("doc").take(doc_idx),
                        select_text_words(words, doc_idx),
                        runs=pa.array(ngrams),
                    )

        schema = StructType(
            [*self.segments.schema, *StructType.fromDDL("runs array<bigint>")]
        )
        candidates = self.segments.mapInArrow(filter_segments, schema).withColumn(
            "segment", F.monotonically_increasing_id()
        )
        candidates.write.options(**_PARQUET_OPTIONS).parquet(path)
        broadcast_filter.unpersist()
        return spark.read.parquet(path)


def _build_segment(
    docs: pa.StructArray, words: TokenizedTexts, **extra_columns: pa.Array
) -> pa.RecordBatch:
    columns = {
        "docs": pa.StructArray.from_arrays(
            [docs, np.diff(words.offsets)], ["doc", "n_words"]
        ),
        "terms": words.distinct.cast(pa.binary()),
        "positions": build_posting_lists(words),
        **extra_columns,
    }
    return pa.record_batch(
        {
            name: pa.ListArray.from_arrays([0, len(items)], items)
            for name, items in columns.items()
        }
    )


def _iter_array_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[list[pa.Array]]:
    """Yield each row as a list of Arrow arrays, one per column. All columns must have an array type."""
    return (
        [cell.values for cell in row]
        for batch in batches
        for row in zip(*batch.columns)
    )


def _search_segment(
    block: QueryBlock, docs: pa.StructArray, terms: pa.Array, positions: pa.ListArray
) -> Iterator[pa.RecordBatch]:
    offsets = sizes_to_offsets(docs.field("n_words").to_numpy())
    for query_idx, start, end in block.search(terms, positions, offsets):
        if query_idx.size:
            doc_idx = np.searchsorted(offsets, start, "right") - 1
            spans = {"start": start - offsets[doc_idx], "end": end - offsets[doc_idx]}
            yield pa.record_batch(
                {
                    "doc": docs.field("doc").take(doc_idx),
                    "query_id": block.ids.take(query_idx),
                }
                | spans
            )
