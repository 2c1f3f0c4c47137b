"""Align the tokens of two tokenizers over a corpus, for distillation and vocabulary transfer.

Two tokens are *linked* if their byte ranges overlap. Token boundaries shared by both tokenizers split a text into
*groups*. The alignment is stored as a Parquet table with one row per document::

    a_ids, b_ids   the two tokenizations, as little-endian unsigned integers of ``width`` bytes
    moves          one byte per link, indicating whether the A token, the B token or both end there

The table is written in a single pass without a shuffle. Link counts are pre-aggregated within each task, so only
distinct id pairs are shuffled and even the most frequent pair contributes one row per task.
"""

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripleshard.execution.joins import PrecomputedHotKeys, lookup_join, with_join_hint
from tripleshard.execution.scratch import Measured, materialize
from tripleshard.llm.batches import (
    as_list,
    pack_binary_array,
    sizes_to_offsets,
    broadcast_model,
    text_slices,
)
from tripleshard.llm.byte_tokenizers import ByteTokenizer, pretokenize
from tripleshard.llm.diagonal_runs import (
    A_ENDS,
    B_ENDS,
    BOTH_END,
    align,
    get_linked_token_indices,
)
from tripleshard.llm.documents import text_or_empty

_SLICE_BYTES = 2 << 20
_LINKS_PER_BATCH = 1 << 18

# A task flushes its partial counts once it has buffered this many pairs.
_PAIRS_PER_BATCH = 1 << 20

_PARQUET_OPTIONS = {
    "compression": "zstd",
    "parquet.block.size": 16 << 20,
    "parquet.enable.dictionary": False,
}

_SIZE_COLUMNS = ["n_a", "n_b", "n_groups", "n_links"]
_SCORE_COLUMNS = ["n_best", "count_sum"]
_ARRAY_COLUMNS = ["a_ids", "b_ids", "a_positions", "b_positions", "link_groups"]

# Separators in serialized groups, in order: between ids, between sides, between groups, and at the end.
_SEPARATORS = [",", "|", ";", ""]
_COMMA, _BAR, _SEMICOLON, _NOTHING = range(len(_SEPARATORS))


@dataclass(frozen=True)
class TokenAlignment:
    """A per-document alignment between two tokenizations of a corpus.

    A text has no tokens if it is null or empty, or if either tokenizer fails to round-trip its bytes.

    Each row is aligned and counted independently, including duplicates and rows with null ids. Long texts are aligned
    without splitting. Other columns are ignored, and empty input produces empty results.
    """

    table: DataFrame

    @classmethod
    def build(
        cls,
        docs: DataFrame,
        path: str,
        tokenizer_a: ByteTokenizer,
        tokenizer_b: ByteTokenizer,
        *,
        id_col: str = "doc_id",
        text_col: str = "text",
    ) -> "TokenAlignment":
        """Encode and align every row, and write the result to a new directory at ``path``."""
        texts_df = docs.select(
            F.col(id_col).alias("doc_id"),
            text_or_empty(text_col).cast("binary").alias("text"),
        )
        broadcast_tokenizers = broadcast_model(
            docs.sparkSession, (tokenizer_a, tokenizer_b)
        )

        def align_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for row_slice in text_slices(batch["text"], _SLICE_BYTES):
                    yield _align_batch(batch[row_slice], *broadcast_tokenizers.value)

        id_type = texts_df.schema["doc_id"].dataType.simpleString()
        aligned_df = texts_df.mapInArrow(
            align_partition,
            f"doc_id {id_type}, width bigint, a_ids binary, b_ids binary, moves binary",
        )
        aligned_df.withColumn("row", F.monotonically_increasing_id()).write.options(
            **_PARQUET_OPTIONS
        ).parquet(path)
        broadcast_tokenizers.unpersist()
        return cls.open(docs.sparkSession, path)

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> "TokenAlignment":
        return cls(spark.read.parquet(path))

    def groups(self) -> DataFrame:
        """Return (doc_id, groups), with each group's A and B token ids serialized as ``a1,a2|b1;a3|b2,b3``."""

        def serialize_groups(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for docs in _iter_document_batches(batches):
                yield pa.record_batch(
                    {
                        "doc_id": docs.rows["doc_id"],
                        "groups": docs.written().cast(pa.string()),
                    }
                )

        return self.table.mapInArrow(
            serialize_groups, f"{self._id_schema}, groups string"
        )

    def links(self) -> DataFrame:
        """Return the alignment as arrays for training: (doc_id, a_ids, b_ids, a_positions, b_positions, link_groups).

        The last three have one element per link, in text order: the indices of its two tokens in the document's ids,
        and its group index, all zero-based. All arrays are empty for a document without tokens.
        """

        def unpack_links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for docs in _iter_document_batches(batches):
                yield pa.record_batch(
                    [docs.rows["doc_id"], *docs.arrays()], ["doc_id", *_ARRAY_COLUMNS]
                )

        return self.table.mapInArrow(
            unpack_links,
            ", ".join(
                [self._id_schema, *(f"{name} array<int>" for name in _ARRAY_COLUMNS)]
            ),
        )

    def link_counts(self) -> DataFrame:
        """Return (a_id, b_id, n_links, is_best) per linked pair. ``is_best`` marks the top count for each ``b_id``."""

        def count_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            partial_counts = []
            for docs in _iter_document_batches(batches):
                partial_counts.append(pc.value_counts(docs.pairs()))
                if sum(map(len, partial_counts)) >= _PAIRS_PER_BATCH:
                    yield from _sum_pair_counts(partial_counts)
                    partial_counts = []
            yield from _sum_pair_counts(partial_counts)

        counts_df = (
            self.table.mapInArrow(count_pairs, "pair bigint, n_links bigint")
            .groupBy("pair")
            .sum("n_links")
        )
        counts_df = counts_df.toDF("pair", "n_links").selectExpr(
            "int(shiftright(pair, 32)) AS a_id",
            "int(pair & 4294967295) AS b_id",
            "n_links",
        )
        # Each window partition has at most one row per token in A's vocabulary.
        return counts_df.withColumn(
            "is_best",
            F.col("n_links") == F.max("n_links").over(Window.partitionBy("b_id")),
        )

    def report(self) -> DataFrame:
        """Return (doc_id, n_a, n_b, n_groups, n_links, n_best, count_sum, groups_sha256) for every row.

        ``n_best`` counts the links whose pair is best across the corpus, including ties. ``count_sum`` sums the
        corpus-wide counts of all the row's links. ``groups_sha256`` is the digest of ``groups``. For a document
        without tokens, the digest is empty and all counts are 0.
        """
        counts = materialize(
            self.link_counts().selectExpr(
                "shiftleft(bigint(a_id), 32) | b_id AS pair", "*"
            )
        )
        counts = counts.select("pair", "n_links", "is_best")
        report_df = (
            self._scored_in_place(counts)
            if counts.broadcastable
            else self._scored_by_join(counts)
        )
        return report_df.select(
            "doc_id", *_SIZE_COLUMNS, *_SCORE_COLUMNS, "groups_sha256"
        )

    @property
    def _id_schema(self) -> str:
        return f"doc_id {self.table.schema['doc_id'].dataType.simpleString()}"

    def _summary_schema(self, *extra_cols: str) -> str:
        return ", ".join(
            [
                self._id_schema,
                "groups_sha256 string",
                *(f"{name} bigint" for name in ("row", *_SIZE_COLUMNS, *extra_cols)),
            ]
        )

    def _scored_in_place(self, counts: Measured) -> DataFrame:
        broadcast_counts = broadcast_model(
            counts.spark,
            [
                column.to_numpy()
                for column in counts.df.toArrow().sort_by("pair").columns
            ],
        )

        def score_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            sorted_pairs, n_links, is_best = broadcast_counts.value
            for docs in _iter_document_batches(batches):
                pairs = docs.pairs().dictionary_encode()
                indices = np.searchsorted(sorted_pairs, pairs.dictionary.to_numpy())[
                    pairs.indices.to_numpy()
                ]
                scores = {
                    "n_best": docs.totals(is_best[indices]),
                    "count_sum": docs.totals(n_links[indices]),
                }
                yield pa.record_batch(docs.summary() | scores)

        return self.table.mapInArrow(
            score_partition, self._summary_schema(*_SCORE_COLUMNS)
        )

    def _scored_by_join(self, counts: Measured) -> DataFrame:
        def summarize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            return (
                pa.record_batch(docs.summary())
                for docs in _iter_document_batches(batches)
            )

        def count_pairs_per_row(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for docs in _iter_document_batches(batches):
                row_ids = np.repeat(
                    docs.rows["row"].to_numpy(), np.diff(docs.link_offsets)
                )
                grouped = pa.table({"row": row_ids, "pair": docs.pairs()}).group_by(
                    ["row", "pair"], use_threads=False
                )
                yield from grouped.aggregate([([], "count_all")]).to_batches()

        row_pairs_df = self.table.mapInArrow(
            count_pairs_per_row, "row bigint, pair bigint, count_all bigint"
        )
        hot_keys = PrecomputedHotKeys(
            counts.df.selectExpr("pair", "n_links AS n_rows", "0 AS n_copies"), ["pair"]
        )
        scores = lookup_join(row_pairs_df, counts, "pair", hot=hot_keys).groupBy("row")
        scores = scores.agg(
            F.expr("sum(if(is_best, count_all, 0))"), F.expr("sum(n_links * count_all)")
        )
        summaries_df = self.table.mapInArrow(summarize, self._summary_schema())
        return summaries_df.join(
            with_join_hint(scores.toDF("row", *_SCORE_COLUMNS)), "row", "left"
        ).fillna(0, _SCORE_COLUMNS)


def _align_batch(
    rows: pa.RecordBatch, tokenizer_a: ByteTokenizer, tokenizer_b: ByteTokenizer
) -> pa.RecordBatch:
    """Align a batch as one concatenated text, which is safe because both tokenizers end a token with each text."""
    words = pretokenize(
        rows["text"], at_spaces=tokenizer_a.by_word and tokenizer_b.by_word
    )
    encoded = [
        tokenizer.encode(words.distinct) for tokenizer in (tokenizer_a, tokenizer_b)
    ]
    is_unencodable = (
        np.minimum(*(ids.value_lengths().to_numpy() for ids in encoded)) == 0
    )
    n_words = np.diff(words.offsets)
    is_valid = ~np.logical_or.reduceat(is_unencodable[words.codes], words.offsets[:-1])
    is_valid &= pc.binary_length(rows["text"]).to_numpy() > 0
    codes = words.codes[np.repeat(is_valid, n_words)]
    word_offsets = sizes_to_offsets(n_words * is_valid)

    a_ids, b_ids = (ids.take(codes) for ids in encoded)
    a_offsets, b_offsets = (
        ids.offsets.to_numpy()[word_offsets] for ids in (a_ids, b_ids)
    )
    a_ids, b_ids = a_ids.values.to_numpy(), b_ids.values.to_numpy()
    moves, link_offsets = align(
        sizes_to_offsets(tokenizer_a.token_sizes[a_ids])[1:],
        sizes_to_offsets(tokenizer_b.token_sizes[b_ids])[1:],
    )
    width = (
        2
        if max(tokenizer_a.token_sizes.size, tokenizer_b.token_sizes.size) <= 2**16
        else 4
    )
    return pa.record_batch(
        {
            "doc_id": rows["doc_id"],
            "width": np.full(len(rows), width),
            "a_ids": pack_binary_array(a_ids.astype(f"<u{width}"), a_offsets),
            "b_ids": pack_binary_array(b_ids.astype(f"<u{width}"), b_offsets),
            "moves": pack_binary_array(moves, link_offsets[a_offsets]),
        }
    )


class _DocumentBatch:
    """A batch of alignment rows, with token ids and moves flattened into contiguous arrays."""

    def __init__(self, rows: pa.RecordBatch):
        self.rows = rows
        dtype = np.dtype(f"<u{rows['width'][0].as_py()}")
        self._a_ids, self._a_offsets = self._unpacked("a_ids", dtype)
        self._b_ids, self._b_offsets = self._unpacked("b_ids", dtype)
        self._moves, self.link_offsets = self._unpacked("moves", np.dtype(np.uint8))

    def _unpacked(self, column: str, dtype: np.dtype) -> tuple[np.ndarray, np.ndarray]:
        sizes = pc.binary_length(self.rows[column]).to_numpy() // dtype.itemsize
        return np.frombuffer(
            b"".join(as_list(self.rows[column])), dtype
        ), sizes_to_offsets(sizes)

    def pairs(self) -> pa.Array:
        """Pack each link's token ids into one int64, with the A id in the upper 32 bits."""
        a_ids = self._a_ids[get_linked_token_indices(self._moves, A_ENDS)]
        b_ids = self._b_ids[get_linked_token_indices(self._moves, B_ENDS)]
        return pa.array(a_ids.astype(np.int64) << 32 | b_ids)

    def totals(self, link_values: np.ndarray) -> np.ndarray:
        return np.diff(sizes_to_offsets(link_values)[self.link_offsets])

    def arrays(self) -> list[pa.ListArray]:
        """Return the A and B token ids, followed by each link's A token index, B token index and group index."""
        columns = [(self._a_offsets, self._a_ids), (self._b_offsets, self._b_ids)]
        doc_starts = np.repeat(self.link_offsets[:-1], np.diff(self.link_offsets))
        for end_flag in (A_ENDS, B_ENDS, BOTH_END):
            end_counts = sizes_to_offsets(self._moves & end_flag == end_flag)
            columns.append(
                (self.link_offsets, end_counts[:-1] - end_counts[doc_starts])
            )
        return [
            pa.ListArray.from_arrays(offsets, values.astype(np.int32))
            for offsets, values in columns
        ]

    def summary(self) -> dict:
        digests = [
            hashlib.sha256(text).hexdigest() if text else ""
            for text in as_list(self.written())
        ]
        sizes = (
            np.diff(self._a_offsets),
            np.diff(self._b_offsets),
            self.totals(self._moves == BOTH_END),
        )
        columns = {
            "doc_id": self.rows["doc_id"],
            "groups_sha256": digests,
            "row": self.rows["row"],
        }
        return columns | dict(zip(_SIZE_COLUMNS, [*sizes, np.diff(self.link_offsets)]))

    def written(self) -> pa.Array:
        """Serialize each document's groups as text. Each id and its trailing separator are packed into one code."""
        a_ends_group, b_ends_group = (
            self._moves[self._moves & end_flag != 0] == BOTH_END
            for end_flag in (A_ENDS, B_ENDS)
        )
        a_separators = np.where(a_ends_group, _BAR, _COMMA)
        b_separators = np.where(b_ends_group, _SEMICOLON, _COMMA)
        b_separators[self._b_offsets[self._b_offsets > 0] - 1] = _NOTHING

        # An A token follows the B tokens of earlier groups. A B token also follows the A tokens of its own group.
        a_group_ends = np.flatnonzero(a_ends_group) + 1
        b_group_ends = np.flatnonzero(b_ends_group) + 1
        a_positions = (
            np.arange(a_ends_group.size)
            + np.append(0, b_group_ends)[sizes_to_offsets(a_ends_group)[:-1]]
        )
        b_positions = (
            np.arange(b_ends_group.size)
            + a_group_ends[sizes_to_offsets(b_ends_group)[:-1]]
        )
        codes = np.empty(a_ends_group.size + b_ends_group.size, np.int64)
        codes[a_positions] = a_separators + self._a_ids * np.int64(len(_SEPARATORS))
        codes[b_positions] = b_separators + self._b_ids * np.int64(len(_SEPARATORS))

        codes = pa.array(codes).dictionary_encode()
        ids, separators = np.divmod(codes.dictionary.to_numpy(), len(_SEPARATORS))
        formatted = pc.binary_join_element_wise(
            pa.array(ids).cast(pa.string()), pa.array(_SEPARATORS).take(separators), ""
        )
        formatted = formatted.cast(pa.binary()).take(codes.indices)
        return pc.binary_join(
            pa.ListArray.from_arrays(self._a_offsets + self._b_offsets, formatted), b""
        )


def _iter_document_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[_DocumentBatch]:
    return (
        _DocumentBatch(batch[row_slice])
        for batch in batches
        for row_slice in text_slices(batch["moves"], _LINKS_PER_BATCH)
    )


def _sum_pair_counts(partial_counts: list[pa.StructArray]) -> list[pa.RecordBatch]:
    if not partial_counts:
        return []
    grouped = pa.Table.from_struct_array(pa.concat_arrays(partial_counts)).group_by(
        "values", use_threads=False
    )
    return (
        grouped.aggregate([("counts", "sum")])
        .rename_columns(["pair", "n_links"])
        .to_batches()
    )
