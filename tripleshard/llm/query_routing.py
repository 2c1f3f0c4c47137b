"""Route queries to the segments they may match, so that no segment has to evaluate all of a large query set.

If a phrase is split into ``slop + 1`` equal parts, inserting ``slop`` words leaves at least one part intact. A query
can therefore match only where one of its n-grams of that length occurs. N-grams (the ``run`` column) are compared by
hash. This only prunes candidates: actual matches always come from the posting lists.
"""

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripleshard.execution.scratch import Measured, materialize
from tripleshard.execution.settings import BROADCAST_BYTES
from tripleshard.llm.batches import (
    TokenizedTexts,
    expand_ranges,
    hash_words,
    sizes_to_offsets,
    text_slices,
)
from tripleshard.llm.postings import tokenize_for_index

# Longer n-grams would not prune any more candidates.
_MAX_NGRAM_LENGTH = 16

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

# Each n-gram sets four bits in one 64-bit Bloom filter cell. The low 24 hash bits select the bits, the rest the cell.
_BIT_SHIFTS = (0, 6, 12, 18)
_CELL_SHIFT = 24


class NgramBloomFilter(NamedTuple):
    """Bloom filter over query n-grams of the given ``lengths``. It has no false negatives."""

    cells: np.ndarray
    lengths: list[int]

    def sift(self, words: TokenizedTexts) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices of texts that may contain a query n-gram, and the distinct hashes of those n-grams."""
        starts = [np.empty(0, np.int64)]
        matched_hashes = [np.empty(0, np.uint64)]
        for _, hashes in _hash_ngrams(words, self.lengths):
            masks = np.bitwise_or.reduce(
                [np.uint64(1) << (hashes >> shift & 63) for shift in _BIT_SHIFTS]
            )
            starts.append(
                np.flatnonzero(
                    self.cells[(hashes >> _CELL_SHIFT) % self.cells.size] & masks
                    == masks
                )
            )
            matched_hashes.append(hashes[starts[-1]])
        text_indices = (
            np.searchsorted(words.offsets, np.concatenate(starts), "right") - 1
        )
        return np.unique(text_indices), np.unique(np.concatenate(matched_hashes)).view(
            np.int64
        )


def extract_query_ngrams(queries: DataFrame, window: int | None, slop: int) -> Measured:
    """Return (id, run, length) for the n-grams of each (id, text) query, with ``lengths`` as an observed metric."""

    def hash_query_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for rows in (
            batch[row_slice]
            for batch in batches
            for row_slice in text_slices(batch["text"])
        ):
            words = tokenize_for_index(rows["text"])
            word_counts = np.diff(words.offsets)
            lengths = np.clip(
                np.minimum(word_counts, window or word_counts) // (slop + 1),
                1,
                _MAX_NGRAM_LENGTH,
            )
            for length, hashes in _hash_ngrams(words, lengths.tolist()):
                query_indices, starts = expand_ranges(
                    words.offsets[:-1], (word_counts - length + 1) * (lengths == length)
                )
                ngram_columns = {
                    "run": hashes[starts].view(np.int64),
                    "length": lengths[query_indices],
                }
                yield pa.record_batch(
                    {"id": rows["id"].take(query_indices)} | ngram_columns
                )

    ngrams_df = (
        queries.select("id", "text")
        .mapInArrow(hash_query_batches, "id bigint, run bigint, length bigint")
        .distinct()
    )
    return materialize(ngrams_df, lengths=F.collect_set("length"))


def build_bloom_filter(ngrams: Measured) -> NgramBloomFilter:
    """Build a Bloom filter capped by the broadcast limit. Hitting the cap only sends more false positives to the join."""
    cells = np.zeros(
        max(min(ngrams.rows, BROADCAST_BYTES.of(ngrams.spark) // 16), 1), np.uint64
    )
    mask_sql = " | ".join(
        f"shiftleft(1L, int(shiftright(run, {shift}) & 63))" for shift in _BIT_SHIFTS
    )
    cell_index = F.expr(f"shiftrightunsigned(run, {_CELL_SHIFT}) % {cells.size}")
    indices, values = (
        column.to_numpy()
        for column in ngrams.df.groupBy(cell_index)
        .agg(F.bit_or(F.expr(mask_sql)))
        .toArrow()
        .columns
    )
    cells[indices] = values.view(np.uint64)
    return NgramBloomFilter(cells, list(ngrams.observed["lengths"]))


def select_text_words(
    words: TokenizedTexts, text_indices: np.ndarray
) -> TokenizedTexts:
    """Select the texts at ``text_indices`` and re-encode them with a vocabulary of only their own words."""
    word_counts = np.diff(words.offsets)[text_indices]
    used_codes, codes = np.unique(
        words.codes[expand_ranges(words.offsets[text_indices], word_counts)[1]],
        return_inverse=True,
    )
    return TokenizedTexts(
        words.distinct.take(used_codes), codes, sizes_to_offsets(word_counts)
    )


def _hash_ngrams(
    words: TokenizedTexts, lengths: Iterable[int]
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield (length, hashes) for each length, with the hash of the n-gram starting at each word."""
    lengths = set(lengths)
    word_hashes = hash_words(words.distinct, b" ", fold_case=False)[0][words.codes]
    hashes = word_hashes
    for length in range(1, max(lengths, default=0) + 1):
        if length in lengths:
            yield length, hashes
        hashes = hashes[:-1] * _HASH_MULTIPLIER
        hashes = (hashes ^ hashes >> 29) + word_hashes[length:]
