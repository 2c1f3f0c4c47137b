"""Estimate token frequencies in a corpus, as a broadcastable hash table of one-byte rarity codes.

The hash space is split into ranges. Each range is counted by one task and is allocated counters in proportion to its
number of distinct tokens. Hash collisions can only overestimate a token's frequency.
"""

from collections.abc import Iterator
from itertools import groupby, pairwise
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tripleshard.llm.batches import (
    WHITE_SPACE,
    as_list,
    hash_words,
    sizes_to_offsets,
    run_start_mask,
    text_slices,
)

RARITY_BITS = 8
_STEPS_PER_DOUBLING = 6

# A token's key is 32 bits of its hash. The high bits of the key select its range.
_N_RANGES, _BITS_IN_RANGE = 1 << 9, 23

_COUNTERS_PER_TOKEN = 4
_TOKENS_PER_BATCH = 1 << 22


class TokenRarity(NamedTuple):
    """A lookup table holding each counter's rarity code and each hash range's start offset in ``codes``."""

    codes: np.ndarray
    offsets: np.ndarray

    def of(self, hashes: np.ndarray) -> np.ndarray:
        keys = hashes.view(np.int64) & 0xFFFFFFFF
        range_ids = keys >> _BITS_IN_RANGE
        return self.codes[
            self.offsets[range_ids]
            + _get_counter_index(keys, np.diff(self.offsets)[range_ids])
        ]


def encode_rarity(counts: np.ndarray | int) -> np.ndarray:
    """Quantize counts to one-byte codes on a log scale. More frequent tokens get higher codes."""
    return np.minimum(
        np.ceil(np.log2(counts + 1.0) * _STEPS_PER_DOUBLING), 2**RARITY_BITS - 1
    ).astype(np.uint8)


def count_tokens(texts_df: DataFrame, max_counters: int) -> TokenRarity:
    """Build a rarity table from all tokens in the ``text`` column. Each range gets at least one counter."""

    def aggregate_ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*map(as_list, batch.columns)))
        for range_id, range_rows in groupby(rows, itemgetter(0)):
            keys, counts = _merge_counts(
                np.frombuffer(packed_counts, np.uint32).reshape(-1, 2)
                for _, packed_counts in range_rows
            )
            n_counters = max(
                min(_COUNTERS_PER_TOKEN * keys.size, max_counters // _N_RANGES), 1
            )
            codes = encode_rarity(
                np.bincount(_get_counter_index(keys, n_counters), counts, n_counters)
            )
            yield pa.record_batch({"range": [range_id], "codes": [codes.tobytes()]})

    partial_counts_df = texts_df.select("text").mapInArrow(
        _tally, "range bigint, tally binary"
    )
    ranges_df = (
        partial_counts_df.repartition("range")
        .sortWithinPartitions("range")
        .mapInArrow(aggregate_ranges, "range bigint, codes binary")
    )
    codes_by_range = dict(ranges_df.collect())
    codes = [codes_by_range.get(range_id, b"\0") for range_id in range(_N_RANGES)]
    return TokenRarity(
        np.frombuffer(b"".join(codes), np.uint8),
        sizes_to_offsets([len(range_codes) for range_codes in codes]),
    )


def _get_counter_index(keys: np.ndarray, n_counters: np.ndarray | int) -> np.ndarray:
    return (keys & (1 << _BITS_IN_RANGE) - 1) * n_counters >> _BITS_IN_RANGE


def _tally(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pre-aggregate token counts in chunks, yielding packed (key, count) pairs for each hash range."""
    slices = (
        batch["text"][row_slice]
        for batch in batches
        for row_slice in text_slices(batch["text"])
    )
    key_arrays = (
        hash_words(texts, WHITE_SPACE, fold_case=True)[0].astype(np.uint32)
        for texts in slices
    )
    for first_keys in key_arrays:
        buffer = [first_keys]
        while (
            sum(map(len, buffer)) < _TOKENS_PER_BATCH
            and (next_keys := next(key_arrays, None)) is not None
        ):
            buffer.append(next_keys)
        keys = np.sort(np.concatenate(buffer))
        run_starts = np.flatnonzero(run_start_mask(keys))
        key_counts = np.column_stack(
            [keys[run_starts], np.diff(run_starts, append=keys.size).astype(np.uint32)]
        )
        bounds = np.searchsorted(
            key_counts[:, 0] >> _BITS_IN_RANGE, np.arange(_N_RANGES + 1)
        )
        if counts_by_range := {
            range_id: key_counts[start:end].tobytes()
            for range_id, (start, end) in enumerate(pairwise(bounds))
            if start < end
        }:
            yield pa.record_batch(
                {
                    "range": list(counts_by_range),
                    "tally": list(counts_by_range.values()),
                }
            )


def _merge_counts(
    partial_counts: Iterator[np.ndarray],
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct keys and their total counts. Memory use is bounded by the key space of one range."""

    def sum_by_key(arrays: list[np.ndarray]) -> np.ndarray:
        keys, counts = np.concatenate(arrays, dtype=np.int64).T
        keys, inverse = np.unique(keys, return_inverse=True)
        return np.column_stack([keys, np.bincount(inverse, counts).astype(np.int64)])

    buffer, n_unmerged = [], 0
    for key_counts in partial_counts:
        buffer.append(key_counts)
        if (n_unmerged := n_unmerged + len(key_counts)) >= _TOKENS_PER_BATCH:
            buffer, n_unmerged = [sum_by_key(buffer)], 0
    return tuple(sum_by_key(buffer).T)
