"""Generate postings from line sketches and pack them for shuffling.

A corpus has several times more postings than lines, and each posting is only a few numbers. Shuffling and sorting them
as individual rows costs far more than searching them, so a batch's postings are packed into one row per bucket.
"""

from collections.abc import Iterable, Iterator
from fractions import Fraction
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tripleshard.llm.batches import (
    SLICE_BYTES,
    pack_binary_array,
    expand_ranges,
    sizes_to_offsets,
    run_start_mask,
    text_slices,
    unpack_binary_array,
    rebatch_by_key,
)
from tripleshard.llm.set_filters import (
    MAX_SPLITS,
    PREFIX_TOKEN_DTYPE,
    TAIL_TOKEN_DTYPE,
    ceil_fraction,
)

POSTING_SCHEMA = "list bigint, line bigint, size int, missed int, low bigint, high bigint, tail binary"
PACK_SCHEMA = "bucket bigint, postings binary, tails binary"

_POSTING_FIELDS = {
    "list": "<i8",
    "line": "<i8",
    "low": "<i8",
    "high": "<i8",
    "size": "<i4",
    "missed": "<i4",
    "probes": "?",
}
_PACKED_DTYPE = np.dtype([*_POSTING_FIELDS.items(), ("tail_bytes", "<i4")])

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class BucketPartitioner(NamedTuple):
    """Partition posting lists into ``count`` buckets, salting each of the ``long_lists`` across its ``n_tiles``."""

    count: int
    long_lists: np.ndarray
    n_tiles: np.ndarray

    def of(self, postings: pa.RecordBatch) -> np.ndarray:
        long_list_idx = (
            pc.index_in(postings["list"], pa.array(self.long_lists))
            .fill_null(-1)
            .to_numpy()
        )
        salted_idx = np.flatnonzero(long_list_idx >= 0)
        list_keys = postings["list"].to_numpy()
        # Hash lines differently per list, so a line that is first among its near-duplicates in one tile is rarely
        # first in all of its tiles.
        multipliers = list_keys[salted_idx].view(np.uint64) * _HASH_MULTIPLIER | 1
        buckets = list_keys >> 1
        hashes = (
            postings["line"].to_numpy()[salted_idx].view(np.uint64) * _HASH_MULTIPLIER
        )
        hashes = (hashes ^ hashes >> 32) * multipliers >> 32
        buckets[salted_idx] += (
            hashes.view(np.int64) * self.n_tiles[long_list_idx[salted_idx]] >> 32
        )
        return buckets % self.count


def generate_postings(
    sketches: Iterable[pa.RecordBatch],
    threshold: Fraction,
    max_size_with_tail: int,
    probe_bounds: pa.Table | None = None,
) -> Iterator[pa.RecordBatch]:
    """Yield a posting for each prefix token of the numbered sketches, in batches of bounded size.

    Rare tokens have short lists, which need no tails. Lines with more than ``max_size_with_tail`` tokens go into
    separate lists without tails, and lines close enough in size to match them are added to those lists as well.

    If ``probe_bounds`` (token, latest, smallest, largest) is given, keep only the postings those probes could match.
    """
    for lines in _rebatch_by_prefix_size(sketches):
        tokens, prefix_offsets = unpack_binary_array(
            lines["prefix"], PREFIX_TOKEN_DTYPE
        )
        tails, tail_offsets = unpack_binary_array(lines["tails"], TAIL_TOKEN_DTYPE)
        prefix_size = np.diff(prefix_offsets)
        line_idx, position = expand_ranges(np.zeros_like(prefix_size), prefix_size)
        if probe_bounds is not None:
            bounds_idx = (
                pc.index_in(tokens, probe_bounds["token"]).fill_null(-1).to_numpy()
            )
            matched_idx = np.flatnonzero(bounds_idx >= 0)
            matched_lines = lines.select(["line", "size", "skipped"]).take(
                line_idx[matched_idx]
            )
            matched_idx = matched_idx[
                _passes_filters(
                    matched_lines,
                    position[matched_idx],
                    probe_bounds.take(bounds_idx[matched_idx]),
                    threshold,
                )
            ]
            tokens = tokens[matched_idx]
            line_idx = line_idx[matched_idx]
            position = position[matched_idx]
        size = lines["size"].to_numpy()[line_idx]
        tail_size = prefix_size[line_idx] - position - 1 + MAX_SPLITS
        with_tail = (tail_size < np.diff(tail_offsets)[line_idx]) & (
            size <= max_size_with_tail
        )
        without_tail = np.flatnonzero(
            ~with_tail | (size > int(max_size_with_tail * threshold))
        )
        with_tail = np.flatnonzero(with_tail)

        tail_size = tail_size[with_tail]
        tails = tails[
            expand_ranges(tail_offsets[line_idx[with_tail] + 1] - tail_size, tail_size)[
                1
            ]
        ]
        tails = pa.concat_arrays(
            [
                pa.nulls(without_tail.size, pa.binary()),
                pack_binary_array(tails, sizes_to_offsets(tail_size)),
            ]
        )
        token_idx = np.concatenate([without_tail, with_tail])
        line_idx = line_idx[token_idx]
        has_tail = np.arange(token_idx.size) >= without_tail.size
        yield pa.record_batch(
            {
                "list": 2 * tokens[token_idx].astype(np.int64) + has_tail,
                "line": lines["line"].take(line_idx),
                "size": size[token_idx],
                "missed": lines["skipped"].to_numpy()[line_idx]
                + position[token_idx].astype(np.int32),
                "low": lines["low"].take(line_idx),
                "high": lines["high"].take(line_idx),
                "tail": tails,
            }
        )


def pack_postings(postings: pa.RecordBatch, buckets: np.ndarray) -> pa.RecordBatch:
    """Pack postings into one row per bucket, given each posting's bucket. Postings must have a ``probes`` column."""
    tails = postings["tail"].fill_null(b"")
    records = np.empty(len(postings), _PACKED_DTYPE)
    order = np.argsort(buckets)
    for name in _POSTING_FIELDS:
        records[name] = postings[name].to_numpy(zero_copy_only=False)
    records["tail_bytes"] = pc.binary_length(tails).to_numpy()
    records = records.take(order)
    buckets = buckets[order]
    tails, tail_offsets = unpack_binary_array(tails.take(order), np.dtype(np.uint8))
    bucket_offsets = _find_run_boundaries(buckets)
    return pa.record_batch(
        {
            "bucket": buckets[bucket_offsets[:-1]],
            "postings": pack_binary_array(records, bucket_offsets),
            "tails": pack_binary_array(tails, tail_offsets[bucket_offsets]),
        }
    )


def unpack_postings(
    packed_batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield each bucket's postings sorted by list. Input rows must be sorted by bucket. Null tails come back empty."""
    for rows in rebatch_by_key(packed_batches, ["bucket"]):
        for start, stop in pairwise(_find_run_boundaries(rows["bucket"].to_numpy())):
            records = unpack_binary_array(rows["postings"][start:stop], _PACKED_DTYPE)[
                0
            ]
            tails = unpack_binary_array(rows["tails"][start:stop], np.dtype(np.uint8))[
                0
            ]
            order = np.argsort(records["list"])
            tails = pack_binary_array(
                tails, sizes_to_offsets(records["tail_bytes"])
            ).take(order)
            records = records.take(order)
            yield pa.record_batch(
                {name: records[name].copy() for name in _POSTING_FIELDS}
                | {"tail": tails}
            )


def _passes_filters(
    lines: pa.RecordBatch,
    position: np.ndarray,
    probe_bounds: pa.Table,
    threshold: Fraction,
) -> np.ndarray:
    """Return a mask of the lines that precede their ``latest`` probe and pass the length and positional filters."""
    size, min_size = (
        column.to_numpy().astype(np.int64)
        for column in (lines["size"], probe_bounds["smallest"])
    )
    passes_length = (size >= ceil_fraction(threshold, min_size)) & (
        ceil_fraction(threshold, size) <= probe_bounds["largest"].to_numpy()
    )
    n_remaining = size - lines["skipped"].to_numpy() - position
    min_overlap = ceil_fraction(threshold / (1 + threshold), size + min_size)
    return (
        passes_length
        & (n_remaining >= min_overlap)
        & (lines["line"].to_numpy() < probe_bounds["latest"].to_numpy())
    )


def _rebatch_by_prefix_size(
    sketches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Rebatch sketches by total prefix size, so each batch has enough postings to distribute across many buckets."""
    buffer = []
    for batch in sketches:
        for chunk in text_slices(batch["prefix"], SLICE_BYTES // 4):
            buffer.append(batch[chunk])
            if sum(buffered["prefix"].nbytes for buffered in buffer) >= SLICE_BYTES:
                yield pa.concat_batches(buffer)
                buffer = []
    if buffer:
        yield pa.concat_batches(buffer)


def _find_run_boundaries(values: np.ndarray) -> np.ndarray:
    return np.append(np.flatnonzero(run_start_mask(values)), values.size)
