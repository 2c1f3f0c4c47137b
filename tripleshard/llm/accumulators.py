"""Exhaustive term-at-a-time scoring (H. Turtle and J. Flood, 1995) of query blocks against vector shards."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tripleshard.llm.batches import (
    bounded_slices,
    expand_ranges,
    sizes_to_offsets,
    run_start_mask,
)

# A shard holds at most 4,096 vectors, so that the score matrix for one query block fits in the CPU cache.
_QUERIES_PER_BLOCK = 32
_SHARD_POSTINGS = 1 << 20
_MIN_POSTINGS_COUNTED = 256

# A posting list covering at least this fraction of its shard is densified once, then added to whole score rows.
_DENSITY_THRESHOLD = 1 / 8


class InvertedIndex:
    """A mapping from terms to posting lists, built from (id, weights, terms) vectors. Terms default to positions."""

    def __init__(self, vectors: pa.RecordBatch):
        self.ids = vectors["id"].to_numpy()
        sizes = vectors["weights"].value_lengths().to_numpy()
        weights = vectors["weights"].flatten().to_numpy()
        rows, positions = expand_ranges(np.zeros_like(sizes), sizes)
        terms = (
            vectors["terms"].flatten()
            if "terms" in vectors.schema.names
            else pa.array(positions)
        )
        self.is_integral = weights.dtype.kind == "i"
        self.longest = np.sqrt(
            np.bincount(rows, np.square(weights, dtype=float)).max(initial=0)
        )

        nonzero_indices = np.flatnonzero(weights)
        terms = terms.take(nonzero_indices)
        # Sort the terms so that floating-point sums are accumulated in the same order in every shard.
        self.terms = terms.unique().sort()
        codes = (
            pc.index_in(terms, self.terms)
            .to_numpy()
            .astype(np.min_scalar_type(len(self.terms)))
        )
        by_term = nonzero_indices[np.argsort(codes, kind="stable")]
        self._rows = rows[by_term]
        self._weights = weights[by_term]
        self._offsets = sizes_to_offsets(np.bincount(codes))
        self._spread: dict[tuple[int, type], np.ndarray] = {}

    def of(self, term: int, kind: type) -> tuple[np.ndarray, np.ndarray]:
        """Return the posting list (rows, weights) for a term index, with weights cast to the dtype ``kind``."""
        postings = slice(self._offsets[term], self._offsets[term + 1])
        return self._rows[postings], self._weights[postings].astype(kind, copy=False)

    def is_dense(self, term: int) -> bool:
        return (
            self._offsets[term + 1] - self._offsets[term]
            >= _DENSITY_THRESHOLD * self.ids.size
        )

    def spread(self, term: int, kind: type) -> np.ndarray:
        """Return a term's weights as a cached dense array with one entry per row."""
        if (term, kind) not in self._spread:
            rows, weights = self.of(term, kind)
            self._spread[term, kind] = np.zeros(self.ids.size, kind)
            self._spread[term, kind][rows] = weights
        return self._spread[term, kind]


def compute_inner_products(queries: InvertedIndex, shard: InvertedIndex) -> np.ndarray:
    """Compute all inner products, one row per query, by scatter-adding the weighted postings of each shared term."""
    dtype = _select_score_dtype(queries, shard)
    scores = np.zeros((queries.ids.size, shard.ids.size), dtype)
    for query_term, shard_term in enumerate(
        pc.index_in(queries.terms, shard.terms).to_pylist()
    ):
        if shard_term is None:
            continue
        query_rows, query_weights = queries.of(query_term, dtype)
        if shard.is_dense(shard_term):
            scores[query_rows] += np.outer(
                query_weights, shard.spread(shard_term, dtype)
            )
        else:
            shard_rows, shard_weights = shard.of(shard_term, dtype)
            scores[np.ix_(query_rows, shard_rows)] += np.outer(
                query_weights, shard_weights
            )
    return scores


def select(
    scores: np.ndarray, allowed_mask: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the row and column indices of the top ``k`` allowed scores per row. Ties favor the lowest column index."""
    scores = np.where(allowed_mask, scores, scores.min())
    kth_index = max(scores.shape[1] - k, 0)
    threshold = np.partition(scores, kth_index, axis=1)[:, [kth_index]]
    is_above = scores > threshold
    is_tied = (scores == threshold) & allowed_mask
    remaining_slots = k - is_above.sum(axis=1, keepdims=True)
    return np.nonzero(
        is_above
        | is_tied & (np.cumsum(is_tied, axis=1, dtype=np.int32) <= remaining_slots)
    )


def find_top_k_matches(
    queries: pa.RecordBatch,
    candidates: Iterable[pa.RecordBatch],
    k: int,
    exclude_own: bool,
) -> Iterator[pa.RecordBatch]:
    """Yield (query, query_id, id, score) for the top ``k`` streamed candidates of each numbered query."""
    starts = range(0, len(queries), _QUERIES_PER_BLOCK)
    blocks = {
        start: InvertedIndex(queries.slice(start, _QUERIES_PER_BLOCK))
        for start in starts
    }
    top_k = {}
    for shard in _build_shards(candidates):
        for start, block in blocks.items():
            scores = compute_inner_products(block, shard)
            rows, columns = select(
                scores, (block.ids[:, None] != shard.ids) | (not exclude_own), k
            )
            matches = (
                rows + start,
                shard.ids[columns],
                scores[rows, columns].astype(np.result_type(scores, np.int64)),
            )
            top_k[start] = (
                _merge_top_k(top_k[start], matches, k) if start in top_k else matches
            )
    if top_k:
        rows, ids, scores = map(np.concatenate, zip(*top_k.values()))
        query_columns = {
            "query": queries["query"].take(rows),
            "query_id": queries["id"].take(rows),
        }
        yield pa.record_batch(query_columns | {"id": ids, "score": scores})


def _build_shards(batches: Iterable[pa.RecordBatch]) -> Iterator[InvertedIndex]:
    """Split batches into indexed shards, each sorted by ID so that ties resolve to the smallest ID."""
    for batch in batches:
        sizes = np.maximum(
            batch["weights"].value_lengths().to_numpy(), _MIN_POSTINGS_COUNTED
        )
        yield from (
            InvertedIndex(batch[row_slice].sort_by("id"))
            for row_slice in bounded_slices(sizes, _SHARD_POSTINGS)
        )


def _merge_top_k(
    first: tuple, second: tuple, k: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    rows, ids, scores = map(np.concatenate, zip(first, second))
    order = np.lexsort((ids, -scores, rows))
    positions = np.arange(rows.size)
    top_indices = order[
        positions - np.maximum.accumulate(positions * run_start_mask(rows[order])) < k
    ]
    return rows[top_indices], ids[top_indices], scores[top_indices]


def _select_score_dtype(queries: InvertedIndex, shard: InvertedIndex) -> type:
    """Return the narrowest dtype that holds every partial sum, which is bounded by the product of the largest norms."""
    bound = queries.longest * shard.longest * (1 + 1e-9)
    limits = (
        {np.int32: 2**31, np.int64: 2**63}
        if queries.is_integral
        else {np.float64: np.inf}
    )
    for dtype, limit in limits.items():
        if bound < limit:
            return dtype
    raise OverflowError(
        "these vectors are too long for their inner products to fit 64 bits"
    )
