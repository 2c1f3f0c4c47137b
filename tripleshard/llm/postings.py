"""Build the posting lists for one segment of a positional index, and intersect them to find phrases."""

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tripleshard.llm.batches import (
    TokenizedTexts,
    bounded_slices,
    expand_ranges,
    sizes_to_offsets,
    split_words,
)

# A word is a sequence of ASCII letters, ASCII digits and non-ASCII characters.
_SEPARATORS = bytes(byte for byte in range(128) if not chr(byte).isalnum())

_CANDIDATES_AT_ONCE = 1 << 18

# A term or query index (high bits) and a position (low bits) are packed into one integer key for sorting and searching.
_POSITION_BITS = 32
_POSITION_MASK = (1 << _POSITION_BITS) - 1


def tokenize_for_index(texts: pa.Array) -> TokenizedTexts:
    return split_words(texts, _SEPARATORS, fold_case=True)


def build_posting_lists(words: TokenizedTexts) -> pa.ListArray:
    """Return the positions of each distinct word, in ascending order."""
    postings = np.sort(
        words.codes.astype(np.int64) << _POSITION_BITS | np.arange(words.codes.size)
    )
    return pa.ListArray.from_arrays(
        sizes_to_offsets(np.bincount(words.codes)),
        (postings & _POSITION_MASK).astype(np.int32),
    )


def reconstruct_words(
    terms: pa.Array, positions: pa.ListArray, doc_offsets: np.ndarray
) -> TokenizedTexts:
    """Reconstruct the tokenized texts from their posting lists."""
    codes = np.empty(doc_offsets[-1], np.int32)
    codes[positions.flatten().to_numpy()] = np.repeat(
        np.arange(len(terms)), positions.value_lengths().to_numpy()
    )
    return TokenizedTexts(terms, codes, doc_offsets)


class QueryBlock:
    """A batch of queries stored as phrases: each whole query, or its distinct n-grams of length ``window`` if set."""

    def __init__(self, ids: pa.Array, texts: pa.Array, window: int | None, slop: int):
        self.ids = ids
        self._merges = window is not None
        self._slop = slop
        words = tokenize_for_index(texts)
        self._terms = words.distinct
        phrases_by_length = defaultdict(list)
        for query_idx, codes in enumerate(np.split(words.codes, words.offsets[1:-1])):
            if length := min(codes.size, window or codes.size):
                phrases = np.unique(
                    np.lib.stride_tricks.sliding_window_view(codes, length), axis=0
                )
                phrases_by_length[length].append(
                    (np.full(len(phrases), query_idx), phrases)
                )
        self._phrase_sets = [
            tuple(map(np.concatenate, zip(*group)))
            for group in phrases_by_length.values()
        ]

    def search(
        self, terms: pa.Array, positions: pa.ListArray, doc_offsets: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield batches of (query index, start, end) in segment positions. Matches never cross document boundaries."""
        posting_lists = _Lists(
            positions.take(pc.index_in(self._terms, terms.cast(self._terms.type)))
        )
        for query_idx, phrases in self._phrase_sets:
            span_batches = []
            for phrase_idx, start, end in _find_phrase_matches(
                posting_lists, phrases, self._slop
            ):
                within_doc = (
                    end <= doc_offsets[np.searchsorted(doc_offsets, start, "right")]
                )
                spans = (
                    query_idx[phrase_idx[within_doc]],
                    start[within_doc],
                    end[within_doc],
                )
                if self._merges:
                    span_batches.append(_merge_overlapping_spans(*spans))
                else:
                    yield spans
            if span_batches:
                yield _merge_overlapping_spans(*map(np.concatenate, zip(*span_batches)))


class _Lists:
    """A segment's posting lists for the terms in a query block. Terms missing from the segment have empty lists."""

    def __init__(self, posting_lists: pa.ListArray):
        self.sizes = posting_lists.value_lengths().fill_null(0).to_numpy()
        self.starts = sizes_to_offsets(self.sizes)[:-1]
        self.positions = posting_lists.flatten().to_numpy().astype(np.int64)
        terms = np.repeat(np.arange(self.sizes.size), self.sizes)
        self._keys = np.append(
            terms << _POSITION_BITS | self.positions, self.sizes.size << _POSITION_BITS
        )

    def next_position(self, terms: np.ndarray, min_position: np.ndarray) -> np.ndarray:
        """Return each term's first position at or after ``min_position``, or a value far past the segment if none."""
        base = terms.astype(np.int64) << _POSITION_BITS
        return (
            self._keys[
                np.searchsorted(
                    self._keys, base + np.minimum(min_position, _POSITION_MASK)
                )
            ]
            - base
        )


def _find_phrase_matches(
    posting_lists: _Lists, phrases: np.ndarray, slop: int
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield bounded batches of (phrase index, start, end) for phrases of equal length.

    Candidate starts are the positions of a phrase's rarest term minus that term's offset in the phrase. They are then
    filtered against the other terms, rarest first, so lists of common terms are binary-searched rather than scanned.
    """
    length = phrases.shape[1]
    sizes = posting_lists.sizes[phrases]
    matchable_idx = np.flatnonzero(sizes.all(axis=1))
    phrases = phrases[matchable_idx]
    offsets = np.argsort(sizes[matchable_idx], axis=1, kind="stable")
    terms = np.take_along_axis(phrases, offsets, axis=1)
    for chunk in bounded_slices(posting_lists.sizes[terms[:, 0]], _CANDIDATES_AT_ONCE):
        anchor_phrase_idx, posting_idx = expand_ranges(
            posting_lists.starts[terms[chunk, 0]], posting_lists.sizes[terms[chunk, 0]]
        )
        anchor_phrase_idx = anchor_phrase_idx + chunk.start
        anchor = posting_lists.positions[posting_idx]
        for n_skipped in range(slop + 1):
            start = anchor - offsets[anchor_phrase_idx, 0] - n_skipped
            is_new_start = start >= 0
            if n_skipped:
                is_new_start &= (
                    posting_lists.next_position(
                        terms[anchor_phrase_idx, 0], np.maximum(anchor - n_skipped, 0)
                    )
                    == anchor
                )
            phrase_idx = anchor_phrase_idx[is_new_start]
            start = start[is_new_start]
            for rank in range(1, length):
                if not phrase_idx.size:
                    break
                expected_position = start + offsets[phrase_idx, rank]
                is_match = (
                    posting_lists.next_position(
                        terms[phrase_idx, rank], expected_position
                    )
                    <= expected_position + slop
                )
                phrase_idx = phrase_idx[is_match]
                start = start[is_match]
            end = start + length
            if slop:
                phrase_idx, start, end = _match_terms_in_order(
                    posting_lists, phrases, phrase_idx, start, slop
                )
            yield matchable_idx[phrase_idx], start, end


def _match_terms_in_order(
    posting_lists: _Lists,
    phrases: np.ndarray,
    phrase_idx: np.ndarray,
    start: np.ndarray,
    slop: int,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return (phrase index, start, earliest end) for the candidates whose terms occur in order within ``slop``."""
    end = start
    for terms in phrases.T:
        end = posting_lists.next_position(terms[phrase_idx], end) + 1
    is_match = (posting_lists.next_position(phrases[phrase_idx, 0], start) == start) & (
        end - start <= phrases.shape[1] + slop
    )
    return phrase_idx[is_match], start[is_match], end[is_match]


def _merge_overlapping_spans(
    query: np.ndarray, start: np.ndarray, end: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Merge spans of the same query that overlap by at least one word."""
    starts = np.sort(query << _POSITION_BITS | start)
    ends = np.sort(query << _POSITION_BITS | end)
    is_boundary = np.ones(starts.size + 1, bool)
    is_boundary[1:-1] = starts[1:] >= ends[:-1]
    starts = starts[is_boundary[:-1]]
    ends = ends[is_boundary[1:]]
    return starts >> _POSITION_BITS, starts & _POSITION_MASK, ends & _POSITION_MASK
