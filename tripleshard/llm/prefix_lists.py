"""Generate candidate pairs from lines that share their rarest tokens, without an all-pairs comparison.

A posting list holds the lines for which a given token sequence could be the first tokens shared with a match. Each
posting records how many of its line's tokens were skipped to reach that sequence (``missed``) and which tokens could
be shared next (``tail``). A long list can therefore be split without losing matches, by adding each line to one
sublist per tail token.
"""

from fractions import Fraction

import numpy as np
import pyarrow as pa

from tripleshard.llm.batches import (
    bounded_slices,
    expand_ranges,
    sizes_to_offsets,
    run_start_mask,
    unpack_binary_array,
)
from tripleshard.llm.set_filters import TAIL_TOKEN_DTYPE, ceil_fraction

_PAIRS_PER_BATCH = 1 << 17
_POSTINGS_PER_BATCH = 1 << 18

# Splitting costs about this many comparisons per posting, so run that many before trying to split.
_FIRST_STRETCH = 16

# The bitmaps of unrelated sets differ in about 64 bits, which is within the bound for very long lines. A candidate
# whose Hamming distance exceeds this value is rarely a match, so it counts only fractionally towards the limit.
_BORDERLINE_BITS = 44
_BORDERLINE_WEIGHT = 1 / 16


class CandidateSearch:
    """Find up to ``max_candidates`` earlier lines that pass all filters, for each posting with ``probes`` set.

    The postings (list, line, size, missed, low, high, probes, tail) must cover complete lists and be sorted by list.
    A probe stops once it reaches the limit, which avoids enumerating all pairs in a cluster of near-duplicates.
    """

    def __init__(
        self, postings: pa.RecordBatch, threshold: Fraction, max_candidates: int
    ):
        self.threshold = threshold
        self._wanted = max_candidates
        self.n_compared = 0
        list_keys, self.line, self.size, missed, self._low, self._high = (
            postings[name].to_numpy().astype(np.int64)
            for name in ("list", "line", "size", "missed", "low", "high")
        )
        self.rank = _compute_ranks(self.size << 32 | _compute_ranks(self.line))
        self._tails, self._tail_offsets = unpack_binary_array(
            postings["tail"].fill_null(b""), TAIL_TOKEN_DTYPE
        )
        self._n_found = np.zeros(list_keys.size)
        self._pairs = [np.empty((2, 0), np.int64)]
        probes = postings["probes"].to_numpy(zero_copy_only=False)
        list_idx = np.cumsum(run_start_mask(list_keys)) - 1
        self._search(
            _Lists(
                self,
                list_idx,
                np.arange(list_keys.size),
                missed,
                self._tail_offsets[:-1],
                probes,
            )
        )

    def candidates(self) -> pa.RecordBatch:
        """Return (line, earlier, more), where ``more`` means the probe hit its limit and may have more candidates."""
        probe_idx, candidate_idx = np.concatenate(self._pairs, axis=1)
        has_more = self._n_found[probe_idx] >= self._wanted
        return pa.record_batch(
            {
                "line": self.line[probe_idx],
                "earlier": self.line[candidate_idx],
                "more": has_more,
            }
        )

    def _search(self, lists: "_Lists") -> None:
        step_size = _FIRST_STRETCH
        self._compare(lists, step_size)
        if lists.owner.size:
            self._split(lists)
        while lists.owner.size:
            step_size *= 2
            self._compare(lists, step_size)

    def _split(self, lists: "_Lists") -> None:
        """Split lists and search their sublists instead, wherever that saves more than half of the comparisons."""
        size = self.size[lists.posting]
        n_pairs = lists.pairs_left()
        fanout = size - ceil_fraction(self.threshold, size) - lists.missed + 1
        lacks_tail = (
            np.bincount(
                lists.number,
                lists.onward + fanout > self._tail_offsets[lists.posting + 1],
            )
            > 0
        )
        split_costs = np.bincount(lists.number, fanout).astype(np.int64)
        long_lists = np.flatnonzero((n_pairs > split_costs) & ~lacks_tail)
        list_offsets = sizes_to_offsets(np.bincount(lists.number))
        for list_idx in (
            long_lists[chunk]
            for chunk in bounded_slices(split_costs[long_lists], _POSTINGS_PER_BATCH)
        ):
            entry_idx = expand_ranges(
                list_offsets[list_idx],
                list_offsets[list_idx + 1] - list_offsets[list_idx],
            )[1]
            source_idx, n_skipped = expand_ranges(
                np.zeros_like(entry_idx), fanout[entry_idx]
            )
            entry_idx = entry_idx[source_idx]
            tail_idx = lists.onward[entry_idx] + n_skipped
            sublist_keys, sublist_idx = np.unique(
                lists.number[entry_idx] << 32 | self._tails[tail_idx],
                return_inverse=True,
            )
            missed = lists.missed[entry_idx] + n_skipped
            probes = np.isin(entry_idx, lists.owner, kind="table")
            sublists = _Lists(
                self,
                sublist_idx,
                lists.posting[entry_idx],
                missed,
                tail_idx + 1,
                probes,
            )
            parent_idx = sublist_keys >> 32

            # Splitting does not help when lines share most tokens, as they are compared again in every sublist.
            should_split = np.zeros(n_pairs.size, bool)
            should_split[list_idx] = (
                2 * np.bincount(parent_idx, sublists.pairs_left())[list_idx]
                < n_pairs[list_idx]
            )
            lists.keep_ranges(~should_split[lists.number[lists.owner]])
            sublists.keep_ranges(
                should_split[parent_idx[sublists.number[sublists.owner]]]
            )
            self._search(sublists)

    def _compare(self, lists: "_Lists", step_size: int) -> None:
        """Advance each probe range by up to ``step_size`` postings and apply the filters its bounds do not enforce."""
        widths = np.minimum(lists.end - lists.cursor, step_size)
        overlap_ratio = self.threshold / (1 + self.threshold)
        for chunk in bounded_slices(widths, _PAIRS_PER_BATCH):
            range_idx, entry_idx = expand_ranges(lists.cursor[chunk], widths[chunk])
            probe_idx = lists.posting[lists.owner[chunk]][range_idx]
            candidate_idx = lists.posting[entry_idx]
            self.n_compared += probe_idx.size
            earlier_idx = np.flatnonzero(
                self.line[candidate_idx] < self.line[probe_idx]
            )
            probe_idx = probe_idx[earlier_idx]
            candidate_idx = candidate_idx[earlier_idx]
            entry_idx = entry_idx[earlier_idx]
            total_size = self.size[probe_idx] + self.size[candidate_idx]
            min_overlap = ceil_fraction(overlap_ratio, total_size)
            hamming = _popcount(
                self._low[probe_idx] ^ self._low[candidate_idx]
            ) + _popcount(self._high[probe_idx] ^ self._high[candidate_idx])
            passes_positional = (
                self.size[candidate_idx] - lists.missed[entry_idx] >= min_overlap
            )
            passed_idx = np.flatnonzero(
                passes_positional & (hamming <= total_size - 2 * min_overlap)
            )
            probe_idx = probe_idx[passed_idx]
            candidate_idx = candidate_idx[passed_idx]
            weights = np.where(
                hamming[passed_idx] > _BORDERLINE_BITS, _BORDERLINE_WEIGHT, 1
            )
            prefix_sum = np.cumsum(weights) - weights
            within_limit = (
                self._n_found[probe_idx]
                + prefix_sum
                - np.maximum.accumulate(prefix_sum * run_start_mask(probe_idx))
                < self._wanted
            )
            np.add.at(self._n_found, probe_idx, weights)
            self._pairs.append(
                np.stack([probe_idx[within_limit], candidate_idx[within_limit]])
            )
        lists.cursor += widths
        lists.keep_ranges(
            (lists.cursor < lists.end)
            & (self._n_found[lists.posting[lists.owner]] < self._wanted)
        )


class _Lists:
    """The entries of numbered posting lists, and the ranges (owner, cursor, end) that probes still have to scan.

    The length filter gives a lower bound on a candidate's size, and the positional filter an upper bound. Only entries
    in a line's shorter indexing prefix have enough tokens left to match a line of equal or greater size. Those entries
    are sorted into a separate section of the list, and the rest are scanned only by smaller lines.
    """

    def __init__(
        self,
        search: CandidateSearch,
        number: np.ndarray,
        posting_idx: np.ndarray,
        missed: np.ndarray,
        onward: np.ndarray,
        probes: np.ndarray,
    ):
        size = search.size[posting_idx]
        overlap_ratio = search.threshold / (1 + search.threshold)
        max_size = np.minimum(
            (size - missed) * overlap_ratio.denominator // overlap_ratio.numerator
            - size,
            2**31,
        )
        section_keys = (2 * number + (max_size < size)) << 32
        keys = section_keys | size
        order = np.argsort(section_keys | search.rank[posting_idx])
        self.number = number[order]
        self.posting = posting_idx[order]
        self.missed = missed[order]
        self.onward = onward[order]

        probe_entries = np.flatnonzero(probes[order])
        keys = keys[order]
        size = size[order[probe_entries]]
        max_size = max_size[order[probe_entries]]
        probe_section_keys = (2 * self.number[probe_entries, None] + np.arange(2)) << 32
        self.owner = np.repeat(probe_entries, 2)
        min_size = np.column_stack([ceil_fraction(search.threshold, size), size + 1])
        self.cursor = np.searchsorted(keys, probe_section_keys + min_size).ravel()
        self.end = np.searchsorted(
            keys, probe_section_keys + max_size[:, None], "right"
        ).ravel()
        is_self_only = (self.cursor == self.owner) & (self.end == self.owner + 1)
        self.keep_ranges((self.cursor < self.end) & ~is_self_only)

    def keep_ranges(self, mask: np.ndarray) -> None:
        self.owner, self.cursor, self.end = (
            self.owner[mask],
            self.cursor[mask],
            self.end[mask],
        )

    def pairs_left(self) -> np.ndarray:
        """Return the number of remaining comparisons in each list."""
        return np.bincount(
            self.number[self.owner], self.end - self.cursor, self.number[-1] + 1
        )


def _compute_ranks(values: np.ndarray) -> np.ndarray:
    """Return each value's zero-based rank. Ranks are small enough to pack into one sort key with another integer."""
    ranks = np.empty(values.size, np.int64)
    ranks[np.argsort(values)] = np.arange(values.size)
    return ranks


def _popcount(bitmaps: np.ndarray) -> np.ndarray:
    return np.bitwise_count(bitmaps.view(np.uint64))
