"""Align two tokenizations of the same bytes by skipping along diagonals.

Where the tokenizations agree, A's token ``i`` ends at the same offset as B's token ``i + shift``. Such a run is skipped
by comparing the two arrays of end offsets in windows of doubling size. The first mismatch starts an irregular group,
which is scanned token by token until the end offsets match again, giving a new shift.

An alignment is encoded as one *move* per link, where the links are the pairs of overlapping tokens in order. A move
is a bitmask of which of the two tokens end at that link. If both do, the link is the last of its group.
"""

import numpy as np

from tripleshard.llm.batches import sizes_to_offsets

A_ENDS, B_ENDS = 1, 2
BOTH_END = A_ENDS | B_ENDS

# Approximate number of tokens per walk. Walks advance in lockstep so that every operation is vectorized. The value is
# prime to avoid lining up with the period of a repetitive text.
_TOKENS_PER_LANE = 127


def align(a_ends: np.ndarray, b_ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the moves and each A token's first link. End offsets must strictly increase to the same final value."""
    a_links = np.ones(a_ends.size, np.int32)
    b_links = np.ones(b_ends.size, np.int32)
    at, shift, stop = _init_walks(a_ends, b_ends)
    while at.size:
        _skip_diagonal_runs(a_ends, b_ends, at, shift, stop)
        at, shift, stop = _filter_active_walks(at, shift, stop)
        at, shift = _resolve_groups(a_ends, b_ends, at, at + shift, a_links, b_links)
        at, shift, stop = _filter_active_walks(at, shift, stop)

    link_offsets = sizes_to_offsets(a_links)
    moves = np.zeros(link_offsets[-1], np.uint8)
    moves[link_offsets[1:] - 1] = A_ENDS
    moves[sizes_to_offsets(b_links)[1:] - 1] |= B_ENDS
    return moves, link_offsets


def get_linked_token_indices(moves: np.ndarray, side: int) -> np.ndarray:
    """Return each link's token index on the given ``side``, either ``A_ENDS`` or ``B_ENDS``."""
    return sizes_to_offsets(moves & side != 0)[:-1]


def _init_walks(
    a_ends: np.ndarray, b_ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each walk's start index in A, shift and stop index. Walks start at token boundaries both sides share."""
    a_candidates = np.arange(_TOKENS_PER_LANE, a_ends.size, _TOKENS_PER_LANE)
    b_candidates = np.searchsorted(b_ends, a_ends[a_candidates - 1]) + 1
    is_shared = b_ends[b_candidates - 1] == a_ends[a_candidates - 1]
    at = np.append(0, a_candidates[is_shared])
    shift = np.append(0, (b_candidates - a_candidates)[is_shared])
    return _filter_active_walks(at, shift, np.append(at[1:], a_ends.size))


def _filter_active_walks(
    at: np.ndarray, shift: np.ndarray, stop: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    is_active = at < stop
    return at[is_active], shift[is_active], stop[is_active]


def _skip_diagonal_runs(
    a_ends: np.ndarray,
    b_ends: np.ndarray,
    at: np.ndarray,
    shift: np.ndarray,
    stop: np.ndarray,
) -> None:
    """Advance each walk in place to the first end offset mismatch on its diagonal, or to its stop index."""
    active, window_size = np.arange(at.size), 4
    while active.size:
        window = at[active, None] + np.arange(window_size)
        matches = a_ends.take(window, mode="clip") == b_ends.take(
            window + shift[active, None], mode="clip"
        )
        matches &= window < stop[active, None]
        first_mismatch = matches.argmin(axis=1)
        all_match = (first_mismatch == 0) & matches[:, 0]
        at[active] += np.where(all_match, window_size, first_mismatch)
        active = active[all_match]
        window_size = 2 * window_size


def _resolve_groups(
    a_ends: np.ndarray,
    b_ends: np.ndarray,
    a: np.ndarray,
    b: np.ndarray,
    a_links: np.ndarray,
    b_links: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Scan the groups starting at tokens ``a`` and ``b``, count their links, and return new positions and shifts."""
    active = np.arange(a.size)
    while active.size:
        end_diff = a_ends[a[active]] - b_ends[b[active]]
        a_behind = active[end_diff < 0]
        b_behind = active[end_diff > 0]
        b_links[b[a_behind]] += 1
        a_links[a[b_behind]] += 1
        a[a_behind] += 1
        b[b_behind] += 1
        active = active[end_diff != 0]
    return a + 1, b - a
