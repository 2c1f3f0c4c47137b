"""Bit-sliced Hamming distance search, comparing one fingerprint with 64 others at a time.

Fingerprints are transposed: a block of 64 becomes 64 words, one per bit plane, and each fingerprint
occupies one lane of those words. Distances are accumulated in bit-sliced counters, where each word holds
one binary digit of all 64 counters.
"""

from collections.abc import Iterator

import numpy as np

from tripleshard.llm.batches import bounded_slices, expand_ranges

BITS = LANES = 64

_ALL_LANES_MASK = ~np.uint64(0)
_BLOCKS_PER_BATCH = 1 << 14
_PLANES_BETWEEN_CHECKS = 8


def to_bit_planes(fingerprints: np.ndarray) -> np.ndarray:
    """Transpose into bit planes: lane ``j`` of ``planes[bit, block]`` is that bit of fingerprint ``64 * block + j``."""
    bits = unpack_bits(np.pad(fingerprints, (0, -fingerprints.size % LANES)))
    return np.packbits(np.ascontiguousarray(bits.T), axis=1, bitorder="little").view(
        "<u8"
    )


def unpack_bits(words: np.ndarray) -> np.ndarray:
    """Unpack each word into a row of 64 bits, least significant first."""
    return np.unpackbits(
        words.astype("<u8", copy=False).view(np.uint8), bitorder="little"
    ).reshape(-1, BITS)


def find_pairs_within_radius(
    fingerprints: np.ndarray, starts: np.ndarray, stops: np.ndarray, radius: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield bounded batches of all pairs (i, j) with ``starts[i] <= j < stops[i]`` within Hamming distance ``radius``."""
    planes = to_bit_planes(fingerprints)
    n_blocks = np.where(starts < stops, (stops - 1) // LANES - starts // LANES + 1, 0)
    for batch in bounded_slices(n_blocks, _BLOCKS_PER_BATCH):
        probes, blocks = expand_ranges(starts[batch] // LANES, n_blocks[batch])
        probes += batch.start
        lanes = _lane_mask_from(starts[probes] - LANES * blocks) & ~_lane_mask_from(
            stops[probes] - LANES * blocks
        )
        active, lanes = _find_lanes_within_radius(
            planes, blocks, fingerprints[probes], lanes, radius
        )
        match, lane = np.nonzero(unpack_bits(lanes))
        yield probes[active[match]], LANES * blocks[active[match]] + lane


def _lane_mask_from(start: np.ndarray) -> np.ndarray:
    return np.where(
        start < LANES,
        _ALL_LANES_MASK << np.clip(start, 0, LANES - 1).astype(np.uint64),
        np.uint64(0),
    )


def _find_lanes_within_radius(
    planes: np.ndarray,
    blocks: np.ndarray,
    probes: np.ndarray,
    lanes: np.ndarray,
    radius: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Compare each probe with the selected lanes of its block; return the matching probe indices and their lane masks.

    The counters are biased so that they overflow exactly when a distance exceeds the radius.
    """
    n_digits = max(radius.bit_length(), 1)
    bias = 2**n_digits - 1 - radius
    counters = [
        np.full(blocks.size, _ALL_LANES_MASK * np.uint64(bias >> digit & 1))
        for digit in range(n_digits)
    ]
    active = np.arange(blocks.size)
    for bit in range(0, BITS, 2):
        diff_a, diff_b = (
            planes[plane][blocks] ^ (probes >> plane & 1) * _ALL_LANES_MASK
            for plane in (bit, bit + 1)
        )
        # A carry-save adder accumulates two planes with a single carry into the higher digits.
        parity = diff_a ^ diff_b
        counters[0], carry = counters[0] ^ parity, (diff_a & diff_b) | (
            counters[0] & parity
        )
        for digit in range(1, n_digits):
            counters[digit], carry = counters[digit] ^ carry, counters[digit] & carry
        lanes = lanes & ~carry
        if (bit + 2) % _PLANES_BETWEEN_CHECKS == 0:
            nonzero = np.flatnonzero(lanes)
            active, blocks, probes, lanes, *counters = (
                arr[nonzero] for arr in (active, blocks, probes, lanes, *counters)
            )
    return active, lanes
