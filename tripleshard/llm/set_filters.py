"""Candidate filters for an exact Jaccard similarity join on token sets. None of them produces false negatives.

Prefix, positional and length filters follow C. Xiao, W. Wang, X. Lin and J. X. Yu, "Efficient Similarity Joins
for Near Duplicate Detection" (2008). The parity bitmap, which avoids most verifications, follows E. Sandes,
G. Teodoro and A. Melo, "Bitmap Filter" (2020).
"""

from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tripleshard.llm.batches import (
    WHITE_SPACE,
    as_list,
    pack_binary_array,
    expand_ranges,
    hash_words,
    sizes_to_offsets,
    run_start_mask,
)
from tripleshard.llm.token_rarity import RARITY_BITS, TokenRarity, encode_rarity

SKETCH_SCHEMA = "line_no int, set_hash bigint, size int, low bigint, high bigint, skipped int, prefix binary, tails binary"

# Truncated token hash stored in a prefix.
PREFIX_TOKEN_DTYPE = np.dtype("<i4")

# Maximum number of additional tokens by which a token's posting list can be split.
MAX_SPLITS = 3

# Truncated token hash used for splitting. Tokens that collide simply stay in the same posting list.
TAIL_TOKEN_DTYPE = np.dtype("<u2")

# A token is rare if it occurs at most this many times, which bounds the length of its posting list.
_RARE_TOKEN_THRESHOLD = 200


def sketch_lines(
    texts: pa.Array, rarity: TokenRarity, threshold: Fraction
) -> tuple[np.ndarray, pa.RecordBatch]:
    """Return the source text index and the filter sketch for each line that has tokens.

    ``prefix`` holds enough of the rarest tokens that any match must share one, excluding the first ``skipped``
    tokens, which occur only once in the corpus. It is empty if no other set can reach the threshold. ``low`` and
    ``high`` form a 128-bit parity bitmap in which each token flips one bit.

    ``tails`` stores two bytes per token, from the first non-rare prefix token to ``MAX_SPLITS`` past the prefix end.
    Short lines are zero-padded, so the padding acts as a token shared by any two such lines.
    """
    lines = pc.split_pattern(texts, "\n")
    hashes, offsets = hash_words(lines.flatten(), WHITE_SPACE, fold_case=True)
    rarity_codes, line_indices = rarity.of(hashes), np.repeat(
        np.arange(offsets.size - 1), np.diff(offsets)
    )
    order = _sort_and_deduplicate_tokens(
        line_indices,
        rarity_codes.astype(np.uint64) << 64 - RARITY_BITS | hashes >> RARITY_BITS,
    )
    tokens = hashes[order]
    line_indices = line_indices[order]
    starts = np.flatnonzero(run_start_mask(line_indices))
    line_indices = line_indices[starts]
    set_sizes = np.diff(starts, append=tokens.size)

    bit_masks = np.uint64(1) << (tokens & 63)
    high_bits = np.bitwise_xor.reduceat(bit_masks * (tokens >> 6 & 1), starts)
    rarity_codes = rarity_codes[order]
    n_skipped, n_rare = (
        np.add.reduceat(rarity_codes <= encode_rarity(n), starts, dtype=np.int32)
        for n in (1, _RARE_TOKEN_THRESHOLD)
    )
    prefix_ends = (set_sizes - ceil_fraction(threshold, set_sizes) + 1) * (
        set_sizes >= ceil_fraction(threshold, set_sizes + 1)
    )
    prefix_sizes = np.maximum(prefix_ends - n_skipped, 0)
    prefixes = (
        tokens[expand_ranges(starts + n_skipped, prefix_sizes)[1]] >> 32
    ).astype(PREFIX_TOKEN_DTYPE)
    tail_sizes = (prefix_ends + MAX_SPLITS - n_rare) * (n_rare < prefix_ends)
    set_indices, positions = expand_ranges(n_rare, tail_sizes)
    tails = (tokens.take(starts[set_indices] + positions, mode="clip") >> 16).astype(
        TAIL_TOKEN_DTYPE
    ) * (positions < set_sizes[set_indices])

    text_offsets = lines.offsets.to_numpy()
    text_indices = np.searchsorted(text_offsets, line_indices, "right") - 1
    return text_indices, pa.record_batch(
        {
            "line_no": (line_indices - text_offsets[text_indices]).astype(np.int32),
            "set_hash": np.add.reduceat(tokens, starts).view(np.int64),
            "size": set_sizes.astype(np.int32),
            "low": (np.bitwise_xor.reduceat(bit_masks, starts) ^ high_bits).view(
                np.int64
            ),
            "high": high_bits.view(np.int64),
            "skipped": n_skipped,
            "prefix": pack_binary_array(prefixes, sizes_to_offsets(prefix_sizes)),
            "tails": pack_binary_array(tails, sizes_to_offsets(tail_sizes)),
        }
    )


def token_sets(lines: pa.Array) -> pa.Array:
    """Serialize each line's distinct lowercase tokens in sorted order, so that equal sets have equal bytes."""
    return pa.array(
        [b" ".join(sorted(set(line.lower().split()))) for line in as_list(lines)],
        pa.binary(),
    )


def is_similar(left_line: bytes, right_line: bytes, threshold: Fraction) -> bool:
    """Return whether the exact Jaccard similarity of two lines' unhashed tokens is at least ``threshold``."""
    left_tokens = set(left_line.lower().split())
    right_tokens = set(right_line.lower().split())
    n_common = len(left_tokens & right_tokens)
    return (
        n_common * threshold.denominator
        >= (len(left_tokens) + len(right_tokens) - n_common) * threshold.numerator
    )


def ceil_fraction(fraction: Fraction, sizes: np.ndarray) -> np.ndarray:
    return (
        sizes * fraction.numerator + fraction.denominator - 1
    ) // fraction.denominator


def _sort_and_deduplicate_tokens(
    line_indices: np.ndarray, keys: np.ndarray
) -> np.ndarray:
    """Return one token index per distinct (line, key) pair, sorted by line and then by key.

    Sorting integers directly is much faster than an indirect sort, so the line index, the leading key bits and the
    token index are packed into one integer. Falls back to ``lexsort`` only if the truncated keys give the wrong order.
    """
    index_bits = keys.size.bit_length()
    line_bits = int(line_indices.max(initial=1)).bit_length()
    packed = (
        (line_indices.view(np.uint64) << 64 - line_bits | keys >> line_bits)
        >> index_bits
        << index_bits
    )
    order = (
        np.sort(packed | np.arange(keys.size, dtype=np.uint64)).view(np.int64)
        & (1 << index_bits) - 1
    )
    sorted_keys = keys[order]
    if np.any(
        (sorted_keys[1:] < sorted_keys[:-1]) & (line_indices[1:] == line_indices[:-1])
    ):
        order = np.lexsort((keys, line_indices))
        sorted_keys = keys[order]
    return order[run_start_mask(line_indices, sorted_keys)]
