"""Near-duplicate detection with SimHash (M. Charikar, 2002; G. Manku, A. Jain and A. Das Sarma, 2007).

Fingerprints within a maximum Hamming distance share an edge, and documents are grouped by connected component.

1. Identical fingerprints are deduplicated before any shuffle, so exact duplicates are never compared.
2. The bits are split into more than ``max_distance`` blocks, so two matching fingerprints agree on some combination
   of whole blocks. Each combination defines a hash table of buckets, and hot buckets are split into tiles.
3. Tasks compare the fingerprints in a bucket using bit slicing, and emit a spanning forest instead of all pairs.

Null text is treated as empty. Texts without words have fingerprint zero, which is matched like any other. Each
component is identified by its smallest id, with nulls last. Empty input produces an empty result.
"""

import re
from collections.abc import Iterator
from itertools import chain, combinations, islice, repeat, tee
from math import comb

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripleshard.execution.joins import HotKeys, lookup_join, with_join_hint
from tripleshard.execution.scratch import Measured, materialize
from tripleshard.llm.batches import run_start_mask, iter_grouped_columns
from tripleshard.llm.bit_slices import BITS, unpack_bits, find_pairs_within_radius
from tripleshard.llm.documents import select_keyed_texts, map_texts, drop_documents
from tripleshard.operators.components import label_components

SEED = 42

# Long texts are hashed in chunks of roughly this many bytes, each ending on a word boundary.
_TEXT_CHUNK_PATTERN = re.compile(rb".{1,262144}\S*", re.DOTALL)
_SHINGLES_PER_BATCH = 2**16 - 1

# More hash tables give smaller buckets. Tables are added while the expected bucket size for random fingerprints
# exceeds this target.
_TARGET_BUCKET_SIZE = 1024
_MAX_TABLES = 64


def fingerprint(text: Column | str, shingle_words: int = 3) -> Column:
    """Compute the 64-bit SimHash as a bigint: a bit is set if it is set in over half of the shingles' XXH64 hashes.

    ASCII letters are lowercased and words are split on ASCII whitespace. A text with fewer than ``shingle_words``
    words forms a single shingle.
    """
    if shingle_words < 1:
        raise ValueError("a shingle needs at least one word")

    def compute_fingerprints(texts: pa.Array) -> pa.Array:
        return pa.array(
            [_compute_fingerprint(text.as_py(), shingle_words) for text in texts],
            pa.int64(),
        )

    return map_texts(text, compute_fingerprints, "bigint")


def find_near_duplicates(
    docs: DataFrame,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    shingle_words: int = 3,
    max_distance: int = 3,
) -> DataFrame:
    """Return (id, fingerprint, component_id, component_size) per row, including duplicates. Ignores other columns."""
    components_df = _assign_components(
        select_keyed_texts(docs, id_col, text_col), shingle_words, max_distance
    )
    return components_df.select(
        F.col("doc.id").alias(id_col),
        "fingerprint",
        F.col("first.id").alias("component_id"),
        "component_size",
    )


def drop_near_duplicates(
    docs: DataFrame,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    shingle_words: int = 3,
    max_distance: int = 3,
) -> DataFrame:
    """Keep only the row with the smallest id in each component, preserving all columns."""
    components_df = _assign_components(
        select_keyed_texts(docs, id_col, text_col), shingle_words, max_distance
    )
    counts_df = (
        components_df.where("component_size > 1")
        .groupBy("doc", F.expr("doc = first AS one_stays"))
        .count()
    )
    return drop_documents(
        docs,
        counts_df.where("NOT one_stays OR count > 1").drop("count"),
        id_col,
        text_col,
    )


def find_spanning_edges(fingerprints: Measured, max_distance: int) -> DataFrame:
    """Return (src, dst) edges between distinct fingerprints.

    The edges form the same connected components as the full set of pairs within ``max_distance``.
    """
    masks = F.array(
        *(
            F.lit(mask).cast("bigint")
            for mask in build_table_masks(fingerprints.rows, max_distance)
        )
    )
    buckets_df = fingerprints.df.select("fingerprint", F.explode(masks).alias("mask"))
    buckets_df = buckets_df.selectExpr(
        "xxhash64(mask, fingerprint & mask) AS bucket", "fingerprint"
    )
    # Salt hot buckets to reduce skew. Each pair of salts is compared in exactly one tile.
    tiles_df = (
        HotKeys(buckets_df, ["bucket"])
        .mark(buckets_df, ["bucket"])
        .withColumn("share", F.expr("pmod(hash(fingerprint), coalesce(_n_salts, 1))"))
        .withColumn("other", F.expr("explode(sequence(0, coalesce(_n_salts, 1) - 1))"))
        .selectExpr(
            "bucket",
            "shiftleft(bigint(least(share, other)), 32) + greatest(share, other) AS tile",
            "int(sign(share - other)) AS side",
            "fingerprint",
        )
    )

    def find_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            _find_edges_in_tiles(columns, max_distance)
            for columns in iter_grouped_columns(batches, ["bucket", "tile"])
        )

    tiles_df = tiles_df.repartition("bucket", "tile").sortWithinPartitions(
        "bucket", "tile", "side"
    )
    return tiles_df.mapInArrow(find_edges, "src bigint, dst bigint").distinct()


def build_table_masks(n_fingerprints: int, max_distance: int) -> list[int]:
    """Return signed bit masks such that any two fingerprints within ``max_distance`` match under at least one."""
    n_blocks = max_distance + 1
    while (
        n_fingerprints / 2 ** (BITS * (1 - max_distance / n_blocks))
        > _TARGET_BUCKET_SIZE
    ):
        if comb(n_blocks + 1, max_distance) > _MAX_TABLES:
            break
        n_blocks += 1
    # Interleave the blocks so that any few consecutive bit planes include bits that vary within a bucket.
    blocks = [
        sum(1 << bit for bit in range(block, BITS, n_blocks))
        for block in range(n_blocks)
    ]
    masks = [
        sum(selected) for selected in combinations(blocks, n_blocks - max_distance)
    ]
    return np.array(masks, np.uint64).view(np.int64).tolist()


def _assign_components(
    texts_df: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    """Return (doc, fingerprint, first, component_size) for each (doc, text) row."""
    if not 0 <= max_distance < BITS:
        raise ValueError(f"max_distance must be from 0 to {BITS - 1}")
    hashed_df = materialize(
        texts_df.select("doc", fingerprint("text", shingle_words).alias("fingerprint"))
    ).df
    fingerprints = materialize(
        hashed_df.groupBy("fingerprint").agg(
            F.min("doc").alias("doc"), F.count("*").alias("n_rows")
        )
    )
    labels = label_components(find_spanning_edges(fingerprints, max_distance))
    labeled_df = fingerprints.df.join(
        with_join_hint(labels.select("label", fingerprint="vertex")),
        "fingerprint",
        "left",
    )
    labeled_df = labeled_df.where("label IS NOT NULL OR n_rows > 1").withColumn(
        "label", F.coalesce("label", "fingerprint")
    )
    labeled_df = materialize(labeled_df).df
    labels.release()

    components_df = labeled_df.groupBy("label").agg(
        F.min("doc").alias("first"), F.sum("n_rows").alias("size")
    )
    members_df = lookup_join(
        labeled_df.select("fingerprint", "label"), components_df, "label"
    ).drop("label")
    return lookup_join(hashed_df, members_df, "fingerprint", "left").selectExpr(
        "doc",
        "fingerprint",
        "coalesce(first, doc) AS first",
        "coalesce(size, 1) AS component_size",
    )


def _compute_fingerprint(text: bytes, shingle_words: int) -> int:
    words = chain.from_iterable(
        chunk[0].lower().split() for chunk in _TEXT_CHUNK_PATTERN.finditer(text)
    )
    first_words = list(islice(words, shingle_words))
    shifted = (
        islice(stream, offset, None)
        for offset, stream in enumerate(
            tee(chain(first_words, words), len(first_words))
        )
    )
    hashes = map(xxhash.xxh64_intdigest, map(b" ".join, zip(*shifted)), repeat(SEED))
    bit_counts = np.zeros(BITS, np.int64)
    n_shingles = 0
    while (
        hash_batch := np.fromiter(islice(hashes, _SHINGLES_PER_BATCH), np.uint64)
    ).size:
        bit_counts += unpack_bits(hash_batch).sum(axis=0, dtype=np.uint16)
        n_shingles += hash_batch.size
    return int.from_bytes(
        np.packbits(2 * bit_counts > n_shingles, bitorder="little"),
        "little",
        signed=True,
    )


def _find_edges_in_tiles(
    columns: dict[str, np.ndarray], max_distance: int
) -> pa.RecordBatch:
    """Find spanning edges by comparing each row with later rows in its tile, or the other side of a two-sided tile."""
    fingerprints = columns["fingerprint"]
    tile_ids = columns["group"]
    side_ids = np.cumsum(run_start_mask(tile_ids, columns["side"]))
    roots = np.arange(fingerprints.size)
    starts = np.where(
        columns["side"] == 0, roots + 1, np.searchsorted(side_ids, side_ids, "right")
    )
    for pairs in find_pairs_within_radius(
        fingerprints.view(np.uint64),
        starts,
        np.searchsorted(tile_ids, tile_ids, "right"),
        max_distance,
    ):
        roots = _union_pairs(roots, np.stack(pairs))
    non_roots = np.flatnonzero(fingerprints != fingerprints[roots])
    return pa.record_batch(
        {"src": fingerprints[non_roots], "dst": fingerprints[roots[non_roots]]}
    )


def _union_pairs(roots: np.ndarray, pairs: np.ndarray) -> np.ndarray:
    """Merge the union-find sets of all pairs and return the root of each row."""
    while (pairs := roots[pairs[:, roots[pairs[0]] != roots[pairs[1]]]]).size:
        np.minimum.at(roots, pairs.max(axis=0), pairs.min(axis=0))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
    return roots
