import random
import re

import numpy as np
import pytest
import xxhash

from tests.helpers import assert_same_rows, collect_rows, table
from tests.llm.corpus import (
    DOCS_SCHEMA,
    EDGE_CASE_DOCS,
    create_docs_df,
    id_order,
    generate_prose,
    read_rows,
)
from tripleshard.execution.scratch import materialize
from tripleshard.llm import queries
from tripleshard.llm.bit_slices import find_pairs_within_radius
from tripleshard.llm.simhash import (
    drop_near_duplicates,
    find_near_duplicates,
    find_spanning_edges,
    build_table_masks,
)

ROWS = [
    *(
        (i, f"{generate_prose(i % 4, 300)} {generate_prose(100 + i, 3)}")
        for i in range(90)
    ),
    *((i, generate_prose(i)) for i in range(100, 130)),
    (200, "Two Words"),
    (201, "two\n\nwords"),
    *EDGE_CASE_DOCS,
]


def reference_simhash(text, shingle_words=3):
    words = re.findall(
        r"[^ \t-\r]+", re.sub("[A-Z]+", lambda match: match[0].lower(), text or "")
    )
    shingles = (
        [
            " ".join(words[start : start + shingle_words])
            for start in range(max(len(words) - shingle_words + 1, 1))
        ]
        if words
        else []
    )
    hashes = [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def components(nodes, is_adjacent):
    groups = []
    for node in nodes:
        adjacent_groups = [
            group
            for group in groups
            if any(is_adjacent(node, other) for other in group)
        ]
        groups = [group for group in groups if group not in adjacent_groups] + [
            frozenset([node]).union(*adjacent_groups)
        ]
    return set(groups)


def brute_force_components(rows, shingle_words=3, max_distance=3):
    """Return each connected component as a list of (doc_id, text, fingerprint) rows sorted by doc_id."""
    rows = sorted(
        ((*row, reference_simhash(row[1], shingle_words)) for row in rows),
        key=lambda row: id_order(row[0]),
    )
    groups = components(
        {row[2] for row in rows}, lambda a, b: (a ^ b).bit_count() <= max_distance
    )
    return [[row for row in rows if row[2] in group] for group in groups]


def generate_clustered_fingerprints(seed, count):
    rng = random.Random(seed)
    fingerprints = [0, 2**64 - 1]
    while len(fingerprints) < count:
        flip_mask = sum(
            1 << bit
            for bit in rng.sample(range(64), rng.choice([1, 2, 3, 4, 4, 5, 9, 30]))
        )
        fingerprints = list(
            dict.fromkeys([*fingerprints, rng.choice(fingerprints) ^ flip_mask])
        )
    return fingerprints


@pytest.mark.parametrize("radius", [0, 1, 2, 3, 4, 7, 8, 20, 63])
def test_bit_sliced_hamming_distance_matches_popcount(radius):
    fingerprints = generate_clustered_fingerprints(radius, 300) + [0, 0]
    rng = np.random.default_rng(radius)
    starts = rng.integers(0, 150, len(fingerprints))
    stops = rng.integers(100, len(fingerprints) + 1, len(fingerprints))
    actual = [
        pair
        for batch in find_pairs_within_radius(
            np.array(fingerprints, np.uint64), starts, stops, radius
        )
        for pair in zip(*batch)
    ]
    assert actual == [
        (i, j)
        for i, fingerprint in enumerate(fingerprints)
        for j in range(starts[i], stops[i])
        if (fingerprint ^ fingerprints[j]).bit_count() <= radius
    ]


@pytest.mark.parametrize(
    "n_prints, distance, n_tables",
    [(10**5, 3, 4), (10**10, 3, 10), (10**12, 3, 20), (10**9, 0, 1)],
)
def test_near_duplicates_collide_in_at_least_one_table_at_any_scale(
    n_prints, distance, n_tables
):
    masks = build_table_masks(n_prints, distance)
    rng = random.Random(1)
    assert len(masks) == n_tables
    for _ in range(2000):
        flip_mask = sum(1 << bit for bit in rng.sample(range(64), distance))
        assert any(not flip_mask & mask for mask in masks)


def test_spanning_edges_match_all_pairs_connectivity(spark, either_join):
    fingerprints = (
        np.array(generate_clustered_fingerprints(5, 500), np.uint64)
        .view(np.int64)
        .tolist()
    )
    edges = set(
        collect_rows(
            find_spanning_edges(
                materialize(table(spark, zip(fingerprints), "fingerprint bigint")), 3
            )
        )
    )
    expected = components(fingerprints, lambda a, b: ((a ^ b) % 2**64).bit_count() <= 3)
    assert 10 < len(expected) < 400
    assert (
        components(fingerprints, lambda a, b: (a, b) in edges or (b, a) in edges)
        == expected
    )


@pytest.mark.parametrize("size, distance", [(3, 3), (1, 5)])
def test_components_match_brute_force_on_edge_case_rows(spark, size, distance):
    actual = collect_rows(
        find_near_duplicates(
            create_docs_df(spark, ROWS), shingle_words=size, max_distance=distance
        )
    )
    groups = brute_force_components(ROWS, size, distance)
    assert any(len({row[2] for row in group}) > 5 for group in groups)
    assert_same_rows(
        [(doc_id, fingerprint % 2**64, *rest) for doc_id, fingerprint, *rest in actual],
        [
            (doc_id, fingerprint, group[0][0], len(group))
            for group in groups
            for doc_id, _, fingerprint in group
        ],
    )


def test_keeps_one_row_per_component(spark, either_join):
    docs_df = create_docs_df(spark, ROWS)
    deduped_df = drop_near_duplicates(docs_df)
    assert deduped_df.dtypes == docs_df.dtypes
    assert_same_rows(
        deduped_df.select("doc_id", "text"),
        [group[0][:2] for group in brute_force_components(ROWS)],
    )


def test_matches_brute_force_on_sample_data(spark, sample_dir):
    groups = brute_force_components(
        read_rows(sample_dir, "documents", "doc_id", "text")
    )
    expected = [
        (doc_id, f"{fingerprint:016x}", group[0][0], len(group))
        for group in groups
        for doc_id, _, fingerprint in group
    ]
    assert_same_rows(queries.near_copies(spark, sample_dir), expected)


def test_empty_table_returns_no_rows(spark):
    docs_df = table(spark, [], DOCS_SCHEMA)
    assert (
        find_near_duplicates(docs_df).collect()
        == drop_near_duplicates(docs_df).collect()
        == []
    )
