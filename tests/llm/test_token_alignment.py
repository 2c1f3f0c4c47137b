import hashlib
import random
import re
from collections import Counter, defaultdict
from functools import cache
from itertools import accumulate, pairwise

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tests.helpers import assert_same_rows, table
from tests.llm.corpus import (
    DOCS_SCHEMA,
    EDGE_CASE_DOCS,
    create_docs_df,
    generate_prose,
    read_rows,
    write_tables,
)
from tripleshard.llm import diagonal_runs, queries
from tripleshard.llm.byte_tokenizers import ByteLevelTokenizer, SentencePieceTokenizer
from tripleshard.llm.diagonal_runs import (
    A_ENDS,
    B_ENDS,
    align,
    get_linked_token_indices,
)
from tripleshard.llm.encoders import tokenizer_file
from tripleshard.llm.token_alignment import TokenAlignment

TEXT_FRAGMENTS = [
    *"     \n\r\t\x0b\x1c\x00\x7f\x85\xa0 ᠎  　﻿�.,'é¿中あ😀7",
    "'s",
    "the",
    "ing",
]
TEXT_FRAGMENTS += ["<s>", "<unk>", "<0x41>", "<|endoftext|>"]


@cache
def libraries():
    a_tokenizer = Tokenizer.from_file(tokenizer_file(queries.BYTE_VOCABULARY))
    a_tokenizer.encode_special_tokens = True
    return a_tokenizer, SentencePieceProcessor(
        model_file=tokenizer_file(queries.PIECE_VOCABULARY)
    )


@pytest.fixture(scope="module")
def pair():
    paths = map(tokenizer_file, (queries.BYTE_VOCABULARY, queries.PIECE_VOCABULARY))
    return [
        tokenizer_cls(path)
        for tokenizer_cls, path in zip(
            (ByteLevelTokenizer, SentencePieceTokenizer), paths
        )
    ]


def owners(sizes):
    """Return the index of the token that contains each byte."""
    return [token_index for token_index, size in enumerate(sizes) for _ in range(size)]


@cache
def aligned(text):
    """Align a full text byte by byte and return both token ID lists, the linked ID pairs and the serialized groups."""
    a_tokenizer, b_tokenizer = libraries()
    encoding = a_tokenizer.encode(f" {text}", add_special_tokens=False)
    b_ids = b_tokenizer.encode(text)
    pieces = [
        (
            bytes([int(piece[1:-1], 16)])
            if re.fullmatch("<0x..>", piece)
            else piece.replace("▁", " ").encode()
        )
        for piece in map(b_tokenizer.id_to_piece, b_ids)
    ]
    if not text or b"".join(pieces) != f" {text}".encode():
        return [], [], [], ""
    a_ids = encoding.ids
    sizes = [list(map(len, tokens)) for tokens in (encoding.tokens, pieces)]
    links = [
        (a_ids[i], b_ids[j]) for i, j in set(zip(*map(owners, sizes), strict=True))
    ]
    a_index_by_offset, b_index_by_offset = (
        {end: n for n, end in enumerate(accumulate(token_sizes, initial=0))}
        for token_sizes in sizes
    )
    groups = [
        (
            a_ids[a_index_by_offset[start] : a_index_by_offset[end]],
            b_ids[b_index_by_offset[start] : b_index_by_offset[end]],
        )
        for start, end in pairwise(
            sorted(a_index_by_offset.keys() & b_index_by_offset.keys())
        )
    ]
    return (
        a_ids,
        b_ids,
        links,
        ";".join(
            "|".join(",".join(map(str, ids)) for ids in group) for group in groups
        ),
    )


def brute_force_alignment(rows):
    counts = Counter(link for _, text in rows for link in aligned(text or "")[2])
    max_count_by_b_id = defaultdict(int)
    for (_, b_id), count in counts.items():
        max_count_by_b_id[b_id] = max(max_count_by_b_id[b_id], count)
    for doc_id, text in rows:
        a_ids, b_ids, links, groups = aligned(text or "")
        scores = sum(counts[link] == max_count_by_b_id[link[1]] for link in links), sum(
            counts[link] for link in links
        )
        digest = groups and hashlib.sha256(groups.encode()).hexdigest()
        yield doc_id, len(a_ids), len(b_ids), groups.count("|"), len(
            links
        ), *scores, digest


@settings(max_examples=300, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.tuples(st.sampled_from([1, 2, 3]), st.sampled_from([1, 1, 2, 5, 300])),
        max_size=25,
    )
)
def test_align_links_exactly_the_overlapping_tokens(runs):
    boundary_flags = np.array(
        [side for side, length in runs for _ in range(length)] + [3] * bool(runs), int
    )
    ends = [np.flatnonzero(boundary_flags & side) + 1 for side in (A_ENDS, B_ENDS)]
    moves, _ = align(*ends)
    expected = sorted(
        set(zip(*(owners(np.diff(side_ends, prepend=0)) for side_ends in ends)))
    )
    assert (
        list(
            zip(
                get_linked_token_indices(moves, A_ENDS),
                get_linked_token_indices(moves, B_ENDS),
            )
        )
        == expected
    )


def test_align_resolves_only_irregular_groups(monkeypatch):
    resolved_groups = []
    original_resolve = diagonal_runs._resolve_groups
    monkeypatch.setattr(
        diagonal_runs,
        "_resolve_groups",
        lambda *args: resolved_groups.extend(args[2]) or original_resolve(*args),
    )
    ends = np.arange(1, 100_001) * 2
    moves, _ = align(ends, np.sort(np.append(ends, [1001, 150_001])))
    assert sorted(resolved_groups) == [500, 75_000] and moves.size == 100_002


def test_matches_brute_force_on_edge_case_rows(spark, pair, either_join, tmp_path):
    rng = random.Random(1)
    rows = [
        (i, "".join(rng.choices(TEXT_FRAGMENTS, k=rng.randrange(1, 14))))
        for i in range(1000, 4000)
    ]
    rows += [
        *EDGE_CASE_DOCS,
        (1, "A piece▁mark is lost"),
        (2, "a" * 20_001),
        (3, " " * 500),
        (4, "日本語" * 3000),
    ]
    expected = list(brute_force_alignment(rows))
    assert (
        all(tokenizer.by_word for tokenizer in pair)
        and (1, 0, 0, 0, 0, 0, 0, "") in expected
    )
    assert_same_rows(
        TokenAlignment.build(
            create_docs_df(spark, rows), f"{tmp_path}/table", *pair
        ).report(),
        expected,
    )


@pytest.mark.parametrize("by_word", [True, False])
def test_reopened_table_returns_groups_and_link_counts(
    spark, pair, tmp_path, monkeypatch, by_word
):
    monkeypatch.setattr(pair[0], "by_word", by_word)
    rows = [(i, generate_prose(i % 20)) for i in range(30)] + [(30, "")]
    TokenAlignment.build(table(spark, rows, DOCS_SCHEMA), f"{tmp_path}/table", *pair)
    alignment = TokenAlignment.open(spark, f"{tmp_path}/table")
    assert_same_rows(
        alignment.groups(), [(doc_id, aligned(text)[3]) for doc_id, text in rows]
    )
    counts = Counter(link for _, text in rows for link in aligned(text)[2])
    max_count_by_b_id = {b_id: n for (_, b_id), n in reversed(counts.most_common())}
    assert_same_rows(
        alignment.link_counts(),
        [(*link, n, n == max_count_by_b_id[link[1]]) for link, n in counts.items()],
    )


def test_links_cover_every_byte_with_token_and_group_indices(spark, pair, tmp_path):
    def expected_links(text):
        ids = aligned(text or "")[:2]
        index_pairs = sorted(
            set(
                zip(
                    *(
                        owners(tokenizer.token_sizes[token_ids])
                        for tokenizer, token_ids in zip(pair, ids)
                    )
                )
            )
        )
        group_indices = accumulate(
            (i != k and j != m for (i, j), (k, m) in pairwise(index_pairs)), initial=0
        )
        return (
            *ids,
            [i for i, _ in index_pairs],
            [j for _, j in index_pairs],
            list(group_indices)[: len(index_pairs)],
        )

    rows = [
        *EDGE_CASE_DOCS,
        (1, "A piece▁mark is lost"),
        (2, "日本語 is 1234567 😀"),
        (3, generate_prose(3)),
        (4, ""),
    ]
    links_df = TokenAlignment.build(
        create_docs_df(spark, rows).coalesce(1), f"{tmp_path}/table", *pair
    ).links()
    assert_same_rows(
        links_df, [(doc_id, *expected_links(text)) for doc_id, text in rows]
    )


def test_matches_brute_force_on_sample_data(spark, data_root):
    data_dir = f"{data_root}/sf0.001"
    expected = brute_force_alignment(read_rows(data_dir, "documents", "doc_id", "text"))
    assert_same_rows(queries.tokenizer_agreement(spark, data_dir), expected)


@pytest.mark.parametrize("rows", [[], EDGE_CASE_DOCS[:2]], ids=["no_rows", "no_tokens"])
def test_handles_empty_input(spark, tmp_path, rows):
    assert_same_rows(
        queries.tokenizer_agreement(spark, write_tables(tmp_path, documents=rows)),
        brute_force_alignment(rows),
    )
