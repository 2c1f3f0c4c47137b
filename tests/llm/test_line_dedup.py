import random
from fractions import Fraction
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest

from tests.helpers import assert_same_rows, configured, table, work_done
from tests.llm.corpus import (
    DOCS_SCHEMA,
    EDGE_CASE_DOCS,
    create_docs_df,
    id_order,
    read_rows,
)
from tripleshard.execution.settings import HOT_KEY_ROWS
from tripleshard.llm import line_dedup, prefix_lists, queries, set_filters
from tripleshard.llm.documents import select_keyed_texts
from tripleshard.llm.line_dedup import remove_repeated_lines
from tripleshard.llm.prefix_lists import CandidateSearch
from tripleshard.llm.token_rarity import count_tokens


def brute_force_line_dedup(rows, threshold="0.8"):
    min_jaccard = Fraction(threshold)
    seen_token_sets = set()
    results = {}
    for doc_id, text in sorted(
        {(doc_id, text or "") for doc_id, text in rows},
        key=lambda row: id_order(row[0]),
    ):
        lines, removed = text.split("\n"), []
        for line_index, line in enumerate(lines):
            if tokens := frozenset(line.encode().lower().split()):
                if any(
                    len(tokens & other) * min_jaccard.denominator
                    >= len(tokens | other) * min_jaccard.numerator
                    for other in seen_token_sets
                ):
                    removed.append(line_index)
                seen_token_sets.add(tokens)
        deduped_text = "\n".join(
            line for line_index, line in enumerate(lines) if line_index not in removed
        )
        results[doc_id, text] = (doc_id, deduped_text, len(lines), removed)
    return [results[doc_id, text or ""] for doc_id, text in rows]


def generate_near_duplicate_lines(seed, count):
    """Generate lines by making small edits to earlier ones, so many pairs fall near any similarity threshold."""
    rng = random.Random(seed)
    vocabulary = [f"w{int(rng.paretovariate(0.4))}" for _ in range(500)]
    lines = [rng.choices(vocabulary, k=size) for size in (1, 3, 4, 5, 9, 20, 60, 300)]
    while len(lines) < count:
        line = [word for word in rng.choice(lines) if rng.random() > 0.1] + rng.choices(
            vocabulary, k=rng.randrange(4)
        )
        lines.append(rng.sample(line, len(line)))
    rng.shuffle(lines)
    return [
        rng.choice([str.upper, str.lower])(rng.choice([" ", "\t "]).join(line))
        for line in lines
    ]


def lines_to_documents(lines):
    return [
        (start * 7 % 1009 + 1000, "\n".join(lines[start : start + 6]))
        for start in range(0, len(lines), 6)
    ]


@pytest.mark.parametrize("threshold", ["0.5", "0.95", "1"])
def test_dedup_matches_brute_force_with_custom_thresholds(spark, threshold):
    rows = lines_to_documents(generate_near_duplicate_lines(1, 500))
    result_df = remove_repeated_lines(
        table(spark, rows, DOCS_SCHEMA), threshold=float(threshold), n_counters=50
    )
    assert_same_rows(result_df, brute_force_line_dedup(rows, threshold))


def test_handles_edge_cases_and_lines_near_threshold(spark, either_join):
    rows = (
        lines_to_documents(generate_near_duplicate_lines(2, 900))
        + EDGE_CASE_DOCS
        + [(5, "a b c d\r\n\r\n \na b c d e\nA B C D E F\nonce\n")]
    )
    expected = brute_force_line_dedup(rows)
    assert 200 < sum(len(row[3]) for row in expected) < 800 and expected[-1][3] == [
        3,
        4,
    ]
    assert_same_rows(remove_repeated_lines(create_docs_df(spark, rows)), expected)


def test_finds_match_after_many_false_positive_candidates(spark, monkeypatch):
    rng = random.Random(3)
    common_tokens = [f"c{i}" for i in range(1500)]
    rare_tokens = [f"r{i}" for i in range(250)]
    near_misses = [rare_tokens + rng.sample(common_tokens, 750) for _ in range(90)]
    rows = list(
        enumerate(
            " ".join(line)
            for line in [*near_misses, near_misses[-1] + ["extra"], common_tokens * 100]
        )
    )
    monkeypatch.setattr(line_dedup, "_WIDENING", 4)
    expected = brute_force_line_dedup(rows)
    assert [row[0] for row in expected if row[3]] == [90]
    assert_same_rows(remove_repeated_lines(table(spark, rows, DOCS_SCHEMA)), expected)


def test_large_near_duplicate_group_yields_one_candidate_per_duplicate():
    size = 200_000
    zeros = np.zeros(size, np.int64)
    postings = dict.fromkeys(["list", "missed", "low", "high"], zeros) | {
        "size": zeros + 20,
        "probes": zeros == 0,
    }
    postings |= {"line": np.arange(size)[::-1], "tail": [bytes(range(14))] * size}
    search = CandidateSearch(pa.record_batch(postings), Fraction(4, 5), 1)
    assert (
        sorted(search.candidates()["line"].to_pylist()) == list(range(1, size))
        and search.n_compared < 17 * size
    )


def test_comparisons_scale_near_linearly_with_fixed_vocabulary(spark):
    rng = random.Random(5)
    vocabulary = [f"w{i}" for i in range(1000)]
    min_jaccard = Fraction(4, 5)
    lines = [
        " ".join(rng.sample(vocabulary, rng.randint(8, 16))) for _ in range(100_000)
    ]
    comparison_counts = []
    for n_lines in (25_000, 50_000, 100_000):
        texts_df = select_keyed_texts(
            table(spark, enumerate(lines[:n_lines]), DOCS_SCHEMA), "doc_id", "text"
        )
        postings_df = line_dedup._LineSimilarityJoin(
            texts_df, count_tokens(texts_df, 1 << 20), min_jaccard
        ).postings()
        (batch,) = (
            postings_df.selectExpr("*", "true AS probes")
            .toArrow()
            .sort_by("list")
            .combine_chunks()
            .to_batches()
        )
        comparison_counts.append(CandidateSearch(batch, min_jaccard, 1).n_compared)
    assert all(
        current <= 2.5 * previous for previous, current in pairwise(comparison_counts)
    ), comparison_counts


@pytest.mark.parametrize(
    "threshold, tile_rows", [("0.8", 100_000), ("0.5", 100_000), ("0.8", 15)]
)
def test_splitting_posting_lists_preserves_all_matches(
    spark, monkeypatch, threshold, tile_rows
):
    rng = random.Random(6)
    vocabulary = [f"w{i}" for i in range(90)]
    lines = [rng.sample(vocabulary, rng.randint(1, 20)) for _ in range(1500)]
    lines += [
        line[rng.randrange(3) :] + rng.sample(vocabulary, rng.randrange(3))
        for line in lines[:900]
    ]
    rows = lines_to_documents([" ".join(line) for line in lines])
    monkeypatch.setattr(prefix_lists, "_FIRST_STRETCH", 1)
    monkeypatch.setattr(line_dedup, "_MOST_MISSED_WITH_TAILS", 3)
    monkeypatch.setattr(line_dedup, "_LEAST_TILE_ROWS", tile_rows)
    with configured(spark, {HOT_KEY_ROWS.key: tile_rows}):
        result_df = remove_repeated_lines(
            table(spark, rows, DOCS_SCHEMA), threshold=float(threshold)
        )
        assert_same_rows(result_df, brute_force_line_dedup(rows, threshold))


def test_shuffled_rows_scale_with_lines_not_prefix_tokens(spark):
    rng = random.Random(7)
    vocabulary = [f"w{i}" for i in range(30_000)]
    lines = [rng.sample(vocabulary, 100) for _ in range(4000)]
    rows = list(enumerate(" ".join(line) for line in [*lines, lines[0][1:]]))
    with work_done(spark) as metrics:
        empty_doc_ids = (
            remove_repeated_lines(table(spark, rows, DOCS_SCHEMA))
            .where("text = ''")
            .select("doc_id")
            .toArrow()
        )
    assert_same_rows(empty_doc_ids, [(len(lines),)])
    # Each line has 21 prefix tokens and is short enough for the bitmap filter to prune false positives.
    assert metrics["rows_shuffled"] < 5 * len(rows)


@pytest.mark.parametrize(
    "first, last", [(-7, 2**32 - 8), (-7, 2**32 - 7), (-(2**63), 2**63 - 1)]
)
def test_orders_lines_by_doc_id_across_wide_id_ranges(spark, first, last):
    rows = [(last, "a b\nc d\ne"), (0, "c d\nb a"), (first, "f\na b")]
    expected = [(last, "e", 3, [0, 1]), (0, "c d", 2, [1]), (first, "f\na b", 2, [])]
    assert_same_rows(remove_repeated_lines(table(spark, rows, DOCS_SCHEMA)), expected)


def test_resolves_set_hash_collisions_by_comparing_tokens(spark, monkeypatch):
    def sketch_with_collisions(*args, original_sketch_lines=set_filters.sketch_lines):
        doc_indices, sketches = original_sketch_lines(*args)
        return doc_indices, sketches.set_column(
            1, "set_hash", pa.array(np.zeros(len(sketches), np.int64))
        )

    monkeypatch.setattr(line_dedup, "sketch_lines", sketch_with_collisions)
    rows = [(1, "a b\nc d\nB A a"), (2, "d c\ne")]
    assert_same_rows(
        remove_repeated_lines(table(spark, rows, DOCS_SCHEMA)),
        [(1, "a b\nc d", 3, [2]), (2, "e", 2, [0])],
    )


def test_number_of_counters_scales_with_vocabulary_up_to_limit(spark):
    small_df, large_df = (
        spark.range(n_tokens).selectExpr("string(id) AS text")
        for n_tokens in (5000, 50_000)
    )
    sizes = [
        count_tokens(texts_df, limit).codes.size
        for texts_df, limit in [(small_df, 10**6), (large_df, 10**6), (large_df, 10**4)]
    ]
    assert sizes == [
        pytest.approx(size, rel=0.03) for size in (20_000, 200_000, 10_000)
    ]


def test_dedup_matches_brute_force_on_sample_data(spark, data_root):
    data_dir = f"{data_root}/sf0.001"
    expected = brute_force_line_dedup(
        read_rows(data_dir, "documents", "doc_id", "text")
    )
    assert_same_rows(
        queries.deduplicated_lines(spark, data_dir),
        [(*row, len(row[3])) for row in expected],
    )


@pytest.mark.parametrize("rows", [[], EDGE_CASE_DOCS[:3]], ids=["no_rows", "no_words"])
def test_handles_empty_input_and_texts_without_tokens(spark, rows):
    assert_same_rows(
        remove_repeated_lines(table(spark, rows, DOCS_SCHEMA)),
        brute_force_line_dedup(rows),
    )
