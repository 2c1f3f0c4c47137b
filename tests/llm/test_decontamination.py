import hashlib
import random
import re
from collections import defaultdict

import pytest

from tests.helpers import assert_same_rows, collect_rows, table
from tests.llm.corpus import (
    DOCS_SCHEMA,
    EDGE_CASE_DOCS,
    create_docs_df,
    generate_prose,
    read_rows,
    generate_words,
    write_tables,
)
from tripleshard.llm import postings, queries
from tripleshard.llm.decontamination import Benchmark
from tripleshard.llm.positional_index import PositionalIndex

ITEM_SCHEMA = "item_id bigint, text string"
ITEM_WORDS = generate_words(500, 30)
ITEMS = [
    (10, " ".join(ITEM_WORDS)),
    (9, " ".join(ITEM_WORDS[5:20])),
    (9, "Very same"),
    (3, "zz " * 40),
]
ITEMS += [(4, None), (5, "?!"), (6, "中文")]
ROWS = [
    (1, " ".join(ITEM_WORDS[:12])),
    (2, " ".join(ITEM_WORDS[12:])),
    (3, "; ".join(word.replace("a", "A") for word in ITEM_WORDS)),
    (4, " ".join(generate_words(1, 247) + ITEM_WORDS[3:16])),
    (5, " ".join(generate_words(1, 248) + ITEM_WORDS[3:16])),
    (6, " ".join(ITEM_WORDS[:14] + ["x"] + ITEM_WORDS[:14] + ITEM_WORDS[:14])),
    (7, "zz " * 3000),
    (8, " ".join(generate_words(2, 50_000) + ITEM_WORDS)),
    *(
        (doc_id, f"{generate_prose(doc_id)} {' '.join(ITEM_WORDS[:15])}")
        for doc_id in range(20, 60)
    ),
    *EDGE_CASE_DOCS,
]


def tokenize_words(text):
    return tuple(
        re.findall(
            r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+",
            re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""),
        )
    )


def brute_force_contamination(rows, items):
    item_ids_by_ngram = defaultdict(set)
    for item_id, text in items:
        if item_tokens := tokenize_words(text):
            for start in range(max(len(item_tokens) - 12, 1)):
                item_ids_by_ngram[item_tokens[start : start + 13]].add(item_id)
    ngram_sizes = {len(ngram) for ngram in item_ids_by_ngram}
    for doc_id, text in rows:
        tokens, hit_positions, matched_ids = tokenize_words(text), set(), set()
        for size in ngram_sizes:
            for start in range(len(tokens) - size + 1):
                if tokens[start : start + size] in item_ids_by_ngram:
                    hit_positions.update(range(start, start + size))
                    matched_ids.update(
                        str(item_id)
                        for item_id in item_ids_by_ngram[tokens[start : start + size]]
                        if item_id is not None
                    )
        digest = hashlib.sha256(",".join(sorted(matched_ids)).encode()).hexdigest()
        yield doc_id, len(tokens), len(hit_positions), len(matched_ids), digest, bool(
            hit_positions
        ) and 20 * len(hit_positions) >= len(tokens)


def test_overlap_matches_brute_force_on_edge_cases(spark, either_join, tmp_path):
    items = ITEMS + ITEMS[:1] + [(None, "without an id")]
    result_df = queries.benchmark_overlap(
        spark, write_tables(tmp_path, documents=ROWS, benchmark=items)
    )
    assert_same_rows(result_df, brute_force_contamination(ROWS, items))


def test_overlap_matches_brute_force_on_sample_data(spark, sample_dir):
    rows = read_rows(sample_dir, "documents", "doc_id", "text")
    items = read_rows(sample_dir, "benchmark", "item_id", "text")
    expected = list(brute_force_contamination(rows, items))
    assert any(row[-1] for row in expected)
    assert_same_rows(queries.benchmark_overlap(spark, sample_dir), expected)


def test_drop_contaminated_preserves_clean_rows(spark, either_join, tmp_path):
    docs_df = create_docs_df(spark, ROWS)
    index = PositionalIndex.build(docs_df, str(tmp_path / "index"), segment_bytes=2000)
    clean_df = Benchmark(create_docs_df(spark, ITEMS, ITEM_SCHEMA)).drop_contaminated(
        docs_df, index
    )
    expected = [
        row
        for row, result in zip(ROWS, brute_force_contamination(ROWS, ITEMS))
        if not result[-1]
    ]
    assert (
        clean_df.dtypes == docs_df.dtypes
        and ROWS[4] in expected
        and ROWS[3] not in expected
    )
    assert_same_rows(clean_df.select("doc_id", "text"), expected)


def test_index_stores_every_token_position(spark, tmp_path):
    index = PositionalIndex.build(
        table(spark, ROWS, DOCS_SCHEMA), str(tmp_path / "index"), segment_bytes=2000
    )
    reconstructed = []
    for docs, terms, posting_lists in collect_rows(index.segments):
        tokens = [
            term.decode()
            for _, term in sorted(
                (pos, term)
                for term, positions in zip(terms, posting_lists)
                for pos in positions
            )
        ]
        for (_, doc_id, _), n_words in docs:
            reconstructed.append((doc_id, tokens[:n_words]))
            del tokens[:n_words]
    assert_same_rows(
        reconstructed, [(doc_id, tokenize_words(text)) for doc_id, text in ROWS]
    )


@pytest.mark.parametrize("block_bytes", [400, 40_000], ids=["routed", "broadcast"])
@pytest.mark.parametrize("slop", [0, 1, 3])
def test_phrase_and_proximity_matches(spark, tmp_path, monkeypatch, slop, block_bytes):
    rng = random.Random(slop)
    rows = [
        (doc_id, " ".join(rng.choices("aaabbcd", k=rng.randrange(40))))
        for doc_id in range(30)
    ]
    phrases = [
        (phrase_id, " ".join(rng.choices("aabcde", k=1 + phrase_id % 5)))
        for phrase_id in range(25)
    ]
    expected = []
    for doc_id, doc in ((doc_id, text.replace(" ", "")) for doc_id, text in rows):
        for phrase_id, phrase in phrases:
            for start in range(len(doc)):
                if match := re.match(
                    phrase.replace(" ", ".*?"),
                    doc[start : start + len(phrase.split()) + slop],
                ):
                    expected.append((doc_id, phrase_id, start, start + match.end()))
    monkeypatch.setattr(postings, "_CANDIDATES_AT_ONCE", 16)
    index = PositionalIndex.build(
        table(spark, rows, DOCS_SCHEMA), str(tmp_path / "index"), segment_bytes=200
    )
    matches_df = index.search(
        table(spark, phrases, ITEM_SCHEMA), slop=slop, block_bytes=block_bytes
    )
    assert_same_rows(matches_df.select("doc.id", "query_id", "start", "end"), expected)


@pytest.mark.parametrize("slop", [0, 2])
def test_routed_search_scans_index_once_and_matches_broadcast_search(
    spark, either_join, tmp_path, monkeypatch, slop
):
    rows = [
        *ROWS,
        (
            9,
            " ".join(
                ITEM_WORDS[:4] + ["so"] + ITEM_WORDS[4:8] + ["well"] + ITEM_WORDS[8:13]
            ),
        ),
    ]
    items_df = table(
        spark,
        [
            *ITEMS,
            ITEMS[0],
            *((item_id, generate_prose(item_id, 20)) for item_id in range(50, 400)),
        ],
        ITEM_SCHEMA,
    )
    index = PositionalIndex.build(
        table(spark, rows, DOCS_SCHEMA), str(tmp_path / "index"), segment_bytes=2000
    )
    expected = collect_rows(index.search(items_df, window=13, slop=slop))
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows_read(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    collected_columns = []
    original_to_arrow = type(items_df).toArrow
    monkeypatch.setattr(
        type(items_df),
        "toArrow",
        lambda df: collected_columns.extend(df.columns) or original_to_arrow(df),
    )
    instrumented_index = PositionalIndex(
        index.segments.mapInArrow(count_rows_read, index.segments.schema)
    )
    assert_same_rows(
        instrumented_index.search(items_df, window=13, slop=slop, block_bytes=300),
        expected,
    )
    assert rows_read.value == index.segments.count() and "text" not in collected_columns
    assert any(doc[1] == 9 for doc, *_ in expected) == bool(slop)


@pytest.mark.parametrize(
    "rows, items", [([], ITEMS), (EDGE_CASE_DOCS[:3], ITEMS), (ROWS[:3], ITEMS[4:6])]
)
def test_routed_search_handles_inputs_without_tokens(spark, tmp_path, rows, items):
    index = PositionalIndex.build(
        table(spark, rows, DOCS_SCHEMA), str(tmp_path / "index")
    )
    assert index.search(table(spark, items, ITEM_SCHEMA), block_bytes=1).collect() == []


def test_slop_matches_item_with_inserted_words(spark, tmp_path):
    docs_df = table(
        spark,
        [(1, " ".join(ITEM_WORDS[:7] + ["well"] + ITEM_WORDS[7:14]))],
        DOCS_SCHEMA,
    )
    index = PositionalIndex.build(docs_df, str(tmp_path / "index"))
    items_df = table(spark, ITEMS[:1], ITEM_SCHEMA)
    assert [
        Benchmark(items_df, slop=slop).overlap(index).first().n_hit for slop in (0, 1)
    ] == [0, 15]


@pytest.mark.parametrize(
    "rows, items", [([], ITEMS), (ROWS[:3], []), (EDGE_CASE_DOCS[:2], ITEMS)]
)
def test_handles_empty_tables_and_texts(spark, tmp_path, rows, items):
    result_df = queries.benchmark_overlap(
        spark, write_tables(tmp_path, documents=rows, benchmark=items)
    )
    assert_same_rows(result_df, brute_force_contamination(rows, items))
