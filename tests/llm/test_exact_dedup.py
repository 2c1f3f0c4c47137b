import hashlib
import re
from collections import defaultdict

import duckdb
import pytest

from tests.helpers import assert_same_rows, table
from tests.llm.corpus import (
    DOCS_SCHEMA,
    EDGE_CASE_DOCS,
    create_docs_df,
    id_order,
    generate_prose,
    read_rows,
    write_tables,
)
from tripleshard.llm import queries
from tripleshard.llm.exact_dedup import drop_exact_duplicates, find_exact_duplicates

ROWS = [
    *((doc_id, generate_prose(doc_id % 150, 5)) for doc_id in range(200)),
    *((doc_id, "a group with a third of the rows") for doc_id in range(200, 320)),
    *[(400, "one row over and over")] * 40,
    (500, "a b"),
    (501, "a\t\nb"),
    (499, "ab"),
    (502, "a b"),
    (503, "A b"),
    (None, "tie"),
    (505, "tie"),
    (504, "tie"),
    *EDGE_CASE_DOCS,
]


def brute_force_dedup(rows):
    """Yield the expected (doc_id, keep_id, group_size, kept, sha256, text) for each row."""
    groups = defaultdict(list)
    for doc_id, text in rows:
        groups[re.sub(r"[ \t-\r]", "", text or "")].append((doc_id, text))
    for normalized_text, members in groups.items():
        members.sort(key=lambda row: (-len(row[1] or ""), id_order(row[0])))
        for rank, (doc_id, text) in enumerate(members):
            yield doc_id, members[0][0], len(members), rank == 0, hashlib.sha256(
                normalized_text.encode()
            ).digest(), text


@pytest.mark.parametrize("hash_bytes", [16, 1], ids=["full_hash", "colliding_hash"])
def test_groups_by_identical_normalized_text(spark, either_join, hash_bytes):
    groups_df = find_exact_duplicates(
        create_docs_df(spark, ROWS), hash_bytes=hash_bytes
    )
    assert_same_rows(groups_df, [row[:5] for row in brute_force_dedup(ROWS)])


def test_keeps_one_unmodified_row_per_group(spark, either_join):
    docs_df = create_docs_df(spark, ROWS)
    deduped_df = drop_exact_duplicates(docs_df)
    assert deduped_df.dtypes == docs_df.dtypes
    assert_same_rows(
        deduped_df.select("doc_id", "text", "row"),
        [(r[0], r[5], "other") for r in brute_force_dedup(ROWS) if r[3]],
    )


def test_supports_custom_columns_and_normalizer(spark):
    docs_df = table(
        spark, [("x", "a b"), ("y", "ab"), ("w", "ab")], "name string, body string"
    )
    deduped_df = drop_exact_duplicates(
        docs_df, id_col="name", text_col="body", normalize=lambda text: text
    )
    assert_same_rows(deduped_df, [("x", "a b"), ("w", "ab")])


def test_query_matches_reference_sql(spark, sample_dir, tmp_path):
    data_dir = write_tables(
        tmp_path,
        documents=read_rows(sample_dir, "documents", "doc_id", "text") + EDGE_CASE_DOCS,
    )
    with duckdb.connect() as connection:
        connection.read_parquet(f"{data_dir}/documents.parquet").create_view(
            "documents"
        )
        assert_same_rows(
            queries.exact_copies(spark, data_dir),
            connection.sql(queries.COPY_GROUPS_SQL).fetchall(),
        )


def test_handles_empty_input(spark):
    docs_df = table(spark, [], DOCS_SCHEMA)
    assert (
        find_exact_duplicates(docs_df).collect()
        == drop_exact_duplicates(docs_df).collect()
        == []
    )
