import zlib

import numpy as np
import pytest
from pyspark.errors import PythonException

from tests.helpers import assert_same_rows, configured, collect_rows, table
from tests.llm.corpus import (
    DOCS_SCHEMA,
    EDGE_CASE_DOCS,
    create_docs_df,
    id_order,
    generate_prose,
    read_rows,
)
from tripleshard.llm import queries
from tripleshard.llm.encoders import LibraryEncoder, tokenizer_file
from tripleshard.llm.token_files import TokenFiles

NO_COALESCE_CONF = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


@pytest.fixture(scope="module")
def encoder():
    return LibraryEncoder(tokenizer_file(queries.VOCABULARY))


@pytest.mark.parametrize("end_id, width", [(2, 2), (None, 2), (70_000, 4)])
def test_edge_case_rows_round_trip_in_id_order(
    spark, encoder, tokenizer, tmp_path, end_id, width
):
    rows = [(i * 37 % 101, generate_prose(i)) for i in range(101)] + EDGE_CASE_DOCS
    with configured(spark, NO_COALESCE_CONF):
        dataset = TokenFiles.write(
            create_docs_df(spark, rows), str(tmp_path / "a b"), encoder, end_id=end_id
        )
    eos_suffix = [] if end_id is None else [end_id]
    actual = sorted(
        collect_rows(dataset.read()), key=lambda row: (row[1], id_order(row[0]), row[2])
    )
    expected = [
        (doc_id, tokenizer.encode(text or "").ids + eos_suffix) for doc_id, text in rows
    ]
    assert_same_rows([(doc_id, ids) for doc_id, _, _, ids in actual], expected)
    assert [row[0] for row in actual] == sorted(
        (doc_id for doc_id, _ in rows), key=id_order
    )
    assert [row[1] for row in actual] == np.cumsum(
        [0] + [len(row[3]) for row in actual]
    )[:-1].tolist()

    shards = dataset.manifest().orderBy("doc_base").collect()
    assert len(shards) > 1 and {shard.width for shard in shards} == {width}
    for shard in shards:
        path_prefix = tmp_path / "a b" / "shards" / shard.name
        tokens = np.memmap(f"{path_prefix}.tokens", f"<u{width}", "r")
        offsets = np.memmap(f"{path_prefix}.offsets", "<u8", "r")
        assert shard.token_base == actual[shard.doc_base][1]
        for i in range(shard.n_docs):
            assert (
                tuple(tokens[offsets[i] : offsets[i + 1]])
                == actual[shard.doc_base + i][3]
            )


def test_skewed_duplicate_rows_are_spread_across_shards(spark, encoder, tmp_path):
    docs_df = spark.range(4000, numPartitions=16).selectExpr(
        "if(id % 10 = 0, id, 2001) AS doc_id", "'one' AS text"
    )
    with configured(spark, NO_COALESCE_CONF):
        dataset = TokenFiles.write(docs_df, str(tmp_path), encoder)
    assert max(shard.n_docs for shard in dataset.manifest().collect()) < 1800
    doc_ids = sorted(doc_id for doc_id, _ in docs_df.collect())
    assert_same_rows(dataset.read().select("start", "doc_id"), enumerate(doc_ids))


def test_shard_count_scales_with_corpus_size(spark, encoder, tmp_path):
    docs_df = spark.range(3000).selectExpr("id AS doc_id", "repeat('one ', 21) AS text")
    with configured(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": 70}):
        dataset = TokenFiles.write(docs_df, str(tmp_path), encoder, shard_bytes=10_000)
    docs_per_shard = [shard.n_docs for shard in dataset.manifest().collect()]
    assert max(docs_per_shard) == 100 and 30 <= len(docs_per_shard) <= 34
    assert_same_rows(
        dataset.read().select("doc_id", "start"), [(i, 21 * i) for i in range(3000)]
    )


def test_checksums_match_on_sample_data(spark, tokenizer, sample_dir, tmp_path):
    expected, start = [], 0
    for doc_id, text in sorted(read_rows(sample_dir, "documents", "doc_id", "text")):
        ids = tokenizer.encode(text, add_special_tokens=False).ids + [2]
        expected.append((doc_id, start, len(ids), zlib.crc32(np.array(ids, "<u4"))))
        start += len(ids)
    assert_same_rows(
        queries.token_file_contents(spark, sample_dir, str(tmp_path)), expected
    )


def test_read_ignores_orphan_files_and_detects_truncation(spark, encoder, tmp_path):
    docs_df = table(
        spark, [("b", "two"), ("a", "one")], "name string, body string"
    ).coalesce(1)
    dataset = TokenFiles.write(
        docs_df, str(tmp_path), encoder, id_col="name", text_col="body"
    )
    (committed_file,) = (tmp_path / "shards").glob("*.tokens")
    (tmp_path / "shards" / "000000-lost.tokens").write_bytes(b"\x01")
    assert_same_rows(
        dataset.read(id_col="name").select("name", "start"), [("a", 0), ("b", 1)]
    )
    committed_file.write_bytes(committed_file.read_bytes()[:-2])
    with pytest.raises(PythonException, match="sizes that the manifest records"):
        dataset.read().collect()


def test_writes_empty_table_and_rejects_overwrite(spark, encoder, tmp_path):
    assert (
        TokenFiles.write(table(spark, [], DOCS_SCHEMA), str(tmp_path), encoder)
        .read()
        .collect()
        == []
    )
    with pytest.raises(Exception, match="already"):
        TokenFiles.write(table(spark, [(1, "a")], DOCS_SCHEMA), str(tmp_path), encoder)
