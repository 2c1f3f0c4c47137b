import pytest

import corpus_pipeline
from tests.helpers import assert_same_rows, collect_rows
from tests.llm import test_decontamination, test_exact_dedup, test_simhash
from tests.llm.corpus import EDGE_CASE_DOCS, create_docs_df, read_rows, write_tables


def test_each_stage_consumes_previous_stage_output(
    spark, sample_dir, tokenizer, tmp_path
):
    rows = read_rows(sample_dir, "documents", "doc_id", "text")
    labels = read_rows(sample_dir, "labels", "doc_id", "quality")
    benchmark_items = read_rows(sample_dir, "benchmark", "item_id", "text")
    # The sample has no high-quality texts within SimHash Hamming distance 3, so add synthetic near-duplicates.
    longest_text = max(
        (text for doc_id, text in rows if (doc_id, 1) in labels), key=len
    )
    rows += [(10_000 + i, f"{longest_text} {i}") for i in range(5)]

    data_dir = write_tables(
        tmp_path, documents=rows, labels=labels, benchmark=benchmark_items
    )
    result_df = corpus_pipeline.run(spark, data_dir, str(tmp_path))
    stage_dfs = [
        spark.read.parquet(str(tmp_path / name))
        for name, _ in corpus_pipeline.STAGES[:-1]
    ]
    assert all(
        df.dtypes == spark.read.parquet(f"{sample_dir}/documents.parquet").dtypes
        for df in stage_dfs
    )
    filtered, exact_deduped, near_deduped, decontaminated = (
        collect_rows(df.select("doc_id", "text")) for df in stage_dfs
    )
    assert (
        len(filtered) > len(exact_deduped) > len(near_deduped) > len(decontaminated) > 0
    )

    assert sum(
        (doc_id in dict(filtered)) == bool(label) for doc_id, label in labels
    ) >= 0.97 * len(labels)
    assert_same_rows(
        exact_deduped,
        [
            (row[0], row[5])
            for row in test_exact_dedup.brute_force_dedup(filtered)
            if row[3]
        ],
    )
    assert_same_rows(
        near_deduped,
        [group[0][:2] for group in test_simhash.brute_force_components(exact_deduped)],
    )
    overlaps = test_decontamination.brute_force_contamination(
        near_deduped, benchmark_items
    )
    assert_same_rows(
        decontaminated,
        [row for row, overlap in zip(near_deduped, overlaps) if not overlap[-1]],
    )
    packed_ids = [
        (doc_id, b"".join(n.to_bytes(4, "little") for n in tokenizer.encode(text).ids))
        for doc_id, text in decontaminated
    ]
    assert_same_rows(result_df.select("doc_id", "token_ids"), packed_ids)


@pytest.mark.parametrize(
    "stage, n_rows",
    list(zip(dict(corpus_pipeline.STAGES).values(), [13, 8, 8, 10, 13])),
)
def test_each_stage_handles_edge_case_rows(spark, tmp_path, stage, n_rows):
    data_dir = write_tables(
        tmp_path,
        labels=[(None, None, None)],
        benchmark=[(1, "very same row"), (None, None)],
    )
    docs_df = create_docs_df(spark, EDGE_CASE_DOCS)
    result_df = stage(spark, docs_df, data_dir)
    assert len(result_df.collect()) == n_rows
    assert stage is corpus_pipeline.tokenize or result_df.dtypes == docs_df.dtypes


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_tables(tmp_path)).collect() == []
