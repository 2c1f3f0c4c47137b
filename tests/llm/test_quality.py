import hashlib
import math
import zlib
from collections import Counter

import pytest
import zstandard
from pyspark.errors import PythonException

from tests.helpers import assert_same_rows, collect_rows, table
from tests.llm.corpus import (
    DOCS_SCHEMA,
    EDGE_CASE_DOCS,
    create_docs_df,
    generate_low_quality_text,
    generate_prose,
    read_rows,
    write_tables,
)
from tripleshard.llm import quality, queries
from tripleshard.llm.quality import CompressionClassifier, train_dictionary

LABELS_SCHEMA = "doc_id bigint, quality int"
TRAINING_DOCS = [
    (i, generate_prose(i, 120) if i % 4 else generate_low_quality_text(i, 120))
    for i in range(600)
]
TRAINING_LABELS = [(i, int(i % 4 > 0)) for i in range(600)]


@pytest.fixture(scope="module")
def model(spark):
    edge_case_labels = [
        (None, 1),
        (900, 1),
        (901, None),
        (903, 7),
        (904, 1),
        (904, 1),
        (905, 0),
        (905, 1),
        (12345, 0),
    ]
    return CompressionClassifier.fit(
        create_docs_df(spark, TRAINING_DOCS + EDGE_CASE_DOCS),
        table(spark, TRAINING_LABELS + edge_case_labels, LABELS_SCHEMA),
    )


def test_classifies_unseen_texts_of_any_length(spark, model):
    good_rows = [
        (i, generate_prose(1000 + i, size))
        for i, size in enumerate([40, 200, 3000, 90_000] * 3)
    ]
    bad_rows = [
        (100 + i, generate_low_quality_text(1000 + i, size))
        for i, size in enumerate([40, 200, 3000, 90_000] * 3)
    ]
    docs_df = create_docs_df(spark, good_rows + bad_rows)
    filtered_df = model.keep_good(docs_df)
    assert filtered_df.schema == docs_df.schema
    assert_same_rows(filtered_df.select("doc_id", "text"), good_rows)


def test_scores_full_text_without_truncation(spark, model):
    text_with_bad_suffix = generate_prose(1, 500) + generate_low_quality_text(3, 20_000)
    assert (
        model.keep_good(table(spark, [(1, text_with_bad_suffix)], DOCS_SCHEMA)).count()
        == 0
    )


def test_edge_case_rows_get_valid_probabilities(spark, model):
    scores = collect_rows(
        create_docs_df(spark, EDGE_CASE_DOCS).select("text", model.score("text"))
    )
    assert len(scores) == len(EDGE_CASE_DOCS) and all(
        0 <= score <= 1 for _, score in scores
    )
    assert (
        len(set(scores)) == len(dict(scores)) and dict(scores)[None] == dict(scores)[""]
    )


def test_scores_match_compressed_size_formula(spark, model):
    def compressed_size(text, dictionary):
        options = {"write_dict_id": False, "write_content_size": False}
        compressor = zstandard.ZstdCompressor(
            3, zstandard.ZstdCompressionDict(dictionary), **options
        )
        return sum(
            len(compressor.compress(text[start : start + 1024]))
            for start in range(0, len(text), 1024)
        )

    def expected_score(text):
        good_size = compressed_size(text, model.dictionaries.good)
        bad_size = compressed_size(text, model.dictionaries.bad)
        intercept, *weights = model.weights
        features = (
            100 * (bad_size - good_size),
            4 * len(text),
            10 * (len(text) - min(good_size, bad_size)),
        )
        return 1 / (
            1
            + math.exp(
                -intercept
                - sum(w * feature for w, feature in zip(weights, features))
                / (len(text) + 64)
            )
        )

    rows = [
        *EDGE_CASE_DOCS,
        *(
            (i, f"{generate_prose(i, 40 - i)} {generate_low_quality_text(i, i)}")
            for i in range(1, 40)
        ),
    ]
    scores_df = table(spark, rows, DOCS_SCHEMA).select("text", model.score("text"))
    assert_same_rows(
        scores_df, [(text, expected_score((text or "").encode())) for _, text in rows]
    )


def test_dictionary_trainer_receives_all_input_bytes(monkeypatch):
    samples = []
    original_train = zstandard.train_dictionary
    monkeypatch.setattr(
        zstandard,
        "train_dictionary",
        lambda *args, **kwargs: samples.extend(args[1])
        or original_train(*args, **kwargs),
    )
    texts = [generate_prose(i).encode() for i in range(5000)] + [
        generate_prose(1, 100_000).encode()
    ]
    train_dictionary(texts, 4096)
    assert sorted(b"".join(samples)) == sorted(b"\n".join(texts))


def test_training_covers_entire_class_with_bounded_shard_size(
    spark, tmp_path, monkeypatch
):
    def record_training_input(texts, _size):
        digest = hashlib.sha256(b"".join(texts)).hexdigest()
        (tmp_path / digest).write_bytes(b"".join(texts))
        return f"\0{digest}".encode()

    monkeypatch.setattr(quality, "train_dictionary", record_training_input)
    texts = [generate_prose(i) for i in range(300)] + [generate_prose(300, 30_000)]
    labelled_df = table(
        spark, [(text, True) for text in texts], "text string, good boolean"
    )
    dictionaries = quality._build_dictionaries(labelled_df, 4096)
    shard_digests = (
        (tmp_path / dictionaries.good[1:].decode()).read_text().split("\0")[1:]
    )
    shards = [(tmp_path / digest).read_bytes() for digest in shard_digests]
    assert Counter(b"".join(shards)) == Counter("".join(texts).encode())
    assert max(map(len, shards)) < len(texts[-1]) / 2 and dictionaries.bad == b""


@pytest.mark.parametrize("text", [b"a", b"\0" * 7, generate_prose(1).encode()])
def test_trains_dictionary_from_minimal_input(text):
    assert (
        zstandard.ZstdCompressionDict(train_dictionary([text], 64 << 10)).dict_id() > 0
    )


def test_training_failure_raises(spark):
    with pytest.raises(PythonException, match="cannot train dict"):
        CompressionClassifier.fit(
            table(spark, TRAINING_DOCS, DOCS_SCHEMA),
            table(spark, TRAINING_LABELS, LABELS_SCHEMA),
            dictionary_bytes=10,
        )


def test_model_is_independent_of_row_order(spark):
    labels_df = table(spark, TRAINING_LABELS, LABELS_SCHEMA)
    first_model, second_model = (
        CompressionClassifier.fit(
            table(spark, rows, DOCS_SCHEMA).repartition(n_partitions),
            labels_df,
            sample_rows=300,
        )
        for rows, n_partitions in [(TRAINING_DOCS, 1), (TRAINING_DOCS[::-1], 5)]
    )
    assert first_model == second_model


@pytest.mark.parametrize(
    "marks, kept",
    [([], 20), ([(n, 1) for n in range(20)], 20), ([(n, 0) for n in range(20)], 0)],
)
def test_fit_with_no_labels_or_single_class(spark, marks, kept):
    docs_df = table(spark, TRAINING_DOCS[:20], DOCS_SCHEMA)
    assert (
        CompressionClassifier.fit(docs_df, table(spark, marks, LABELS_SCHEMA))
        .keep_good(docs_df)
        .count()
        == kept
    )


def test_accuracy_on_held_out_sample_rows(spark, sample_dir):
    true_labels = dict(read_rows(sample_dir, "labels", "doc_id", "quality"))
    rows = queries.quality_scores(spark, sample_dir).collect()
    assert len(rows) == len(read_rows(sample_dir, "documents", "doc_id"))
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 3 == 1) for row in rows
    )
    assert all(row.predicted == (row.score >= 0.5) for row in rows)
    for label, min_recall in [(1, 0.97), (0, 0.85)]:
        is_correct = [
            row.predicted == label
            for row in rows
            if row.held_out and true_labels.get(row.doc_id) == label
        ]
        assert sum(is_correct) >= min_recall * len(is_correct)


def test_held_out_labels_do_not_leak_into_training(spark, tmp_path_factory):
    flipped_labels = [
        (n, 1 - label if zlib.crc32(str(n).encode()) % 3 == 1 else label)
        for n, label in TRAINING_LABELS
    ]
    original_df, flipped_df = (
        queries.quality_scores(
            spark,
            write_tables(
                tmp_path_factory.mktemp("data"), documents=TRAINING_DOCS, labels=labels
            ),
        )
        for labels in (TRAINING_LABELS, flipped_labels)
    )
    assert_same_rows(original_df, flipped_df)


def test_empty_table_returns_no_rows(spark, tmp_path):
    assert queries.quality_scores(spark, write_tables(tmp_path)).collect() == []
