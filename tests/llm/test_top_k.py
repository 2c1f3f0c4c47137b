import math
import random

import duckdb
import pyarrow as pa
import pytest
from pyspark.errors import PythonException

from tests.helpers import (
    NO_BROADCAST_CONF,
    assert_same_rows,
    configured,
    table,
    work_done,
)
from tests.llm.corpus import create_docs_df, write_tables
from tripleshard.execution.settings import TASK_BYTES
from tripleshard.llm import accumulators, queries
from tripleshard.llm.top_k import top_k_search

DENSE_SCHEMA = "vec_id bigint, embedding array<bigint>"


@pytest.fixture(
    params=[{}, NO_BROADCAST_CONF | {TASK_BYTES.key: 4000}],
    ids=["broadcast", "in_tiles"],
)
def either_search(spark, request, monkeypatch):
    monkeypatch.setattr(accumulators, "_SHARD_POSTINGS", 30 * 256)
    with configured(spark, request.param):
        yield


def brute_force_top_k(query_rows, candidate_rows, k, exclude_own=True):
    def iter_valid_vectors(rows):
        for vec_id, vector in rows:
            weights = (
                vector if isinstance(vector, dict) else dict(enumerate(vector or ()))
            )
            if None not in (vec_id, vector, *weights.values()) and all(
                map(math.isfinite, weights.values())
            ):
                yield vec_id, weights

    for query_id, query in iter_valid_vectors(query_rows):
        candidates = [
            row
            for row in iter_valid_vectors(candidate_rows)
            if row[0] != query_id or not exclude_own
        ]
        scores = [
            (
                sum(query[term] * candidate.get(term, 0) for term in sorted(query)),
                vec_id,
            )
            for vec_id, candidate in candidates
        ]
        top_k = sorted(scores, key=lambda scored: (-scored[0], scored[1]))[:k]
        yield from (
            (query_id, rank, vec_id, score)
            for rank, (score, vec_id) in enumerate(top_k, start=1)
        )


@pytest.mark.parametrize("k, exclude_own", [(1, False), (7, True), (500, True)])
def test_handles_ties_duplicates_and_edge_case_vectors(
    spark, either_search, k, exclude_own
):
    rng = random.Random(k)
    rows = [
        (n * 37 % 151 - 20, [rng.randint(-2, 2) for _ in range(rng.choice([3, 5, 5]))])
        for n in range(151)
    ]
    rows += [
        (200, None),
        (None, [1]),
        (201, [1, None]),
        (202, []),
        (203, [0, 0]),
        *[(204, [2, 2, 2])] * 3,
    ]
    rows += [(205, [2**31 + 1, -(2**30)]), (206, [1] * 300)]
    query_rows = rows[-45:]
    result_df = top_k_search(
        create_docs_df(spark, query_rows, DENSE_SCHEMA),
        create_docs_df(spark, rows, DENSE_SCHEMA),
        k=k,
        exclude_own=exclude_own,
    )
    assert_same_rows(result_df, brute_force_top_k(query_rows, rows, k, exclude_own))


def test_supports_sparse_vectors_with_string_keys(spark, either_search):
    rng = random.Random(2)
    schema = "name int, words map<string, double>"
    rows = [
        (
            n,
            {
                f"w{int(rng.paretovariate(0.5))}": rng.uniform(-1, 3)
                for _ in range(n % 9)
            },
        )
        for n in range(200)
    ]
    rows += [
        (300, {"w1": math.nan}),
        (301, {"w1": -math.inf}),
        (302, rows[8][1]),
        (303, {"w1": None}),
    ]
    result_df = top_k_search(
        table(spark, rows[:40], schema),
        table(spark, rows, schema),
        id_col="name",
        vector_col="words",
    )
    assert_same_rows(
        result_df,
        [(*row[:3], float(row[3])) for row in brute_force_top_k(rows[:40], rows, 10)],
    )


def test_duplicate_vectors_are_pruned_before_shuffle(spark):
    vectors_df = spark.range(0, 60_000, 1, 4).selectExpr(
        "id AS vec_id", "array(1, if(id % 3 = 0, 9, 0)) AS embedding"
    )
    with work_done(spark) as metrics:
        result_df = top_k_search(vectors_df.where("vec_id = 3"), vectors_df, k=3)
        assert_same_rows(result_df, [(3, 1, 0, 82), (3, 2, 6, 82), (3, 3, 9, 82)])
    assert metrics["rows_shuffled"] <= 4 * 3


def test_handles_vector_larger_than_shard(spark, monkeypatch):
    monkeypatch.setattr(accumulators, "_SHARD_POSTINGS", 1000)
    vectors_df = table(
        spark, [(1, [1] * 20_000), (2, [0] * 19_999 + [5]), (3, [4])], DENSE_SCHEMA
    )
    assert_same_rows(
        top_k_search(vectors_df.where("vec_id = 1"), vectors_df),
        [(1, 1, 2, 5), (1, 2, 3, 4)],
    )


def test_int64_score_overflow_raises(spark):
    vectors_df = table(spark, [(1, [2**40]), (2, [2**40])], DENSE_SCHEMA)
    with pytest.raises(PythonException, match="fit 64 bits"):
        top_k_search(vectors_df, vectors_df).collect()


def test_matches_reference_sql_on_sample_data(spark, sample_dir):
    with duckdb.connect() as connection:
        connection.read_parquet(f"{sample_dir}/embeddings.parquet").create_view(
            "embeddings"
        )
        expected = pa.table(connection.sql(queries.NEAREST_VECTORS_SQL).arrow())
    result_df = queries.nearest_vectors(spark, sample_dir)
    assert result_df.dtypes == [
        ("query_id", "bigint"),
        ("rank", "int"),
        ("vec_id", "bigint"),
        ("score", "bigint"),
    ]
    assert_same_rows(result_df, expected)


def test_floors_components_and_drops_invalid_vectors(spark, tmp_path):
    rows = [
        (-100, [-0.0001, 0.5]),
        (1, [0.9999, 0.25]),
        (2, [math.nan]),
        (200, [math.inf]),
        (300, None),
        (4, [None]),
    ]
    assert_same_rows(
        queries.nearest_vectors(spark, write_tables(tmp_path, embeddings=rows)),
        [(-100, 1, 1, 130_049)],
    )


def test_empty_and_single_row_tables_return_no_rows(spark, either_search):
    single_row_df = table(spark, [(1, [1])], DENSE_SCHEMA)
    empty_df = table(spark, [], DENSE_SCHEMA)
    assert all(
        top_k_search(*inputs).collect() == []
        for inputs in [
            (single_row_df, empty_df),
            (empty_df, single_row_df),
            (single_row_df, single_row_df),
        ]
    )
