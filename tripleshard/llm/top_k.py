"""Exact top-k search by inner product, over dense or sparse vectors.

Every query is scored against every candidate, term at a time. Each task keeps only its top ``k`` per query, and one
small shuffle merges the results, so neither a score matrix nor a large group of identical vectors is ever shuffled.

If the measured size of the queries is small enough, they are broadcast and the candidates are scanned once without a
shuffle. Otherwise both sides are split into task-sized blocks, and each pair of blocks is scored in one tile.
"""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import IntegralType, MapType, StructType
from pyspark.sql.window import Window

from tripleshard.execution.scratch import Measured, materialize
from tripleshard.execution.settings import TASK_BYTES, get_shuffle_partitions
from tripleshard.llm.accumulators import find_top_k_matches
from tripleshard.llm.batches import broadcast_model


def quantize_vector(vector: Column | str, scale: int) -> Column:
    """Quantize each component to ``floor(x * scale)``. Non-finite components become null."""
    return F.transform(
        vector, lambda x: F.when(_is_finite(x), F.floor(x.cast("double") * scale))
    )


def top_k_search(
    queries: DataFrame,
    candidates: DataFrame,
    *,
    k: int = 10,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    exclude_own: bool = True,
) -> DataFrame:
    """Return (query_id, rank, vec_id, score) for up to ``k`` candidates per query, ranked by inner product.

    Ids must be integers. A vector is an array or a map from terms to weights. Missing components count as 0, so empty
    vectors score 0 and lengths may differ. Scores are exact integers if all weights are integers, and doubles
    otherwise. Ranks start at 1, with ties broken by the smaller id. With ``exclude_own``, candidates with the same id
    as the query are skipped.

    Rows with a null id, a null vector, or a null or non-finite weight are dropped. Duplicate queries each get their
    own results, and duplicate candidates are ranked separately. Other columns are ignored, and the result is empty if
    either input is empty. Weights large enough that a score could overflow 64 bits raise an error.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    is_integral = all(
        _has_integer_weights(df, vector_col) for df in (queries, candidates)
    )
    score_type = "bigint" if is_integral else "double"
    queries, candidates = (
        _prepare_vectors(df, id_col, vector_col, score_type)
        for df in (queries, candidates)
    )
    queries = materialize(queries.withColumn("query", F.monotonically_increasing_id()))
    schema = StructType.fromDDL(
        f"query bigint, query_id bigint, id bigint, score {score_type}"
    )
    search_fn = _search_by_broadcast if queries.broadcastable else _search_in_tiles
    rank = F.row_number().over(
        Window.partitionBy("query").orderBy(F.desc("score"), "id")
    )
    ranked_df = (
        search_fn(queries, candidates, k, exclude_own, schema)
        .withColumn("rank", rank)
        .where(F.col("rank") <= k)
    )
    return ranked_df.select("query_id", "rank", F.col("id").alias("vec_id"), "score")


def _is_finite(number: Column) -> Column:
    """Check that a value is finite. Spark orders NaN above infinity, so the comparison also rejects NaN."""
    return F.abs(number.cast("double")) < float("inf")


def _has_integer_weights(df: DataFrame, vector_col: str) -> bool:
    vector_type = df.schema[vector_col].dataType
    return isinstance(
        (
            vector_type.valueType
            if isinstance(vector_type, MapType)
            else vector_type.elementType
        ),
        IntegralType,
    )


def _prepare_vectors(
    df: DataFrame, id_col: str, vector_col: str, weight_type: str
) -> DataFrame:
    """Return (id, weights) for valid rows, plus a ``terms`` column for map vectors."""
    vector_type = df.schema[vector_col].dataType
    weights = F.col(vector_col)
    term_cols = []
    if isinstance(vector_type, MapType):
        term_type = (
            "array<bigint>"
            if isinstance(vector_type.keyType, IntegralType)
            else "array<string>"
        )
        weights = F.map_values(vector_col)
        term_cols = [F.map_keys(vector_col).cast(term_type).alias("terms")]
    # Use explode to evaluate the weights only once. A row filter would be pushed down and evaluate them again.
    wrapped_weights = F.array(weights.cast(f"array<{weight_type}>"))
    valid_weights = F.explode(
        F.filter(wrapped_weights, lambda vector: F.forall(vector, _is_finite))
    )
    return df.select(
        F.col(id_col).cast("bigint").alias("id"),
        valid_weights.alias("weights"),
        *term_cols,
    ).where("id IS NOT NULL")


def _search_by_broadcast(
    queries: Measured,
    candidates: DataFrame,
    k: int,
    exclude_own: bool,
    schema: StructType,
) -> DataFrame:
    broadcast_queries = broadcast_model(
        queries.spark, queries.df.toArrow().combine_chunks()
    )

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return find_top_k_matches(
            _to_record_batch(broadcast_queries.value), batches, k, exclude_own
        )

    return candidates.mapInArrow(search_partition, schema)


def _search_in_tiles(
    queries: Measured,
    candidates: DataFrame,
    k: int,
    exclude_own: bool,
    schema: StructType,
) -> DataFrame:
    candidates = materialize(
        candidates.withColumn("row", F.monotonically_increasing_id())
    )
    block_bytes = max(TASK_BYTES.of(queries.spark), 1)
    result_schema = to_arrow_schema(schema)
    n_query_blocks = queries.bytes // block_bytes + 1
    n_candidate_blocks = max(
        candidates.bytes // block_bytes + 1,
        get_shuffle_partitions(queries.spark) // n_query_blocks,
    )

    def search_tile(query_block: pa.Table, candidate_block: pa.Table) -> pa.Table:
        matches = find_top_k_matches(
            _to_record_batch(query_block), candidate_block.to_batches(), k, exclude_own
        )
        return pa.Table.from_batches(matches, result_schema)

    query_tiles = f"transform(sequence(0, {n_candidate_blocks - 1}), n -> pmod(hash(query), {n_query_blocks}) * {n_candidate_blocks}L + n)"
    candidate_tiles = f"transform(sequence(0, {n_query_blocks - 1}), n -> n * {n_candidate_blocks}L + pmod(hash(row), {n_candidate_blocks}))"
    grouped_queries = queries.df.withColumn(
        "tile", F.explode(F.expr(query_tiles))
    ).groupBy("tile")
    grouped_candidates = candidates.df.withColumn(
        "tile", F.explode(F.expr(candidate_tiles))
    ).groupBy("tile")
    return grouped_queries.cogroup(grouped_candidates).applyInArrow(search_tile, schema)


def _to_record_batch(table: pa.Table) -> pa.RecordBatch:
    return pa.record_batch(
        [column.combine_chunks() for column in table.columns], table.column_names
    )
