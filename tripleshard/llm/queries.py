"""Queries that run each operator over its full input table in a data directory, using production settings.

The directory contains the Parquet tables documents (doc_id, text), labels (doc_id, quality), benchmark (item_id, text),
pages (page_id, url, html), conversations (conv_id, turn, role, text) and embeddings (vec_id, embedding). Large outputs,
such as token ids, are returned as digests so that runs and implementations can be compared.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripleshard.execution.scratch import new_scratch_path
from tripleshard.llm.bpe import BpeCodec, round_trip
from tripleshard.llm.byte_tokenizers import ByteLevelTokenizer, SentencePieceTokenizer
from tripleshard.llm.chat import format_chats, link_quotations
from tripleshard.llm.decontamination import Benchmark
from tripleshard.llm.encoders import LibraryEncoder, tokenizer_file
from tripleshard.llm.exact_dedup import find_exact_duplicates
from tripleshard.llm.html_extraction import (
    MainTextExtractor,
    build_pseudo_labelled_pages,
)
from tripleshard.llm.line_dedup import remove_repeated_lines
from tripleshard.llm.positional_index import PositionalIndex
from tripleshard.llm.quality import CompressionClassifier
from tripleshard.llm.secrets import RANDOM_KIND, SECRET_PATTERNS, find_secrets
from tripleshard.llm.simhash import find_near_duplicates
from tripleshard.llm.token_alignment import TokenAlignment
from tripleshard.llm.token_files import TokenFiles
from tripleshard.llm.top_k import quantize_vector, top_k_search

VOCABULARY = "word_bpe_49k.json"
BYTE_VOCABULARY = "byte_bpe_50k.json"
PIECE_VOCABULARY = "piece_bpe_32k.model"
END_OF_DOCUMENT = 2

COPY_GROUPS_SQL = r"""
    SELECT doc_id,
           first_value(doc_id) OVER ranked AS keep_id,
           count(*) OVER (PARTITION BY content) AS group_size,
           row_number() OVER ranked = 1 AS kept,
           sha256(content) AS text_sha256
    FROM (SELECT doc_id, text, regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]', '', 'g') AS content FROM documents)
    WINDOW ranked AS (PARTITION BY content ORDER BY length(coalesce(text, '')) DESC, doc_id NULLS LAST)
"""


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def held_out() -> Column:
    """Return a predicate for the third of the documents that is held out from training to measure accuracy."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False))


def quality_model(spark: SparkSession, data_dir: str) -> CompressionClassifier:
    labels = read_table(spark, data_dir, "labels").where(~held_out())
    return CompressionClassifier.fit(read_table(spark, data_dir, "documents"), labels)


def tokenized(docs: DataFrame) -> DataFrame:
    """Return (doc_id, n_tokens, ids_sha256, decoded_sha256, token_ids), with ids packed as little-endian uint32."""
    return round_trip(
        docs, BpeCodec(tokenizer_file(VOCABULARY)), packed=True
    ).selectExpr(
        "doc_id",
        "length(token_ids) DIV 4 AS n_tokens",
        "sha2(token_ids, 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
        "token_ids",
    )


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode each document: (doc_id, n_tokens, ids_sha256, decoded_sha256)."""
    return tokenized(read_table(spark, data_dir, "documents")).drop("token_ids")


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that each document is labelled good: (doc_id, held_out, score, predicted)."""
    docs = read_table(spark, data_dir, "documents")
    score = quality_model(spark, data_dir).score("text")
    scored_df = docs.select(
        "doc_id", held_out().alias("held_out"), score.alias("score")
    )
    return scored_df.withColumn("predicted", F.expr("int(score >= 0.5)"))


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find exact duplicate documents, ignoring whitespace: (doc_id, keep_id, group_size, kept, text_sha256)."""
    duplicates_df = find_exact_duplicates(read_table(spark, data_dir, "documents"))
    return duplicates_df.withColumn("text_sha256", F.lower(F.hex("sha256"))).drop(
        "sha256"
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines that are near-duplicates of an earlier line: (doc_id, text, n_lines, removed_lines, n_removed)."""
    deduplicated_df = remove_repeated_lines(read_table(spark, data_dir, "documents"))
    return deduplicated_df.withColumn(
        "n_removed", F.size("removed_lines").cast("bigint")
    )


def main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's main text with a model trained on the pseudo-labelled pages: (page_id, url, text, n_chars)."""
    pages = read_table(spark, data_dir, "pages")
    texts = pages.select(
        "page_id",
        "url",
        MainTextExtractor.fit(build_pseudo_labelled_pages(pages))
        .main_text("html")
        .alias("text"),
    )
    return texts.withColumn("n_chars", F.length("text").cast("bigint"))


def token_file_contents(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the documents as token files and summarise their contents: (doc_id, start, n_tokens, ids_crc32)."""
    docs = read_table(spark, data_dir, "documents")
    encoder = LibraryEncoder(tokenizer_file(VOCABULARY))
    dataset = TokenFiles.write(
        docs,
        output or new_scratch_path(spark, "tokens"),
        encoder,
        end_id=END_OF_DOCUMENT,
    )
    return (
        dataset.read(packed=True)
        .withColumn("ids_crc32", F.crc32("token_ids"))
        .drop("token_ids")
    )


def chats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each conversation in reply order with quotes removed: (conv_id, conversation, part, messages, chat).

    A message's parent is the message it quotes, falling back to the previous message. ``link`` records which applied.
    """
    linked_df = link_quotations(
        read_table(spark, data_dir, "conversations"), infer_links=True
    )
    return format_chats(linked_df).withColumnRenamed("scope", "conv_id")


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Locate the secrets in each document: (doc_id, n_assign, n_access, n_hex, base_sha256, spans, n_random).

    ``spans`` lists every secret as kind:start:end, and ``base_sha256`` is a digest of the spans that match known
    patterns. An assignment's span covers the full match, from the name to the end of the value.
    """

    def count_secrets(kind: str) -> Column:
        return (
            F.size(F.filter("secrets", lambda secret: secret["kind"] == kind))
            .cast("bigint")
            .alias(f"n_{kind}")
        )

    def format_spans(secrets: Column) -> Column:
        return F.array_join(
            F.transform(
                secrets,
                lambda span: F.concat_ws(":", span["kind"], span["start"], span["end"]),
            ),
            ",",
        )

    return find_secrets(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        *(count_secrets(pattern.kind) for pattern in SECRET_PATTERNS),
        F.sha2(
            format_spans(
                F.filter("secrets", lambda secret: secret["kind"] != RANDOM_KIND)
            ),
            256,
        ).alias("base_sha256"),
        format_spans(F.col("secrets")).alias("spans"),
        count_secrets(RANDOM_KIND),
    )


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents by SimHash fingerprint: (doc_id, fingerprint, component_id, component_size)."""
    components = find_near_duplicates(read_table(spark, data_dir, "documents"))
    return components.withColumn("fingerprint", F.format_string("%016x", "fingerprint"))


def benchmark_overlap(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Measure benchmark contamination per document: (doc_id, n_words, n_hit, n_items, items_sha256, contaminated).

    If ``output`` is given, the index is saved there and can be reused for other benchmarks.
    """
    index = PositionalIndex.build(
        read_table(spark, data_dir, "documents"),
        output or new_scratch_path(spark, "index"),
    )
    overlap = Benchmark(read_table(spark, data_dir, "benchmark")).overlap(index)
    return overlap.selectExpr(
        "doc_id",
        "n_words",
        "n_hit",
        "bigint(size(item_ids)) AS n_items",
        "sha2(array_join(array_sort(CAST(item_ids AS array<string>)), ','), 256) AS items_sha256",
        "contaminated",
    )


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 10 matches for every 100th embedding, excluding itself: (query_id, rank, vec_id, score).

    Components are first quantized by rounding down to multiples of 1/1024, so scores are exact integers.
    """
    vectors = read_table(spark, data_dir, "embeddings").withColumn(
        "embedding", quantize_vector("embedding", 1024)
    )
    return top_k_search(vectors.where("vec_id % 100 = 0"), vectors, k=10)


NEAREST_VECTORS_SQL = """
    WITH vectors AS (
        SELECT vec_id, list_transform(embedding, lambda x: floor(1024 * x::double)::bigint) AS weights FROM embeddings
        WHERE len(list_filter(embedding, lambda x: x IS NULL OR NOT isfinite(x))) = 0),
    scores AS (
        SELECT q.vec_id AS query_id, c.vec_id,
            coalesce(list_sum(list_transform(q.weights, lambda x, i: x * c.weights[i])), 0)::bigint AS score
        FROM vectors q JOIN vectors c ON q.vec_id % 100 = 0 AND q.vec_id <> c.vec_id)
    SELECT query_id, row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)::int AS rank, vec_id, score
    FROM scores QUALIFY rank <= 10
"""


def tokenizer_agreement(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Align each document's byte-level and SentencePiece tokens, and report how frequent the aligned pairs are.

    Returns (doc_id, n_a, n_b, n_groups, n_links, n_best, count_sum, groups_sha256). If ``output`` is given, the
    alignment is saved there.
    """
    tokenizers = ByteLevelTokenizer(
        tokenizer_file(BYTE_VOCABULARY)
    ), SentencePieceTokenizer(tokenizer_file(PIECE_VOCABULARY))
    docs = read_table(spark, data_dir, "documents")
    return TokenAlignment.build(
        docs, output or new_scratch_path(spark, "alignment"), *tokenizers
    ).report()
