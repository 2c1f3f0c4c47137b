"""Corpus pipeline: quality filtering, exact and near deduplication, benchmark decontamination and tokenization.

Every stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` contains the labelled ``documents`` and ``benchmark``
tables. All stages but the last only filter rows and preserve every input column, regardless of its name. Texts are
never truncated, and empty input produces empty output. To run the full pipeline::

    spark-submit --conf spark.checkpoint.dir=SHARED_FOLDER corpus_pipeline.py DATA_FOLDER OUTPUT_FOLDER
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from tripleshard.execution.scratch import scratch_folder, new_scratch_path
from tripleshard.llm.decontamination import Benchmark
from tripleshard.llm.exact_dedup import drop_exact_duplicates
from tripleshard.llm.positional_index import PositionalIndex
from tripleshard.llm.queries import quality_model, read_table, tokenized
from tripleshard.llm.simhash import drop_near_duplicates
from tripleshard.session import create_submit_session


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep rows that the compression classifier rates at least as likely to be good as bad.

    All rows are kept if there are no labels. Null and empty texts carry no signal, so they all get the same
    prediction, determined by the labels. Duplicate rows are either all kept or all dropped.
    """
    return quality_model(spark, sf_dir).keep_good(docs)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate texts ignoring whitespace, keeping the longest, then the smallest id. Null is treated as empty."""
    return drop_exact_duplicates(docs)


def drop_simhash_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the smallest id in each SimHash near-duplicate cluster. Texts with no words form one cluster."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep rows where less than 5% of the text is covered by word 13-grams from the benchmark.

    Null and empty texts are kept. Duplicate rows are either all kept or all dropped.
    """
    benchmark = Benchmark(read_table(spark, sf_dir, "benchmark"))
    with scratch_folder(spark, "index") as index_path:
        return benchmark.drop_contaminated(
            docs, PositionalIndex.build(docs, index_path)
        )


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return (doc_id, n_tokens, ids_sha256, decoded_sha256, token_ids) for every row, including duplicates.

    Null and empty texts produce no tokens. All other columns are dropped.
    """
    return tokenized(docs)


STAGES = [
    ("quality_classifier", filter_quality),
    ("exact_dedup", drop_exact_copies),
    ("simhash_near_dedup", drop_simhash_copies),
    ("benchmark_decontamination", decontaminate),
    ("bpe_encoding", tokenize),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir`` and return the final stage's output.

    Each stage's output is written as Parquet to a new subdirectory of ``output_dir`` named after the stage, then
    read back as input to the next stage. ``output_dir`` defaults to a new path in the scratch directory.
    """
    output_dir = output_dir or new_scratch_path(spark, "corpus")
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{output_dir}/{name}")
        docs = spark.read.parquet(f"{output_dir}/{name}")
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "data", help="folder of the tables documents, labels and benchmark"
    )
    parser.add_argument("output", help="folder for the table of each stage")
    args = parser.parse_args()
    tokens_df = run(create_submit_session(), args.data, args.output)
    tokens_df.selectExpr("count(*) AS n_documents", "sum(n_tokens) AS n_tokens").show()


if __name__ == "__main__":
    main()
