"""Text quality classifier based on zstandard dictionary compression.

One dictionary is trained on text labelled good and one on text labelled bad. Each text is compressed in full
with both, in independent blocks, so that long texts keep matching against the dictionary rather than their own
content. The per-byte difference in compressed size is the main feature. A logistic regression, fitted on
labelled texts held out from dictionary training, converts it to a probability.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripleshard.execution.concurrency import run_concurrently
from tripleshard.execution.scratch import materialize, spill
from tripleshard.llm.batches import as_list
from tripleshard.llm.documents import map_texts, deterministic_sample, text_or_empty

_COMPRESSION_LEVEL = 3
_BLOCK_BYTES = 1024
_PASSAGE_BYTES = 256

# Each trainer segment spans several passages. On large inputs, single passages would not be representative.
_SEGMENT_BYTES = 1000

# Approximate size of a training shard, as a multiple of the dictionary size.
_DICTIONARIES_PER_SHARD = 4

# Text size that gets half weight. Compressed sizes of shorter texts are noisy, so their scores shrink to the prior.
_HALF_WEIGHT_BYTES = 64

_RIDGE_PENALTY = 0.1


@dataclass(frozen=True)
class CompressionDictionaries:
    good: bytes
    bad: bytes

    def evidence(self, texts: pa.Array) -> np.ndarray:
        """Return one feature row per text: intercept, normalised size difference, length weight and space savings.

        The last two help interpret the difference. A highly repetitive text compresses equally well with either
        dictionary, so a difference of zero does not imply uncertainty.
        """
        texts = as_list(texts)
        raw_sizes = np.array([len(text) for text in texts], float)
        good_sizes = _compute_compressed_sizes(texts, self.good)
        bad_sizes = _compute_compressed_sizes(texts, self.bad)
        terms = [
            100 * (bad_sizes - good_sizes),
            4 * raw_sizes,
            10 * (raw_sizes - np.minimum(good_sizes, bad_sizes)),
        ]
        return np.column_stack(
            [
                np.ones(raw_sizes.size),
                *(term / (raw_sizes + _HALF_WEIGHT_BYTES) for term in terms),
            ]
        )


@dataclass(frozen=True)
class CompressionClassifier:
    """Quality classifier that scores the full, untruncated text and ignores other columns, so duplicates score equally.

    Null text is treated as empty and gets the model's prior probability of being good. Empty input produces empty
    output.
    """

    dictionaries: CompressionDictionaries
    weights: tuple[float, ...]

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        *,
        id_col: str = "doc_id",
        text_col: str = "text",
        label_col: str = "quality",
        sample_rows: int = 20_000,
        dictionary_bytes: int = 64 << 10,
    ) -> "CompressionClassifier":
        """Train on at most ``sample_rows`` documents labelled 1 (good) or 0 (bad) in ``labels``.

        Null ids, other label values and ids with conflicting labels are ignored. The sample is split by text hash,
        which keeps duplicates together: half trains the dictionaries and half is used for calibration. Texts are
        not truncated, so ``sample_rows`` is the only limit. Tasks train on fixed-size shards, and the driver
        collects only the dictionaries and four features per row. A training failure raises an error.
        With no labels every score is 0.5; with a single class, scores are biased towards that class.
        """
        sample = spill(
            _sample_labelled_texts(
                docs, labels, id_col, text_col, label_col, sample_rows
            )
        )
        in_dictionary_split = F.xxhash64("text") % 2 == 0
        dictionaries = _build_dictionaries(
            sample.df.where(in_dictionary_split), dictionary_bytes
        )
        weights = _fit_logistic_regression(
            sample.df.where(~in_dictionary_split), dictionaries
        )
        sample.release()
        return cls(dictionaries, weights)

    def score(self, text: Column | str) -> Column:
        """Return the probability that the text is of good quality."""
        dictionaries = self.dictionaries
        weights = self.weights

        def predict_proba(texts: pa.Array) -> pa.Array:
            return pa.array(
                _sigmoid((dictionaries.evidence(texts) * weights).sum(axis=1))
            )

        return map_texts(text, predict_proba, "double")

    def keep_good(
        self, docs: DataFrame, *, text_col: str = "text", threshold: float = 0.5
    ) -> DataFrame:
        """Filter to rows that score at least ``threshold``, leaving their columns unchanged."""
        return docs.where(self.score(text_col) >= threshold)


def _sample_labelled_texts(
    docs: DataFrame,
    labels: DataFrame,
    id_col: str,
    text_col: str,
    label_col: str,
    size: int,
) -> DataFrame:
    """Return one (id, text, good) row per sampled id. Labels are sampled first to avoid shuffling the corpus."""
    texts = docs.select(
        F.col(id_col).alias("id"), text_or_empty(text_col).alias("text")
    )
    label_df = labels.select(
        F.col(id_col).alias("id"), F.col(label_col).cast("int").alias("label")
    )
    label_df = (
        label_df.where("label IN (0, 1)")
        .groupBy("id")
        .agg(F.avg("label").alias("label"))
        .where("label IN (0, 1)")
    )
    label_df = materialize(
        label_df.join(texts.select("id").distinct(), "id", "semi")
    ).df
    sampled_df = F.broadcast(deterministic_sample(label_df, F.col("id"), size))
    return (
        texts.join(sampled_df, "id")
        .groupBy("id")
        .agg(F.min("text").alias("text"), F.expr("min(label) = 1 AS good"))
    )


def _build_dictionaries(labelled_df: DataFrame, size: int) -> CompressionDictionaries:
    """Train one dictionary per class, splitting long texts into dictionary-sized chunks to spread them across tasks."""
    texts = labelled_df.where("text != ''").select("good", F.col("text").cast("binary"))
    chunks_sql = f"transform(sequence(1, length(text), {size}), start -> substring(text, start, {size}))"
    good_df, bad_df = (
        texts.where(condition).selectExpr(f"explode({chunks_sql}) AS text").distinct()
        for condition in ("good", "NOT good")
    )
    return CompressionDictionaries(
        *run_concurrently(
            texts.sparkSession,
            lambda: _train_dictionary(good_df, size),
            lambda: _train_dictionary(bad_df, size),
        )
    )


def _train_dictionary(chunks_df: DataFrame, size: int) -> bytes:
    """Train a single dictionary on any amount of text. Empty input produces an empty dictionary.

    The trainer runs in a single process, so this is a tree reduction: each shard produces a dictionary, and those
    become the training text for the next level until only one remains.
    """

    def train_shard(shard: pa.Table) -> pa.Table:
        return pa.table({"text": [train_dictionary(shard["text"].to_pylist(), size)]})

    n_bytes = F.sum(F.length("text"))
    level = materialize(chunks_df, n_bytes=n_bytes)
    while level.rows:
        n_shards = math.ceil(
            level.observed["n_bytes"] / (_DICTIONARIES_PER_SHARD * size)
        )
        shards = level.df.withColumn(
            "shard", F.pmod(F.hash("text"), F.lit(n_shards))
        ).groupBy("shard")
        level = materialize(
            shards.applyInArrow(train_shard, "text binary"), n_bytes=n_bytes
        )
        if level.rows == 1:
            return bytes(level.df.first().text)
    return b""


def train_dictionary(texts: list[bytes], size: int) -> bytes:
    """Train a dictionary on all passages of ``texts``. The result does not depend on input order.

    The trainer needs more input than the dictionary size, so the texts are repeated as needed.
    """
    text = b"\n".join(sorted(set(texts)))
    text *= size // len(text) + 1
    passages = (
        text[start : start + _PASSAGE_BYTES]
        for start in range(0, len(text), _PASSAGE_BYTES)
    )
    shuffled = sorted(passages, key=xxhash.xxh3_64_intdigest)
    return zstandard.train_dictionary(
        size, shuffled, k=_SEGMENT_BYTES, d=8, split_point=1.0, level=_COMPRESSION_LEVEL
    ).as_bytes()


def _compute_compressed_sizes(texts: list[bytes], dictionary: bytes) -> np.ndarray:
    compress = zstandard.ZstdCompressor(
        level=_COMPRESSION_LEVEL,
        dict_data=zstandard.ZstdCompressionDict(dictionary),
        write_dict_id=False,
        write_content_size=False,
    ).compress
    sizes = [
        sum(
            len(compress(text[start : start + _BLOCK_BYTES]))
            for start in range(0, len(text), _BLOCK_BYTES)
        )
        for text in texts
    ]
    return np.array(sizes, float)


def _fit_logistic_regression(
    labelled_df: DataFrame, dictionaries: CompressionDictionaries
) -> tuple[float, ...]:
    """Fit a logistic regression with a small ridge penalty using Newton's method, and return its weights."""
    features_col = map_texts(
        "text",
        lambda texts: pa.array(dictionaries.evidence(texts).tolist()),
        "array<double>",
    )
    rows = sorted(labelled_df.select(features_col, "good").collect())
    features = np.array([row[0] for row in rows]).reshape(-1, 4)
    targets = np.array([row[1] for row in rows], float)
    # With a single class the features are uninformative, so zero them and fit only the intercept.
    features[:, 1:] *= np.unique(targets).size > 1
    weights = np.zeros(4)
    for _ in range(50):
        probabilities = _sigmoid(features @ weights)
        hessian = (
            features.T * probabilities * (1 - probabilities)
        ) @ features + _RIDGE_PENALTY * np.eye(4)
        weights -= np.linalg.solve(
            hessian, features.T @ (probabilities - targets) + _RIDGE_PENALTY * weights
        )
    return tuple(weights.tolist())


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))
