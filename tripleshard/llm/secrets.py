"""Detect credentials in text using known patterns and statistical randomness tests.

Every long sequence of encoding characters is tested for randomness. A candidate is discarded as ordinary text
only if the Benjamini-Hochberg procedure rejects the hypothesis that it is random, which bounds the expected
fraction of real secrets among the discarded candidates. The tests gain power with length, so the procedure runs
over all candidates in the corpus, stratified by encoding and power-of-two length bucket.

Only built-in Spark functions are used. Texts are read once, and only a histogram of p-values is shuffled.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripleshard.execution.scratch import materialize
from tripleshard.llm.documents import text_or_empty
from tripleshard.llm.expressions import let, located_matches
from tripleshard.llm.randomness import run_randomness_tests, combined, infer_encoding


class SecretPattern(NamedTuple):
    """A regex whose full match is reported if capture group ``group`` has at least ``least_length`` characters."""

    kind: str
    pattern: str
    group: int = 0
    least_length: int = 1


SECRET_PATTERNS = (
    SecretPattern(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        least_length=8,
    ),
    SecretPattern("access", "AKIA[A-Z0-9]{12,}"),
    SecretPattern("hex", "[0-9a-f]{32,}"),
)
RANDOM_KIND = "random"

# P-values are rounded up into this many bins per factor of two, which only makes the procedure more conservative.
_BINS_PER_HALVING = 8
_MAX_P_VALUE_BIN = 64 * _BINS_PER_HALVING


def find_secrets(
    docs: DataFrame,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    patterns: tuple[SecretPattern, ...] = SECRET_PATTERNS,
    least_length: int = 20,
    false_discovery_rate: float = 0.01,
) -> DataFrame:
    """Return (id, secrets) per row, with (kind, start, end, encoding, p_value) structs sorted by start, then kind.

    Positions are zero-based code point offsets with an exclusive end. Matches of ``patterns`` are always reported.
    Only the additional ``random`` kind has an encoding and a p-value. Its candidates are sequences of at least
    ``least_length`` base64 characters that contain at least two of lowercase letters, uppercase letters and digits.

    Null or empty text has no secrets, and long text is not truncated. Null and duplicate ids pass through, and
    duplicate rows are counted separately. Other columns are ignored, and empty input produces empty output.
    """
    if least_length < 2 or not 0 < false_discovery_rate < 1:
        raise ValueError(
            "least_length must be 2 or more, and false_discovery_rate between 0 and 1"
        )
    text = text_or_empty(text_col)
    spans = [
        _find_pattern_spans(text, rank, pattern)
        for rank, pattern in enumerate(patterns)
    ]
    spans = F.array_sort(
        F.concat(*spans, _find_random_candidates(text, len(patterns), least_length))
    )
    candidates_df = materialize(
        docs.select(F.col(id_col).alias("id"), spans.alias("spans"))
    ).df

    thresholds = _compute_rejection_thresholds(
        candidates_df.select(F.explode("spans").alias("span")), false_discovery_rate
    )
    thresholds = F.create_map(
        *(F.lit(item) for pair in thresholds.items() for item in pair)
    ).cast("map<string, bigint>")
    secret_spans = F.filter(
        "spans",
        lambda span: F.coalesce(
            _get_p_value_bin(span) < thresholds[_get_stratum(span)], F.lit(True)
        ),
    )
    fields = ("kind", "start", "end", "encoding", "p_value")
    secrets = F.transform(
        secret_spans,
        lambda span: F.struct(*(span[name].alias(name) for name in fields)),
    )
    return candidates_df.select(F.col("id").alias(id_col), secrets.alias("secrets"))


def _find_pattern_spans(
    text: Column, rank: int, secret_pattern: SecretPattern
) -> Column:
    matches = located_matches(text, secret_pattern.pattern, secret_pattern.group)
    matches = F.filter(
        matches, lambda match: F.length(match["value"]) >= secret_pattern.least_length
    )
    return F.transform(
        matches,
        lambda match: _build_span(
            match, rank, secret_pattern.kind, F.lit(None), F.lit(None)
        ),
    )


def _find_random_candidates(text: Column, rank: int, least_length: int) -> Column:
    def has_mixed_char_classes(match: Column) -> Column:
        return (
            sum(
                match["value"].rlike(char_class).cast("int")
                for char_class in ("[a-z]", "[A-Z]", "[0-9]")
            )
            >= 2
        )

    def score_candidate(match: Column) -> Column:
        def build_scored_span(encoding: Column) -> Column:
            p_value = let(
                run_randomness_tests(match["value"], encoding["alphabet"]), combined
            )
            return F.when(
                encoding.isNotNull(),
                _build_span(match, rank, RANDOM_KIND, encoding["name"], p_value),
            )

        return let(infer_encoding(match["value"]), build_scored_span)

    matches = located_matches(text, f"[A-Za-z0-9+/_-]{{{least_length},}}")
    return F.array_compact(
        F.transform(F.filter(matches, has_mixed_char_classes), score_candidate)
    )


def _build_span(
    match: Column, rank: int, kind: str, encoding: Column, p_value: Column
) -> Column:
    return F.struct(
        match["start"].alias("start"),
        F.lit(rank).alias("rank"),
        match["end"].alias("end"),
        F.lit(kind).alias("kind"),
        encoding.cast("string").alias("encoding"),
        p_value.cast("double").alias("p_value"),
    )


def _get_stratum(span: Column) -> Column:
    return F.concat(
        span["encoding"], F.lit(" "), F.length(F.bin(span["end"] - span["start"]))
    )


def _get_p_value_bin(span: Column) -> Column:
    """Return the span's p-value bin, or null if it has no p-value. Smaller p-values map to higher bins."""
    bin_index = F.floor(-F.log2(span["p_value"]) * _BINS_PER_HALVING)
    return F.when(bin_index > _MAX_P_VALUE_BIN, _MAX_P_VALUE_BIN).otherwise(bin_index)


def _compute_rejection_thresholds(
    spans_df: DataFrame, false_discovery_rate: float
) -> dict[str, int]:
    """Return the lowest bin that the Benjamini-Hochberg procedure rejects in each stratum (at most 256 strata)."""
    span = F.col("span")
    stratum_window = Window.partitionBy("stratum")
    histogram = (
        spans_df.groupBy(
            _get_stratum(span).alias("stratum"), _get_p_value_bin(span).alias("step")
        )
        .count()
        .dropna()
    )
    cumulative_fraction = F.sum("count").over(
        stratum_window.orderBy(F.desc("step"))
    ) / F.sum("count").over(stratum_window)
    flagged_df = histogram.withColumn(
        "rejects",
        F.pow(2, -F.col("step") / _BINS_PER_HALVING)
        <= false_discovery_rate * cumulative_fraction,
    )
    return dict(
        flagged_df.where("rejects").groupBy("stratum").agg(F.min("step")).collect()
    )
