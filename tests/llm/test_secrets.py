"""Tests for secret detection. All keys, tokens and passwords in this module are fake."""

import hashlib
import math
import random
import re

import pytest
from pyspark.sql import functions as F

from tests.helpers import assert_same_rows, collect_rows, table
from tests.llm.corpus import (
    DOCS_SCHEMA,
    EDGE_CASE_DOCS,
    create_docs_df,
    generate_prose,
    read_rows,
    generate_words,
    write_tables,
)
from tripleshard.llm import queries
from tripleshard.llm.randomness import (
    ALPHABETS,
    run_randomness_tests,
    combined,
    infer_encoding,
)
from tripleshard.llm.secrets import find_secrets

RULES = [
    (
        "assign",
        r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        8,
    ),
    ("access", "AKIA[A-Z0-9]+", 0, 16),
    ("hex", "[0-9a-f]+", 0, 32),
]
ROWS = [
    (
        1,
        "\U0001f600é \"API_Key\" : 'abcd.efgh' and PassWD=short token=token = abcdefghij",
    ),
    (2, f"token = {'0a' * 16} AKIA{'X' * 11} AKIA{'X' * 12} secret:AKIAAKIA{'7' * 12}"),
    (
        3,
        f"{'f' * 31}g{'f' * 32}G toKen=abcdefghij ſecret=abcdefghij password=\nabcdefghij",
    ),
    (4, " é ".join(f"apikey={i:040x}" for i in range(3000))),
    *EDGE_CASE_DOCS,
]


def find_baseline_spans(text):
    matches = [
        (match.start(), rule_index, f"{kind}:{match.start()}:{match.end()}")
        for rule_index, (kind, pattern, group, min_length) in enumerate(RULES)
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return [span for *_, span in sorted(matches)]


def generate_tokens(alphabet, length, count):
    rng = random.Random(length)
    return ["".join(rng.choices(alphabet, k=length)) for _ in range(count)]


def compute_p_values(spark, values):
    alphabet = infer_encoding(F.col("value"))["alphabet"]
    df = table(spark, zip(values), "value string").withColumn("alphabet", alphabet)
    df = df.select(
        "value",
        F.explode(
            F.array(run_randomness_tests(F.col("value"), F.col("alphabet")))
        ).alias("p"),
    )
    return {
        row.value: row
        for row in df.select(
            "value", "p.*", combined(F.col("p")).alias("combined")
        ).collect()
    }


def get_flagged_values(spark, values, **options):
    secrets_df = find_secrets(
        create_docs_df(spark, [(n, f"é {value}.") for n, value in enumerate(values)]),
        **options,
    )
    secrets_df = secrets_df.select("doc_id", F.inline("secrets")).where(
        "kind = 'random'"
    )
    spans = collect_rows(secrets_df.select("doc_id", "start", "end"))
    assert all(
        (start, end) == (2, 2 + len(values[doc_id])) for doc_id, start, end in spans
    )
    return {values[doc_id] for doc_id, *_ in spans}


def chi_squared_survival(statistic, dof):
    """Compute the chi-squared survival function using the series expansion of the incomplete gamma function."""
    shape, x = dof / 2, max(statistic, 1e-12) / 2
    return 1 - sum(
        math.exp((shape + n) * math.log(x) - x - math.lgamma(shape + n + 1))
        for n in range(2000)
    )


def test_chi_squared_p_values_match_distribution_and_simulation(spark):
    rng = random.Random(9)
    alphabet = ALPHABETS["base62"]
    length = 40

    def sum_squared_counts(value):
        return sum(value.count(symbol) ** 2 for symbol in set(value))

    null_samples = [
        sum_squared_counts(rng.choices(alphabet, k=length)) for _ in range(20_000)
    ]
    values = [
        "0Aa" + "".join(rng.choices(alphabet[offset:], k=length - 3))
        for offset in [0, 0, 5, 20] * 15
    ]
    for value, p_values in compute_p_values(spark, values).items():
        observed = [
            len(re.findall(char_class, value))
            for char_class in ("[0-9]", "[A-Z]", "[a-z]")
        ]
        expected = [length * class_size / 62 for class_size in (10, 26, 26)]
        balance_statistic = sum(
            (count - mean) ** 2 / mean for count, mean in zip(observed, expected)
        )
        assert p_values.class_balance == pytest.approx(
            chi_squared_survival(balance_statistic, 2), abs=0.02
        )
        uniformity_statistic = sum_squared_counts(value)
        empirical_mid_p = sum(
            (sample > uniformity_statistic) + (sample == uniformity_statistic) / 2
            for sample in null_samples
        ) / len(null_samples)
        assert p_values.uniformity == pytest.approx(empirical_mid_p, abs=0.02)


def test_detects_known_patterns_in_sample_and_edge_case_rows(
    spark, sample_dir, tmp_path
):
    rows = read_rows(sample_dir, "documents", "doc_id", "text") + ROWS
    expected = []
    for doc_id, text in rows:
        spans = find_baseline_spans(text)
        counts = [sum(span.startswith(kind) for span in spans) for kind, *_ in RULES]
        expected.append(
            (
                doc_id,
                *counts,
                hashlib.sha256(",".join(spans).encode()).hexdigest(),
                spans,
            )
        )
    actual = collect_rows(
        queries.secret_spans(spark, write_tables(tmp_path, documents=rows))
    )
    assert_same_rows(
        [
            (*row[:5], re.findall(r"(?:assign|access|hex):\d+:\d+", row[5]))
            for row in actual
        ],
        expected,
    )
    assert not any(row[6] for row in actual if not sum(row[1:4]))


def test_assignment_span_includes_key_and_min_length_applies_to_value(spark, tmp_path):
    rows = [(1, f"\U0001f600 Token = '{'a' * 32}' password=1234567")]
    result_df = queries.secret_spans(spark, write_tables(tmp_path, documents=rows))
    expected_spans = "assign:2:43,hex:11:43"
    assert_same_rows(
        result_df,
        [
            (
                1,
                1,
                0,
                1,
                hashlib.sha256(expected_spans.encode()).hexdigest(),
                expected_spans,
                0,
            )
        ],
    )


@pytest.mark.parametrize(
    "encoding, length",
    [("hex", 24), ("base32", 32), ("base62", 20), ("base64", 44), ("base64url", 200)],
)
def test_random_strings_have_low_rejection_rate(spark, encoding, length):
    values = generate_tokens(ALPHABETS[encoding], length, 1000)
    p_values = [row.combined for row in compute_p_values(spark, values).values()]
    assert (
        sum(p < 0.01 for p in p_values) <= 25
        and 200 < sum(p < 0.5 for p in p_values) < 600
    )


def test_runs_and_serial_p_values_match_reference_formulas(spark):
    value = "0123456789abcdef0f1e2d3c4b5a69788"
    symbols = [int(symbol, 16) for symbol in value]
    n_pairs = len(value) - 1
    n_transitions = sum((a < 8) != (b < 8) for a, b in zip(symbols, symbols[1:]))
    serial_statistic = (
        sum((a - 7.5) * (b - 7.5) for a, b in zip(symbols, symbols[1:])) / 21.25
    )
    p_values = compute_p_values(spark, [value])[value]
    assert p_values.runs == pytest.approx(
        math.erfc((abs(2 * n_transitions - n_pairs) - 1) / math.sqrt(2 * n_pairs)),
        rel=0.005,
    )
    assert p_values.serial == pytest.approx(
        math.erfc(abs(serial_statistic) / math.sqrt(2 * n_pairs)), rel=0.005
    )


def test_each_randomness_test_detects_its_target_pattern(spark):
    few_symbols = "".join(random.Random(1).choices("07f8", k=64))
    alternating = "08192a3b4c5d6e7f" * 4
    p_values = compute_p_values(
        spark, [few_symbols, alternating, "".join(sorted(alternating))]
    )
    assert p_values[few_symbols].uniformity < 1e-6 < p_values[few_symbols].runs
    assert p_values[alternating].runs < 1e-6 < p_values[alternating].uniformity
    assert p_values["".join(sorted(alternating))].serial < 1e-6


def test_flags_random_tokens_but_not_ordinary_text(spark):
    tokens = [
        token
        for alphabet in ALPHABETS.values()
        for token in generate_tokens(alphabet, 40, 25)
    ]
    non_secrets = [
        "".join(generate_words(seed, 12)).replace("é", "").capitalize()
        for seed in range(100)
    ]
    non_secrets += [
        "/usr/local/lib/python3/site-packages",
        "THE_LONGEST_CONSTANT_OF_2024",
        "a" * 50,
        "Ab1" * 20,
        "1" * 40,
    ]
    long_token = generate_tokens(ALPHABETS["base64"], 200_000, 1)[0]
    flagged = get_flagged_values(
        spark, [*tokens, *non_secrets, long_token, generate_prose(1)]
    )
    assert len(flagged & {*tokens}) >= 0.97 * len(tokens) and flagged - {*tokens} == {
        long_token
    }


def test_rejections_follow_benjamini_hochberg_per_length_stratum(spark):
    skewed_alphabet = ALPHABETS["hex"] + "0123" * 3
    short_tokens = generate_tokens(skewed_alphabet, 24, 150) + generate_tokens(
        ALPHABETS["hex"], 25, 150
    )
    strata = [short_tokens, generate_tokens(ALPHABETS["hex"], 70, 300)]
    strata = [[value for value in values if not value.isdigit()] for values in strata]
    expected = set()
    for values in strata:
        p_values = compute_p_values(spark, values)
        rounded = {
            value: 2 ** (math.ceil(8 * math.log2(row.combined)) / 8)
            for value, row in p_values.items()
        }
        ranked = enumerate(sorted(rounded.values()), 1)
        threshold = max(
            (p for rank, p in ranked if p <= 0.2 * rank / len(values)), default=0
        )
        expected |= {value for value in values if rounded[value] > threshold}
    assert 350 < len(expected) < 550
    assert (
        get_flagged_values(spark, strata[0] + strata[1], false_discovery_rate=0.2)
        == expected
    )


def test_empty_table_returns_no_rows(spark):
    assert find_secrets(table(spark, [], DOCS_SCHEMA)).collect() == []
