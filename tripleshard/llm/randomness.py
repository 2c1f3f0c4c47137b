"""Statistical tests of whether a string was drawn uniformly at random from its encoding's alphabet.

Each test returns a p-value, which is small for words, names and paths, and roughly uniform for keys and tokens.
"""

import math
from string import ascii_lowercase, ascii_uppercase, digits

from pyspark.sql import Column
from pyspark.sql import functions as F

from tripleshard.llm.expressions import let, total

# Alphabets of common encodings, ordered from smallest to largest.
ALPHABETS = {
    "hex": digits + "abcdef",
    "hex_upper": digits + "ABCDEF",
    "base32": "234567" + ascii_uppercase,
    "base36": digits + ascii_lowercase,
    "base36_upper": digits + ascii_uppercase,
    "base62": digits + ascii_uppercase + ascii_lowercase,
    "base64": "+/" + digits + ascii_uppercase + ascii_lowercase,
    "base64url": "-_" + digits + ascii_uppercase + ascii_lowercase,
}

_CHAR_CLASSES = ("[a-z]", "[A-Z]", "[^A-Za-z]")


def infer_encoding(value: Column) -> Column:
    """Return a (name, alphabet) struct for the smallest alphabet that covers the string, or null if none does."""
    return F.coalesce(
        *(
            F.when(
                value.rlike(f"^[{alphabet}]++$"),
                F.expr(f"struct('{name}' AS name, '{alphabet}' AS alphabet)"),
            )
            for name, alphabet in ALPHABETS.items()
        )
    )


def run_randomness_tests(value: Column, alphabet: Column) -> Column:
    """Return a struct of p-values (uniformity, class_balance, runs, serial) for a string of at least two symbols."""

    def compute_p_values(symbols: Column) -> Column:
        alphabet_size = F.length(alphabet).cast("double")
        return F.struct(
            _uniformity_p_value(value, alphabet).alias("uniformity"),
            _class_balance_p_value(value, alphabet).alias("class_balance"),
            _runs_p_value(symbols, alphabet_size).alias("runs"),
            _serial_correlation_p_value(symbols, alphabet_size).alias("serial"),
        )

    return let(
        F.transform(
            F.split(value, ""), lambda symbol: F.position(symbol, alphabet) - 1
        ),
        compute_p_values,
    )


def combined(p: Column) -> Column:
    """Combine the four test results into a single p-value.

    The two composition tests are correlated, as are the two order tests, so each pair is combined with a Bonferroni
    correction. The pairs are nearly independent of each other and are combined with Fisher's method.
    """
    composition_p = F.least(
        2 * F.least(p["uniformity"], p["class_balance"]), F.lit(1.0)
    )
    order_p = F.least(2 * F.least(p["runs"], p["serial"]), F.lit(1.0))
    return let(
        F.greatest(composition_p * order_p, F.lit(1e-300)),
        lambda product: product * (1 - F.ln(product)),
    )


def _uniformity_p_value(value: Column, alphabet: Column) -> Column:
    """Run a chi-squared test on symbol frequencies.

    Short strings leave most cells empty, so the standard test rejects too often. The statistic is instead compared
    with a chi-squared distribution matched to its exact variance and skewness for this string length.
    """
    n = F.length(value).cast("double")
    k = F.length(alphabet).cast("double")
    counts = F.transform(
        F.split(alphabet, ""),
        lambda symbol: n - F.octet_length(F.replace(value, symbol)),
    )
    statistic = k / n * total(F.transform(counts, lambda count: F.pow(count, 2))) - n
    variance = 2 * (k - 1) * (n - 1) / n
    third_moment = 4 * (k - 1) * (n - 1) * (2 * n + k - 6) / (n * n)
    return let(
        8 * F.pow(variance, 3) / F.pow(third_moment, 2),
        lambda dof: _chi_squared_tail(
            dof + (statistic - (k - 1)) * F.sqrt(2 * dof / variance), dof
        ),
    )


def _class_balance_p_value(value: Column, alphabet: Column) -> Column:
    """Run a chi-squared test on lowercase, uppercase and other character counts. It has power even on short strings."""

    def chi_squared_term(char_class: str) -> Column:
        expected = (
            F.regexp_count(alphabet, F.lit(char_class))
            / F.length(alphabet)
            * F.length(value)
        )
        return let(
            expected,
            lambda mean: F.try_divide(
                F.pow(F.regexp_count(value, F.lit(char_class)) - mean, 2), mean
            ),
        )

    terms = F.array_compact(F.array(*map(chi_squared_term, _CHAR_CLASSES)))
    return let(
        terms,
        lambda non_null_terms: _chi_squared_tail(
            total(non_null_terms), F.size(non_null_terms) - 1
        ),
    )


def _runs_p_value(symbols: Column, alphabet_size: Column) -> Column:
    """Apply a runs test to the lower and upper halves of the alphabet. In random data, half of all pairs end a run."""
    n_pairs = F.size(symbols) - 1
    n_transitions = total(
        _map_adjacent_pairs(
            symbols,
            lambda a, b: ((2 * a < alphabet_size) != (2 * b < alphabet_size)).cast(
                "int"
            ),
        )
    )
    return 2 * _normal_tail((F.abs(2 * n_transitions - n_pairs) - 1) / F.sqrt(n_pairs))


def _serial_correlation_p_value(symbols: Column, alphabet_size: Column) -> Column:
    """Test the lag-1 autocorrelation of the symbols, using the alphabet's theoretical mean and variance."""
    mean = (alphabet_size - 1) / 2
    variance = (alphabet_size * alphabet_size - 1) / 12
    product_sum = total(
        _map_adjacent_pairs(symbols, lambda a, b: (a - mean) * (b - mean))
    )
    return 2 * _normal_tail(F.abs(product_sum) / variance / F.sqrt(F.size(symbols) - 1))


def _map_adjacent_pairs(symbols: Column, func) -> Column:
    n_pairs = F.size(symbols) - 1
    return F.zip_with(F.slice(symbols, 1, n_pairs), F.slice(symbols, 2, n_pairs), func)


def _chi_squared_tail(statistic: Column, dof: Column) -> Column:
    """Approximate the chi-squared survival function with the Wilson-Hilferty (1931) cube-root transformation."""
    variance = 2 / (9 * dof)
    return _normal_tail((F.cbrt(statistic / dof) - 1 + variance) / F.sqrt(variance))


def _normal_tail(z_score: Column) -> Column:
    """Approximate the normal survival function (Borjesson and Sundberg, 1979), within 0.3% even in the far tail."""

    def survival_function(z: Column) -> Column:
        upper_tail = (
            F.exp(-z * z / 2)
            / math.sqrt(2 * math.pi)
            / (0.661 * F.abs(z) + 0.339 * F.sqrt(z * z + 5.51))
        )
        return F.when(z >= 0, upper_tail).otherwise(1 - upper_tail)

    return let(z_score, survival_function)
