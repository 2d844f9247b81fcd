"""Statistical randomness tests for tokens, using only built-in SQL functions.

A token is interpreted in the smallest common encoding that matches it, and then tested for

- uniformity of its symbols and character classes (digits, uppercase, lowercase), by chi-squared;
- the number of runs of the same character class;
- serial correlation between adjacent symbols.

Fisher's method sums the tests' surprisals, ``-ln p``. A random token scores about one unit per
test regardless of length, while the score of a name, path or word grows with each character. A
token is therefore flagged when its surprisal is too low for ordinary text of the same length.
"""

from string import ascii_lowercase, ascii_uppercase, digits

from pyspark.sql import Column
from pyspark.sql import functions as F

from stationlake.llm.expressions import let

# The regex and character classes of each encoding. The first match wins. Single-case letters with
# no digit are assumed to be a word: they fall through to base62, where they fail the tests.
_TOKEN_ENCODINGS = (
    ("[0-9a-f]+", (digits, "abcdef")),
    ("[0-9A-F]+", (digits, "ABCDEF")),
    ("(?=.*[2-7])[A-Z2-7]+", (ascii_uppercase, "234567")),
    ("(?=.*[0-9])[A-Z0-9]+", (ascii_uppercase, digits)),
    ("(?=.*[0-9])[a-z0-9]+", (ascii_lowercase, digits)),
    ("[A-Za-z0-9]+", (ascii_uppercase, ascii_lowercase, digits)),
    ("[A-Za-z0-9+/]+", (ascii_uppercase, ascii_lowercase, digits + "+/")),
    ("[A-Za-z0-9_-]+", (ascii_uppercase, ascii_lowercase, digits + "-_")),
)
_NUM_TESTS = 4
# A conservative (low) estimate of the surprisal added by each character of ordinary text.
_SURPRISAL_PER_CHARACTER = 0.55


def ordinary_text_p_value(token: Column) -> Column:
    """Return the probability that ordinary text of this length looks as random as the token.

    Returns 1 if the token is null, empty or matches no supported encoding.
    """
    # The total surprisal is gamma-distributed, so twice its value is chi-squared.
    shape = _NUM_TESTS + _SURPRISAL_PER_CHARACTER * F.length(token)
    p_value = let(
        token_surprisal(token),
        lambda surprisal: F.exp(
            -_normal_tail_surprisal(-_chi_squared_to_z(2 * surprisal, 2 * shape))
        ),
    )
    return F.coalesce(p_value, F.lit(1.0))


def token_surprisal(token: Column) -> Column:
    """Sum ``-ln p`` over the tests, assuming a random token. Return null if no encoding matches."""
    encoding_matches = (
        F.when(token.rlike(rf"\A{pattern}\z"), F.lit(list(char_classes)))
        for pattern, char_classes in _TOKEN_ENCODINGS
    )
    return let(
        F.coalesce(*encoding_matches),
        lambda char_classes: F.when(
            char_classes.isNotNull(), _run_randomness_tests(token, char_classes)
        ),
    )


def benjamini_hochberg_filter(
    candidates: Column, false_discovery_rate: float
) -> Column:
    """Keep the structs whose ``p`` field is significant under the Benjamini-Hochberg procedure."""

    def find_cutoff(p_values: Column) -> Column:
        return F.array_max(
            F.filter(
                p_values,
                lambda p, i: p <= false_discovery_rate * (i + 1) / F.size(p_values),
            )
        )

    def filter_significant(items: Column) -> Column:
        return let(
            F.sort_array(items["p"]),
            find_cutoff,
            lambda cutoff: F.filter(items, lambda item: item["p"] <= cutoff),
        )

    return let(candidates, filter_significant)


def _run_randomness_tests(token: Column, char_classes: Column) -> Column:
    def build_sample(alphabet: Column) -> Column:
        def get_class_id(symbol: Column) -> Column:
            return F.array_position(
                F.transform(char_classes, lambda chars: chars.contains(symbol)), True
            )

        symbols = F.split(token, "")
        return F.struct(
            F.transform(symbols, lambda symbol: F.position(symbol, alphabet)).alias(
                "values"
            ),
            F.transform(symbols, get_class_id).alias("kinds"),
            F.transform(
                char_classes, lambda chars: F.length(chars) / F.length(alphabet)
            ).alias("shares"),
            F.length(alphabet).alias("base"),
        )

    def sum_surprisals(sample: Column) -> Column:
        values, class_ids, class_probs, base = (
            sample[name] for name in ("values", "kinds", "shares", "base")
        )
        return (
            _uniformity_test(values, F.array_repeat(1 / base, base))
            + _uniformity_test(class_ids, class_probs)
            + _runs_test(class_ids, class_probs)
            + _serial_correlation_test(values, base)
        )

    return let(F.array_join(char_classes, ""), build_sample, sum_surprisals)


def _uniformity_test(categories: Column, expected_probs: Column) -> Column:
    """Return the surprisal of Pearson's goodness-of-fit test on 1-based category ids."""
    n = F.size(categories)

    def chi_squared_term(prob: Column, i: Column) -> Column:
        observed = n - F.size(F.array_remove(categories, i + 1))
        return (observed - n * prob) ** 2 / (n * prob)

    return _normal_tail_surprisal(
        _chi_squared_to_z(
            _array_sum(F.transform(expected_probs, chi_squared_term)),
            F.size(expected_probs) - 1,
        )
    )


def _runs_test(class_ids: Column, class_probs: Column) -> Column:
    """Return the surprisal of a two-sided runs test on the character classes."""
    num_pairs = F.size(class_ids) - 1
    num_equal_pairs = F.size(
        F.filter(class_ids, lambda class_id, i: class_id == F.get(class_ids, i - 1))
    )
    pair_prob = _array_sum(F.transform(class_probs, lambda prob: prob**2))
    triple_prob = _array_sum(F.transform(class_probs, lambda prob: prob**3))
    variance = num_pairs * pair_prob * (1 - pair_prob) + 2 * (num_pairs - 1) * (
        triple_prob - pair_prob**2
    )
    return F.when(
        num_pairs > 0,
        _two_sided_surprisal(
            (num_equal_pairs - num_pairs * pair_prob) / F.sqrt(variance)
        ),
    ).otherwise(0)


def _serial_correlation_test(values: Column, base: Column) -> Column:
    """Return the surprisal of a two-sided lag-1 correlation test on values from 1 to ``base``."""
    num_pairs = F.size(values) - 1
    mean = (base + 1) / 2
    variance = (base * base - 1) / 12
    products = F.transform(
        values,
        lambda value, i: F.zeroifnull((value - mean) * (F.get(values, i - 1) - mean)),
    )
    return F.when(
        num_pairs > 0,
        _two_sided_surprisal(_array_sum(products) / variance / F.sqrt(num_pairs)),
    ).otherwise(0)


def _array_sum(values: Column) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda acc, x: acc + x)


def _chi_squared_to_z(chi_squared: Column, degrees_of_freedom: Column) -> Column:
    """Convert a chi-squared statistic to a z-score with the Wilson-Hilferty transformation."""
    variance = 2 / (9 * degrees_of_freedom)
    return (F.cbrt(chi_squared / degrees_of_freedom) - 1 + variance) / F.sqrt(variance)


def _two_sided_surprisal(z: Column) -> Column:
    return F.greatest(_normal_tail_surprisal(F.abs(z)) - F.ln(F.lit(2)), F.lit(0.0))


def _normal_tail_surprisal(z_score: Column) -> Column:
    """Return ``-ln`` of the normal upper tail, using the Borjesson-Sundberg approximation."""

    def approximate(z: Column) -> Column:
        scale = 0.661 * F.abs(z) + 0.339 * F.sqrt(z * z + 5.51)
        tail_surprisal = z * z / 2 + F.ln(F.sqrt(2 * F.pi()) * scale)
        return F.when(z >= 0, tail_surprisal).otherwise(
            -F.log1p(-F.exp(-tail_surprisal))
        )

    return let(z_score, approximate)
