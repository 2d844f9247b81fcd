"""Detect and mask credentials in text, using only built-in SQL functions and no shuffle.

Three regex rules match common formats. Any other long token is reported if it passes the tests in
:mod:`stationlake.llm.randomness`, with the false discovery rate controlled per document.
"""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stationlake.llm.expressions import let, merge_spans, prefix_sums, replace_spans
from stationlake.llm.randomness import benjamini_hochberg_filter, ordinary_text_p_value


class SecretRule(NamedTuple):
    """A regex, the trailing capture group that holds the secret, and the minimum secret length."""

    pattern: str
    group: int
    min_length: int


RULES = {
    "assign": SecretRule(
        r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
        r"([A-Za-z0-9+/_.=-]+)",
        group=1,
        min_length=6,
    ),
    "access": SecretRule("AKIA[A-Z0-9]{16,}", group=0, min_length=20),
    "hex": SecretRule("[0-9a-f]{24,}", group=0, min_length=24),
}
RANDOM_KIND = "random"
SECRET_KINDS = [*RULES, RANDOM_KIND]

# Tokens under the minimum length are too short to test reliably. Very long ones, such as embedded
# files, are tested in chunks, and any short remainder is included in the last chunk.
_TOKEN_PATTERN = (
    r"(?:(?<![\w+/-])|\G)[\w+/-]{20,4096}(?:[\w+/-]{1,19}(?![\w+/-]))?={0,2}"
)

_LengthFunction = Callable[[Column], Column]


def scan_secrets(documents: DataFrame, false_discovery_rate: float = 0.01) -> DataFrame:
    """Add or replace ``secrets``: the ``kind, start, end`` of each finding in the full ``text``.

    Positions are 0-based code point offsets, and the end is exclusive. An assignment's span
    includes the key name. Findings are sorted by start, then in :data:`SECRET_KINDS` order, and
    findings of different kinds may overlap. Null or empty text has no findings. All rows are
    preserved, including duplicates, and empty input produces empty output.
    """

    def format_finding(finding: Column) -> Column:
        kind = F.lit(SECRET_KINDS)[finding["kind"]].alias("kind")
        return F.struct(
            kind, finding["start"].alias("start"), finding["end"].alias("end")
        )

    findings = _detect_secrets(
        F.coalesce("text", F.lit("")), F.length, false_discovery_rate
    )
    return documents.withColumn(
        "secrets", F.transform(F.sort_array(findings), format_finding)
    )


def mask_secrets(
    documents: DataFrame, mask: str = "[SECRET]", false_discovery_rate: float = 0.01
) -> DataFrame:
    """Replace each secret that :func:`scan_secrets` detects in ``text`` with ``mask``.

    Assignments keep their key name, and adjacent or overlapping findings share one mask. The
    remaining text, null values and all other columns are unchanged.
    """

    def get_secret_span(finding: Column) -> Column:
        start = finding["end"] - finding["secret_length"]
        return F.struct(start.alias("start"), finding["end"].alias("end"))

    # Use byte offsets, because slicing by code point rescans the text from the start each time.
    findings = _detect_secrets(F.col("text"), F.octet_length, false_discovery_rate)
    spans = merge_spans(F.transform(findings, get_secret_span))
    masked = let(
        F.struct(F.col("text").cast("binary").alias("content"), spans.alias("spans")),
        lambda args: replace_spans(args["content"], args["spans"], mask),
    )
    return documents.withColumn(
        "text", F.when(F.col("text").isNotNull(), masked.cast("string"))
    )


def _detect_secrets(
    text: Column, length_fn: _LengthFunction, false_discovery_rate: float
) -> Column:
    rule_findings = (_apply_rule(text, length_fn, kind) for kind in RULES)
    return F.concat(
        *rule_findings, _find_random_tokens(text, length_fn, false_discovery_rate)
    )


def _build_finding(kind: str, match: Column, secret_length: Column) -> Column:
    return F.struct(
        match["start"].alias("start"),
        F.lit(SECRET_KINDS.index(kind)).alias("kind"),
        match["end"].alias("end"),
        secret_length.alias("secret_length"),
    )


def _apply_rule(text: Column, length_fn: _LengthFunction, kind: str) -> Column:
    pattern, group, min_length = RULES[kind]

    def to_finding(match: Column) -> Column:
        return _build_finding(
            kind, match, F.length(F.regexp_extract(match["text"], pattern, group))
        )

    findings = F.transform(_find_matches(text, pattern, length_fn), to_finding)
    return F.filter(findings, lambda finding: finding["secret_length"] >= min_length)


def _find_random_tokens(
    text: Column, length_fn: _LengthFunction, false_discovery_rate: float
) -> Column:
    """Find tokens that look random, excluding those a rule already reports with the same span."""
    full_match_pattern = "|".join(
        rule.pattern for rule in RULES.values() if rule.group == 0
    )
    tokens = F.filter(
        _find_matches(text, _TOKEN_PATTERN, length_fn),
        lambda token: ~token["text"].rlike(f"^(?:{full_match_pattern})$"),
    )

    def add_p_value(token: Column) -> Column:
        return token.withField(
            "p", let(F.btrim(token["text"], F.lit("=")), ordinary_text_p_value)
        )

    spans = merge_spans(
        benjamini_hochberg_filter(
            F.transform(tokens, add_p_value), false_discovery_rate
        )
    )
    return F.transform(
        spans,
        lambda span: _build_finding(RANDOM_KIND, span, span["end"] - span["start"]),
    )


def _find_matches(text: Column, pattern: str, length_fn: _LengthFunction) -> Column:
    """Return ``text, start, end`` for each regex match, with offsets from match and gap lengths."""

    def build_match(match: Column, end: Column) -> Column:
        return F.struct(
            match.alias("text"),
            (end - length_fn(match)).alias("start"),
            end.alias("end"),
        )

    def add_offsets(matches: Column) -> Column:
        gaps = F.slice(F.split(text, pattern), 1, F.size(matches))
        segment_lengths = F.zip_with(
            gaps, matches, lambda gap, match: length_fn(gap) + length_fn(match)
        )
        return F.when(
            F.size(matches) > 0,
            F.zip_with(matches, prefix_sums(segment_lengths), build_match),
        ).otherwise(F.array())

    return let(F.regexp_extract_all(text, F.lit(pattern), 0), add_offsets)
