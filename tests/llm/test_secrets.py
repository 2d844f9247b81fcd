"""Test secret scanning against Python regexes. All credentials are fake test values."""

import random
import re
import string

import pytest
from pyspark.sql import functions as F

from stationlake.llm.queries import secret_scan
from stationlake.llm.randomness import benjamini_hochberg_filter, token_surprisal
from stationlake.llm.secrets import mask_secrets, scan_secrets
from tests.llm.corpus import EDGE_CASE_ROWS, documents, generate_text
from tests.support import assert_same_rows, get_executed_plan, table

PATTERNS = {
    "assign": (
        r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    "access": ("AKIA[A-Z0-9]+", 0, 20),
    "hex": ("[0-9a-f]+", 0, 24),
}
BASE62 = string.ascii_letters + string.digits
NON_SECRETS = [
    "AbstractSingletonProxyFactoryBean",
    "donaudampfschifffahrtsgesellschaft",
    "DONAUDAMPFSCHIFFFAHRTSGESELLSCHAFT",
    "usr/local/share/applications/editor",
    "maximum_number_of_retries_per_request",
    "state-of-the-art-solutions-2024",
    "123456789012345678901234",
    "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789",
    "aB3aB3aB3aB3aB3aB3aB3aB3aB3",
    "0f8fad5b-d9cb-469f-a165-70867728950e",
    "-" * 40,
]


def tokens(alphabet, length, count):
    rng = random.Random(length)
    return ["".join(rng.choices(alphabet, k=length)) for _ in range(count)]


def brute_force_find_secrets(text):
    matches = [
        (match.start(), rank, kind, match.end())
        for rank, (kind, (pattern, group, min_length)) in enumerate(PATTERNS.items())
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return [(kind, start, end) for start, _, kind, end in sorted(matches)]


def test_pattern_spans_match_python_regex_code_point_offsets(spark):
    rng = random.Random(2)
    fragments = [
        "token",
        "PassWd",
        "api_key",
        "APIKEY",
        "ſecret",
        "to\u212aen",
        *"= :\"'😀\n",
        "=",
        "abc",
    ]
    fragments += ["AKIA", "ZZ99ZZ99", "0123456789ab"]
    texts = ["".join(rng.choices(fragments, k=60)) for _ in range(300)]
    texts += ["token=token = abcdef", "a" * 24, "é secret=made.up " * 20_000]
    rows = [*enumerate(texts), *EDGE_CASE_ROWS]

    scanned_rows = scan_secrets(documents(spark, rows, "secrets", "start")).collect()

    assert len(scanned_rows) == len(rows)
    assert {span.kind for row in scanned_rows for span in row.secrets} >= set(PATTERNS)
    for row in scanned_rows:
        assert [
            span for span in row.secrets if span.kind != "random"
        ] == brute_force_find_secrets(row.text)


def test_detects_random_tokens_in_each_encoding_and_ignores_non_secrets(spark):
    alphabets = [
        BASE62,
        BASE62 + "+/",
        BASE62 + "-_",
        "0123456789ABCDEF",
        BASE62[26:52] + "234567",
    ]
    token_groups = [tokens(alphabet, 32, 100) for alphabet in alphabets]
    long_words = [generate_text(n, 4).replace(" ", "") for n in range(100)]
    token_groups += [tokens(BASE62, 12 * 4096 + 7, 1), NON_SECRETS + long_words]
    rows = [
        (group_id, f"é {token}.")
        for group_id, group in enumerate(token_groups)
        for token in group
    ]

    scanned_rows = scan_secrets(documents(spark, rows)).collect()

    *random_token_hits, non_secret_hits = (
        [
            ("random", 2, len(row.text) - 1) in row.secrets
            for row in scanned_rows
            if row.doc_id == group_id
        ]
        for group_id in range(len(token_groups))
    )
    assert all(sum(hits) >= 0.95 * len(hits) for hits in random_token_hits)
    assert not any(non_secret_hits)


def test_random_token_surprisal_averages_one_per_randomness_test(spark):
    tokens_df = table(spark, zip(tokens(BASE62, 60, 1000)), "token string")

    assert tokens_df.agg(F.avg(token_surprisal(F.col("token")))).first()[
        0
    ] == pytest.approx(4, abs=0.25)


def test_benjamini_hochberg_filter_applies_step_up_threshold(spark):
    p_value_lists = [[0.9, 0.03, 0.001, 0.035], [0.03, 0.9], [0.03], []]
    p_values_df = table(
        spark,
        [([(p,) for p in p_values],) for p_values in p_value_lists],
        "items array<struct<p: double>>",
    )

    discoveries = p_values_df.select(
        benjamini_hochberg_filter(F.col("items"), 0.05)["p"]
    ).collect()

    assert [row[0] for row in discoveries] == [[0.03, 0.001, 0.035], [], [0.03], []]


def test_masking_replaces_all_secrets_and_preserves_other_text(spark):
    text = f'é token = "{"0f" * 20}" 😀 {tokens(BASE62, 40, 1)[0]}\nAKIA{"Z9" * 8}'

    masked_df = mask_secrets(documents(spark, [(1, text), *EDGE_CASE_ROWS], "spans"))

    expected = 'é token = "[SECRET]" 😀 [SECRET]\n[SECRET]'
    assert_same_rows(
        masked_df.select("doc_id", "text"), [(1, expected), *EDGE_CASE_ROWS]
    )
    assert not any(row.secrets for row in scan_secrets(masked_df).collect())
    assert scan_secrets(documents(spark, [])).isEmpty()


def test_sample_report_has_no_python_udfs_shuffles_or_false_positives(
    spark, sample_dir
):
    report_df = secret_scan(spark, sample_dir)

    assert not any(
        keyword in get_executed_plan(report_df)
        for keyword in ("Python", "Arrow", "Exchange")
    )
    text_by_id = dict(
        spark.read.parquet(f"{sample_dir}/documents.parquet")
        .select("doc_id", "text")
        .collect()
    )
    for row in report_df.collect():
        expected = brute_force_find_secrets(text_by_id[row.doc_id])
        assert row.spans == ",".join(
            f"{kind}:{start}:{end}" for kind, start, end in expected
        )
        assert row.n_assign + row.n_access + row.n_hex == len(expected)
