"""Test the Bloom filter that separates out unmatched rows before a join."""

import pytest

from stationlake.operators import sieve
from tests.support import table, tuples

KEYS_SCHEMA = "name string, number int"


@pytest.mark.parametrize(("max_pages", "strangers"), [(8192, 200), (1, 8000)])
def test_no_false_negatives_even_when_filter_is_over_capacity(
    spark, monkeypatch, max_pages, strangers
):
    monkeypatch.setattr(sieve, "_MAX_PAGES", max_pages)
    keys = [(None, None), ("a", None), *(("a", number) for number in range(20_000))]
    rows = [*keys, *keys[:9], *(("b", number) for number in range(20_000))]

    splits = sieve.split_by_bloom_filter(
        table(spark, rows, KEYS_SCHEMA),
        table(spark, keys, KEYS_SCHEMA),
        ["name", "number"],
    )

    candidates, unmatched = map(tuples, splits)
    assert tuples(candidates + unmatched) == tuples(rows)
    assert set(keys).isdisjoint(unmatched)
    assert len(set(candidates) - set(keys)) < strangers


def test_empty_key_set_matches_no_rows(spark):
    splits = sieve.split_by_bloom_filter(
        table(spark, [("a", 1)], KEYS_SCHEMA), table(spark, [], KEYS_SCHEMA), ["name"]
    )

    assert list(map(tuples, splits)) == [[], [("a", 1)]]
