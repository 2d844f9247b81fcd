"""Tests for the helpers that pass Arrow batches to task code."""

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from stationlake.llm.arrays import byte_view, rebatch_by_key, slice_column
from stationlake.llm.words import split_words
from tests.llm.corpus import words_of

TEXTS = st.lists(
    st.none() | st.text("ab \t\n\x0b\x0c\r\x1c\x85\xa0é", max_size=12), min_size=1
)


@given(TEXTS)
@settings(deadline=None)
def test_sliced_column_returns_correct_bytes_and_words(texts):
    column = pa.array(["left out", *texts], pa.string())[1:]

    data, offsets = byte_view(column)
    words = split_words(column)

    for row, text in enumerate(texts):
        assert data[offsets[row] : offsets[row + 1]].tobytes() == (text or "").encode()
        codes = words.codes[words.offsets[row] : words.offsets[row + 1]]
        assert words.distinct.take(codes).to_pylist() == words_of(text)
    assert [
        text
        for row_slice in slice_column(column, 7)
        for text in column[row_slice].to_pylist()
    ] == texts


@given(st.lists(st.integers(0, 6)), st.integers(1, 5), st.integers(1, 9))
@settings(deadline=None)
def test_rebatch_by_key_preserves_rows_and_never_splits_groups(keys, batch_rows, limit):
    keys.sort()
    full_batch = pa.record_batch(
        {"key": pa.array(keys, pa.int64()), "text": pa.repeat("ab", len(keys))}
    )
    batches = (
        full_batch[start : start + batch_rows]
        for start in range(0, len(keys) + 1, batch_rows)
    )

    keys_per_batch = [
        batch["key"].to_pylist()
        for batch in rebatch_by_key(batches, "key", "text", limit)
    ]

    assert sum(keys_per_batch, []) == keys
    assert sum(len(set(batch_keys)) for batch_keys in keys_per_batch) == len(set(keys))
