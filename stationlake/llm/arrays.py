"""NumPy views of Arrow columns, and helpers for passing them to UDFs in size-bounded batches.

A ragged array is a flat array of values with ``offsets``: row ``i`` is
``values[offsets[i]:offsets[i + 1]]``.
"""

from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

# Intermediate arrays use tens of bytes per byte of text, so tasks process slices of this size.
SLICE_BYTES = 2 << 20


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert row lengths to ragged array offsets."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def offsets_to_row_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the row index of each value in a ragged array."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def run_offsets(keys: np.ndarray) -> np.ndarray:
    """Return the offsets that delimit runs of consecutive equal keys."""
    if not len(keys):
        return np.zeros(1, np.int64)
    return np.concatenate([[0], np.flatnonzero(keys[1:] != keys[:-1]) + 1, [len(keys)]])


def mix_hash64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijective hash, to unsigned 64-bit values."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def byte_view(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the bytes and offsets of a string or binary column. Nulls are treated as empty."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Wrap a ragged array as an Arrow binary array without copying the values."""
    offsets_buffer = pa.array(offsets * values.itemsize, pa.int32()).buffers()[1]
    return pa.Array.from_buffers(
        pa.binary(), len(offsets) - 1, [None, offsets_buffer, pa.py_buffer(values)]
    )


def list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    """Convert a ragged array to an Arrow list array."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def struct_array(**fields: np.ndarray | pa.Array) -> pa.Array:
    """Combine equal-length arrays into an Arrow struct array."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def slice_by_size(sizes: np.ndarray, max_size: int) -> list[slice]:
    """Split rows into slices whose total size, excluding the last row, is below ``max_size``."""
    return [
        slice(*bounds)
        for bounds in pairwise(run_offsets(lengths_to_offsets(sizes)[:-1] // max_size))
    ]


def slice_column(column: pa.Array, max_size: int = SLICE_BYTES) -> list[slice]:
    """Split a column into slices of whole rows with about ``max_size`` bytes or list items each."""
    length_func = (
        pc.list_value_length if pa.types.is_list(column.type) else pc.binary_length
    )
    return slice_by_size(length_func(column).fill_null(0).to_numpy(), max_size)


def sliced_udf(
    func: Callable[[pa.Array], pa.Array], return_type: str, max_size: int = SLICE_BYTES
) -> Callable[[Column | str], Column]:
    """Create an Arrow UDF that applies ``func`` to successive size-bounded slices of each batch."""

    def apply_to_slices(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for column in batches:
            for row_slice in slice_column(column, max_size):
                yield func(column[row_slice])

    return F.arrow_udf(apply_to_slices, return_type)


def rebatch_by_key(
    batches: Iterator[pa.RecordBatch],
    key_col: str,
    content_col: str,
    max_size: int = SLICE_BYTES,
) -> Iterator[pa.RecordBatch]:
    """Rebatch to about ``max_size`` bytes of ``content_col`` without splitting a key group.

    A group is a run of consecutive rows with the same integer ``key_col``. The caller must ensure
    that no single group is too large.
    """
    for batch in _align_batches_to_groups(batches, key_col):
        group_offsets = run_offsets(batch[key_col].to_numpy())
        for group_slice in slice_by_size(
            np.diff(byte_view(batch[content_col])[1][group_offsets]), max_size
        ):
            yield batch[
                group_offsets[group_slice.start] : group_offsets[group_slice.stop]
            ]


def _align_batches_to_groups(
    batches: Iterator[pa.RecordBatch], key_col: str
) -> Iterator[pa.RecordBatch]:
    pending: list[pa.RecordBatch] = []
    for batch in filter(len, batches):
        last_group_start = run_offsets(batch[key_col].to_numpy())[-2]
        if last_group_start or (
            pending and pending[-1][key_col][0] != batch[key_col][0]
        ):
            yield pa.concat_batches([*pending, batch[:last_group_start]])
            pending = []
        pending.append(batch[last_group_start:])
    if pending:
        yield pa.concat_batches(pending)
