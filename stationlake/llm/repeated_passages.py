"""Exact substring deduplication of a corpus, using suffix arrays.

A single suffix array would need random access to the whole corpus. Instead, the corpus is sharded
into many small ones so that identical windows are co-located (:mod:`stationlake.llm.anchors`):

1. Shuffle only anchors and positions at first. An anchor that occurs once has no duplicates.
2. Extract the remaining passages and deduplicate them, keeping an occurrence count.
3. Send passages with the same anchor to the same suffix array, where a window is a duplicate if
   its common prefix with an adjacent suffix covers the whole window.
4. Split a skewed anchor, such as a common line, across several arrays if its passages do not fit
   in one. Each array finds its local duplicates and emits its distinct windows, which repeat steps
   2 to 4 with longer anchors. In the final round, the anchor is the whole window.

Hashes are used only for partitioning. Duplicates are detected by comparing the actual bytes.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stationlake.functions.generators import evaluate_once
from stationlake.llm.anchors import split_passages
from stationlake.llm.arrays import (
    binary_array,
    byte_view,
    rebatch_by_key,
    lengths_to_offsets,
    offsets_to_row_indices,
    concat_ranges,
)
from stationlake.llm.expressions import let, merge_spans, replace_spans
from stationlake.llm.rows import hint_no_broadcast, pack_rows, row_key, unpack_rows
from stationlake.llm.suffix_array import common_prefix_lengths, build_suffix_array
from stationlake.sources.scratch import materialise, stored_result


def remove_repeated_passages(
    documents: DataFrame, window: int = 200, array_bytes: int = 256 << 10
) -> DataFrame:
    """Add ``removed`` (maximal repeated byte spans, ``start, end``) and ``kept`` (the other bytes).

    A byte of the UTF-8 ``text`` is removed if it lies within ``window`` consecutive bytes that also
    occur at another position, in any document. All occurrences are removed, so duplicate rows lose
    all their text. A span boundary may split a multi-byte character, so ``kept`` is binary.

    Null is treated as empty, and texts shorter than the window are unchanged. All rows are
    preserved, and existing columns with the output names are replaced. Each suffix array covers up
    to twice ``array_bytes`` and uses about ``window`` times that in memory; the setting does not
    affect the result.
    """
    if window < 1:
        raise ValueError("window must be at least 1")
    spans = _find_repeated_spans(
        documents.select(row_key().alias("key"), "text"), window, array_bytes
    )
    joined_df = (
        pack_rows(documents, key=row_key())
        .join(hint_no_broadcast(spans), "key", "left")
        .withColumn("removed", evaluate_once(F.coalesce("removed", F.array())))
    )
    text_bytes = F.coalesce("row.text", F.lit("")).cast("binary")
    remaining_bytes = let(
        text_bytes, lambda content: replace_spans(content, F.col("removed"))
    )
    return unpack_rows(joined_df, removed=F.col("removed"), kept=remaining_bytes)


@stored_result
def _find_repeated_spans(texts: DataFrame, window: int, array_bytes: int) -> DataFrame:
    """Return ``key, removed`` for each text that contains a repeated span."""
    min_anchor_length, *longer_anchor_lengths = sorted(
        {max(window * eighths // 8, 1) for eighths in (2, 5, 7, 8)}
    )
    repeats = _find_repeats_in_passages(
        _find_shared_passages(texts, window, min_anchor_length),
        window,
        longer_anchor_lengths,
        array_bytes,
    )
    spans_by_key = repeats.groupBy("key").agg(
        F.collect_set(F.struct("start", "end")).alias("spans")
    )
    return spans_by_key.select("key", merge_spans(F.col("spans")).alias("removed"))


@stored_result
def _find_shared_passages(
    texts: DataFrame, window: int, anchor_length: int
) -> DataFrame:
    """Return ``key, anchor, start, passage`` for passages whose anchor occurs more than once."""

    def locate_passages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            anchors, rows, starts, lengths, anchor_repeats = split_passages(
                batch["text"], window, anchor_length
            )
            # An anchor that repeats within the batch is already known to be shared. Leave one row
            # unsalted to match other batches, and salt the rest so no anchor becomes a hot key.
            _, first_indices, inverse, counts = np.unique(anchors, True, True, True)
            salts = np.arange(1, len(anchors) + 1, dtype=np.int32)
            salts[first_indices] = 0
            location = {
                "key": batch["key"].take(rows),
                "start": starts,
                "length": lengths,
            }
            is_shared = anchor_repeats | (counts[inverse] > 1)
            yield pa.record_batch(
                location | {"anchor": anchors, "salt": salts, "shared": is_shared}
            )

    def extract_passages(content: Column) -> Column:
        return F.transform(
            "places",
            lambda location: location.dropFields("length").withField(
                "passage", content.substr(location["start"] + 1, location["length"])
            ),
        )

    key_type = texts.schema["key"].dataType.simpleString()
    schema = (
        f"key {key_type}, start int, length int, anchor long, salt int, shared boolean"
    )
    is_duplicate_anchor = F.count("*").over(Window.partitionBy("anchor", "salt")) > 1
    locations = materialise(
        texts.mapInArrow(locate_passages, schema)
        .withColumn("shared", F.col("shared") | is_duplicate_anchor)
        .filter("shared")
        .groupBy("key")
        .agg(
            F.sort_array(F.collect_set(F.struct("start", "length", "anchor"))).alias(
                "places"
            )
        )
    )
    passages = let(F.col("text").cast("binary"), extract_passages)
    return texts.join(hint_no_broadcast(locations), "key").select(
        "key", F.inline(passages)
    )


def _find_repeats_in_passages(
    passages: DataFrame,
    window: int,
    longer_anchor_lengths: Sequence[int],
    array_bytes: int,
) -> DataFrame:
    """Find runs of repeated windows in ``key, start, anchor, passage``, as ``key, start, end``."""

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_key(batches, "shard", "passage", array_bytes):
            yield from _search_passage_batch(
                batch, window, min(longer_anchor_lengths, default=window)
            )

    digest = F.unhex(F.sha2("passage", 256).substr(1, 32))
    passage_counts = materialise(passages.groupBy("anchor", "passage").count())
    num_shards = F.ceil(F.sum(F.length("passage")) / array_bytes).alias("shards")
    needs_sharding = (F.col("shards") > 1) & bool(longer_anchor_lengths)
    skewed_anchors = materialise(
        passage_counts.groupBy("anchor").agg(num_shards).filter(needs_sharding)
    )
    results = materialise(
        passage_counts.join(skewed_anchors, "anchor", "left")
        .select(
            F.xxhash64("anchor", F.pmod(F.xxhash64("passage"), "shards")).alias(
                "shard"
            ),
            F.col("shards").isNotNull().alias("partial"),
            (F.col("count") > 1).alias("folded"),
            "passage",
        )
        .repartition("shard")
        .sortWithinPartitions("shard")
        .withColumn("key", digest)
        .mapInArrow(
            search_partition,
            "key binary, start int, length int, anchor long, passage binary",
        )
    )
    spans = results.filter("passage IS NULL").select(
        "key", "start", F.expr("start + length")
    )
    if not (unresolved := results.filter("passage IS NOT NULL")).isEmpty():
        spans = spans.union(
            _find_repeats_in_passages(
                unresolved, window, longer_anchor_lengths[1:], array_bytes
            )
        )
    start = F.col("start")
    return (
        passages.select("key", start, digest.alias("digest"))
        .join(spans.toDF("digest", "from", "to"), "digest")
        .select(
            "key",
            (start + F.col("from")).alias("start"),
            (start + F.col("to")).alias("end"),
        )
    )


def _search_passage_batch(
    batch: pa.RecordBatch, window: int, anchor_length: int
) -> Iterator[pa.RecordBatch]:
    """Yield the repeated spans in one suffix array, then the passages for the next round."""
    data, offsets = byte_view(batch["passage"])
    row_indices = offsets_to_row_indices(offsets)
    window_starts = build_suffix_array(data, window)
    window_starts = window_starts[
        window_starts + window <= offsets[row_indices[window_starts] + 1]
    ]
    equals_previous = np.append(
        False, common_prefix_lengths(data, window_starts, window) == window
    )

    def merge_windows(positions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        positions = np.sort(positions)
        is_run_start = np.diff(positions + row_indices[positions], prepend=-2) > 1
        return (
            positions[is_run_start],
            positions[np.roll(is_run_start, -1)] + window - positions[is_run_start],
        )

    def extract_passages(starts: np.ndarray, lengths: np.ndarray) -> pa.Array:
        return binary_array(
            data[concat_ranges(starts, lengths)], lengths_to_offsets(lengths)
        )

    def build_batch(
        starts: np.ndarray, lengths: np.ndarray, **extra_columns: pa.Array
    ) -> pa.RecordBatch:
        rows = row_indices[starts]
        span = dict(
            start=(starts - offsets[rows]).astype(np.int32),
            length=lengths.astype(np.int32),
        )
        return pa.record_batch(
            {"key": batch["key"].take(rows), **span, **extra_columns}
        )

    is_duplicate, is_sharded = (
        np.asarray(batch[name])[row_indices] for name in ("folded", "partial")
    )
    starts, lengths = merge_windows(
        window_starts[
            is_duplicate[window_starts] | equals_previous | np.roll(equals_previous, -1)
        ]
    )
    nulls = pa.nulls(len(starts))
    yield build_batch(
        starts, lengths, anchor=nulls.cast(pa.int64()), passage=nulls.cast(pa.binary())
    )

    # Keep the first occurrence of each window, so the output merges into a few long runs.
    distinct_starts = np.minimum.reduceat(
        window_starts, np.flatnonzero(~equals_previous)
    )
    run_starts, lengths = merge_windows(distinct_starts[is_sharded[distinct_starts]])
    anchors, rows, starts, lengths, _ = split_passages(
        extract_passages(run_starts, lengths), window, anchor_length
    )
    starts = run_starts[rows] + starts
    yield build_batch(
        starts,
        lengths,
        anchor=pa.array(anchors),
        passage=extract_passages(starts, lengths),
    )
