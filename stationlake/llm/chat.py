"""Format conversations for training, with a loss mask over the text to train on.

A batch of turns is assembled column by column: compute the length of every segment and their
cumulative offsets, then scatter each column into a single Arrow buffer that is returned zero-copy.

Within roles and texts, backslashes are doubled and a backslash is inserted after the first
character of any control string. This prevents a message from injecting a turn or reaching the
tokenizer as a special token. Removing the backslash before each escaped character restores the
original message.
"""

import hashlib
import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import groupby, islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from stationlake.llm.arrays import (
    binary_array,
    byte_view,
    rebatch_by_key,
    list_array,
    lengths_to_offsets,
    concat_ranges,
    run_offsets,
    slice_column,
    struct_array,
)

_ESCAPE = "\\"
_REPORT_ROWS = 4096


@dataclass(frozen=True)
class ChatTemplate:
    """Template that renders a turn as ``turn_start``, role, ``role_end``, text and ``turn_end``.

    ``reserved`` lists additional control strings that must never appear in the output.
    """

    turn_start: str = "<|start|>"
    role_end: str = "<|message|>"
    turn_end: str = "<|end|>"
    reserved: tuple[str, ...] = ("<s>", "</s>", "[INST]", "[/INST]", "<|endoftext|>")

    def __post_init__(self):
        controls = self.controls
        tail_chars = "".join(control[1:] for control in controls)
        if (
            not all(
                len(ctrl) > 1 and ctrl.isascii() and _ESCAPE not in ctrl
                for ctrl in controls
            )
            or any(ctrl[0] in tail_chars for ctrl in controls)
            or sum(a.startswith(b) for a in controls for b in controls) > len(controls)
        ):
            raise ValueError(
                "Control strings must be two or more ASCII characters without a backslash, none"
                " the start of another, and each begin with a character found inside none"
            )

    @property
    def controls(self) -> tuple[str, ...]:
        """All control strings that are escaped in roles and texts."""
        return (self.turn_start, self.role_end, self.turn_end, *self.reserved)

    def assemble(
        self, roles: pa.Array, texts: pa.Array
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the formatted turns as bytes, and the offsets of each turn's five segments."""
        markers = [
            np.frombuffer(marker.encode(), np.uint8) for marker in self.controls[:3]
        ]
        fields = [self._find_escapes(column) for column in (roles, texts)]
        lengths = np.empty((len(texts), 5), np.int64)
        lengths[:, 0::2] = [len(marker) for marker in markers]
        lengths[:, 1::2] = np.column_stack(
            [escaped_lengths for _, _, escaped_lengths in fields]
        )
        offsets = lengths_to_offsets(lengths.ravel())
        starts = offsets[:-1].reshape(-1, 5).T

        output = np.frombuffer(pa.allocate_buffer(offsets[-1]), np.uint8)
        for segment_starts, marker in zip(starts[0::2], markers):
            output[segment_starts[:, None] + np.arange(len(marker))] = marker
        for segment_starts, (data, escape_indices, escaped_lengths) in zip(
            starts[1::2], fields
        ):
            positions = concat_ranges(segment_starts, escaped_lengths)
            output[positions[escape_indices]] = ord(_ESCAPE)
            output[np.delete(positions, escape_indices)] = data
        return output, offsets

    def parse(self, formatted: str) -> list[tuple[str, str]]:
        """Parse a formatted conversation into one ``(role, text)`` tuple per turn."""
        turns = (
            turn.removesuffix(self.turn_end)
            for turn in formatted.split(self.turn_start)[1:]
        )
        return [tuple(map(unescape, turn.split(self.role_end))) for turn in turns]

    def _find_escapes(
        self, column: pa.Array
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return a column's bytes, the output indices of its escapes, and escaped row lengths."""
        patterns = (
            f"{re.escape(ctrl[0])}(?={re.escape(ctrl[1:])})"
            for ctrl in (*self.controls, _ESCAPE)
        )
        find_matches = re.compile("|".join(patterns).encode()).finditer
        data, offsets = byte_view(column)
        row_bounds = zip(offsets[:-1], offsets[1:])
        match_starts = np.array(
            [
                m.start()
                for bounds in row_bounds
                for m in find_matches(data.data, *bounds)
            ],
            np.int64,
        )
        escape_indices = match_starts + 1 + np.arange(len(match_starts))
        return (
            data,
            escape_indices,
            np.diff(offsets + np.searchsorted(match_starts, offsets)),
        )


def unescape(escaped: str) -> str:
    """Restore an escaped role or text to its original value."""
    return re.sub(r"\\(.)", r"\1", escaped, flags=re.DOTALL)


def format_conversations(
    turns: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    trained_roles: Sequence[str] = ("assistant",),
    part_turns: int = 1024,
    part_bytes: int = 4 << 20,
) -> DataFrame:
    """Format ``conv_id, turn, role, text`` rows as ``conv_id, part, text, loss_spans``.

    Other input columns are ignored. ``loss_spans`` holds the ``start, end`` code point offsets of
    each text whose role is in ``trained_roles``. A conversation produces one row unless its turn
    numbers exceed ``part_turns`` or its size exceeds ``part_bytes``. In that case it is split at
    turn boundaries and distributed across tasks; concatenate its rows in ``part`` order to
    reassemble it.

    A null role or text is treated as empty, and a null ``conv_id`` as a regular conversation. Null
    turn numbers sort first, ties are broken by role and text, and duplicate rows are preserved.
    A single turn is never split, regardless of length. Empty input produces empty output.
    """

    def format_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_key(batches, "part_key", "text"):
            output, offsets = template.assemble(batch["role"], batch["text"])
            bounds = run_offsets(batch["part_key"].to_numpy())
            segments = binary_array(output, offsets).view(pa.string())
            char_pos = lengths_to_offsets(pc.utf8_length(segments).to_numpy())[
                :-1
            ].reshape(-1, 5)
            char_pos -= np.repeat(char_pos[bounds[:-1], :1], np.diff(bounds), axis=0)
            trained = np.asarray(batch["trained"])
            spans = struct_array(start=char_pos[trained, 3], end=char_pos[trained, 4])
            yield (
                batch.select(["conv_id", "part"])
                .take(bounds[:-1])
                .append_column(
                    "text", binary_array(output, offsets[5 * bounds]).view(pa.string())
                )
                .append_column(
                    "loss_spans", list_array(spans, lengths_to_offsets(trained)[bounds])
                )
            )

    section = F.greatest(F.floor(F.col("turn") / part_turns), F.lit(0)).alias("section")
    filled = turns.select("conv_id", section, "turn", "role", "text").fillna(
        "", ["role", "text"]
    )
    sort_cols = ["conv_id", "section", "turn", "role", "text"]
    section_window = Window.partitionBy(sort_cols[:2]).orderBy(sort_cols[2:])
    preceding = section_window.rowsBetween(Window.unboundedPreceding, -1)
    size = (
        F.octet_length("role")
        + F.octet_length("text")
        + len("".join(template.controls[:3]))
    )
    piece = F.floor(F.zeroifnull(F.sum(size).over(preceding)) / part_bytes).alias(
        "piece"
    )
    return (
        filled.withColumn("part", F.struct("section", piece))
        .sortWithinPartitions(sort_cols)
        .select(
            "conv_id",
            "part",
            "role",
            "text",
            F.xxhash64("conv_id", "part").alias("part_key"),
            F.col("role").isin(list(trained_roles)).alias("trained"),
        )
        .mapInArrow(
            format_batches,
            f"{_id_column_ddl(turns)}, part struct<section: long, piece: long>, text string,"
            " loss_spans array<struct<start: long, end: long>>",
        )
    )


def audit_conversations(
    formatted: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Parse formatted conversations and compute checksums of their turns and loss span text.

    ``turns_sha256`` covers each turn's role and text, each followed by a line feed. Hashing is
    sequential, so all parts of a conversation are streamed through one task, one at a time.
    """

    def summarize(parts: Iterator[dict]) -> dict:
        turns_hash = hashlib.sha256()
        loss_hash = hashlib.sha256()
        n_turns = loss_chars = formatted_chars = 0
        for part in parts:
            text, turns = part["text"], template.parse(part["text"])
            loss_text = "".join(
                unescape(text[s["start"] : s["end"]]) for s in part["loss_spans"]
            )
            turns_hash.update(
                "".join(f"{role}\n{content}\n" for role, content in turns).encode()
            )
            loss_hash.update(loss_text.encode())
            n_turns += len(turns)
            loss_chars += len(loss_text)
            formatted_chars += len(text)
        return {
            "n_turns": n_turns,
            "turns_sha256": turns_hash.hexdigest(),
            "loss_chars": loss_chars,
            "loss_sha256": loss_hash.hexdigest(),
            "formatted_chars": formatted_chars,
        }

    def audit_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = (
            batch[rows] for batch in batches for rows in slice_column(batch["text"])
        )
        parts = (part for chunk in chunks for part in chunk.to_pylist())
        conversations = groupby(parts, lambda part: part["conv_id"])
        reports = (
            {"conv_id": conv_id, **summarize(group)} for conv_id, group in conversations
        )
        while rows := list(islice(reports, _REPORT_ROWS)):
            yield pa.RecordBatch.from_pylist(rows, arrow_schema)

    schema = StructType.fromDDL(
        f"{_id_column_ddl(formatted)}, n_turns long, turns_sha256 string, loss_chars long,"
        " loss_sha256 string, formatted_chars long"
    )
    arrow_schema = to_arrow_schema(schema)
    sorted_df = formatted.repartition("conv_id").sortWithinPartitions("conv_id", "part")
    return sorted_df.mapInArrow(audit_batches, schema)


def _id_column_ddl(df: DataFrame) -> str:
    return f"conv_id {df.schema['conv_id'].dataType.simpleString()}"
