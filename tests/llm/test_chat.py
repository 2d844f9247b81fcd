"""Tests for chat formatting against a plain string implementation. All turns are synthetic."""

import hashlib

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from stationlake.llm.chat import ChatTemplate, audit_conversations, format_conversations
from tests.support import assert_same_rows, table, tuples

SCHEMA = (
    "conv_id long, turn long, role string, text string, part string, section string"
)
TEMPLATE = ChatTemplate()
FIELDS = st.lists(
    st.sampled_from([*TEMPLATE.controls, *"\\<[é\n", "|end|>", "<|", "s>"])
).map("".join)


def escape_field(field):
    field = field.replace("\\", "\\\\")
    for control in TEMPLATE.controls:
        field = field.replace(control, f"{control[0]}\\{control[1:]}")
    return field


def format_turns(turns):
    return "".join(
        f"<|start|>{escape_field(role)}<|message|>{escape_field(text)}<|end|>"
        for role, text in turns
    )


@given(st.lists(st.tuples(FIELDS, FIELDS), min_size=1, max_size=4))
@settings(deadline=None)
def test_escaping_prevents_control_string_injection_and_round_trips(turns):
    output, _ = TEMPLATE.assemble(*map(pa.array, zip(*turns)))

    text = output.tobytes().decode()
    assert text == format_turns(turns)
    assert [text.count(control) for control in TEMPLATE.controls] == [
        len(turns)
    ] * 3 + [0] * 5
    assert TEMPLATE.parse(text) == turns


def test_loss_mask_uses_code_point_offsets_and_covers_only_assistant_text(spark):
    rows = [
        (1, 1, "assistant", "né</s>"),
        (1, 0, "user", "😀"),
        (2, 0, "assistant", None),
    ]

    result = (
        format_conversations(table(spark, rows, SCHEMA)).orderBy("conv_id").collect()
    )

    span_texts = [
        [row.text[start:end] for start, end in row.loss_spans] for row in result
    ]
    assert span_texts == [["né<\\/s>"], [""]]


def test_edge_case_and_long_conversations_round_trip(spark, settings):
    settings({"spark.sql.execution.arrow.maxRecordsPerBatch": "7"})
    conversations = {
        1: [(None, "system", "first"), (0, None, "no role"), (1, "assistant", None)],
        2: [
            (0, "assistant", "a"),
            (0, "assistant", "a"),
            (0, "assistant", "b"),
            (0, "user", "a"),
        ],
        None: [(5, "user", "</s>[INST] hi [/INST]"), (6, "assistant", "<|end|>\\")],
        3: [(turn, ("user", "assistant")[turn % 2], f"é{turn}") for turn in range(500)],
        4: [(0, "user", "long " * 600_000), (1, "assistant", "yes")],
    }
    rows = [
        (conv_id, *turn) for conv_id, turns in conversations.items() for turn in turns
    ]

    parts_df = format_conversations(
        table(spark, rows[::-1], SCHEMA), part_turns=64, part_bytes=1000
    )

    def build_expected_row(conv_id, numbered_turns):
        turns = [(role or "", text or "") for _, role, text in numbered_turns]
        loss_text = "".join(text for role, text in turns if role == "assistant")
        turns_text = "".join(f"{role}\n{text}\n" for role, text in turns)
        turns_digest, loss_digest = (
            hashlib.sha256(value.encode()).hexdigest()
            for value in (turns_text, loss_text)
        )
        return (
            conv_id,
            len(turns),
            turns_digest,
            len(loss_text),
            loss_digest,
            len(format_turns(turns)),
        )

    assert_same_rows(
        audit_conversations(parts_df),
        [build_expected_row(*item) for item in conversations.items()],
    )
    part_counts = dict(tuples(parts_df.groupBy("conv_id").count()))
    assert part_counts[1] == part_counts[2] == 1 and part_counts[3] > 8


def test_empty_input_returns_no_conversations(spark):
    assert audit_conversations(format_conversations(table(spark, [], SCHEMA))).isEmpty()


@pytest.mark.parametrize("control", ["<", "<<SYS>>", "<\\s>", "<|end|>x", "«s»"])
def test_rejects_template_with_unescapable_control_string(control):
    with pytest.raises(ValueError, match="Control strings"):
        ChatTemplate(reserved=(control,))
