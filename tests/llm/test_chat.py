"""Tests for reconstructing and formatting conversations from event logs. All chat turns are synthetic."""

import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from candlemill.llm.chat import ChatTemplate, Message, format_conversations

TEMPLATE = ChatTemplate()
EVENTS = "conv_id long, turn long, seq long, action string, role string, text string"
ADVERSARIAL_TEXTS = st.lists(
    st.sampled_from([*TEMPLATE.controls, *"\\<>[]/s\n😀", "INST"]), max_size=12
).map("".join)


def collect_conversations(spark, events: list[tuple], **options) -> dict:
    events_df = spark.createDataFrame(events, EVENTS).selectExpr(
        "*", "'x' AS part", "'y' AS loss_spans"
    )
    parts = format_conversations(events_df, **options).collect()
    conversations = {}
    for part in sorted(parts, key=lambda row: (row.part is None, row.part)):
        conversations.setdefault(part.conv_id, []).extend(TEMPLATE.parse(part.text))
    return conversations


@settings(database=None, deadline=None)
@given(
    st.lists(
        st.builds(Message, st.just("assistant") | ADVERSARIAL_TEXTS, ADVERSARIAL_TEXTS),
        max_size=4,
    )
)
def test_template_round_trips_and_loss_spans_cover_only_assistant_text(messages):
    text, loss_spans = TEMPLATE.render(messages)
    assert TEMPLATE.parse(text) == messages
    assert [text.count(token) for token in TEMPLATE.controls] == [len(messages)] * 3 + [
        0,
        0,
    ]
    assistant_texts = [
        message.text for message in messages if message.role == "assistant"
    ]
    assert [
        TEMPLATE.unescape(text[start:end]) for start, end in loss_spans
    ] == assistant_texts


def test_rejects_template_with_forgeable_control_tokens():
    with pytest.raises(ValueError):
        ChatTemplate(turn_end="<<end>>")


def test_applies_deltas_edits_regenerations_and_deletions_regardless_of_arrival_order(
    spark,
):
    ordered_events = [
        (0, "message", "user", "Hlelo"),
        (1, "message", "assistant", ""),
        (1, "delta", None, "Par"),
        (0, "edit", None, "Hello"),
        (1, "delta", None, "don?"),
        (1, "regenerate", None, None),
        (1, "delta", None, "Hi"),
        (1, "delta", None, " there"),
        (2, "message", "user", "Never mind"),
        (2, "delete", None, None),
        (3, "typing", "user", "ignored"),
    ]
    events = [
        (7, turn, seq, *rest) for seq, (turn, *rest) in enumerate(ordered_events)
    ] * 2
    random.Random(0).shuffle(events)
    assert collect_conversations(spark, events) == {
        7: [("user", "Hello"), ("assistant", "Hi there")]
    }


def test_handles_nulls_ties_and_long_texts(spark):
    long_text = "</s>\\" * 200_000
    events = [
        (1, None, 0, "message", "user", "last"),
        (1, 0, 0, "message", None, None),
        (1, 1, 5, "message", "user", "b"),
        (1, 1, 5, "message", "user", "a"),
        (1, 1, None, "delta", None, "!"),
        (None, 0, 0, "delta", "assistant", long_text),
        (2, 0, 0, None, "user", "no action"),
    ]
    assert collect_conversations(spark, events) == {
        1: [("", ""), ("user", "a"), ("user", "b!"), ("user", "last")],
        None: [("assistant", long_text)],
        2: [],
    }
    assert collect_conversations(spark, []) == {}


def test_splits_long_conversation_into_parts(spark):
    events = [(1, turn, turn, "message", "user", str(turn)) for turn in range(1000)]
    assert (
        format_conversations(
            spark.createDataFrame(events, EVENTS), turns_per_part=10
        ).count()
        == 100
    )
    assert collect_conversations(spark, events, turns_per_part=10) == {
        1: [("user", str(turn)) for turn in range(1000)]
    }
