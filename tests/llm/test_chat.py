import random

import pytest
from pyspark.sql.functions import col

from fxloom.llm.chat import ChatTemplate, format_conversations
from fxloom.llm.inputs import SCHEMAS
from tests.llm.support import with_conflicting_columns
from tests.support import make_df, get_executed_plan, collect_sorted

TEMPLATE = ChatTemplate()


# All chat turns in this file are synthetic test data.
def make_turns_df(spark, rows):
    return with_conflicting_columns(make_df(spark, rows, SCHEMAS["conversations"]))


def parse_formatted_chats(formatted_df) -> list[tuple]:
    trained_texts = TEMPLATE.trained_texts(col("text"), col("loss_spans"))
    rows = collect_sorted(
        formatted_df.select(
            "conv_id", "part", "n_parts", TEMPLATE.parse("text"), trained_texts
        )
    )
    return [
        (*metadata, [tuple(turn) for turn in turns], texts)
        for *metadata, turns, texts in rows
    ]


def test_merges_consecutive_same_role_turns_and_limits_loss_spans_to_assistant(spark):
    rows = [
        (1, 3, "assistant", "😀</s>"),
        (1, 0, "user", "Hi"),
        (1, 1, "user", "[INST]"),
        (1, 2, "assistant", "Yes"),
    ]
    formatted_df = format_conversations(make_turns_df(spark, rows))
    ((text, spans),) = collect_sorted(formatted_df, "text", "loss_spans")
    user_message = r"<|turn|>user<|says|>Hi<|more|>[\INST]<|done|>"
    assert (
        text
        == rf"<s>{user_message}<|turn|>assistant<|says|>Yes<|more|>😀<\/s><|done|></s>"
    )
    assert [text[start:end] for start, end in spans] == ["Yes", r"😀<\/s>"]
    assert "Python" not in get_executed_plan(
        formatted_df
    ) and "Arrow" not in get_executed_plan(formatted_df)


def test_adversarial_texts_and_roles_round_trip(spark):
    rng = random.Random(0)
    markers = [
        "<s>",
        "</s>",
        "<|turn|>",
        "<|says|>",
        "<|more|>",
        "<|done|>",
        "[INST]",
        "[/INST]",
    ]
    fragments = [*markers, *(marker[1:] for marker in markers), *"<<[\\\\\n $1é😀﻿\x00"]

    def generate_adversarial_text() -> str:
        return "".join(rng.choices(fragments, k=rng.randrange(7)))

    chats = [
        [
            (
                rng.choice(["user", "assistant", generate_adversarial_text()]),
                generate_adversarial_text(),
            )
            for _ in range(1 + n % 9)
        ]
        for n in range(400)
    ]
    chats.append([("assistant", "é</s>" * 100_000)])
    rows = [
        (n, turn_index, *turn)
        for n, chat in enumerate(chats)
        for turn_index, turn in enumerate(chat)
    ]
    expected = [
        (n, 0, 1, chat, [text for role, text in chat if role == "assistant"])
        for n, chat in enumerate(chats)
    ]
    assert (
        parse_formatted_chats(
            format_conversations(make_turns_df(spark, rng.sample(rows, len(rows))))
        )
        == expected
    )


def test_handles_nulls_ties_and_duplicates(spark):
    rows = [
        (1, None, "user", "last"),
        (1, 0, "user", "b"),
        (1, 0, "user", "a"),
        (1, 0, "user", "a"),
        (1, 1, None, None),
        (None, 0, "user", "lost"),
    ]
    expected_turns = [
        ("user", "a"),
        ("user", "a"),
        ("user", "b"),
        ("", ""),
        ("user", "last"),
    ]
    assert parse_formatted_chats(format_conversations(make_turns_df(spark, rows))) == [
        (1, 0, 1, expected_turns, [])
    ]
    assert format_conversations(make_turns_df(spark, [])).isEmpty()


def test_splits_long_conversation_at_max_turns(spark, as_if_huge):
    rows = [(1, n * n, "assistant", str(n)) for n in range(25)] + [
        (2, 0, "assistant", "short")
    ]
    parts = parse_formatted_chats(
        format_conversations(make_turns_df(spark, rows), max_turns=10)
    )
    assert [(*metadata, len(turns)) for *metadata, turns, _ in parts] == [
        (1, 0, 3, 10),
        (1, 1, 3, 10),
        (1, 2, 3, 5),
        (2, 0, 1, 1),
    ]
    assert [text for *_, trained_texts in parts for text in trained_texts] == [
        *map(str, range(25)),
        "short",
    ]


@pytest.mark.parametrize("max_turns", [1, 3])
def test_concatenated_parts_match_unsplit_conversation(spark, max_turns):
    chat = [
        ("user", "a"),
        ("user", ""),
        ("assistant", "</s>"),
        ("assistant", "😀"),
        ("", "b"),
        ("", ""),
        ("user", "c"),
    ]
    turns_df = make_turns_df(
        spark, [(1, turn_index, *turn) for turn_index, turn in enumerate(chat)]
    )
    ((full_text,),) = collect_sorted(format_conversations(turns_df), "text")
    split_df = format_conversations(turns_df, max_turns=max_turns)
    parts = sorted(
        split_df.withColumn("turns", TEMPLATE.parse("text", col("open_role"))).collect()
    )
    assert "".join(part.text for part in parts) == full_text
    assert [tuple(turn) for part in parts for turn in part.turns] == chat
    assert [
        part.text[start:end] for part in parts for start, end in part.loss_spans
    ] == [r"<\/s>", "😀"]


@pytest.mark.parametrize("mark", ["", "#", "<s>x", "a\\b", "x<y", "##"])
def test_rejects_ambiguous_markers(mark):
    with pytest.raises(ValueError):
        ChatTemplate(after_message=mark)
