"""Tests for turn order validation and round-tripping in chat formatting, using synthetic chats."""

import dataclasses
import hashlib
import itertools
import random
import re

import pytest

from factorloom.llm.chat import STANDARD_TEMPLATE, format_conversations, format_turns
from factorloom.llm.queries import chat_round_trip
from tests.llm.corpus import with_edge_case_columns
from tests.support import make_df, physical_plan

TURNS_SCHEMA = "conv_id long, turn long, role string, text string"
ROLES = {"s": "system", "u": "user", "a": "assistant", "t": "tool", "x": "narrator"}
TAGGED_TEMPLATE = dataclasses.replace(
    STANDARD_TEMPLATE, begin="<|start|>", separator="\n", end="<|end|>", escape="~"
)


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


def test_segments_and_loss_mask(spark):
    turns_df = make_df(
        spark,
        TURNS_SCHEMA,
        [(1, 1, "assistant", "a\\b</turn>"), (1, 0, "user", "### Hi")],
    )
    row = format_conversations(turns_df).first()
    assert row.text == "### User: \\1Hi</turn>\n### Assistant: a\\0b\\2</turn>\n"
    assert [segment.text for segment in row.segments if segment.loss] == ["a\\0b\\2"]
    row = format_conversations(
        turns_df, dataclasses.replace(TAGGED_TEMPLATE, loss_on_end=True)
    ).first()
    assert [text for text, loss in row.segments if loss] == ["a\\b</turn>", "<|end|>\n"]


def test_state_machine_accepts_exactly_the_valid_role_orders(spark):
    orders = [
        "".join(o) for n in range(1, 6) for o in itertools.product(ROLES, repeat=n)
    ]
    rows = [
        (i, t, ROLES[r], "")
        for i, order in enumerate(orders)
        for t, r in enumerate(order)
    ]
    actual = format_conversations(make_df(spark, TURNS_SCHEMA, rows)).collect()
    accepted = {
        orders[row.conv_id]
        for row in actual
        if row.first_error is None and row.is_closed
    }
    assert accepted == {
        order for order in orders if re.fullmatch("s?(ua(t+a)*)+", order)
    }
    assert {orders[row.conv_id]: row.first_error for row in actual}["uaauu"] == 3


@pytest.mark.parametrize("template", [STANDARD_TEMPLATE, TAGGED_TEMPLATE])
def test_adversarial_texts_nulls_and_ties_round_trip(spark, either_route, template):
    rng = random.Random(2)
    parts = [*"\\~012#\n é🙂", "### ", "</turn>", "</turn", ": ", "Assistant"]
    parts += ["<|end|>", "<|start|>"]
    texts = [
        None,
        *("".join(rng.choices(parts, k=rng.randrange(9))) for _ in range(200)),
    ]
    roles = ["user", "assistant", "assistant", None, "Assistant", "a: b\n</turn>"]
    keys = [
        (rng.choice([None, *range(20)]), rng.choice([None, *range(9)])) for _ in texts
    ]
    rows = [(*key, rng.choice(roles), text) for key, text in zip(keys, texts)]
    rows += [*rows[:5], (30, 0, "assistant", "</turn>\\" * 200_000)]

    turns_df = with_edge_case_columns(
        make_df(spark, TURNS_SCHEMA, rows), "position", "segments"
    ).repartition(3)
    actual = chat_round_trip(turns_df, template).collect()
    assert len(actual) == len({row[0] for row in rows})
    for result in actual:
        conv_turns = [
            (t is None, t, r or "", x or "")
            for c, t, r, x in rows
            if c == result.conv_id
        ]
        loss_text = "".join(
            text for *_, role, text in sorted(conv_turns) if role == "assistant"
        )
        transcript = "".join(
            f"{role}\n{text}\n" for *_, role, text in sorted(conv_turns)
        )
        assert result[1:5] == (
            len(conv_turns),
            sha256(transcript),
            len(loss_text),
            sha256(loss_text),
        )


def test_long_conversation_is_paginated(spark, either_route):
    rows = [(1, t, ["user", "assistant"][t % 2], str(t)) for t in range(50)]
    pages = (
        format_conversations(make_df(spark, TURNS_SCHEMA, rows), page_turns=8)
        .sort("page")
        .collect()
    )
    unpaginated = format_conversations(
        make_df(spark, TURNS_SCHEMA, rows), page_turns=None
    ).first()
    assert len(pages) == 7 and "".join(page.text for page in pages) == unpaginated.text
    assert all(page.first_error is None for page in pages)


@pytest.mark.parametrize(
    "change", [{"escape": "#"}, {"end": "||"}, {"separator": "s"}, {"begin": ""}]
)
def test_rejects_ambiguous_templates(change):
    with pytest.raises(ValueError):
        dataclasses.replace(STANDARD_TEMPLATE, **change)


def test_plan_has_one_shuffle_and_no_python_udfs(spark, data_root):
    turns_df = spark.read.parquet(f"{data_root}/sf0.001/conversations.parquet")
    plan = physical_plan(chat_round_trip(turns_df))
    assert plan.count("Exchange") == 1 and not re.search("Python|Arrow|Pandas", plan)


def test_empty_input(spark):
    assert format_turns(make_df(spark, TURNS_SCHEMA, [])).collect() == []
    assert chat_round_trip(make_df(spark, TURNS_SCHEMA, [])).collect() == []
