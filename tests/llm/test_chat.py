"""Tests for chat formatting. All turns, including those with injected delimiters, are synthetic."""

import hashlib
import random

import pytest

from hourlake.llm.chat import (
    digest_conversations,
    format_conversations,
    parse_turns,
    unescape,
)
from tests.llm.corpus import table, with_clashing_columns

EDGE_CASE_FRAGMENTS = [
    "<|im_start|>",
    "<|im_end|>\n",
    "<",
    "|",
    "\\",
    "<\\|",
    "\n",
    "%0A",
    "é\U0001f600",
    "ok",
]


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def test_applies_chat_template_and_loss_mask(spark):
    turns_df = table(
        spark, "conversations", [(7, 1, "assistant", "<|é"), (7, 0, "user", "hi")]
    )

    (row,) = format_conversations(with_clashing_columns(turns_df)).collect()

    assert (
        row.text
        == "<|im_start|>user\nhi<|im_end|>\n<|im_start|>assistant\n<\\|é<|im_end|>\n"
    )
    assert [row.text[start:end] for start, end in row.loss_spans] == ["<\\|é"]
    assert (row.conv_id, row.part, row.is_split) == (7, 0, False)


@pytest.mark.parametrize("part_bytes", [10**7, 300])
def test_arbitrary_roles_and_content_round_trip(spark, part_bytes):
    rng = random.Random(4)

    def random_text() -> str:
        return "".join(rng.choices(EDGE_CASE_FRAGMENTS, k=rng.randint(0, 6)))

    conversations = {
        conv_id: [
            (rng.choice(["user", "assistant", random_text()]), random_text())
            for _ in range(num_turns)
        ]
        for conv_id, num_turns in [
            (None, 30),
            (0, 500),
            *((n, n % 4 + 1) for n in range(1, 80)),
        ]
    }
    conversations[80] = [("assistant", "x" * 3_000_000), ("user", "")]
    rows = [
        (conv_id, i * 1000, *turn)
        for conv_id in conversations
        for i, turn in enumerate(conversations[conv_id])
    ]
    turns_df = table(spark, "conversations", rng.sample(rows, len(rows)))

    formatted_df = format_conversations(turns_df, part_bytes=part_bytes)

    parts = formatted_df.orderBy("part").collect()
    digests = {row.conv_id: row for row in digest_conversations(formatted_df).collect()}
    assert digests.keys() == conversations.keys()
    for conv_id, expected in conversations.items():
        conv_parts = [part for part in parts if part.conv_id == conv_id]
        assistant_texts = [content for role, content in expected if role == "assistant"]
        assert parse_turns("".join(part.text for part in conv_parts)) == expected
        assert [
            unescape(p.text[start:end])
            for p in conv_parts
            for start, end in p.loss_spans
        ] == assistant_texts
        assert digests[conv_id][1:] == (
            len(expected),
            sha256("".join(f"{role}\n{content}\n" for role, content in expected)),
            len("".join(assistant_texts)),
            sha256("".join(assistant_texts)),
            sum(len(part.text) for part in conv_parts),
        )
    assert max(len(part.text) for part in parts if part.conv_id == 0) < 2 * part_bytes


@pytest.mark.parametrize("part_bytes", [1000, 1])
def test_orders_nulls_ties_and_duplicates_deterministically(spark, part_bytes):
    rows = [
        (1, None, "a", "last"),
        (1, 0, "b", "y"),
        (1, 0, "b", "x"),
        (1, 0, None, None),
    ] * 2

    parts_df = format_conversations(
        table(spark, "conversations", rows), part_bytes=part_bytes
    )

    turns = parse_turns(
        "".join(part.text for part in parts_df.orderBy("part").collect())
    )
    assert (
        turns[::2] == turns[1::2] == [("", ""), ("b", "x"), ("b", "y"), ("a", "last")]
    )


def test_empty_input_returns_no_conversations(spark):
    assert digest_conversations(
        format_conversations(table(spark, "conversations", []))
    ).isEmpty()
