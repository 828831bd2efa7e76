"""Tests for formatting and parsing conversations. All turns are synthetic."""

from __future__ import annotations

import random
import re

from gridload.llm import chat, queries
from gridload.session import create_local_df
from tests.llm.brute_force import sha256_hex
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    generate_prose,
    with_conflicting_columns,
)
from tests.plans import get_physical_plan


def turns(spark, rows):
    return create_local_df(
        spark, rows, "conv_id long, turn long, role string, text string"
    ).repartition(3)


def test_consecutive_turns_with_same_role_share_a_block(spark):
    messages = [
        ("system", "S"),
        ("user", "a"),
        ("user", "</s>"),
        ("assistant", "é😀"),
        ("assistant", "d"),
        ("tool", "42"),
    ]
    formatted_df = chat.format_conversations(
        turns(
            spark, [(1, turn, *message) for turn, message in enumerate(messages)][::-1]
        )
    )
    (row,) = formatted_df.collect()
    assert (
        row.text
        == r"<s>[SYS]S[/SYS][INST]a[MORE]<\/s>[/INST][REPLY]é😀[MORE]d</s>[ROLE]tool[TEXT]42[/ROLE]"
    )
    assert [row.text[start : start + length] for start, length in row.loss_spans] == [
        "é😀",
        "d",
    ]
    assert not re.search("Python|Pandas|Arrow", get_physical_plan(formatted_df))


def test_adversarial_texts_and_roles_round_trip(spark):
    rng = random.Random(1)
    fragments = [
        *chat.MARKERS,
        *"<[\\/$\n]>",
        "s>",
        "INST]",
        "\\/s>",
        "$1",
        *filter(None, EDGE_CASE_TEXTS[:-1]),
    ]

    def generate_adversarial_text() -> str:
        return "".join(rng.choices(fragments, k=rng.randrange(7)))

    conversations = {
        conv_id: [
            (
                rng.choice(
                    ["user", "assistant", "assistant", generate_adversarial_text()]
                ),
                generate_adversarial_text(),
            )
            for _ in range(1 + conv_id % 7)
        ]
        for conv_id in range(300)
    }
    rows = [
        (conv_id, turn, *message)
        for conv_id, messages in conversations.items()
        for turn, message in enumerate(messages)
    ]
    parsed = collect_by_id(
        chat.parse_conversations(chat.format_conversations(turns(spark, rows))),
        "conv_id",
        "turns",
        "loss_text",
    )
    assert parsed == {
        conv_id: (
            messages,
            "".join(text for role, text in messages if role == "assistant"),
        )
        for conv_id, messages in conversations.items()
    }


def test_nulls_ties_and_duplicate_rows_are_ordered_deterministically(spark):
    rows = [
        (1, None, "user", "last"),
        *((1, 0, "user", text) for text in "baa"),
        (1, 1, None, None),
    ]
    rows.append((None, 0, "user", "c"))
    parsed_df = chat.parse_conversations(
        chat.format_conversations(
            with_conflicting_columns(turns(spark, rows), "part", "turns", "blocks")
        )
    )
    assert collect_by_id(parsed_df, "conv_id", "turns") == {
        1: [("user", "a"), ("user", "a"), ("user", "b"), ("", ""), ("user", "last")],
        None: [("user", "c")],
    }


def test_oversized_conversation_is_split_into_parts_with_a_single_digest(spark):
    conversations = {
        1: [
            (("user", "assistant")[turn % 2], f"turn {turn}")
            for turn in range(2 * chat.TURNS_PER_PART + 1)
        ],
        2: [("assistant", generate_prose(1, 100_000))],
    }
    turns_df = turns(
        spark,
        [
            (conv_id, turn, *message)
            for conv_id, messages in conversations.items()
            for turn, message in enumerate(messages)
        ],
    )
    assert chat.format_conversations(turns_df).count() == 4
    digests = collect_by_id(
        queries.compute_conversation_digests(turns_df).drop("formatted_chars")
    )
    for conv_id, messages in conversations.items():
        loss_text = "".join(text for role, text in messages if role == "assistant")
        transcript = "".join(f"{role}\n{text}\n" for role, text in messages)
        assert digests[conv_id] == (
            len(messages),
            sha256_hex(transcript),
            len(loss_text),
            sha256_hex(loss_text),
        )


def test_parts_preserve_turn_order_with_sparse_tied_or_null_turn_numbers(spark):
    turn_numbers_by_conv = {1: [-5_000, 0, 10**12], 2: [7] * 10, None: [None] * 9}
    rows = [
        (conv_id, turn, "user", str(index // 3))
        for conv_id, turn_numbers in turn_numbers_by_conv.items()
        for index, turn in enumerate(turn_numbers)
    ]
    parsed_rows = chat.parse_conversations(
        chat.format_conversations(turns(spark, rows), turns_per_part=4)
    ).collect()
    assert {
        (row.conv_id, row.part, row.n_parts): "".join(turn.text for turn in row.turns)
        for row in parsed_rows
    } == {
        (1, 0, 1): "000",
        **{(2, part, 3): texts for part, texts in enumerate(["0001", "1122", "23"])},
        **{(None, part, 3): texts for part, texts in enumerate(["0001", "1122", "2"])},
    }


def test_short_conversation_digests_use_no_python_udfs(spark):
    digests_df = queries.compute_conversation_digests(
        turns(spark, [(1, 0, "user", "a"), (1, 10**9, "assistant", "b")])
    )
    assert not re.search("Python|Pandas|Arrow", get_physical_plan(digests_df))
    assert collect_by_id(digests_df, "conv_id", "n_turns") == {1: 2}


def test_empty_input_returns_no_conversations(spark):
    assert queries.compute_conversation_digests(turns(spark, [])).collect() == []
