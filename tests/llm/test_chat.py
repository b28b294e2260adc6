"""Tests for chat formatting. All conversations are synthetic."""

import random
from collections import defaultdict

import pytest

from deckwright.errors import ConfigurationError
from deckwright.llm.chat import ChatTemplate, format_conversations
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    create_df,
    ranges,
    add_conflicting_columns,
)


def test_formats_conversation_with_expected_text_and_loss_spans(spark):
    turns = [(1, 2, "assistant", "é😀</s>"), (1, 1, "user", "a\\b")]
    (row,) = format_conversations(create_df(spark, turns, "conversations")).collect()
    assert (
        row.text == r"<s>[INST]user[/INST]a\\b</s><s>[INST]assistant[/INST]é😀<\/s></s>"
    )
    assert (row.part, row.n_turns, ranges(row.loss_spans)) == (0, 2, ((53, 60),))


@pytest.mark.parametrize("part_bytes", [200, 1 << 30])
def test_round_trip_preserves_adversarial_turns_and_loss_mask(spark, part_bytes):
    rng, template = random.Random(1), ChatTemplate()
    fragments = [*template.controls, "\\", "<", "/s>", "[", "INST]", "\n", "😀", "ok"]
    texts = ["".join(rng.choices(fragments, k=6)) for _ in range(300)] + [
        *EDGE_CASE_TEXTS,
        "é\\" * 600_000,
    ]
    conv_ids = [None, 1, 1, 1, 2, 3]
    turn_numbers = [None, *range(30)]
    roles = ["user", "assistant", "assistant", None, "[/INST]"]
    turns = [
        (rng.choice(conv_ids), rng.choice(turn_numbers), rng.choice(roles), text)
        for text in texts
    ]
    turns += [*turns[:20], (4, 0, "user", "short")]

    expected = defaultdict(list)
    for conv_id, turn, role, text in turns:
        expected[conv_id].append((turn is None, turn or 0, role or "", text or ""))
    df = add_conflicting_columns(create_df(spark, turns, "conversations"))
    parts = format_conversations(df, part_bytes=part_bytes).orderBy("part").collect()
    assert (
        len(parts) == 5
        if part_bytes > 200
        else max(part.n_turns for part in parts) < 20
    )
    for conv_id, expected_turns in expected.items():
        expected_turns = [turn[2:] for turn in sorted(expected_turns)]
        conv_parts = [part for part in parts if part.conv_id == conv_id]
        full_text = "".join(part.text for part in conv_parts)
        assert list(template.read(full_text)) == expected_turns
        assert all(
            full_text.count(control) == len(expected_turns)
            for control in template.controls
        )
        loss_texts = [
            template.unescaped(part.text[start:end])
            for part in conv_parts
            for start, end in part.loss_spans
        ]
        assert loss_texts == [
            text for role, text in expected_turns if role == "assistant"
        ]


def test_empty_input_returns_no_rows(spark):
    assert format_conversations(create_df(spark, [], "conversations")).collect() == []


@pytest.mark.parametrize(
    "change", [{"closing": "##"}, {"separator": ":"}, {"escape": "<"}]
)
def test_rejects_ambiguous_template(change):
    with pytest.raises(ConfigurationError):
        ChatTemplate(**change)
