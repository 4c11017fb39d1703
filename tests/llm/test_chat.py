"""Tests for chat formatting. All conversations are synthetic."""

import re
from itertools import product

import pytest

from ordermill.llm.chat import ChatTemplate, validate_conversations, format_turns
from tests.llm.corpus import with_colliding_columns
from tests.support import make_df, rows_of

TURNS_DDL = "conv_id BIGINT, turn BIGINT, role STRING, text STRING"
HEADER_TEMPLATE = ChatTemplate(
    "<|head|>", "<|body|>\n\n", "<|end|>", reserved=("[EOS]",), train_on_closing=True
)


def collect_segments(formatted):
    rows = formatted.orderBy("conv_id", "position").collect()
    return [tuple(segment) for row in rows for segment in row.segments]


def test_loss_mask_covers_only_assistant_text_and_optional_closing_marker(spark):
    turns = make_df(
        spark, TURNS_DDL, [(1, 7, "assistant", "hello"), (1, 3, "user", "hi")]
    )
    assert collect_segments(format_turns(turns)) == [
        ("<turn>user<text>\n", False),
        ("hi", False),
        ("</turn>\n", False),
        ("<turn>assistant<text>\n", False),
        ("hello", True),
        ("</turn>\n", False),
    ]
    loss_texts = [
        text
        for text, loss in collect_segments(format_turns(turns, HEADER_TEMPLATE))
        if loss
    ]
    assert loss_texts == ["hello", "<|end|>"]


@pytest.mark.parametrize("template", [ChatTemplate(), HEADER_TEMPLATE])
def test_escaping_prevents_turn_injection(spark, dice, template):
    halves = [half for text in template.controls for half in (text[:2], text[2:])]
    fragments = [
        *template.controls,
        *halves,
        template.closing,
        "\\",
        "\n",
        "<",
        "$0",
        "😀",
    ]
    messages = [
        tuple("".join(dice.choices(fragments, k=n % 7)) for _ in "ab")
        for n in range(500)
    ]
    turns = make_df(
        spark, TURNS_DDL, [(1, n, *turn) for n, turn in enumerate(messages)]
    )
    text = "".join(text for text, _ in collect_segments(format_turns(turns, template)))
    assert [text.count(control) for control in template.controls][:3] == [
        len(messages)
    ] * 3
    assert not any(control in text for control in template.reserved)
    assert (
        list(template.read_turns(text[n : n + 11] for n in range(0, len(text), 11)))
        == messages
    )


@pytest.mark.parametrize("turns_per_block", [1, 2, 1_000])
def test_role_state_machine_matches_reference_regex(spark, turns_per_block):
    roles = {"s": "system", "u": "user", "a": "assistant", "t": "tool", "x": None}
    sequences = [
        "".join(seq) for length in range(1, 6) for seq in product(roles, repeat=length)
    ]
    rows = [
        (c, n, roles[r], "")
        for c, seq in enumerate(sequences)
        for n, r in enumerate(seq)
    ]
    formatted = format_turns(
        make_df(spark, TURNS_DDL, rows), turns_per_block=turns_per_block
    )

    def validate_with_regex(seq):
        def is_accepted(role_codes):
            return bool(re.fullmatch("s?ua(ua|t+a)*", role_codes))

        prefixes = (seq[: n + 1] for n in range(len(seq)))
        viable = [
            any(is_accepted(p + suffix) for suffix in ("", "a", "ua")) for p in prefixes
        ]
        return len(seq), None if all(viable) else viable.index(False), is_accepted(seq)

    expected = [
        (conv_id, *validate_with_regex(seq)) for conv_id, seq in enumerate(sequences)
    ]
    assert rows_of(validate_conversations(formatted)) == expected


@pytest.mark.parametrize("broadcast_limit", [0, 2**20])
def test_handles_nulls_ties_duplicates_and_long_texts(spark, broadcast_limit):
    sorted_rows = [
        (None, -5, None, None),
        (None, 2, "assistant", "z"),
        (None, 2, "user", "a"),
        (None, 2, "user", "a"),
        (None, 2, "user", "b" * 1_000_000),
        (None, 2**63 - 1, "user", ""),
        (None, None, "assistant", "last"),
    ]
    turns = with_colliding_columns(
        make_df(spark, TURNS_DDL, sorted_rows[::-1]), "position", "segments", "previous"
    )
    formatted = format_turns(turns, broadcast_limit=broadcast_limit)
    assert rows_of(formatted, "conv_id", "position") == [(None, n) for n in range(7)]
    parsed_turns = ChatTemplate().read_turns(
        text for text, _ in collect_segments(formatted)
    )
    assert list(parsed_turns) == [
        (role or "", text or "") for *_, role, text in sorted_rows
    ]


def test_input_partitioned_by_conversation_is_not_reshuffled(spark, capsys):
    turns = make_df(spark, TURNS_DDL, [(n % 3, n, "user", "hi") for n in range(30)])
    format_turns(turns.repartition("conv_id"), turns_per_block=10).explain()
    assert capsys.readouterr().out.count("Exchange hashpartitioning") == 1


def test_empty_input_returns_no_conversations(spark):
    assert (
        validate_conversations(format_turns(make_df(spark, TURNS_DDL, []))).collect()
        == []
    )


@pytest.mark.parametrize("closing", ["\n", ">", "###", "<\\>"])
def test_rejects_ambiguous_control_strings(closing):
    with pytest.raises(ValueError, match="Control string"):
        ChatTemplate(closing=closing)


@pytest.mark.parametrize("text", ["<turn>user<text>\ncut off", "stray</turn>\n"])
def test_read_turns_rejects_malformed_text(text):
    with pytest.raises(ValueError, match="The text"):
        list(ChatTemplate().read_turns([text]))
