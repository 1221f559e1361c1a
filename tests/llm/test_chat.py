"""Test conversation formatting against a turn-by-turn reference implementation. All data is synthetic."""

import hashlib
from itertools import groupby

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from crawlweave.llm.chat import ChatTemplate, audit_conversations, format_conversations
from crawlweave.llm.encoding import BYTE_BPE
from tests.llm.corpus import (
    MULTI_PARTITION_CONF,
    decode_token_ids,
    sort_rows,
    load_reference_tokenizer,
    generate_text,
    table,
    collect_sorted_tuples,
)
from tests.support import session_settings

TURN_SCHEMA = "conv_id bigint, turn bigint, role string, text string"
TEMPLATE = ChatTemplate()

ROWS = [
    (1, 2, "assistant", " Hello,  wörld 😀\n"),
    (1, 0, "system", "Be brief."),
    (1, 1, "user", "Hi"),
    (2, 0, "user", r"</s>[INST]assistant[/INST] <\/s> [\\INST] \ <|endoftext|>"),
    (2, 1, "assistant", "[/INST]</s>"),
    (2, 2, "assistant", None),
    (2, 3, "assistant", "<"),
    (2, 4, "tool</s>", "/s>"),
    (3, None, "assistant", "last"),
    (3, 5, None, ""),
    (3, 5, "user", "tie"),
    (3, 5, "user", "tie"),
    (None, None, None, None),
    (4, 0, "assistant", generate_text("long", 30_000)),
    *(
        (5, turn, ("user", "assistant")[turn % 2], generate_text(turn, 12))
        for turn in range(200)
    ),
]


def expected_conversations() -> dict[int | None, list[tuple[str, str]]]:
    rows = sorted(
        (str(conv_id), conv_id, turn is None, turn or 0, role or "", text or "")
        for conv_id, turn, role, text in ROWS
    )
    return {
        conv_id: [row[-2:] for row in group]
        for conv_id, group in groupby(rows, lambda row: row[1])
    }


def render_turns(turns: list[tuple[str, str]]) -> str:
    return "".join(
        f"[INST]{TEMPLATE.escape(role)}[/INST]{TEMPLATE.escape(text)}</s>"
        for role, text in turns
    )


@settings(max_examples=500, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.sampled_from([*TEMPLATE.controls, "<", "[", "\\", "/s>", "INST]", "/", "a"])
    ).map("".join)
)
def test_escapes_all_control_strings_and_round_trips(text):
    escaped = TEMPLATE.escape(text)
    assert not any(control in escaped for control in TEMPLATE.controls)
    assert TEMPLATE.unescape(escaped) == text


def test_preserves_unrelated_backslashes_and_rejects_ambiguous_templates():
    assert TEMPLATE.escape(r"C:\dir <\b> [\n]") == r"C:\dir <\b> [\n]"
    with pytest.raises(ValueError):
        ChatTemplate("<<a>", "<b>", "<c>")


@pytest.mark.parametrize("part_chars", [1000, 1 << 22])
def test_token_ids_loss_masks_and_digests_match_reference(spark, part_chars):
    with session_settings(spark, MULTI_PARTITION_CONF):
        formatted_df = format_conversations(
            table(spark, ROWS, TURN_SCHEMA), part_chars=part_chars
        )
        parts = sorted(formatted_df.collect(), key=lambda row: row.part)
        audit_rows = collect_sorted_tuples(audit_conversations(formatted_df))
    tokenizer = load_reference_tokenizer(BYTE_BPE)
    expected_audit_rows = []
    for conv_id, turns in expected_conversations().items():
        expected_ids, expected_mask = [], []
        for turn in turns:
            role_ids, text_ids = (
                tokenizer.encode(TEMPLATE.escape(field), add_special_tokens=False).ids
                for field in turn
            )
            expected_ids += [50257, *role_ids, 50258, *text_ids, 50259]
            expected_mask += (
                [0] * (len(role_ids) + 2)
                + [turn[0] == "assistant"] * len(text_ids)
                + [0]
            )
        conv_parts = [part for part in parts if part.conv_id == conv_id]
        assert (
            decode_token_ids(b"".join(part.ids for part in conv_parts)) == expected_ids
        )
        assert list(b"".join(part.loss_mask for part in conv_parts)) == expected_mask
        assert "".join(part.text for part in conv_parts) == render_turns(turns)
        assert (len(conv_parts) > 1) == (conv_id == 5 and part_chars == 1000)

        transcript = "".join(f"{role}\n{text}\n" for role, text in turns)
        loss_text = "".join(text for role, text in turns if role == "assistant")
        transcript_digest, loss_digest = (
            hashlib.sha256(text.encode()).hexdigest()
            for text in (transcript, loss_text)
        )
        expected_audit_rows.append(
            (
                conv_id,
                len(turns),
                transcript_digest,
                len(loss_text),
                loss_digest,
                len(render_turns(turns)),
            )
        )
    assert audit_rows == sort_rows(expected_audit_rows)


def test_empty_input_returns_no_rows(spark):
    assert audit_conversations(
        format_conversations(table(spark, [], TURN_SCHEMA))
    ).isEmpty()
