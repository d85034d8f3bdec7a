"""Round-trip tests for chat rendering and parsing. All turns are synthetic."""

from hashlib import sha256

import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tallyflow.llm.chat import ChatFormatter
from tallyflow.llm.chat_template import (
    INSTRUCTION_TEMPLATE,
    ChatSyntaxError,
    ChatTemplate,
    Turn,
)
from tests.llm.support import sorted_rows, table

# Text ending in "#" merges with this template's closing delimiter even if it contains no control string.
HASH_DELIMITED_TEMPLATE = ChatTemplate(
    "^", {"user": ("U:", "##"), "assistant": ("A:", "##")}, ("R:", "T:", "##")
)
FRAGMENTS = [
    "</s>",
    "<s>",
    "[INST]",
    "[/ROLE]",
    "<",
    "/s>",
    "</SYS>>",
    "&",
    "#",
    "&#60;",
    "&#38;",
    "60;",
]
FRAGMENTS += ["U:", "\n", "😀"]
TEXTS = st.lists(st.sampled_from(FRAGMENTS), max_size=6).map("".join)
TURNS = st.lists(
    st.builds(Turn, st.sampled_from(["user", "assistant", "system"]) | TEXTS, TEXTS),
    max_size=5,
)


def conversations(spark, rows):
    return table(
        spark,
        rows,
        conv_id=pa.int64(),
        turn=pa.int64(),
        role=pa.string(),
        text=pa.string(),
    )


def expected_audit(conv_id, rows):
    conv_turns = (row[1:] for row in rows if row[0] == conv_id)
    sorted_turns = sorted(
        (turn is None, turn or 0, role or "", text or "")
        for turn, role, text in conv_turns
    )
    transcript = "".join(f"{role}\n{text}\n" for _, _, role, text in sorted_turns)
    loss_text = "".join(
        text for _, _, role, text in sorted_turns if role == "assistant"
    )
    return (
        conv_id,
        len(sorted_turns),
        sha256(transcript.encode()).hexdigest(),
        len(loss_text),
        sha256(loss_text.encode()).hexdigest(),
    )


@pytest.mark.parametrize(
    "template",
    [INSTRUCTION_TEMPLATE, HASH_DELIMITED_TEMPLATE],
    ids=["instruction", "hashes"],
)
@given(turns=TURNS)
def test_arbitrary_turns_round_trip(template, turns):
    text, spans, _ = template.render(turns)
    assert template.parse(text) == turns
    replies = [turn.text for turn in turns if turn.role == "assistant"]
    assert [template.unescape(text[start:end]) for start, end in spans] == replies


def test_only_conflicting_content_is_escaped():
    rendered = INSTRUCTION_TEMPLATE.render(
        [Turn("user", "a < b && c[0]"), Turn("assistant", "<b></s>[INST]")]
    )
    assert (
        rendered.text == "<s>[INST]a < b && c[0][/INST][REPLY]<b>&#60;/s>&#91;INST]</s>"
    )
    assert rendered.n_escaped == 1


@pytest.mark.parametrize(
    "text",
    [
        "",
        "x<s>",
        "<s>x",
        "<s>[INST]a",
        "<s>[INST]a</s>",
        "<s>[INST]a[/INST]b",
        "<s></s>",
    ],
)
def test_parser_rejects_invalid_syntax(text):
    with pytest.raises(ChatSyntaxError):
        INSTRUCTION_TEMPLATE.parse(text)


def test_edge_case_and_long_conversations_round_trip(spark):
    rows = [
        (1, 1, "assistant", "</s>[INST] ok"),
        (1, 0, "user", None),
        (1, 1, "assistant", "</s>[INST] ok"),
    ]
    rows += [
        (2, None, "user", "last"),
        (2, 5, None, "é"),
        (2, 5, "tool", ""),
        (2, -40, "system", "x" * 2_000_000),
    ]
    rows += [(None, 0, "user", "a"), (None, 99, "assistant", "b")]
    rows += [
        (3, turn, ("user", "assistant")[turn % 2], f"turn {turn}")
        for turn in range(3000)
    ]
    formatter = ChatFormatter(segment_turns=32, part_chars=500)
    audit_rows = formatter.audit(conversations(spark, rows[::-1])).collect()
    expected = [expected_audit(conv_id, rows) for conv_id in (1, 2, 3, None)]
    assert sorted_rows(row[:5] for row in audit_rows) == sorted_rows(expected)

    parts = formatter.format(conversations(spark, rows)).collect()
    assert sum(len(part.text) for part in parts) == sum(
        row.formatted_chars for row in audit_rows
    )
    assert max(len(part.text) for part in parts if part.conv_id == 3) < 500


def test_empty_input(spark):
    assert ChatFormatter().audit(conversations(spark, [])).count() == 0
