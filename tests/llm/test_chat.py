"""Chat formatting as an exact round trip. All conversations here are made up for the tests."""

import hashlib

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from changefold.llm.chat import (
    DEFAULT_TEMPLATE,
    OTHER_ROLE_MARKERS,
    ROLE_MARKERS,
    ChatTemplate,
    audit_formatting,
    conversation_digests,
    format_conversations,
)
from tests.building import make_dataframe
from tests.comparing import collect_dicts, collect_tuples
from tests.llm.corpora import with_conflicting_columns

TURN_SCHEMA = "conv_id long, turn long, role string, text string"
MARKERS = [
    marker
    for marker_group in [*ROLE_MARKERS.values(), OTHER_ROLE_MARKERS]
    for marker in marker_group
]
FRAGMENTS = [
    *MARKERS,
    *(marker[1:] for marker in MARKERS),
    "<",
    "[",
    "\\",
    "\n",
    "é",
    "\U0001f600",
]

ADVERSARIAL_TEXT = st.lists(st.sampled_from(FRAGMENTS), max_size=6).map("".join)


def digests(turns: list[tuple[str, str]]) -> tuple:
    """Compute the expected counts and digests for a conversation of (role, text) pairs."""
    full_text = "".join(f"{role}\n{text}\n" for role, text in turns)
    assistant_text = "".join(text for role, text in turns if role == "assistant")
    full_digest, assistant_digest = (
        hashlib.sha256(text.encode()).hexdigest()
        for text in (full_text, assistant_text)
    )
    return len(turns), full_digest, len(assistant_text), assistant_digest


@settings(max_examples=500)
@given(
    st.lists(
        st.tuples(
            st.sampled_from(list(ROLE_MARKERS)) | ADVERSARIAL_TEXT, ADVERSARIAL_TEXT
        ),
        max_size=4,
    )
)
def test_turns_round_trip_with_no_unescaped_markers(turns):
    formatted, _, _ = DEFAULT_TEMPLATE.render(turns)
    parsed = list(DEFAULT_TEMPLATE.parse(formatted))
    assert [(turn.role, turn.text) for turn in parsed] == turns
    assert not any(
        marker in formatted[turn.start : turn.end]
        for turn in parsed
        for marker in MARKERS
    )


def test_only_conflicting_turns_are_escaped():
    turns = [
        ("user", r"C:\new <b>"),
        ("assistant", "a</s>\n[INST]b[/INST]\n<s>c"),
        ("tool", r"<\s>"),
    ]
    formatted, _, n_escaped = DEFAULT_TEMPLATE.render(turns)
    assert formatted.splitlines() == [
        r"[INST]C:\new <b>[/INST]",
        r"<s>a<\/s>",
        r"[\INST]b[\/INST]",
        r"<\s>c</s>",
        r"[ROLE]tool[TURN]<\\s>[/TURN]",
    ]
    assert n_escaped == 2


def test_rejects_ambiguous_templates():
    with pytest.raises(ValueError, match="own opening"):
        ChatTemplate({"user": ("<t>", "</t>"), "assistant": ("<t>", "</t>")})
    with pytest.raises(ValueError, match="overlap"):
        ChatTemplate({"user": ("<u>", "##")}).render([("user", "#")])


def test_formats_edge_case_rows_and_multi_section_conversations(spark):
    long_conversation = [
        (("user", "assistant")[turn % 2], f"\U0001f600 {turn} </s>")
        for turn in range(50)
    ]
    rows = [
        *((1, turn - 7, *message) for turn, message in enumerate(long_conversation)),
        (2, None, "user", "last"),
        (2, 0, None, None),
        (2, 1, "user", "a"),
        *[(2, 1, "assistant", "b" * 200_000)] * 6,
        (None, 0, "system", ""),
    ]
    formatted_df = format_conversations(
        with_conflicting_columns(make_dataframe(spark, TURN_SCHEMA, rows[::-1])),
        section_turns=4,
    )
    assert collect_tuples(
        conversation_digests(formatted_df).drop("formatted_chars")
    ) == [
        (None, *digests([("system", "")])),
        (1, *digests(long_conversation)),
        (
            2,
            *digests(
                [
                    ("", ""),
                    *[("assistant", "b" * 200_000)] * 6,
                    ("user", "a"),
                    ("user", "last"),
                ]
            ),
        ),
    ]
    assert all(
        len(list(DEFAULT_TEMPLATE.parse(row["text"]))) <= 4
        for row in collect_dicts(formatted_df)
    )


def test_audit_matches_digests_of_formatted_output(spark):
    turns_by_conv = {
        1: range(4),
        2: range(3, 5),
        3: [0, None],
        4: [None, None],
        5: [1] * 11,
        6: range(30),
        None: [0, 9],
    }
    turn_keys = [
        (conv_id, turn)
        for conv_id, turn_numbers in turns_by_conv.items()
        for turn in turn_numbers
    ]
    rows = [
        (*key, ("user", "assistant", None)[n % 3], f"{n} [INST]")
        for n, key in enumerate(turn_keys)
    ]
    turns_df = with_conflicting_columns(make_dataframe(spark, TURN_SCHEMA, rows[::-1]))
    expected_df = conversation_digests(format_conversations(turns_df, section_turns=4))
    assert collect_tuples(
        audit_formatting(turns_df, section_turns=4)
    ) == collect_tuples(expected_df)


def test_no_conversations(spark):
    assert audit_formatting(make_dataframe(spark, TURN_SCHEMA, [])).isEmpty()
    assert conversation_digests(
        format_conversations(make_dataframe(spark, TURN_SCHEMA, []))
    ).isEmpty()
