"""Tests for chat processing. All conversations and events are synthetic."""

from __future__ import annotations

import re
from random import Random

from gridlake.llm import chat
from gridlake.storage.literals import create_local_dataframe
from tests.compare import values
from tests.llm.corpora import get_query_plan

EVENT_SCHEMA = "conv_id bigint, message_id string, sequence int, kind string, role string, text string"
MESSAGE_SCHEMA = "conv_id bigint, turn bigint, role string, text string"


def table(spark, rows, schema):
    extra_columns = (
        f"'mine' AS {name}" for name in ("log", "current", "began", "part", "body")
    )
    return (
        create_local_dataframe(spark, rows, schema)
        .repartition(3)
        .selectExpr("*", *extra_columns)
    )


def test_final_messages_handle_out_of_order_and_duplicate_events(spark, at_any_size):
    events = [
        (1, "ask", 1, "start", "user", "Helo"),
        (1, "answer", 2, "start", "assistant", None),
        (1, "answer", 3, "delta", None, "What"),
        (1, "aside", 4, "start", "user", "Never mind"),
        (1, "ask", 5, "edit", None, "Hello"),
        (1, "answer", 6, "regenerate", None, ""),
        (1, "answer", 7, "delta", None, "Ha"),
        (1, "answer", 8, "delta", None, "Ha"),
        (1, "aside", 9, "delete", None, None),
        (1, "aside", 10, "delta", None, "too late"),
        (1, "answer", 11, "rating", None, "good"),
        (1, "answer", 12, None, None, "lost"),
        (None, None, None, "delta", None, "last"),
        (None, None, 1, "delta", None, "then "),
        (None, None, 1, "start", None, "first "),
        *((2, str(i), -i, "start", "user", str(i)) for i in range(20)),
    ]
    assert values(
        chat.get_final_messages(table(spark, events[::-1] + events, EVENT_SCHEMA))
    ) == [
        (1, 0, "user", "Hello"),
        (1, 1, "assistant", "HaHa"),
        *((2, turn, "user", str(19 - turn)) for turn in range(20)),
        (None, 0, "", "first then last"),
    ]


def test_renders_template_and_loss_mask_without_python_udfs(spark, capsys):
    messages = [(1, 0, "user", "Hi 🙂"), (1, 1, "assistant", r"\### ok</turn>")]
    rendered = chat.render_conversations(table(spark, messages, MESSAGE_SCHEMA))
    ((_, _, formatted, mask),) = rendered.collect()
    assert (
        formatted
        == "### user: Hi 🙂</turn>\n### assistant: \\b\\hashes ok\\endturn</turn>\n"
    )
    assert [formatted[start:end] for start, end in mask] == [r"\b\hashes ok\endturn"]
    assert not re.search("Python|Pandas|Arrow", get_query_plan(rendered, capsys))


def test_escaping_prevents_turn_injection_via_role_or_text(spark):
    rng = Random(10)
    fragments = [
        *r"\ b endturn hashes colon # ### </turn> </turn > 🙂".split(),
        "\n",
        ": ",
        " ",
    ]

    def generate_payload():
        return "".join(rng.choices(fragments, k=rng.randrange(8)))

    turns = [
        (rng.choice(["assistant", generate_payload()]), generate_payload())
        for _ in range(1_000)
    ]
    turns += [(None, None), ("assistant", None), ("assistant", "long\\" * 200_000)]
    messages = table(
        spark,
        [(1, turn, *message) for turn, message in enumerate(turns)],
        MESSAGE_SCHEMA,
    )
    columns = (
        "part",
        chat.parse_turns("formatted"),
        chat.extract_masked_text("formatted", "loss_mask"),
    )
    actual = sorted(
        chat.render_conversations(messages, part_turns=100).select(*columns).collect()
    )
    turns = [(role or "", text or "") for role, text in turns]
    assert (
        len(actual) == 11
        and [tuple(turn) for part in actual for turn in part[1]] == turns
    )
    assistant_texts = (text for role, text in turns if role == "assistant")
    assert "".join(part[2] for part in actual) == "".join(assistant_texts)


def test_empty_input_returns_no_rows(spark):
    assert chat.render_conversations(
        chat.get_final_messages(table(spark, [], EVENT_SCHEMA))
    ).isEmpty()
