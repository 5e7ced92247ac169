"""Test chat formatting with hand-computed examples and round trips. All conversations here are synthetic."""

import random
from itertools import groupby

import pytest

from stationlake.llm.chat import ChatTemplate, build_prefix_examples
from stationlake.llm.queries import audit_chat_examples, read_corpus_table
from tests.llm.support import sha256_hex, sorted_tuples

TURNS_SCHEMA = "conv_id bigint, turn bigint, role string, text string"
SHORT_TEMPLATE = ChatTemplate("<a>", "<b>", "<c>", ("[INST]",))


def brute_force(rows):
    normalized = (
        (repr(conv), conv, turn is None, turn or 0, role or "", text or "")
        for conv, turn, role, text in rows
    )
    sorted_rows = sorted(normalized)
    for conv_id, group in groupby(sorted_rows, key=lambda row: row[1]):
        turns = [row[-2:] for row in group]
        replies = "".join(text for role, text in turns if role == "assistant")
        transcript = "".join(f"{role}\n{text}\n" for role, text in turns)
        yield conv_id, len(turns), sha256_hex(transcript), len(replies), sha256_hex(
            replies
        )


def test_builds_one_example_per_reply_with_loss_on_that_reply_only(spark):
    messages = [
        ("user", "hi 🙂"),
        ("assistant", "<c>yes"),
        ("user", "[INST]"),
        ("assistant", "no"),
        ("user", "bye"),
    ]
    turns = spark.createDataFrame(
        [(1, i, *message) for i, message in enumerate(messages)][::-1], TURNS_SCHEMA
    )
    first = "<a>user<b>hi 🙂<c><a>assistant<b><\\c>yes<c>"
    second = first + "<a>user<b>[\\INST]<c><a>assistant<b>no<c>"
    examples = build_prefix_examples(turns, SHORT_TEMPLATE).orderBy("n_turns").collect()
    assert [
        (e.n_turns, e.text, e.text[e.loss_start : e.loss_end], e.has_reply, e.is_whole)
        for e in examples
    ] == [
        (2, first, "<\\c>yes", True, False),
        (4, second, "no", True, False),
        (5, second + "<a>user<b>bye<c>", "", False, True),
    ]


def test_sample_and_edge_case_conversations_round_trip(spark, data_dir):
    rng = random.Random(3)
    fragments = [
        *ChatTemplate().control_strings,
        "<",
        "[",
        "\\",
        "/s>",
        "|im_end|>",
        "INST]",
        "\n",
        "é",
        "$0",
        " ",
    ]

    def make_adversarial_text():
        return "".join(rng.choices(fragments, k=rng.randrange(9)))

    rows = [
        tuple(row)
        for row in read_corpus_table(spark, data_dir, "conversations").collect()
    ]
    rows += [
        (
            -1,
            turn,
            rng.choice(["user", "assistant", make_adversarial_text()]),
            make_adversarial_text(),
        )
        for turn in range(300)
    ]
    rows += [
        (-2, 0, "assistant", None),
        (-2, None, None, "late"),
        *[(-2, 0, "assistant", "tie")] * 2,
    ]
    rows += [
        (-3, 0, "user", "unanswered"),
        (None, 0, "assistant", "long " * 400_000),
        (None, None, None, None),
    ]
    turns = spark.createDataFrame(rows, TURNS_SCHEMA).selectExpr(
        "*", "'clash' as n_turns", "1 as cuts", "2 as length"
    )
    assert sorted_tuples(
        row[:5] for row in audit_chat_examples(turns).collect()
    ) == sorted_tuples(brute_force(rows))
    full_text = (
        build_prefix_examples(turns).filter("conv_id = -1 and is_whole").first().text
    )
    assert [
        full_text.count(control)
        for control in ("<|im_start|>", "<|im_end|>", "</s>", "[INST]")
    ] == [300, 300, 0, 0]


def test_empty_input_returns_no_examples(spark):
    assert audit_chat_examples(spark.createDataFrame([], TURNS_SCHEMA)).count() == 0


def test_rejects_control_strings_that_cannot_be_escaped():
    with pytest.raises(ValueError, match="control string"):
        ChatTemplate(start="<<turn>>")
