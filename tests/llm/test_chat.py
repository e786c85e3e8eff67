"""Tests for chat formatting. All chat turns are synthetic."""

import random
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from chartloom.llm.chat import (
    MARKUP_TOKENS,
    digest_chats,
    escape,
    format_chats,
    parse_turns,
    unescape,
)
from chartloom.toolkit.skew import HOT_KEY_ROWS, HOT_KEY_SETTING
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_native_plan,
    with_conflicting_columns,
    make_documents_df,
    get_executed_plan,
    table,
)
from tests.support import setting, collect_tuples

MARKUP = [
    "<",
    "|",
    ">",
    "\\",
    "/",
    "s",
    "[",
    "INST]",
    "\n",
    "</s>",
    "<|user|>\n",
    "😀",
    " ",
]


def make_turns_df(spark, rows):
    return table(spark, "conv_id bigint, turn bigint, role string, text string", rows)


def test_escape_is_reversible_and_leaves_no_control_tokens(spark):
    rng = random.Random(0)
    docs_df = make_documents_df(
        spark,
        ["".join(rng.choices(MARKUP, k=12)) for _ in range(3000)]
        + ["if a < b | c[0] \\ d"],
    )
    rows = docs_df.select(
        "text", escape(F.col("text")), unescape(escape(F.col("text")))
    ).collect()
    for text, escaped, restored in rows:
        assert restored == text
        assert not any(
            token in escaped
            for token in ("<|", "|>", "<s>", "</s>", "[INST]", "[/INST]")
        )
    assert rows[-1][1] == rows[-1][0]


def test_short_conversation_produces_one_window_with_one_shuffle(spark):
    windows_df = format_chats(
        make_turns_df(spark, [(1, 1, "assistant", "</s>"), (1, 0, "user", "Hi")])
    )
    assert get_executed_plan(windows_df).count("Exchange") == 1
    assert collect_tuples(windows_df, "text", "loss_spans") == [
        ("<|user|>\nHi</s>\n<|assistant|>\n<\\/s></s>\n", [(30, 35)])
    ]
    assert_native_plan(digest_chats(windows_df))


@pytest.mark.parametrize("hot_rows", [HOT_KEY_ROWS, 20])
def test_windows_respect_budget_keep_system_turn_and_have_one_loss_span_per_reply(
    spark, hot_rows
):
    rng, chats = random.Random(1), {}
    for conv_id in range(40):
        roles = ["system"] * (conv_id % 2) + ["user", "assistant"] * rng.randrange(
            1, 20
        )
        chats[conv_id] = [
            (role, "x" * rng.choice([0, 3, 3, 9, 9, 20, 45, 130])) for role in roles
        ]
    rows = [
        (conv_id, index, *turn)
        for conv_id, chat in chats.items()
        for index, turn in enumerate(chat)
    ]
    with setting(spark, HOT_KEY_SETTING, hot_rows):
        windows_df = format_chats(
            make_turns_df(spark, rows), budget=100, history=30, count_tokens=F.length
        )
    reconstructed = {conv_id: [] for conv_id in chats}
    windows_with_history = 0

    def count_turn_tokens(turns):
        return sum(len(text) + MARKUP_TOKENS for _, text in turns)

    for window in sorted(
        windows_df.withColumn("shown", parse_turns(F.col("text"))).collect()
    ):
        chat, prior_turns = chats[window.conv_id], reconstructed[window.conv_id]
        repeated_turns, new_turns = (
            window.shown[: window.repeated_turns],
            window.shown[window.repeated_turns :],
        )
        system_turns = chat[:1] if prior_turns and chat[0][0] == "system" else []
        history = repeated_turns[len(system_turns) :]
        assert (
            window.first_turn == len(prior_turns)
            and repeated_turns
            == system_turns + prior_turns[len(prior_turns) - len(history) :]
        )
        assert count_turn_tokens(
            history
        ) <= 30 and window.n_tokens == count_turn_tokens(window.shown)
        assert window.over_budget == (window.n_tokens > 100) and not (
            window.over_budget and len(history + new_turns) > 1
        )
        targets = [text for role, text in new_turns if role == "assistant"]
        assert [window.text[start:end] for start, end in window.loss_spans] == targets
        prior_turns += new_turns
        windows_with_history += bool(history)
    assert reconstructed == chats and windows_with_history > 20


def test_edge_case_conversations_round_trip(spark):
    rng = random.Random(2)
    roles = ["user", "assistant", "assistant", "system", None, "|>\n", "a<"]
    texts = EDGE_CASE_TEXTS[:-1] + [
        "".join(rng.choices(MARKUP, k=9)) for _ in range(20)
    ]
    rows = [
        tuple(map(rng.choice, ([None, *range(9)], [None, *range(6)], roles, texts)))
        for _ in range(150)
    ]
    rows += rows[:10] + [(3, 9, "assistant", EDGE_CASE_TEXTS[-1])]
    expected = {}
    for conv_id in {row[0] for row in rows}:
        chat = sorted(
            (turn is None, turn, role or "", text or "")
            for row_conv_id, turn, role, text in rows
            if row_conv_id == conv_id
        )
        transcript = "".join(f"{role}\n{text}\n" for *_, role, text in chat)
        loss_text = "".join(text for *_, role, text in chat if role == "assistant")
        expected[conv_id] = (
            len(chat),
            sha256(transcript.encode()).hexdigest(),
            len(loss_text),
            sha256(loss_text.encode()).hexdigest(),
        )
    windows_df = format_chats(
        with_conflicting_columns(
            make_turns_df(spark, rows), "start", "position", "window", "tokens"
        ),
        60,
        history=20,
    )
    assert {row[0]: row[1:5] for row in digest_chats(windows_df).collect()} == expected


def test_empty_input_returns_no_windows(spark):
    assert digest_chats(format_chats(make_turns_df(spark, []))).collect() == []
