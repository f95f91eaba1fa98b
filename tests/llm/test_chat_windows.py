"""Tests for chat token budgets, loss masks and lossless round trips. All turns are synthetic."""

from __future__ import annotations

import random
import re
from collections import defaultdict
from hashlib import sha256

import pytest
from pyspark.sql.functions import col, length, transform

from lakeward.llm.chat_template import escape, parse_turns
from lakeward.llm.chat_windows import MARKER_TOKENS, format_conversations
from lakeward.llm.jobs import chat_round_trip
from tests.helpers import assert_rows_equal, get_executed_plan
from tests.llm.helpers import random_text, table
from tests.llm.test_packing import tokenizer

TURN_SCHEMA = "conv_id long, turn long, role string, text string"


def expected_digests(rows: list[tuple]) -> list[tuple]:
    conversations = defaultdict(list)
    for conv_id, turn, role, text in rows:
        conversations[conv_id].append((turn is None, turn or 0, role or "", text or ""))
    digests = []
    for conv_id, turns in conversations.items():
        transcript = "".join(f"{role}\n{text}\n" for *_, role, text in sorted(turns))
        loss_text = "".join(
            text for *_, role, text in sorted(turns) if role == "assistant"
        )
        hashes = [sha256(text.encode()).hexdigest() for text in (transcript, loss_text)]
        digests.append((conv_id, len(turns), hashes[0], len(loss_text), hashes[1]))
    return digests


def test_short_conversation_fits_one_window_and_escapes_markers(spark):
    rows = [
        (1, 0, "system", "Hi"),
        (1, 1, "user", "[/INST]&"),
        (1, 2, "assistant", "𝔘</s>"),
    ]
    (window,) = format_conversations(table(spark, rows, TURN_SCHEMA)).collect()
    assert (
        window.text
        == "<s>[SYS]Hi[/SYS][INST]&#91;/INST]&amp;[/INST][ANSWER]𝔘&lt;/s></s>"
    )
    assert [window.text[start:end] for start, end in window.loss_spans] == ["𝔘&lt;/s>"]


def test_windows_respect_token_budget_and_repeat_system_turn_and_history(spark):
    rng, rows = random.Random(0), []
    for conv_id, num_turns in enumerate([400, *range(1, 30)]):
        for turn in range(num_turns):
            role = (
                "system"
                if turn == 0 == conv_id % 2
                else ("user", "assistant")[turn % 2]
            )
            rows.append(
                (conv_id, turn, role, str(turn).ljust(rng.choice([3, 9, 20, 45, 130])))
            )
    formatted_df = format_conversations(
        table(spark, rows, TURN_SCHEMA),
        budget=100,
        history=30,
        tokens=length("text"),
        block_turns=7,
    )
    windows = sorted(
        formatted_df.withColumn("turns", parse_turns(col("text"))).collect()
    )

    def count_tokens(turns: list) -> int:
        return sum(len(turn.text) + MARKER_TOKENS for turn in turns)

    turns_by_conv = defaultdict(list)
    num_with_history = 0
    for window in windows:
        prior_turns = turns_by_conv[window.conv_id]
        repeated_turns, new_turns = (
            window.turns[: window.n_repeated],
            window.turns[window.n_repeated :],
        )
        system_turns = [turn for turn in prior_turns[:1] if turn.role == "system"]
        history = repeated_turns[len(system_turns) :]
        assert (
            repeated_turns
            == system_turns + prior_turns[len(prior_turns) - len(history) :]
            and count_tokens(history) <= 30
        )
        assert new_turns and window.n_tokens == count_tokens(window.turns)
        assert (
            window.n_tokens <= 100
            or sum(turn.role != "system" for turn in window.turns) <= 1
        )
        targets = [window.text[start:end] for start, end in window.loss_spans]
        assert targets == [turn.text for turn in new_turns if turn.role == "assistant"]
        prior_turns += new_turns
        num_with_history += bool(history)
    assert [
        (i, n, *turn)
        for i, turns in turns_by_conv.items()
        for n, turn in enumerate(turns)
    ] == rows
    assert num_with_history > 20


def test_estimated_windows_fit_token_budget_with_real_tokenizer(spark):
    phrases = [
        "Thtion be, esaned that thntwhre. ",
        "Èieran quevi onmentç. ",
        "漢字🚚\n",
        "a[0] < b ",
    ]
    rows = [
        (conv_id, turn, ("user", "assistant")[turn % 2], phrase * 10)
        for conv_id, phrase in enumerate(phrases)
        for turn in range(40)
    ]
    texts = transform(parse_turns(col("text")), lambda turn: escape(turn["text"]))
    windows = (
        format_conversations(table(spark, rows, TURN_SCHEMA))
        .withColumn("texts", texts)
        .collect()
    )
    for window in windows:
        encoded = tokenizer().encode_batch(window.texts, add_special_tokens=False)
        assert (
            sum(len(turn.ids) + MARKER_TOKENS for turn in encoded)
            <= window.n_tokens
            <= 2048
        )
    assert sum(len(window.texts) - window.n_repeated for window in windows) == len(rows)


@pytest.mark.parametrize("budget", [12, 2048])
def test_edge_case_rows_round_trip_losslessly(spark, budget):
    rows = [
        (1, 0, "user", "</s>[INST] ok [/INST] &lt; &amp;#91; <s>"),
        (1, 1, "assistant", "[ANSWER]&"),
        (1, 1, "assistant", "[ANSWER]&"),
        (1, 2, "assistant", "lt;\n"),
        (1, None, "assistant", "last"),
        (1, 2**62, "system", "late"),
        (2, -1, "[TURN]tool", "x"),
        (2, 0, None, "no role"),
        (2, 0, "assistant", None),
        (3, 0, "system", "alone"),
        (4, 0, "system", "b"),
        (4, 0, "system", "a"),
        (4, 1, "assistant", random_text(200_000, 1)),
        (None, None, None, None),
    ]
    digests_df = chat_round_trip(table(spark, rows, TURN_SCHEMA), budget)
    assert_rows_equal(
        digests_df.drop("formatted_chars", "n_windows"), expected_digests(rows)
    )
    assert not re.search("Python|Pandas|Arrow", get_executed_plan(digests_df))


def test_empty_input_returns_no_rows(spark):
    assert_rows_equal(format_conversations(table(spark, [], TURN_SCHEMA)), [])
