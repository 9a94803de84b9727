"""Tests for rendering and parsing conversations. All turns here are synthetic."""

from collections import defaultdict
from dataclasses import replace
from random import Random

import pytest

from tests.llm.corpus import assert_rows, digest, stored
from wardbook.common.frames import create_small_df
from wardbook.llm import chat, queries
from wardbook.schema import LONG, TEXT, struct

DIGESTS = ("conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256")


def create_turns_df(spark, rows):
    turns = create_small_df(
        spark, rows, struct(conv_id=LONG, turn=LONG, role=TEXT, text=TEXT)
    )
    return turns.selectExpr("*", "-1 AS position", "'extra' AS page", "0 AS fault")


def expected_digests(rows):
    conversations = defaultdict(list)
    for conv_id, turn, role, text in rows:
        conversations[conv_id].append((turn is None, turn, role or "", text or ""))
    for conv_id, turns in conversations.items():
        transcript = "".join(f"{role}\n{text}\n" for *_, role, text in sorted(turns))
        loss_text = "".join(
            text for *_, role, text in sorted(turns) if role == "assistant"
        )
        yield conv_id, len(turns), digest(transcript), len(loss_text), digest(loss_text)


def test_sample_conversations_match_expected_digests(spark, sample_dir):
    rows = stored(sample_dir, "conversations", "conv_id", "turn", "role", "text")
    assert_rows(
        queries.chat_digests(create_turns_df(spark, rows)).select(*DIGESTS),
        expected_digests(rows),
    )


def test_renders_expected_text_and_loss_spans(spark):
    turns = create_turns_df(
        spark, [(1, 1, "assistant", "é\\"), (1, 0, "user", "</s>hi")]
    )
    expected_text = r"[INST] <\/s>hi [/INST][REPLY] é\\</s>"
    assert_rows(chat.render(turns), [(1, 0, expected_text, [(30, 33)], [])])
    segments_df = chat.segments(turns, replace(chat.BRACKETS, train_on_closing=True))
    assert_rows(segments_df.filter("loss").select("text"), [("é\\\\",), ("</s>",)])


def test_round_trip_preserves_adversarial_and_edge_case_turns(
    spark, as_if_large, monkeypatch
):
    monkeypatch.setattr(chat, "TURNS_PER_PAGE", 4)
    rng = Random(13)
    fragments = [
        *chat.BRACKETS.markers,
        *chat.BRACKETS.controls,
        *"\\<[]\n \U0001f600",
        "/s>",
        "$0",
    ]
    roles = [*chat.BRACKETS.roles, None, "", "User", " [SAYS] \\"]
    rows = [
        (
            rng.choice([None, 1, 1, 1, 2, 3]),
            rng.choice([None, *range(20)]),
            rng.choice(roles),
            "".join(rng.choices(fragments, k=rng.randint(0, 6))),
        )
        for _ in range(300)
    ]
    rows += [
        *rows[:5],
        (4, 0, "assistant", None),
        (5, 0, "assistant", "long </s>" * 50_000),
    ]
    assert_rows(
        queries.chat_digests(create_turns_df(spark, rows)).select(*DIGESTS),
        expected_digests(rows),
    )


@pytest.mark.parametrize("turns_per_page", [1, 256])
def test_state_machine_flags_invalid_turns(spark, monkeypatch, turns_per_page):
    monkeypatch.setattr(chat, "TURNS_PER_PAGE", turns_per_page)
    roles = {role[0]: role for role in chat.BRACKETS.roles}
    sequences = ["suattaua", "aua", "uua", "uau", "uasua", "u?a"]
    rows = [
        (n, turn, roles.get(r), "x")
        for n, seq in enumerate(sequences)
        for turn, r in enumerate(seq)
    ]
    faults_df = chat.segments(create_turns_df(spark, rows)).filter(
        "part = 0 AND fault IS NOT NULL"
    )
    out_of_turn = [
        (*turn_key, "out of turn")
        for turn_key in [(1, 1), (2, 2), (4, 3), (5, 2), (5, 3)]
    ]
    assert_rows(
        faults_df.select("conv_id", "position", "fault"),
        [*out_of_turn, (3, 3, "unfinished")],
    )


@pytest.mark.parametrize("name_end", [":", "\\n", " [INST] ", "s> "])
def test_rejects_template_vulnerable_to_delimiter_injection(name_end):
    with pytest.raises(ValueError):
        replace(chat.BRACKETS, name_end=name_end)


def test_empty_input_returns_no_rows(spark):
    assert queries.chat_digests(create_turns_df(spark, [])).isEmpty()
