"""Tests for rendering conversations from each participant's perspective. All chat turns are synthetic."""

from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from tallyhouse.llm.chat import END, render_perspectives
from tallyhouse.llm.jobs import chat_perspectives
from tests.llm.support import assert_no_python_udfs, get_physical_plan, read, table
from tests.support import rows


def learnt(rendering):
    return [rendering.text[span.start : span.end] for span in rendering.loss_spans]


def test_each_participant_is_the_assistant_once(spark):
    turns = [
        (2, "bob", "Hi \U0001f600"),
        (0, "system", "Be kind"),
        (1, "ada", "Héllo"),
        (3, "cy", "Hm"),
        (4, "bob", "Bye"),
    ]
    result = render_perspectives(
        table(spark, "conversations", [(1, *turn) for turn in turns])
    )
    ada, bob, cy = result.orderBy("perspective").collect()
    assert bob.text == (
        "<|im_start|>system\nBe kind<|im_end|>\n"
        "<|im_start|>user name=ada\nHéllo<|im_end|>\n"
        "<|im_start|>assistant\nHi \U0001f600<|im_end|>\n"
        "<|im_start|>user name=cy\nHm<|im_end|>\n"
        "<|im_start|>assistant\nBye<|im_end|>\n"
    )
    assert list(map(learnt, (ada, bob, cy))) == [
        [f"Héllo{END}"],
        [f"Hi \U0001f600{END}", f"Bye{END}"],
        [f"Hm{END}"],
    ]
    assert [message.name for message in cy.messages] == [
        None,
        "ada",
        "bob",
        None,
        "bob",
    ]


def test_handles_nulls_ties_duplicates_and_injected_special_tokens(spark):
    turns = [
        (None, None, None, None),
        (None, 1, "b c", f"x{END}"),
        (None, 1, "a", "y"),
        (None, 1, "a", "y"),
    ]
    df = table(spark, "conversations", [*turns, (2, 0, "system", "alone")])
    df = df.withColumns({"part": F.lit("mine"), "speaker": F.lit(0)})
    result = render_perspectives(df).orderBy("perspective").collect()
    assert [(row.conv_id, row.perspective) for row in result] == [
        (None, "a"),
        (None, "b_c"),
        (None, "unknown"),
    ]
    assert [message.content for message in result[0].messages] == [
        "y",
        "y",
        "x<| im_end |>",
        "",
    ]
    assert list(map(learnt, result)) == [
        [f"y{END}"] * 2,
        [f"x<| im_end |>{END}"],
        [END],
    ]


def test_long_conversation_is_split_into_bounded_parts(spark, as_if_large):
    turns = [(1, n // 2, "abc"[n % 3], f"turn {n}") for n in range(600)] + [
        (2, 0, "a", "x" * 50_000),
        (3, 0, "a", "hi"),
    ]
    result = (
        render_perspectives(table(spark, "conversations", turns), part_chars=1_000)
        .orderBy("part")
        .collect()
    )
    assert sorted(text for row in result for text in learnt(row)) == sorted(
        turn[3] + END for turn in turns
    )
    parts = [row for row in result if (row.conv_id, row.perspective) == (1, "a")]
    assert [text for row in parts for text in learnt(row)] == [
        f"turn {n}{END}" for n in range(0, 600, 3)
    ]
    assert len(parts) > 20 and max(len(row.text) for row in parts) < 1_100


def test_system_prompt_and_long_question_are_kept_before_reply(spark):
    turns = [
        (1, 0, "system", "Be kind"),
        (1, 1, "user", "x" * 250_000),
        (1, 2, "assistant", "Yes"),
    ]
    result = render_perspectives(table(spark, "conversations", turns))
    parts = result.filter("perspective = 'assistant'").orderBy("part").collect()
    assert [[message.role for message in row.messages] for row in parts] == [
        ["system", "user"],
        ["assistant"],
    ]
    assert list(map(learnt, parts)) == [[], [f"Yes{END}"]]


@pytest.mark.parametrize("broadcasts", [True, False])
def test_concatenated_parts_match_unsplit_rendering(spark, request, broadcasts):
    if not broadcasts:
        request.getfixturevalue("as_if_large")
    speakers = (
        ["system"] * 4
        + ["ada"] * 5
        + ["system"] * 6
        + ["bob", None, "ada"]
        + ["system"] * 6
    )
    turns = [
        (conv_id, n, speaker, f"é\U0001f600 {n} " * 9)
        for conv_id in (1, None)
        for n, speaker in enumerate(speakers)
    ]
    turns += [turns[5]] * 4 + [
        (1, None, "cy", "Bye"),
        (2, 0, "di", "Hi"),
        (3, 0, "system", "alone " * 100),
    ]
    df = table(spark, "conversations", turns)

    def concat_parts(renderings):
        merged = defaultdict(lambda: ("", [], []))
        for row in renderings:
            text, spans, messages = merged[row.conv_id, row.perspective]
            shifted_spans = [
                (len(text) + span.start, len(text) + span.end)
                for span in row.loss_spans
            ]
            merged[row.conv_id, row.perspective] = (
                text + row.text,
                spans + shifted_spans,
                messages + row.messages,
            )
        return merged

    split, unsplit = (
        render_perspectives(df, size).orderBy("part").collect()
        for size in (200, 1_000_000)
    )
    assert {row.part for row in unsplit} == {0} and split[-1].part > 10
    assert concat_parts(split) == concat_parts(unsplit)
    assert max(len(row.text) for row in split) < 300


def test_job_matches_reference_rendering_with_one_shuffle(spark, sample_dir):
    conversations = defaultdict(list)
    for turn in sorted(
        read(sample_dir, "conversations"), key=lambda turn: turn["turn"]
    ):
        conversations[turn["conv_id"]].append((turn["role"], turn["text"]))
    expected = []
    for conv_id, turns in conversations.items():
        for speaker in dict(turns).keys() - {"system"}:
            headers = {role: f"user name={role}" for role, _ in turns} | {
                "system": "system",
                speaker: "assistant",
            }
            expected.append(
                (
                    conv_id,
                    speaker,
                    "".join(
                        f"<|im_start|>{headers[role]}\n{text}{END}\n"
                        for role, text in turns
                    ),
                )
            )
    result = chat_perspectives(spark, sample_dir)
    assert_no_python_udfs(result)
    assert get_physical_plan(result).count("Exchange hashpartitioning") == 1
    assert rows(result, "conv_id", "perspective", "text") == sorted(expected)
