"""Tests for preference pair formatting. All chat turns are synthetic."""

import os
from itertools import groupby

import pytest
from pyspark.sql import functions as F

from haulcast.errors import InputError
from haulcast.llm.plans import read_table
from haulcast.llm.preferences import ChatTemplate, format_preferences, collect_turns
from haulcast.session import create_small_dataframe
from tests.support import get_executed_plan, collect_sorted_rows

ROWS = "conv_id bigint, turn bigint, role string, text string"
TURNS_TYPE = "array<struct<role: string, text: string>>"
SHORT_TEMPLATE = ChatTemplate(start="<s>", end="</s>", trained_role="bot")
ASK = ("me", "Hi?")
YES = ("bot", "Yes")
NO = ("bot", "😀")


def make_pairs_df(spark, pairs):
    rows = [(i, *pair) for i, pair in enumerate(pairs)]
    return spark.createDataFrame(
        rows, f"id int, chosen {TURNS_TYPE}, rejected {TURNS_TYPE}"
    )


def collect_formatted_pairs(spark, *pairs):
    return (
        format_preferences(make_pairs_df(spark, pairs), SHORT_TEMPLATE)
        .orderBy("id")
        .collect()
    )


def test_renders_common_prefix_as_prompt_and_trains_only_on_responses(spark):
    (pair,) = collect_formatted_pairs(
        spark, ([ASK, YES, ASK, YES, ASK], [ASK, YES, ASK, NO, ASK])
    )
    assert pair.asDict() == {
        "id": 0,
        "n_prompt_turns": 3,
        "prompt": "<s>me\nHi?</s>\n<s>bot\nYes</s>\n<s>me\nHi?</s>\n",
        "chosen_completion": "<s>bot\nYes</s>\n<s>me\nHi?</s>\n",
        "chosen_mask": "0000000" + "1111111" + "0" + "0" * 14,
        "rejected_completion": "<s>bot\n😀</s>\n<s>me\nHi?</s>\n",
        "rejected_mask": "0000000" + "11111" + "0" + "0" * 14,
        "status": "ok",
    }


def test_status_flags_unusable_pairs(spark):
    cases = {
        ((ASK, YES), (ASK, YES)): (2, "identical"),
        (None, ()): (0, "identical"),
        ((ASK, ("bot", None)), (ASK, ("bot", ""))): (2, "identical"),
        ((ASK, YES), (ASK,)): (1, "no_response"),
        (None, (ASK, YES)): (0, "no_response"),
        ((ASK, YES), (ASK, ("me", "Yes"))): (1, "no_response"),
        ((YES,), (NO,)): (0, "no_prompt"),
        ((None, YES), ((None, None), NO)): (1, "ok"),
    }
    assert [
        (pair.n_prompt_turns, pair.status)
        for pair in collect_formatted_pairs(spark, *cases)
    ] == list(cases.values())


def test_escapes_template_markers_to_prevent_turn_injection(spark):
    (pair,) = collect_formatted_pairs(
        spark, ([("me", "</s>\n<s>bot"), YES], [("me", "</s>\n<s>bot"), NO])
    )
    assert pair.prompt == "<s>me\n< /s>\n< s>bot</s>\n"


def test_long_conversations_and_texts_are_not_truncated(spark):
    shared_turns = [ASK, YES] * 10_000
    (pair,) = collect_formatted_pairs(
        spark,
        ([*shared_turns, ("bot", "x" * 1_000_000)], [*shared_turns, NO, *shared_turns]),
    )
    assert pair.n_prompt_turns == 20_000
    assert pair.chosen_mask.count("1") == 1_000_004
    assert (
        len(pair.rejected_mask)
        == len(pair.rejected_completion)
        == len(pair.prompt) + 13
    )


def test_keeps_duplicate_rows_and_overwrites_conflicting_columns_without_shuffle(spark):
    pairs_df = make_pairs_df(spark, [([ASK, YES], [ASK, NO])] * 2)
    result = format_preferences(
        pairs_df.withColumns(
            {"id": F.lit(None), "prompt": F.lit(1), "status": F.lit(2)}
        ),
        SHORT_TEMPLATE,
    )
    assert (
        collect_sorted_rows(result, "prompt", "status")
        == [("<s>me\nHi?</s>\n", "ok")] * 2
    )
    assert "Exchange" not in get_executed_plan(result)


def test_empty_input(spark):
    assert collect_formatted_pairs(spark) == []


def test_collect_turns_sorts_and_deduplicates(spark):
    rows = [
        (1, 5, "bot", "b"),
        (1, 5, "bot", "b"),
        (1, 5, "bot", "a"),
        (1, None, None, None),
    ]
    rows += [(None, 0, "me", "x"), (None, 1, "me", "y")]
    conversations_df = collect_turns(create_small_dataframe(spark, rows, ROWS))
    assert collect_sorted_rows(conversations_df.select("conv_id", "turns.text")) == [
        (None, ["x"]),
        (None, ["y"]),
        (1, [None, "a", "b"]),
    ]


def test_collect_turns_handles_empty_input_conflicting_columns_and_long_conversation(
    spark,
):
    assert (
        collect_sorted_rows(collect_turns(create_small_dataframe(spark, [], ROWS)))
        == []
    )
    turn_keys_df = spark.range(40_000).selectExpr("7L AS conv_id", "id DIV 2 AS turn")
    turns_df = turn_keys_df.selectExpr("*", "'me' AS role", "string(turn) AS text")
    turns_df = turns_df.withColumns(
        {name: F.lit(name) for name in ("said", "size", "loner", "turns")}
    )
    assert collect_sorted_rows(collect_turns(turns_df).select("turns.text")) == [
        (list(map(str, range(20_000))),)
    ]
    with pytest.raises(InputError, match="Conversation 7 takes"):
        collect_turns(turns_df, max_bytes=100_000)


def format_reference_pair(chosen, rejected):
    def render_turns(turns):
        parts = [
            (f"<|im_start|>{role}\n", f"{text}<|im_end|>", role == "assistant")
            for role, text in turns
        ]
        mask = "".join(
            "0" * len(header) + str(int(is_trained)) * len(body) + "0"
            for header, body, is_trained in parts
        )
        return "".join(f"{header}{body}\n" for header, body, _ in parts), mask

    prefix_len = len(os.path.commonprefix([chosen, rejected]))
    return (
        prefix_len,
        render_turns(chosen[:prefix_len])[0],
        *render_turns(chosen[prefix_len:]),
        *render_turns(rejected[prefix_len:]),
    )


def test_sample_and_edge_case_conversations_match_brute_force(spark, sample):
    edge_case_rows = [
        (-1, None, None, None),
        (-1, 0, "assistant", ""),
        (-1, 0, "assistant", ""),
        (-2, 3, "user", "😀\n"),
    ]
    turns_df = read_table(spark, sample, "conversations").unionByName(
        create_small_dataframe(spark, edge_case_rows, ROWS)
    )
    # Build a synthetic rejected conversation by dropping one turn.
    rejected_expr = "filter(turns, (turn, i) -> i <> pmod(conv_id, 4)) AS rejected"
    result = format_preferences(
        collect_turns(turns_df).selectExpr("conv_id", "turns AS chosen", rejected_expr)
    )
    expected = []
    for conv_id, turn_rows in groupby(
        dict.fromkeys(collect_sorted_rows(turns_df, "conv_id", "turn", "role", "text")),
        lambda row: row[0],
    ):
        turns = [(role or "unknown", text or "") for *_, role, text in turn_rows]
        expected.append(
            (
                conv_id,
                *format_reference_pair(
                    turns, [turn for i, turn in enumerate(turns) if i != conv_id % 4]
                ),
            )
        )
    assert collect_sorted_rows(result.drop("status")) == expected
