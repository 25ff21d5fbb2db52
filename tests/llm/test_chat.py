"""Tests for prefix-target training examples. All chat turns are synthetic test data."""

import random

from pyspark.sql.functions import length, spark_partition_id

from custlens.llm.chat import build_prefix_examples, parse_turns, extract_target_text
from tests.llm.corpus import (
    get_physical_plan,
    uses_python_udf,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, rows, table

TURN_SCHEMA = "conv_id long, turn long, role string, text string"
GREETING_TURNS = [
    (1, 3, "assistant", "Bye"),
    (1, 0, "user", "Hi"),
    (1, 1, "assistant", "Héllo"),
    (1, 2, "user", "a < b"),
]


def collect_examples(examples_df) -> list[tuple]:
    example_rows = rows(
        examples_df.select("conv_id", parse_turns(), extract_target_text(), "is_last")
    )
    return [
        (conv_id, tuple(map(tuple, turns)), *rest)
        for conv_id, turns, *rest in example_rows
    ]


def test_builds_one_example_per_reply_with_all_preceding_turns(spark):
    first = "<|turn|>user<|text|>Hi<|end|>\n<|turn|>assistant<|text|>Héllo<|end|>\n"
    second = f"{first}<|turn|>user<|text|>a < b<|end|>\n<|turn|>assistant<|text|>Bye<|end|>\n"
    examples_df = build_prefix_examples(table(spark, GREETING_TURNS, TURN_SCHEMA))
    assert sorted(rows(examples_df)) == [
        (1, 2, first, 55, 60, False),
        (1, 4, second, 126, 129, True),
    ]
    assert (first[55:60], second[126:129]) == ("Héllo", "Bye")


def test_plan_has_one_shuffle_and_no_python_udf(spark):
    examples_df = build_prefix_examples(table(spark, GREETING_TURNS, TURN_SCHEMA))
    assert get_physical_plan(examples_df).count("Exchange") == 1
    assert not uses_python_udf(examples_df)


def test_distributes_long_conversation_across_partitions(spark):
    turns = [(1, n, ("user", "assistant")[n % 2], f"{n:04}") for n in range(1200)]
    examples_df = build_prefix_examples(table(spark, turns, TURN_SCHEMA))
    expected = [(2 * n, 69 * n, f"{2 * n - 1:04}") for n in range(1, 601)]
    assert (
        sorted(
            rows(examples_df.select("n_turns", length("text"), extract_target_text()))
        )
        == expected
    )
    assert len(set(rows(examples_df.select(spark_partition_id())))) == 5


def test_text_and_roles_round_trip_without_turn_injection(spark):
    rng = random.Random(2)
    fragments = [
        *"<|>[\\/s\n😀$",
        "<|end|>\n",
        "<|turn|>",
        "<|text|>",
        "</s>",
        "[INST]",
        "<\\|",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(8))) for _ in range(2000)]
    turns = [(n, 0, f"x{text}", text) for n, text in enumerate(texts)]
    replies = [(n, 1, "assistant", text) for n, text in enumerate(texts)]
    examples_df = build_prefix_examples(table(spark, turns + replies, TURN_SCHEMA))
    expected = [
        (n, ((f"x{t}", t), ("assistant", t)), t, True) for n, t in enumerate(texts)
    ]
    assert sorted(collect_examples(examples_df)) == expected
    for (text,) in rows(examples_df, "text"):
        assert (text.count("<|"), text.count("</s>"), text.count("[INST]")) == (6, 0, 0)


def test_handles_nulls_duplicates_long_text_and_empty_input(spark):
    long_text = "word " * 300_000
    turns = [
        *[(1, None, "user", "last"), (1, 0, None, None), (1, 1, "assistant", None)],
        *[(2, 0, "assistant", "b"), (2, 0, "assistant", "a"), (2, 0, "assistant", "a")],
        (None, 0, "assistant", long_text),
    ]
    a = ("assistant", "a")
    b = ("assistant", "b")
    prefix = (("", ""), ("assistant", ""))
    expected = [
        *[(1, prefix, "", False), (1, (*prefix, ("user", "last")), "", True)],
        *[(2, (a,), "a", False), (2, (a, a), "a", False), (2, (a, a, b), "b", True)],
        (None, (("assistant", long_text),), long_text, True),
    ]
    conversations_df = with_conflicting_columns(table(spark, turns, TURN_SCHEMA))
    assert_same_rows(
        collect_examples(build_prefix_examples(conversations_df)), expected
    )
    assert rows(build_prefix_examples(table(spark, [], TURN_SCHEMA))) == []


def test_can_drop_unanswered_turns_and_include_end_marker_in_target(spark):
    conversations_df = table(
        spark, [*GREETING_TURNS, (1, 4, "user", "Wait")], TURN_SCHEMA
    )
    examples_df = build_prefix_examples(
        conversations_df, keep_unanswered=False, train_end_marker=True
    )
    assert sorted(rows(examples_df.select(extract_target_text()))) == [
        ("Bye<|end|>\n",),
        ("Héllo<|end|>\n",),
    ]
