"""Tests that incremental token counts match a full re-encode with a separate tokenizer library."""

import os
import random

import pytest
import tokenizers
from pyspark.sql.functions import col, lit

from custlens.llm.segment_tree import SegmentTree
from custlens.llm.token_counts import (
    Tokenizer,
    apply_edit_log,
    apply_edits,
    with_token_trees,
)
from custlens.plans.lineage import store
from tests.llm.corpus import (
    documents,
    preserves_conflicting_columns,
    get_physical_plan,
    generate_text,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, rows, table

EDITS_TYPE = "array<struct<start: long, n_deleted: long, inserted: string>>"
EDIT_LOG_SCHEMA = (
    "doc_id long, edit_no long, start long, n_deleted long, inserted string"
)
TEXT_FRAGMENTS = [
    *"ab1 \n\t'.,/和。😀 \x1c\x85",
    "  ",
    "'re",
    "'ll",
    "the",
    " ing",
    "<|endoftext|>",
]


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.load()


@pytest.fixture(scope="module")
def count():
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    reference_tokenizer = tokenizers.Tokenizer.from_file(path)
    reference_tokenizer.encode_special_tokens = True
    return lambda text: len(
        reference_tokenizer.encode(text or "", add_special_tokens=False)
    )


@pytest.mark.parametrize("piece_chars", [1, 7, 256])
def test_token_count_is_exact_after_random_edits(spark, tokenizer, count, piece_chars):
    rng = random.Random(piece_chars)
    cases = []
    expected = []

    def generate_random_text(fragment_limit: int) -> str:
        return "".join(rng.choices(TEXT_FRAGMENTS, k=rng.randrange(fragment_limit)))

    for _ in range(1500):
        text = edited_text = generate_random_text(60)
        edits = []
        for _ in range(rng.randrange(6)):
            start = rng.randrange(len(edited_text) + 2)
            n_deleted = rng.choice([0, 1, 2, 9, 99])
            edits.append(
                (start, n_deleted, generate_random_text(rng.choice([1, 3, 40])))
            )
            edited_text = (
                edited_text[:start] + edits[-1][2] + edited_text[start + n_deleted :]
            )
        cases.append((text, edits))
        expected.append((count(text), edited_text, count(edited_text)))

    input_df = table(spark, cases, f"text string, changes {EDITS_TYPE}").coalesce(2)
    indexed_df = with_token_trees(input_df, tokenizer, piece_chars).withColumn(
        "was", col("n_tokens")
    )
    result_df = apply_edits(indexed_df, col("changes"), tokenizer, piece_chars)
    assert_same_rows(result_df.select("was", "text", "n_tokens"), expected)
    assert "Exchange" not in get_physical_plan(result_df)


def test_editing_stored_long_text_reencodes_only_nearby_text(spark, tokenizer, count):
    text = generate_text(1, 100_000)
    indexed_df = store(with_token_trees(documents(spark, [(1, text)]), tokenizer))
    for start in (300_000, 17):
        edit_log_df = table(spark, [(1, 1, start, 3, "new words")], EDIT_LOG_SCHEMA)
        indexed_df = store(apply_edit_log(indexed_df, edit_log_df, tokenizer))
        text = f"{text[:start]}new words{text[start + 3 :]}"
        ((edited_text, n_tokens, reencoded_chars),) = rows(
            indexed_df, "text", "n_tokens", "reencoded_chars"
        )
        assert (edited_text, n_tokens) == (text, count(text))
        assert reencoded_chars < 600


def test_handles_edge_case_rows_and_edits(spark, tokenizer, count):
    records = [
        (1, None),
        (2, ""),
        (3, "one two"),
        (3, "one two"),
        (None, "no id"),
        (4, "as it is"),
    ]
    indexed_df = with_token_trees(
        with_conflicting_columns(documents(spark, records)), tokenizer
    )
    edit_log = [
        *[(1, None, None, None, "b"), (1, None, None, None, "a"), (2, 1, 5, 5, None)],
        *[(3, 2, 99, -1, " three"), (3, 1, -4, 3, "1"), (3, 1, -4, 3, "1")],
        *[(None, 1, 0, 1, ""), (77, 1, 0, 0, "unknown")],
    ]
    edited_df = apply_edit_log(
        indexed_df, table(spark, edit_log, EDIT_LOG_SCHEMA), tokenizer
    )
    expected_texts = [
        (1, "ba"),
        (2, ""),
        *[(3, "1 two three")] * 2,
        (None, "no id"),
        (4, "as it is"),
    ]
    expected = [(doc_id, text, count(text)) for doc_id, text in expected_texts]
    assert_same_rows(edited_df.select("doc_id", "text", "n_tokens"), expected)
    assert preserves_conflicting_columns(edited_df)
    assert rows(with_token_trees(documents(spark, []), tokenizer)) == []


def test_stale_segment_tree_is_rebuilt(spark, tokenizer, count):
    indexed_df = with_token_trees(documents(spark, [(1, "short")]), tokenizer)
    stale_df = indexed_df.withColumn("text", lit("changed behind its back"))
    result_df = apply_edits(stale_df, lit(None).cast(EDITS_TYPE), tokenizer)
    assert rows(result_df, "n_tokens", "reencoded_chars") == [
        (count("changed behind its back"), 23)
    ]


def test_counts_tokens_in_long_words_and_whitespace_runs(tokenizer, count):
    for text in ("ab" * 50_000, " " * 513 + "x", "\n" * 1_100_000 + "x"):
        assert SegmentTree.of(tokenizer.leaves(text, 256)).n_tokens == count(text)


def test_replacing_leaf_updates_only_ancestor_sums():
    tree = SegmentTree.of([(4, 1), (3, 2), (5, 3)])
    assert [tree.locate(offset) for offset in (-1, 4, 99)] == [
        (4, 0, 4),
        (5, 4, 7),
        (6, 7, 12),
    ]
    tree.replace(5, 5, [(6, 7)])
    assert tree == SegmentTree([0, 15, 10, 5, 4, 6, 5, 0], [0, 11, 8, 3, 1, 7, 3, 0])
