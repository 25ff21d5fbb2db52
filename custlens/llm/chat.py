"""Convert conversations into training examples by prefix-target expansion.

Each assistant turn produces one example: all earlier turns as context, followed by that reply.
The loss mask covers only the reply. A turn is formatted as `<|turn|>role<|text|>text<|end|>`
followed by a newline.
"""

import re

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_remove,
    asc_nulls_last,
    col,
    collect_list,
    concat,
    inline,
    lead,
    left,
    length,
    lit,
    pmod,
    posexplode,
    regexp_replace,
    row_number,
    sort_array,
    split,
    split_part,
    struct,
    substr,
    substring,
    transform,
    when,
)

from custlens.llm.frames import split_into_blocks
from custlens.llm.texts import text_or_empty

TURN = "<|turn|>"
TEXT = "<|text|>"
END = "<|end|>\n"
TRAINED_ROLE = "assistant"
LONG_CONVERSATION_TURNS = 1_000
EXAMPLES_PER_BLOCK = 128

# Lookahead for what follows the opening bracket of a control token in this and other common
# chat templates: <|...|>, <s>, </s>, <<SYS>>, <</SYS>>, [INST] and [/INST].
_CONTROL_TOKEN_PATTERN = r"(?=\||/?s>|/?SYS>|/?INST\])"


def escape(text: Column) -> Column:
    """Escape control tokens with a backslash after the opening bracket. Other text is unchanged.

    Already escaped tokens get an extra backslash, so that `unescape` is an exact inverse.
    """
    return regexp_replace(text, rf"([<\[])(\\*+){_CONTROL_TOKEN_PATTERN}", r"$1\\$2")


def unescape(text: Column) -> Column:
    """Reverse `escape`, restoring the original text."""
    return regexp_replace(text, rf"([<\[])\\(\\*+){_CONTROL_TOKEN_PATTERN}", "$1$2")


def build_prefix_examples(
    conversations_df: DataFrame,
    keep_unanswered: bool = True,
    train_end_marker: bool = False,
) -> DataFrame:
    """Build one training example per assistant turn from (conv_id, turn, role, text) rows.

    Each example has `conv_id`, `n_turns`, the formatted `text`, and a loss mask spanning
    [`loss_start`, `loss_end`) in zero-based code point offsets. `is_last` marks the example that
    covers the whole conversation. With `keep_unanswered`, a conversation that ends on another role
    also gets such an example, with an empty mask, so that no turn is lost. With `train_end_marker`,
    the mask includes the reply's end marker, which teaches the model to stop.

    Turns are ordered by `turn` (nulls last), then by role and text. Duplicate rows count as
    separate turns. A null role or text is treated as empty, and rows with a null id form one
    conversation. Other columns are ignored.

    Each conversation is formatted once, since its last example needs the full transcript anyway,
    and the examples are sliced from it. Total output size is quadratic in conversation length, so
    if any conversation is long, blocks of examples are repartitioned across tasks before slicing.
    """
    # Sort first so that the blocks are deterministic across task retries.
    offset_blocks = split_into_blocks(sort_array("cuts"), EXAMPLES_PER_BLOCK)
    blocks_df = _build_transcripts(
        conversations_df, keep_unanswered, train_end_marker
    ).select("conv_id", "transcript", posexplode(offset_blocks).alias("block", "cuts"))
    if (
        not conversations_df.groupBy("conv_id")
        .count()
        .filter(col("count") > LONG_CONVERSATION_TURNS)
        .isEmpty()
    ):
        n_partitions = int(
            conversations_df.sparkSession.conf.get("spark.sql.shuffle.partitions")
        )
        blocks_df = blocks_df.repartitionById(
            n_partitions, pmod(F.hash("conv_id"), n_partitions) + col("block")
        )
    offsets_df = blocks_df.select("conv_id", "transcript", inline("cuts"))
    text = left("transcript", col("end").cast("int")).alias("text")
    return offsets_df.select(
        "conv_id", "n_turns", text, "loss_start", "loss_end", "is_last"
    )


def parse_turns(example: Column | str = "text") -> Column:
    """Parse a formatted example into an array of unescaped (role, text) structs, one per turn."""

    def extract_field(turn: Column, position: int) -> Column:
        turn_body = substr(turn, lit(len(TURN) + 1))
        return unescape(split_part(turn_body, lit(TEXT), lit(position)))

    turns = array_remove(split(example, re.escape(END)), "")
    return transform(
        turns,
        lambda turn: struct(
            extract_field(turn, 1).alias("role"), extract_field(turn, 2).alias("text")
        ),
    )


def extract_target_text() -> Column:
    """Return the unescaped text covered by an example's loss mask."""
    start = col("loss_start").cast("int")
    end = col("loss_end").cast("int")
    return unescape(substring("text", start + 1, end - start))


def _build_transcripts(
    conversations_df: DataFrame, keep_unanswered: bool, train_end_marker: bool
) -> DataFrame:
    """Build each conversation's transcript, with its example and loss mask offsets in `cuts`."""
    turns_df = conversations_df.select(
        "conv_id",
        "turn",
        text_or_empty("role").alias("role"),
        text_or_empty().alias("text"),
    )
    turn_header = concat(lit(TURN), escape(turns_df.role), lit(TEXT))
    formatted_df = turns_df.withColumn(
        "written", concat(turn_header, escape(turns_df.text), lit(END))
    )

    turn_window = Window.partitionBy("conv_id").orderBy(
        asc_nulls_last("turn"), "role", "text"
    )
    cumulative_window = turn_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    offsets_df = formatted_df.withColumns(
        {
            "n_turns": row_number().over(turn_window).cast("long"),
            "end": F.sum(length("written")).over(cumulative_window),
            "is_last": lead("role").over(turn_window).isNull(),
        }
    )

    is_target = col("role") == TRAINED_ROLE
    text_end = col("end") - len(END)
    text_start = col("end") - length("written") + length(turn_header)
    example_offsets = struct(
        *("n_turns", "end", "is_last"),
        when(is_target, text_start).otherwise(text_end).alias("loss_start"),
        when(is_target & train_end_marker, col("end"))
        .otherwise(text_end)
        .alias("loss_end"),
    )
    ordered_turns = sort_array(collect_list(struct("n_turns", "written")))["written"]
    return offsets_df.groupBy("conv_id").agg(
        array_join(ordered_turns, "").alias("transcript"),
        collect_list(
            when(is_target | (col("is_last") & keep_unanswered), example_offsets)
        ).alias("cuts"),
    )
