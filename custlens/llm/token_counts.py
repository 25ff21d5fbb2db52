"""Exact token counts, updated incrementally on edits without re-encoding whole documents.

Byte-pair encoding never merges across pre-tokens, so text can be split at pre-token boundaries and
each chunk counted independently. Each document stores these counts in a segment tree. An edit
re-encodes only the affected chunks, then updates their ancestors' sums to get the new total.
"""

import base64
import functools
import os
import re
from dataclasses import dataclass
from pathlib import Path
from typing import Self

import tiktoken
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, collect_set, sort_array, struct

from custlens.llm.frames import unpack_rows
from custlens.llm.segment_tree import Leaf, SegmentTree
from custlens.llm.texts import decode_utf8, apply_arrow_udf, encode_utf8

DEFAULT_VOCABULARY = "byte_bpe_50k.tiktoken"
PIECE_CHARS = 256

# Byte-level BPE pre-tokens: contractions, runs of letters, digits or symbols, and whitespace.
# Long whitespace runs are matched in blocks to avoid overflowing the regex engine's stack.
PRE_TOKEN_PATTERN = (
    r"'(?:s|t|re|ve|m|ll|d)| ?\p{L}++| ?\p{N}++| ?[^\s\p{L}\p{N}]++"
    r"|(?>\s{256}(?=\s\s))*\s+(?!\S)|\s"
)
# Pre-token boundaries that depend only on the two adjacent characters: the start of whitespace
# and, for scripts written without spaces, punctuation after a letter or digit.
_BOUNDARY_PATTERN = re.compile(
    r"(?<=\S)[ \t\r\n]|(?<=[0-9A-Za-zぁ-ゖ一-龥])[,./:;、。，]"
)

_TREE_SCHEMA = "struct<chars: array<int>, tokens: array<int>>"


@dataclass(frozen=True)
class Tokenizer:
    """A byte-level BPE tokenizer, serialized with the job so executors don't need the rank file."""

    encoding: tiktoken.Encoding

    @classmethod
    def load(cls, path: str | Path | None = None) -> Self:
        """Load a `.tiktoken` rank file, by default from the TOKENIZER_DIR directory."""
        if path is None and "TOKENIZER_DIR" not in os.environ:
            raise ValueError("give the path of a rank file, or set TOKENIZER_DIR")
        rank_file = Path(path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY))
        entries = map(bytes.split, rank_file.read_bytes().splitlines())
        ranks = {base64.b64decode(token): int(rank) for token, rank in entries}
        encoding_kwargs = {
            "pat_str": PRE_TOKEN_PATTERN,
            "mergeable_ranks": ranks,
            "special_tokens": {},
        }
        return cls(tiktoken.Encoding(rank_file.name, **encoding_kwargs))

    def leaves(self, text: str, piece_chars: int) -> list[Leaf]:
        """Return (chars, tokens) per chunk, splitting at the first boundary after `piece_chars`."""
        encode = self.encoding.encode_ordinary
        leaves = []
        start = 0
        while start < len(text):
            boundary = _BOUNDARY_PATTERN.search(text, start + max(piece_chars, 1))
            end = boundary.start() if boundary else len(text)
            leaves.append((end - start, len(encode(text[start:end]))))
            start = end
        return leaves


def with_token_trees(
    docs: DataFrame, tokenizer: Tokenizer, piece_chars: int = PIECE_CHARS
) -> DataFrame:
    """Add `n_tokens` and the `token_tree` column required by `apply_edits`, without a shuffle.

    Null or empty text has no tokens, and special tokens are encoded as ordinary text. Smaller
    chunks make edits cheaper and trees larger, but never affect the counts.
    """

    def build_tree(text: bytes) -> dict:
        return vars(SegmentTree.of(tokenizer.leaves(decode_utf8(text), piece_chars)))

    indexed = docs.withColumn(
        "token_tree", apply_arrow_udf(build_tree, _TREE_SCHEMA, encode_utf8())
    )
    return indexed.withColumn("n_tokens", col("token_tree.tokens")[1].cast("long"))


def apply_edits(
    indexed: DataFrame,
    edits: Column,
    tokenizer: Tokenizer,
    piece_chars: int = PIECE_CHARS,
) -> DataFrame:
    """Apply edits to `with_token_trees` output, updating `text`, `token_tree` and `n_tokens`.

    `edits` is an array of (start, n_deleted, inserted), using zero-based code point offsets. Edits
    are applied sequentially, each to the previous result, and clamped to the text bounds. A null
    array or edit is a no-op, and null fields default to 0 or empty. `reencoded_chars` reports the
    number of characters encoded. A tree that is missing or does not match the text length is
    rebuilt first.
    """
    packed = indexed.select(struct("*").alias("row"), edits.alias("edits"))
    return _apply_row_edits(packed, tokenizer, piece_chars)


def apply_edit_log(
    indexed: DataFrame,
    edit_log: DataFrame,
    tokenizer: Tokenizer,
    piece_chars: int = PIECE_CHARS,
) -> DataFrame:
    """Apply a log of (doc_id, edit_no, start, n_deleted, inserted) rows, as in `apply_edits`.

    Each document's edits are ordered by `edit_no`, nulls first, with ties broken by the remaining
    columns. Log rows are deduplicated. Edits with a null or unmatched `doc_id` are ignored.
    """
    edit = struct("edit_no", "start", "n_deleted", "inserted")
    edits = edit_log.groupBy("doc_id").agg(sort_array(collect_set(edit)).alias("edits"))
    packed = indexed.select("doc_id", struct("*").alias("row"))
    return _apply_row_edits(
        packed.join(edits, "doc_id", "left"), tokenizer, piece_chars
    )


def _apply_row_edits(
    packed: DataFrame, tokenizer: Tokenizer, piece_chars: int
) -> DataFrame:
    result = apply_arrow_udf(
        functools.partial(_edit_document, tokenizer, piece_chars),
        f"text string, token_tree {_TREE_SCHEMA}, n_tokens long, reencoded_chars long",
        encode_utf8("row.text"),
        col("row.token_tree"),
        col("edits"),
    )
    edited = packed.withColumn("new", result)
    return unpack_rows(
        edited,
        **{name: edited.new[name] for name in edited.schema["new"].dataType.names},
    )


def _edit_document(
    tokenizer: Tokenizer,
    piece_chars: int,
    data: bytes,
    sums: dict | None,
    edits: list | None,
) -> tuple:
    text = decode_utf8(data)
    tree = sums and SegmentTree(**sums)
    reencoded_chars = 0
    if not tree or tree.chars[1] != len(text):
        tree = SegmentTree.of(tokenizer.leaves(text, piece_chars))
        reencoded_chars = len(text)
    for edit in filter(None, edits or ()):
        start = min(max(edit["start"] or 0, 0), len(text))
        end = min(start + max(edit["n_deleted"] or 0, 0), len(text))
        # Include one character of context on each side so the region's boundaries remain valid.
        first_leaf, region_start, _ = tree.locate(start - 1)
        last_leaf, _, region_end = tree.locate(end)
        region = (
            text[region_start:start] + (edit["inserted"] or "") + text[end:region_end]
        )
        # Let chunks grow to twice the target size before the tree needs additional leaves.
        required_size = len(region) // (last_leaf + 1 - first_leaf) + 1
        chunk_size = min(max(piece_chars, required_size), 2 * piece_chars)
        tree.replace(first_leaf, last_leaf, tokenizer.leaves(region, chunk_size))
        text = text[:region_start] + region + text[region_end:]
        reencoded_chars = reencoded_chars + len(region)
    return text, vars(tree), tree.n_tokens, reencoded_chars
