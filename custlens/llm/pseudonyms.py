"""Replace PII with format-preserving pseudonyms using only Spark SQL expressions.

Each validated number, date or email local part is permuted within its format, keyed by a secret.
The mapping is deterministic across documents and runs and needs no lookup table or shuffle. Anyone
with the secret can reverse it, so this is pseudonymisation, not anonymisation.

Keys derived from the secret appear in query plans. To keep them out of event logs, set
`spark.sql.redaction.string.regex` to `[0-9a-f]{64}`.
"""

from collections.abc import Callable, Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    array_join,
    coalesce,
    col,
    concat,
    concat_ws,
    greatest,
    length,
    lit,
    regexp_extract_all,
    size,
    split,
    struct,
    substr,
    transform,
    when,
)

from custlens.llm.feistel import FeistelCipher
from custlens.llm.frames import let, scan, unpack_rows
from custlens.llm.personal_formats import PII_FORMATS

PII_KINDS = tuple(dict.fromkeys(fmt.kind for fmt in PII_FORMATS))

_SEGMENT_SCHEMA = (
    "struct<new: struct<kind: string, value: string>, rest: string, overhang: int>"
)


def pseudonymise(
    docs: DataFrame, secret: str, kinds: Collection[str] = PII_KINDS
) -> DataFrame:
    """Pseudonymise each row's `text` and list the pseudonyms as (kind, value) in `replacements`.

    Cards and IBANs must pass their checksums, and IP addresses, phone numbers, SSNs and dates
    (1900 to 2099) must be in valid ranges. Pseudonyms pass the same checks. Invalid matches and all
    other text are left unchanged, and a value starting inside an invalid match is still detected.
    If two valid values overlap, the first is replaced. Null text stays null, with no replacements.
    Rows are processed independently, so ids and duplicates have no effect.
    """
    return _rewrite_documents(docs, secret, kinds, inverse=False)


def restore(
    docs: DataFrame, secret: str, kinds: Collection[str] = PII_KINDS
) -> DataFrame:
    """Reverse `pseudonymise`, given the same secret and kinds.

    The round trip is exact, with two exceptions. An abbreviated month name is restored in full if
    its pseudonym is May. A card is misparsed if its pseudonym, combined with the preceding digits,
    happens to pass validation.
    """
    return _rewrite_documents(docs, secret, kinds, inverse=True)


def _rewrite_documents(
    docs: DataFrame, secret: str, kinds: Collection[str], inverse: bool
) -> DataFrame:
    if not secret or not kinds or set(kinds) - set(PII_KINDS):
        raise ValueError(
            f"give a secret, and one or more kinds out of {', '.join(PII_KINDS)}"
        )
    formats = [fmt for fmt in PII_FORMATS if fmt.kind in kinds]
    candidate_pattern = (
        rf"(?<![0-9A-Za-z])(?=({'|'.join(fmt.pattern for fmt in formats)})(?!\d))"
    )

    def rewrite_value(value: Column) -> Column:
        """Rewrite the value with the first format that accepts it, or return null."""
        cases = []
        for kind, pattern, rewrite in formats:
            replacement = rewrite(value, FeistelCipher(secret, kind, inverse))
            cases.append(
                when(value.rlike(f"^(?:{pattern})$"), _tag_with_kind(kind, replacement))
            )
        return coalesce(*cases)

    # Every format contains a digit or "@", and prefiltering on these is far cheaper.
    text = col("row.text")
    segments = col("pieces")
    candidates = when(
        text.rlike("[0-9@]"), regexp_extract_all(text, lit(candidate_pattern), 1)
    )
    segments_expr = let(
        candidates,
        lambda matches: when(
            size(matches) > 0,
            _split_at_candidates(text, candidate_pattern, matches, rewrite_value),
        ),
    )
    rewritten_parts = transform(
        segments, lambda segment: concat_ws("", segment.new["value"], segment.rest)
    )
    return unpack_rows(
        docs.select(struct("*").alias("row")).withColumn("pieces", segments_expr),
        text=coalesce(array_join(rewritten_parts, ""), text),
        replacements=coalesce(array_compact(segments["new"]), array()),
    )


def _split_at_candidates(
    text: Column,
    candidate_pattern: str,
    candidates: Column,
    rewrite_value: Callable[[Column], Column],
) -> Column:
    """Split the text into segments at the start of each candidate match.

    Each segment has a replacement or null in `new`, and the unchanged text in `rest`. Candidates
    can overlap: `overhang` counts the characters of a replaced value that fall in later segments.
    """

    def process_candidate(previous: Column, entry: Column) -> Column:
        def build_segment(replacement: Column) -> Column:
            n_consumed = when(replacement.isNull(), previous.overhang).otherwise(
                length(entry["value"])
            )
            overhang = greatest(n_consumed - length(entry.text), lit(0))
            return struct(
                replacement, substr(entry.text, n_consumed + 1), overhang
            ).cast(_SEGMENT_SCHEMA)

        return let(
            when(previous.overhang == 0, rewrite_value(entry["value"])), build_segment
        )

    def scan_parts(parts: Column) -> Column:
        initial_segment = struct(lit(None), substr(parts[0], lit(2)), lit(0)).cast(
            _SEGMENT_SCHEMA
        )
        entries = transform(
            candidates,
            lambda value, i: struct(value.alias("value"), parts[i + 1].alias("text")),
        )
        return scan(entries, initial_segment, process_candidate)

    # Prepend a space so that a match at the start of the text still has a preceding segment.
    return let(split(concat(lit(" "), text), candidate_pattern), scan_parts)


def _tag_with_kind(kind: str, value: Column) -> Column:
    kind_col = lit(kind).alias("kind")
    return let(value, lambda x: when(x.isNotNull(), struct(kind_col, x.alias("value"))))
