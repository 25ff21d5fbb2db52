"""Helpers for building small document tables. All text is synthetic test data."""

import random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.support import table

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
# Column names that the operators use internally, plus one that needs quoting.
CONFLICTING_COLUMNS = (
    "document",
    "row",
    "_salt",
    "size",
    "count",
    "value",
    "found",
    "edits",
    "label",
    "a.b",
)


def generate_text(seed: int, n_words: int = 60) -> str:
    """Generate sentences of synthetic words, deterministically for a given seed."""
    rng = random.Random(seed)
    syllables = [
        "ba",
        "co",
        "di",
        "fe",
        "gu",
        "ha",
        "ké",
        "lo",
        "mi",
        "nu",
        "ra",
        "se",
        "to",
        "vi",
    ]
    words = [
        (
            rng.choice(["a", "of", "the", "in"])
            if rng.random() < 0.3
            else "".join(rng.choices(syllables, k=rng.randint(2, 4)))
        )
        for _ in range(n_words)
    ]
    sentences = (" ".join(words[start : start + 9]) for start in range(0, n_words, 9))
    return " ".join(f"{sentence.capitalize()}." for sentence in sentences)


def documents(spark: SparkSession, records) -> DataFrame:
    """Create a documents DataFrame from (doc_id, text) or (doc_id, text, source) tuples."""
    document_rows = [
        (doc_id, text, None, source[0] if source else "web", text and len(text) or None)
        for doc_id, text, *source in records
    ]
    return table(spark, document_rows, DOCUMENT_SCHEMA).coalesce(2)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: lit("mine") for name in CONFLICTING_COLUMNS})


def preserves_conflicting_columns(df: DataFrame) -> bool:
    actual = (
        df.select(*(f"`{name}`" for name in CONFLICTING_COLUMNS)).distinct().collect()
    )
    return actual == [("mine",) * len(CONFLICTING_COLUMNS)]


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def uses_python_udf(df: DataFrame) -> bool:
    return any(
        keyword in get_physical_plan(df) for keyword in ("Python", "Pandas", "InArrow")
    )
