"""Predefined queries over the `documents`, `labels` and `benchmark` tables in a data directory."""

import logging

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    asc_nulls_last,
    col,
    crc32,
    lower,
    lpad,
    row_number,
    sha2,
)

from custlens.llm import quality, toxicity
from custlens.llm.decontamination import detect_contamination
from custlens.llm.line_dedup import drop_shared_lines
from custlens.llm.mixing import mix_sources
from custlens.llm.pseudonyms import pseudonymise
from custlens.llm.simhash import near_duplicate_groups
from custlens.queries.tables import table

SECRET_CONFIG_KEY = "spark.custlens.pseudonyms.secret"
EXAMPLE_SECRET = "public example, for trials only"

# Holdout splits for model evaluation, as (number of folds, held-out fold).
QUALITY_FOLD = (4, 2)
TOXICITY_FOLD = (5, 0)

# DuckDB SQL equivalent of `deduplicated_lines`.
DEDUPLICATED_LINES_SQL = """
WITH split AS (
    SELECT doc_id, string_split(coalesce(text, ''), chr(10)) AS lines FROM documents
), lines AS (
    SELECT doc_id, unnest(lines) AS line, generate_subscripts(lines, 1) AS place FROM split
), keyed AS (
    SELECT *, translate(
        trim(line, ' ' || chr(9) || chr(11) || chr(12) || chr(13)),
        'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'
    ) AS line_key
    FROM lines
), judged AS (
    SELECT *,
        length(line_key) >= 10 AND doc_id > min(doc_id) OVER (PARTITION BY line_key) AS dropped
    FROM keyed
)
SELECT
    doc_id,
    count(*) AS n_lines,
    count(*) FILTER (dropped) AS n_dropped,
    sha256(coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (NOT dropped), ''))
        AS kept_sha256
FROM judged
GROUP BY doc_id
"""


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash in hex and the smallest id in its near-duplicate group."""
    groups = near_duplicate_groups(table(spark, data_dir, "documents"))
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop lines seen in earlier documents; return line counts and the remaining text's SHA-256."""
    deduplicated = drop_shared_lines(
        table(spark, data_dir, "documents").select("doc_id", "text")
    )
    return deduplicated.select(
        "doc_id", "n_lines", "n_dropped", sha2("text", 256).alias("kept_sha256")
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality, training on positive labels outside the held-out fold."""
    train_labels = table(spark, data_dir, "labels").filter(~_is_held_out(*QUALITY_FOLD))
    docs = table(spark, data_dir, "documents")
    _, scores = quality.fit_and_score_quality(docs, train_labels.filter("quality = 1"))
    return _select_predictions(scores, QUALITY_FOLD, quality.THRESHOLD)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity, training on labels outside the held-out fold."""
    score = train_toxicity_model(spark, data_dir).score().alias("score")
    scores = table(spark, data_dir, "documents").select("doc_id", score)
    return _select_predictions(scores, TOXICITY_FOLD, toxicity.THRESHOLD)


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each document contains benchmark items, and which ones."""
    return detect_contamination(
        table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark")
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the words sampled per document in a corpus-sized mix weighted by `cycling_weights`."""
    return mix_sources(table(spark, data_dir, "documents"), cycling_weights()).shares()


def pseudonymised_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pseudonymise the PII in each document using the secret from the session config."""
    secret = spark.conf.get(SECRET_CONFIG_KEY, None)
    if not secret:
        warning = "%s is not set, so anyone can undo these pseudonyms"
        logging.getLogger(__name__).warning(warning, SECRET_CONFIG_KEY)
    docs = table(spark, data_dir, "documents").select("doc_id", "text")
    pseudonymised = pseudonymise(docs, secret or EXAMPLE_SECRET)
    return pseudonymised.withColumn(
        "n_replaced", array_size("replacements").cast("long")
    )


def train_toxicity_model(spark: SparkSession, data_dir: str) -> toxicity.ToxicityModel:
    """Train the toxicity classifier on the labels in `data_dir`, excluding the held-out fold."""
    train_labels = table(spark, data_dir, "labels").filter(
        ~_is_held_out(*TOXICITY_FOLD)
    )
    return toxicity.fit_toxicity(table(spark, data_dir, "documents"), train_labels)


def cycling_weights() -> Column:
    """Assign weights 1, 2, 3, 1, 2, ... to sources in code point order, with nulls last."""
    return (row_number().over(Window.orderBy(asc_nulls_last("source"))) - 1) % 3 + 1


def _is_held_out(n_folds: int, fold: int) -> Column:
    return (crc32(col("doc_id").cast("string").cast("binary")) % n_folds).eqNullSafe(
        fold
    )


def _select_predictions(
    scores: DataFrame, holdout: tuple[int, int], threshold: float
) -> DataFrame:
    predicted = (col("score") >= threshold).cast("int").alias("predicted")
    return scores.select(
        "doc_id", _is_held_out(*holdout).alias("held_out"), "score", predicted
    )
