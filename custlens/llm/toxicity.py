"""A toxicity classifier on character n-grams, scaled by naive Bayes log-count ratios.

Following Wang and Manning (2012), each feature is multiplied by its log-likelihood ratio between
toxic and clean text, and a regularised linear model is fitted on top. Discriminative n-grams can
then get large weights with little penalty, while the rest stay near zero. Using characters instead
of words makes the model robust to language, inflection and punctuation.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count_if,
    log,
    sha2,
    tanh,
    unhex,
    when,
    xxhash64,
)

from custlens.llm.texts import (
    code_points,
    decode_utf8,
    apply_arrow_udf,
    limit_arrow_batch_size,
    encode_utf8,
)
from custlens.plans.lineage import store

SHORTEST, LONGEST = 3, 7
HASH_BITS = 21
# Features saturate from 0 towards 1, reaching 0.5 at one occurrence per this many characters.
HALF_SATURATION_CHARS = 1_000
# Minimum G-test statistic for an n-gram to be selected as a feature (p < 0.005).
MIN_CHI_SQUARED = 7.88
MAX_EXAMPLES = 250_000
EXAMPLES_PER_TASK = 8_000
THRESHOLD = 0.5
# Hash text in blocks to bound memory, since hashes take about 60 bytes per character.
BLOCK_CHARS = 2**16

_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
# Sum features in fixed point so the result is independent of summation order.
_FIXED_POINT_SCALE = 1_024
# MLlib stores a vector as (type, size, indices, values).
_SPARSE_VECTOR_TYPE = 0


@dataclass(frozen=True)
class ToxicityModel:
    """A linear model with one weight per hashed n-gram. All fields are JSON-serializable."""

    grams: tuple[int, ...]
    weights: tuple[float, ...]
    intercept: float

    def score(self, text: Column | str = "text") -> Column:
        """Return the text's toxicity probability. Null or empty text uses only the intercept."""
        compute_terms = self.terms()
        margin = apply_arrow_udf(
            lambda data: float(compute_terms(data)[1].sum()),
            "double",
            encode_utf8(text),
        )
        return (1 + tanh((margin + self.intercept) / 2)) / 2

    def terms(self) -> Callable[[bytes], tuple[np.ndarray, np.ndarray]]:
        """Return a function that maps text to its vocabulary indices and weighted features."""
        vocabulary = np.array(self.grams, np.uint32)
        weights = np.array(self.weights)
        vocabulary_mask = np.zeros(2**HASH_BITS, bool)
        vocabulary_mask[vocabulary] = True

        def compute_terms(text: bytes) -> tuple[np.ndarray, np.ndarray]:
            hashes, features = _extract_features(text, vocabulary_mask)
            indices = np.searchsorted(vocabulary, hashes)
            return indices, features * weights[indices]

        return compute_terms


def fit_toxicity(
    docs: DataFrame, labels: DataFrame, max_examples: int = MAX_EXAMPLES
) -> ToxicityModel:
    """Train a model on the documents with a 0/1 or boolean label in `labels` (doc_id, toxic).

    Examples are deduplicated by text, and a text is toxic if any of its labels is. Null text is
    treated as empty. If there are more than `max_examples` distinct texts, a deterministic sample
    of about that size is used. Null and unmatched labels are ignored. Class weights are balanced.
    If a class is missing or no n-gram is discriminative, the model predicts a constant score: the
    toxic fraction, smoothed with one extra clean example.

    Every discriminative n-gram gets a weight, so model size is bounded only by the hash space.
    """
    examples = store(_distinct_examples(docs, labels, max_examples))
    n_examples, n_toxic = examples.agg(
        F.count("*"), count_if(col("label") == 1)
    ).first()
    n_partitions = n_examples // EXAMPLES_PER_TASK + 1
    ratios = (
        _log_count_ratios(examples.coalesce(n_partitions))
        if 0 < n_toxic < n_examples
        else {}
    )
    if not ratios:
        return ToxicityModel(
            (),
            (),
            math.log(n_toxic / (n_examples + 1 - n_toxic)) if n_toxic else -math.inf,
        )

    nb_model = ToxicityModel(tuple(ratios), tuple(ratios.values()), 0.0)
    compute_terms = nb_model.terms()
    n_features = len(ratios)
    features = apply_arrow_udf(
        lambda text: (_SPARSE_VECTOR_TYPE, n_features, *compute_terms(text)),
        VectorUDT(),
        examples.text,
    )
    class_weight = (
        n_examples
        / 2
        / when(col("label") == 1, n_toxic).otherwise(n_examples - n_toxic)
    )
    # Not materialized: the vectors can be larger than the texts, and the estimator caches them.
    training_data = examples.select(
        "label", class_weight.alias("weight"), features.alias("features")
    )
    # Standardising the features would undo their scaling.
    estimator = LogisticRegression(
        regParam=1 / n_examples, standardization=False, weightCol="weight"
    )
    # The square root balances parallelism against the cost of sending a full gradient per task.
    lr_model = estimator.fit(training_data.coalesce(math.ceil(math.sqrt(n_partitions))))
    weights = lr_model.coefficients.toArray() * nb_model.weights
    return replace(
        nb_model, weights=tuple(weights.tolist()), intercept=lr_model.intercept
    )


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Keep rows that score below the threshold, preserving duplicates and all columns."""
    return docs.filter(model.score() < threshold)


def _distinct_examples(
    docs: DataFrame, labels: DataFrame, max_examples: int
) -> DataFrame:
    """Return (text, label) examples, deduplicated by content hash before sampling."""
    label = col("toxic").try_cast("double")
    labels_by_doc = labels.filter(label.isin(0, 1)).groupBy("doc_id")
    doc_labels = labels_by_doc.agg(F.max(label).cast("int").alias("label"))
    digest = unhex(sha2(encode_utf8(), 256))
    texts = docs.select("doc_id", digest.alias("digest"), encode_utf8().alias("text"))
    labels_by_digest = texts.drop("text").join(doc_labels, "doc_id").groupBy("digest")
    deduplicated = store(
        labels_by_digest.agg(
            F.min("doc_id").alias("doc_id"), F.max("label").alias("label")
        )
    )
    uniform_hash = xxhash64("digest") / 2.0**64 + 0.5
    sample = deduplicated.filter(
        uniform_hash <= max_examples / max(deduplicated.count(), 1)
    )
    # Deduplicate again, since the selected document may itself have duplicate rows.
    return (
        texts.join(broadcast(sample), ["doc_id", "digest"])
        .select("text", "label")
        .distinct()
    )


def _log_count_ratios(examples: DataFrame) -> dict[int, float]:
    """Return the log-count ratios of the n-grams that pass the G-test, ordered by hash."""
    limit_arrow_batch_size(examples.sparkSession)
    partial_counts = examples.mapInArrow(
        _class_counts, "gram int, clean long, toxic long"
    )
    sum_exprs = (
        (F.sum(name) / _FIXED_POINT_SCALE).alias(name) for name in ("clean", "toxic")
    )
    counts = store(partial_counts.groupBy("gram").agg(*sum_exprs))
    total_clean, total_toxic = counts.agg(F.sum("clean"), F.sum("toxic")).first()
    if not total_clean or not total_toxic:
        return {}

    toxic_prior = total_toxic / (total_clean + total_toxic)
    class_stats = [(counts.toxic, toxic_prior), (counts.clean, 1 - toxic_prior)]
    # Smooth the ratio towards 1 with two pseudocounts, split according to the class priors.
    toxic_rate, clean_rate = (count / prior + 2 for count, prior in class_stats)
    ngram_total = counts.toxic + counts.clean
    g_statistic = sum(
        when(count > 0, 2 * count * log(count / (ngram_total * prior))).otherwise(0)
        for count, prior in class_stats
    )
    selected = counts.filter(g_statistic >= MIN_CHI_SQUARED).select(
        "gram", log(toxic_rate / clean_rate)
    )
    hashes, ratios = selected.toArrow().sort_by("gram").columns
    return dict(zip(hashes.to_pylist(), ratios.to_pylist(), strict=True))


def _class_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sum feature values by class within one partition."""
    sums = np.zeros((2, 2**HASH_BITS), np.int64)
    for batch in batches:
        for text, label in zip(
            batch["text"].to_pylist(), batch["label"].to_pylist(), strict=True
        ):
            hashes, features = _extract_features(text)
            np.add.at(
                sums[label],
                hashes,
                np.ceil(features * _FIXED_POINT_SCALE).astype(np.int64),
            )
    observed = np.flatnonzero(sums.any(axis=0)).astype(np.int32)
    yield pa.record_batch(
        {"gram": observed, "clean": sums[0, observed], "toxic": sums[1, observed]}
    )


def _extract_features(
    text: bytes, vocabulary_mask: np.ndarray | None = None
) -> tuple[np.ndarray, np.ndarray]:
    """Return distinct n-gram hashes and their features, optionally filtered by `vocabulary_mask`.

    Case and whitespace are normalized first.
    """
    normalized = f" {' '.join(decode_utf8(text).casefold().split())} "
    if len(normalized) <= BLOCK_CHARS:
        hashes, counts = _count_block_ngrams(normalized, 0, vocabulary_mask)
    else:
        totals = np.zeros(2**HASH_BITS, np.uint32)
        for start in range(0, len(normalized), BLOCK_CHARS):
            hashes, counts = _count_block_ngrams(normalized, start, vocabulary_mask)
            totals[hashes] += counts.astype(np.uint32)
        hashes = np.flatnonzero(totals)
        counts = totals[hashes]
    return hashes, counts / (counts + len(normalized) / HALF_SATURATION_CHARS)


def _count_block_ngrams(
    text: str, start: int, vocabulary_mask: np.ndarray | None
) -> tuple:
    """Return the distinct hashes and counts of the n-grams that start in one block."""
    chars = code_points(text[start : start + BLOCK_CHARS + LONGEST - 1])
    rolling_hashes = [chars * _HASH_MULTIPLIER]
    for offset in range(1, LONGEST):
        rolling_hashes.append(
            (rolling_hashes[-1][:-1] ^ chars[offset:]) * _HASH_MULTIPLIER
        )
    hashes = np.concatenate(
        [values[:BLOCK_CHARS] for values in rolling_hashes[SHORTEST - 1 :]]
    )
    hashes >>= 32 - HASH_BITS
    return np.unique(
        hashes if vocabulary_mask is None else hashes[vocabulary_mask.take(hashes)],
        return_counts=True,
    )
