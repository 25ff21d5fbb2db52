"""A text quality classifier that needs only positive labels, with no low-quality examples."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit, tanh

from custlens.llm.pu_learning import fit_positive_unlabelled
from custlens.llm.text_signals import text_signals
from custlens.llm.texts import apply_arrow_udf, encode_utf8
from custlens.plans.lineage import store

THRESHOLD = 0.7


@dataclass(frozen=True)
class QualityModel:
    """A linear model over text signals. `prior` is the training corpus's high-quality fraction."""

    weights: dict[str, float]
    intercept: float
    prior: float

    def score(self, text: Column | str = "text") -> Column:
        """Score the full text's similarity to trusted texts from 0 to 1, treating null as empty."""
        return self.score_signals(_extract_features(text))

    def score_signals(self, signals: Column) -> Column:
        """Compute the score from precomputed text signals."""
        terms = (
            signals[index] * weight
            for index, weight in enumerate(self.weights.values())
        )
        return (1 + tanh(sum(terms, lit(self.intercept)) / 2)) / 2


def fit_and_score_quality(
    docs: DataFrame, trusted: DataFrame
) -> tuple[QualityModel, DataFrame]:
    """Fit a positive-unlabelled model and return it with each row's `doc_id` and `score`.

    `trusted` lists the `doc_id` of known high-quality documents, ideally a random sample of them.
    All of `docs` serves as the unlabelled set, and its high-quality fraction is estimated. The
    text is read once; training passes read only a small feature vector per document.

    Null, duplicate and unmatched trusted ids are ignored. Every row of `docs` is used and scored,
    including null and empty texts. If there are no trusted documents, every score is 0.5.
    """
    features_df = store(
        docs.select("doc_id", _extract_features("text").alias("features"))
    )
    labels_df = trusted.select("doc_id", lit(True).alias("trusted")).distinct()
    train_df = store(
        features_df.join(labels_df, "doc_id", "left").fillna({"trusted": False})
    )

    feature_names = list(text_signals(b""))
    weights, intercept, prior = fit_positive_unlabelled(
        train_df.drop("doc_id"), len(feature_names)
    )
    model = QualityModel(
        dict(zip(feature_names, weights, strict=True)), intercept, prior
    )
    return model, train_df.select(
        "doc_id", model.score_signals(train_df.features).alias("score")
    )


def _extract_features(text: Column | str) -> Column:
    return apply_arrow_udf(
        lambda data: [*text_signals(data).values()], "array<float>", encode_utf8(text)
    )
