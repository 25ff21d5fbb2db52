"""Tests that positive-unlabelled learning detects low-quality text without negative labels."""

import math

import numpy as np
import pytest

from custlens.llm.pu_learning import fit_positive_unlabelled
from custlens.llm.quality import THRESHOLD, fit_and_score_quality
from custlens.llm.queries import quality_scores
from custlens.llm.text_signals import text_signals
from custlens.queries.tables import table as stored_table
from tests.llm.corpus import documents, generate_text, with_conflicting_columns
from tests.support import assert_same_rows, rows, table


def ids(spark, doc_ids):
    return table(spark, [(doc_id,) for doc_id in doc_ids], "doc_id long")


def test_held_out_accuracy_on_shared_dataset(spark, larger_shop):
    labels_df = stored_table(spark, larger_shop, "labels")
    held_out_df = (
        quality_scores(spark, larger_shop).filter("held_out").join(labels_df, "doc_id")
    )
    positive_rates = dict(rows(held_out_df.groupBy("quality").avg("predicted")))
    assert positive_rates[1] >= 0.95
    assert positive_rates[0] <= 0.1


@pytest.mark.parametrize("prior", [0.3, 0.8])
def test_learns_prior_and_decision_boundary_from_positive_labels_only(spark, prior):
    rng = np.random.default_rng(1)
    is_positive = rng.random(6000) < prior
    features = (
        rng.normal(size=(6000, 3)) * [1, 5, 0] + np.outer(is_positive, [4, 0, 0]) + 10
    )
    is_trusted = is_positive & (rng.random(6000) < 0.3)
    records = zip(features.tolist(), is_trusted.tolist())
    schema = "features array<double>, trusted boolean"
    model = fit_positive_unlabelled(table(spark, records, schema).coalesce(2), 3)
    assert model.prior == pytest.approx(prior, abs=0.04)
    assert (
        (features @ model.weights + model.intercept > 0) == is_positive
    ).mean() >= 0.96


def test_detects_low_quality_text_and_scores_edge_case_rows(spark):
    high_quality = [(n, generate_text(n, 40 + n)) for n in range(150)]
    all_caps = [
        (200 + n, generate_text(n).upper().replace(" ", "!! ")) for n in range(20)
    ]
    repetitive = [
        (300 + n, f"{generate_text(n, 1)[:-1]} " * (50 + n)) for n in range(20)
    ]
    edge_cases = [
        (400, None),
        (401, ""),
        (402, generate_text(0, 50_000)),
        (None, generate_text(7)),
        high_quality[0],
    ]
    docs = with_conflicting_columns(
        documents(spark, high_quality + all_caps + repetitive + edge_cases)
    )
    model, scored_df = fit_and_score_quality(
        docs, ids(spark, [*range(0, 150, 2), 0, None, 999])
    )

    scores = dict(rows(scored_df))
    assert scored_df.count() == docs.count()
    assert all(0 <= score <= 1 for score in scores.values())
    assert scores[400] == scores[401]
    assert sum(scores[doc_id] >= THRESHOLD for doc_id, _ in high_quality[1::2]) >= 71
    assert all(scores[doc_id] < THRESHOLD for doc_id, _ in all_caps + repetitive)
    assert_same_rows(docs.select("doc_id", model.score()), scored_df)


def test_scores_default_to_half_without_trusted_documents(spark):
    model, scored_df = fit_and_score_quality(
        documents(spark, [(1, "Some text.")]), ids(spark, [])
    )
    assert rows(scored_df) == [(1, 0.5)]
    assert math.isnan(model.prior)
    assert rows(fit_and_score_quality(documents(spark, []), ids(spark, [1]))[1]) == []


def test_signals_are_zero_for_empty_text_and_finite_for_invalid_utf8():
    assert set(text_signals(b"").values()) == {0}
    assert all(
        map(math.isfinite, text_signals(b"\xff\x00 \xf0\x9f\x98\x80\n\n").values())
    )
