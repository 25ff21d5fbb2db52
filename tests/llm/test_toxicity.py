"""Tests for the toxicity classifier. The toxic terms used here are synthetic nonsense words."""

import math
import random
import string
import zlib

import pytest

from custlens.llm import toxicity
from custlens.llm.queries import toxicity_scores
from custlens.llm.toxicity import ToxicityModel, drop_toxic, fit_toxicity
from custlens.queries.tables import table as stored_table
from tests.llm.corpus import (
    documents,
    preserves_conflicting_columns,
    generate_text,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, rows, table

LABEL_SCHEMA = "doc_id long, toxic int"
# Synthetic toxic text made of random letters, with about 7,500 n-grams unique to it.
LONG_TOXIC_TEXT = "".join(random.Random(1).choices(string.ascii_lowercase, k=1500))


def generate_toxic_text(seed: int, n_words: int = 60) -> str:
    rng = random.Random(seed)
    words = generate_text(seed, n_words).split()
    for i in rng.sample(range(n_words), n_words // 30):
        words[i] = rng.choice(["zworp", "zworpish", "quaxly"])
    return " ".join(words)


def fit_with_rare_toxic_term(spark, extra_toxic_texts: list[str]) -> ToxicityModel:
    toxic_texts = extra_toxic_texts + [f"{generate_text(n)} quaxly" for n in range(12)]
    texts = toxic_texts + [*map(generate_text, range(300))]
    labels_df = table(
        spark, [(n, int(n < len(toxic_texts))) for n in range(len(texts))], LABEL_SCHEMA
    )
    return fit_toxicity(documents(spark, enumerate(texts)), labels_df)


@pytest.fixture(scope="module")
def model(spark):
    records = [
        (n, generate_toxic_text(n) if n % 5 == 0 else generate_text(n))
        for n in range(200)
    ]
    label_rows = [(n, int(n % 5 == 0)) for n in range(200)]
    docs = documents(
        spark,
        [*records, records[0], (200, None), (201, ""), (None, generate_toxic_text(1))],
    )
    edge_case_labels = [(0, 0), (200, 0), (201, 0), (1, None), (None, 1), (999, 1)]
    return fit_toxicity(
        with_conflicting_columns(docs),
        table(spark, label_rows + edge_case_labels, LABEL_SCHEMA),
    )


def test_held_out_accuracy_on_shared_dataset(spark, larger_shop):
    labels_df = stored_table(spark, larger_shop, "labels")
    scored_pdf = (
        toxicity_scores(spark, larger_shop).join(labels_df, "doc_id", "left").toPandas()
    )
    folds = scored_pdf.doc_id.map(lambda doc_id: zlib.crc32(str(doc_id).encode()) % 5)
    assert (scored_pdf.held_out == (folds == 0)).all()
    held_out_pdf = scored_pdf[scored_pdf.held_out].dropna()
    assert (held_out_pdf.predicted == held_out_pdf.toxic).mean() >= 0.95


def test_scores_full_text_regardless_of_case_or_length(spark, model):
    clean_rows = [
        (1, generate_text(900)),
        (1, generate_text(900)),
        (None, generate_text(901)),
        (2, None),
        (3, ""),
    ]
    toxic_rows = [(5, generate_toxic_text(902)), (6, generate_toxic_text(903).upper())]
    long_rows = [
        (4, generate_text(904, 30_000)),
        (7, f"{generate_text(905, 10_000)} {generate_toxic_text(906, 20_000)}"),
    ]
    non_toxic_df = drop_toxic(
        with_conflicting_columns(documents(spark, clean_rows + toxic_rows + long_rows)),
        model,
    )
    assert_same_rows(
        non_toxic_df.select("doc_id"), [(1,), (1,), (None,), (2,), (3,), (4,)]
    )
    assert preserves_conflicting_columns(non_toxic_df)


def test_weights_concentrate_on_toxic_ngrams(model):
    assert model.terms()(b"zworp")[1].sum() > 1
    assert abs(model.terms()(generate_text(5).encode())[1].sum()) < 1


@pytest.mark.parametrize("block_chars", [1, 5, 1000])
def test_ngrams_at_block_boundaries_are_counted_exactly_once(
    model, monkeypatch, block_chars
):
    text = generate_toxic_text(907, 600).encode()
    expected = [array.tolist() for array in model.terms()(text)]
    monkeypatch.setattr(toxicity, "BLOCK_CHARS", block_chars)
    assert [array.tolist() for array in model.terms()(text)] == expected


def test_learns_rare_toxic_term_among_thousands_of_stronger_ngrams(spark):
    fitted_model = fit_with_rare_toxic_term(
        spark, [f"{LONG_TOXIC_TEXT} {n}" for n in range(40)]
    )
    assert len(fitted_model.grams) > 7000
    assert fitted_model.terms()(b"quaxly")[1].sum() + fitted_model.intercept > 0


def test_duplicate_labelled_texts_count_as_one_example(spark):
    baseline_model, duplicates_model = (
        fit_with_rare_toxic_term(spark, [LONG_TOXIC_TEXT] * copies)
        for copies in (1, 40)
    )
    held_out_df = documents(
        spark, [(1, f"{generate_text(900)} quaxly"), (2, generate_text(901))]
    )
    assert rows(drop_toxic(held_out_df, duplicates_model), "doc_id") == [(2,)]
    assert duplicates_model.grams == baseline_model.grams
    assert duplicates_model.weights == pytest.approx(baseline_model.weights, abs=1e-4)
    assert duplicates_model.intercept == pytest.approx(
        baseline_model.intercept, abs=1e-4
    )


def test_conflicting_labels_resolve_to_one_toxic_example(spark):
    docs = documents(spark, [(1, "same"), (1, "same"), (2, "same"), (3, None), (4, "")])
    labels_df = table(spark, [(1, 0), (2, 1), (3, 0), (4, 0)], LABEL_SCHEMA)
    assert fit_toxicity(docs, labels_df) == ToxicityModel((), (), math.log(1 / 2))


def test_scores_are_constant_with_insufficient_training_data(spark):
    docs = documents(spark, [(1, "one text"), (2, "another")])
    negative_only_model = fit_toxicity(docs, table(spark, [(1, 0)], LABEL_SCHEMA))
    assert negative_only_model == ToxicityModel((), (), -math.inf)
    assert rows(docs.select(negative_only_model.score())) == [(0.0,), (0.0,)]
    intercept_only_model = fit_toxicity(
        docs, table(spark, [(1, 0), (2, 1)], LABEL_SCHEMA)
    )
    assert_same_rows(docs.select(intercept_only_model.score()), [(1 / 3,), (1 / 3,)])
    empty_df = documents(spark, [])
    assert (
        rows(
            drop_toxic(empty_df, fit_toxicity(empty_df, table(spark, [], LABEL_SCHEMA)))
        )
        == []
    )


def test_accepts_boolean_labels(spark):
    docs = documents(spark, [(1, "one text"), (2, "another"), (3, "a third")])
    labels_df = table(
        spark, [(1, False), (2, True), (3, None)], "doc_id long, toxic boolean"
    )
    assert fit_toxicity(docs, labels_df) == ToxicityModel((), (), math.log(1 / 2))


def test_max_examples_limits_training_sample_size(spark):
    docs = documents(spark, [(n, f"text {n}") for n in range(1000)])
    labels_df = table(spark, [(n, 1) for n in range(1000)], LABEL_SCHEMA)
    n_examples = math.exp(fit_toxicity(docs, labels_df, max_examples=100).intercept)
    assert n_examples == pytest.approx(100, abs=30)


def test_training_texts_are_deduplicated_before_sampling(spark):
    docs = documents(
        spark, enumerate(["same"] * 950 + [f"text {n}" for n in range(50)])
    )
    labels_df = table(spark, [(n, 1) for n in range(1000)], LABEL_SCHEMA)
    assert math.exp(
        fit_toxicity(docs, labels_df, max_examples=100).intercept
    ) == pytest.approx(51)
