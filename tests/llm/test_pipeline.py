"""Tests for each stage of the corpus pipeline. The toxic term used here is synthetic."""

import pytest

import corpus_pipeline
from custlens.plans.lineage import store
from tests.llm.corpus import documents, generate_text, with_conflicting_columns
from tests.support import assert_same_rows, rows, table

ITEM = generate_text(1, 30)
FOOTER = generate_text(2, 55)
ARTICLE = generate_text(3, 5000)
CLEAN_DOCS = [(i, generate_text(100 + i), f"source {i % 3}") for i in range(80)]
TOXIC_DOCS = [
    (100 + i, f"zworp {generate_text(200 + i)} zworp", "forum") for i in range(20)
]
EDGE_CASE_DOCS = [
    (200, f"{generate_text(4)}\n{FOOTER}", None),
    (201, f"{FOOTER}\n{generate_text(5)}", None),
    (202, ARTICLE, "books"),
    (203, f"{ARTICLE} More", "books"),
    (204, f"{generate_text(6)} {ITEM} {generate_text(7)}", "books"),
    *[
        (205, None, "books"),
        (206, "", "books"),
        (None, generate_text(8), "books"),
        CLEAN_DOCS[0],
    ],
]


@pytest.fixture
def corpus(spark, folder):
    def write_corpus(records) -> str:
        label_rows = [(doc_id, int(source == "forum")) for doc_id, _, source in records]
        tables = {
            "documents": documents(spark, records),
            "labels": table(spark, label_rows, "doc_id long, toxic int"),
            "benchmark": table(spark, [(1, ITEM)], "item_id long, text string"),
        }
        for name, df in tables.items():
            df.write.parquet(f"{folder}/{name}.parquet")
        return folder

    return write_corpus


def test_each_stage_removes_only_targeted_content(spark, corpus):
    data_dir = corpus(CLEAN_DOCS + TOXIC_DOCS + EDGE_CASE_DOCS)
    docs = documents(spark, CLEAN_DOCS + TOXIC_DOCS + EDGE_CASE_DOCS)
    stage_outputs = []
    for _, stage in corpus_pipeline.STAGES:
        docs = store(stage(spark, with_conflicting_columns(docs), data_dir))
        stage_outputs.append(docs)
    non_toxic_df, line_dedup_df, doc_dedup_df, decontaminated_df, mixed_df = (
        stage_outputs
    )
    assert all(
        df.columns == corpus_pipeline.DOCUMENT_COLUMNS for df in stage_outputs[:-1]
    )

    expected = [record[:2] for record in CLEAN_DOCS + EDGE_CASE_DOCS]
    assert_same_rows(non_toxic_df.select("doc_id", "text"), expected)
    expected = [
        (doc_id, {201: generate_text(5), 205: ""}.get(doc_id, text))
        for doc_id, text in expected
    ]
    expected_with_lengths = [(doc_id, text, len(text)) for doc_id, text in expected]
    assert_same_rows(
        line_dedup_df.select("doc_id", "text", "n_chars"), expected_with_lengths
    )
    expected = [record for record in set(expected) if record[0] not in (203, 206)]
    assert_same_rows(doc_dedup_df.select("doc_id", "text"), expected)
    expected = [record for record in expected if record[0] != 204]
    assert_same_rows(decontaminated_df.select("doc_id", "text"), expected)

    mixed_rows = rows(mixed_df.orderBy("position"), "doc_id", "text", "position")
    assert [position for *_, position in mixed_rows] == list(
        range(1, len(mixed_rows) + 1)
    )
    assert {record[:2] for record in mixed_rows} <= set(expected)
    word_counts = [
        sum(len(record[1].split()) for record in records)
        for records in (mixed_rows, expected)
    ]
    assert word_counts[1] - 5000 < word_counts[0] <= word_counts[1]


def test_empty_corpus_produces_empty_mix(spark, corpus, folder):
    corpus_pipeline.main(["--data", corpus([]), "--out", folder])
    mixed_df = spark.read.parquet(f"{folder}/{corpus_pipeline.MIX_TABLE}")
    assert mixed_df.columns == [*corpus_pipeline.DOCUMENT_COLUMNS, "epoch", "position"]
    assert rows(mixed_df) == []


def test_mix_is_deterministic_after_shuffle_output_loss(spark):
    line_dedup_df = corpus_pipeline.deduplicate_lines(
        spark, documents(spark, CLEAN_DOCS + EDGE_CASE_DOCS), ""
    )
    mixed_df = corpus_pipeline.build_training_mix(spark, line_dedup_df, "")
    expected = mixed_df.collect()
    spark_env = spark.sparkContext._jsc.sc().env()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    assert mixed_df.collect() == expected
