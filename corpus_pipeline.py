"""Five-stage pipeline that builds a training mix from raw documents.

Each stage consumes the previous stage's output. Results are written as Parquet under
`spark.checkpoint.dir` and read back, so executor loss recomputes at most one stage.
The data directory contains `documents`, plus the `labels` and `benchmark` used by two stages.

All stages accept nulls in any column, duplicate rows and empty tables, as documented by their
operators. Columns outside the document schema are dropped, regardless of name.
"""

import argparse
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from custlens.llm.decontamination import drop_contaminated
from custlens.llm.line_dedup import drop_shared_lines
from custlens.llm.mixing import mix_sources
from custlens.llm.queries import cycling_weights, train_toxicity_model
from custlens.llm.simhash import drop_near_duplicates
from custlens.llm.toxicity import drop_toxic
from custlens.plans.lineage import store, new_working_dir
from custlens.queries.tables import table
from custlens.session import build_session
from custlens.sinks.parquet import write_table

DOCUMENT_COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]
MIX_TABLE = "training_mix.parquet"


def filter_toxic_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop toxic documents using a classifier trained on the labelled documents in `sf_dir`."""
    return drop_toxic(
        docs.select(DOCUMENT_COLUMNS), train_toxicity_model(spark, sf_dir)
    )


def deduplicate_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep each shared line only in the first document containing it, and recompute `n_chars`.

    No rows are dropped. Text that is null or has all its lines removed becomes an empty string.
    """
    deduped_df = drop_shared_lines(docs.select(DOCUMENT_COLUMNS))
    return deduped_df.withColumn("n_chars", length("text").cast("long")).select(
        DOCUMENT_COLUMNS
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one document per SimHash group (3-word shingles, Hamming distance at most 3)."""
    return drop_near_duplicates(
        docs.select(DOCUMENT_COLUMNS), shingle_words=3, max_distance=3
    )


def decontaminate_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain at least 80% of a benchmark item's 5-word shingles."""
    return drop_contaminated(
        docs.select(DOCUMENT_COLUMNS), table(spark, sf_dir, "benchmark")
    )


def build_training_mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return the mix in training order, sized to the input word count with source weights 1, 2, 3.

    A document appears once per `epoch` in which it is sampled, each time with its `position`.
    """
    return mix_sources(docs.select(DOCUMENT_COLUMNS), cycling_weights()).documents()


STAGES = [
    ("toxicity", filter_toxic_documents),
    ("line_dedup", deduplicate_lines),
    ("simhash_near_dedup", remove_near_duplicates),
    ("decontamination", decontaminate_documents),
    ("mixing", build_training_mix),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the documents in `sf_dir` and return the written training mix.

    Writes to `output_dir` or a new working directory. Training order follows file name order.
    """
    docs = table(spark, sf_dir, "documents")
    *filter_stages, final_stage = (stage for _, stage in STAGES)
    for stage in filter_stages:
        docs = store(stage(spark, docs, sf_dir))
    return write_table(
        final_stage(spark, docs, sf_dir),
        output_dir or new_working_dir(spark),
        MIX_TABLE,
    )


def main(argv: Sequence[str] | None = None) -> None:
    """Build and write the training mix for a data directory."""
    parser = argparse.ArgumentParser(description=main.__doc__)
    parser.add_argument("--master", help="Spark master, such as local[8]")
    parser.add_argument(
        "--data", required=True, help="folder of documents, labels and benchmark"
    )
    parser.add_argument("--out", required=True, help=f"folder for {MIX_TABLE}")
    arguments = parser.parse_args(argv)
    run(build_session(arguments.master), arguments.data, arguments.out)


if __name__ == "__main__":
    main()
