"""Line-level streaming jobs: ingestion, cleaning and an audit of the rows that cleaning removes."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_if, to_date, when
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StringType, StructType

from custlens.functions.dates import month_diff
from custlens.functions.frames import create_literal_df
from custlens.functions.numbers import line_amount, percentage, sum_or_zero
from custlens.operators.cleaning import clean_lines, is_clean, with_removal_reason
from custlens.plans.parallel import run_concurrently
from custlens.rules import DEFAULT_RULES, Rules
from custlens.schema import (
    CLEAN_LINE_SCHEMA,
    CSV_RECORD_SCHEMA,
    FEED_ENVELOPE_SCHEMA,
    columns,
)
from custlens.sinks.folders import child_path, glob_paths
from custlens.sinks.parquet import BatchTable
from custlens.sources import csv_records
from custlens.streaming.deliveries import deduplicate_lines
from custlens.streaming.job import StreamJob


class CleanLinesStream(StreamJob):
    """Appends each clean feed line to a Parquet table exactly once."""

    def writer(self, stream_df: DataFrame) -> DataStreamWriter:
        clean_df = clean_lines(
            stream_df, self.rules.non_product_codes, keep=FEED_ENVELOPE_SCHEMA.names
        )
        return (
            deduplicate_lines(clean_df)
            .writeStream.format("parquet")
            .option("path", self._table)
        )

    def result(self) -> DataFrame:
        schema = StructType([*FEED_ENVELOPE_SCHEMA, *CLEAN_LINE_SCHEMA])
        if not glob_paths(self.spark, self._table):
            return create_literal_df(self.spark, [], schema)
        return self.spark.read.schema(schema).parquet(self._table)

    @property
    def _table(self) -> str:
        return child_path(self.folder, "clean_lines")


class RemovalAuditStream(StreamJob):
    """Counts total and late-arriving feed lines per posting date and removal reason."""

    def __init__(self, spark: SparkSession, folder: str, rules: Rules = DEFAULT_RULES):
        super().__init__(spark, folder, rules)
        self.audit = BatchTable(
            spark,
            folder,
            "removal_audit",
            "posted_date date, removal_reason string, n_rows long, pct_of_day decimal(5,2), "
            "late_rows long",
        )

    def writer(self, stream_df: DataFrame) -> DataStreamWriter:
        lines_df = with_removal_reason(stream_df, self.rules.non_product_codes).select(
            "line_id",
            "removal_reason",
            to_date("posted_at").alias("posted_date"),
            (month_diff("invoice_date", "posted_at") > 0).alias("is_late"),
        )
        counts_df = (
            deduplicate_lines(lines_df)
            .groupBy("posted_date", "removal_reason")
            .agg(count("*").alias("n_rows"), count_if("is_late").alias("late_rows"))
        )
        return counts_df.writeStream.outputMode("complete").foreachBatch(self._publish)

    def _publish(self, counts_df: DataFrame, batch_id: int) -> None:
        daily_total = F.sum("n_rows").over(Window.partitionBy("posted_date"))
        pct_of_day = percentage("n_rows", "day_rows", 2)
        audit_df = counts_df.withColumn("day_rows", daily_total).withColumn(
            "pct_of_day", pct_of_day
        )
        self.audit.write(batch_id, audit_df)

    def result(self) -> DataFrame:
        return self.audit.read_latest()


class CsvIngestStream(StreamJob):
    """Parses CSV records into clean and quarantine tables, with reconciliation totals per file."""

    schema = CSV_RECORD_SCHEMA
    ORIGIN = ("record_id", "file_name")

    def __init__(self, spark: SparkSession, folder: str, rules: Rules = DEFAULT_RULES):
        super().__init__(spark, folder, rules)
        clean_schema = StructType(
            [*(CSV_RECORD_SCHEMA[name] for name in self.ORIGIN), *CLEAN_LINE_SCHEMA]
        )
        reject_schema = StructType(
            [*CSV_RECORD_SCHEMA, *columns(reject_reason=StringType())]
        )
        self.clean = BatchTable(spark, folder, "clean_lines", clean_schema)
        self.quarantine = BatchTable(spark, folder, "rejected_records", reject_schema)
        self.accounts = BatchTable(
            spark,
            folder,
            "file_accounts",
            "file_name string, n_records long, n_headers long, n_rejected long, n_removed long, "
            "n_clean long, revenue decimal(38,4)",
        )

    def writer(self, stream_df: DataFrame) -> DataStreamWriter:
        return csv_records.parse_records(stream_df).writeStream.foreachBatch(
            self._store
        )

    def _store(self, parsed_df: DataFrame, batch_id: int) -> None:
        non_product_codes = self.rules.non_product_codes
        clean_df = clean_lines(
            csv_records.well_formed_lines(parsed_df),
            non_product_codes,
            keep=self.ORIGIN,
        )
        parsed_df.persist()
        try:
            run_concurrently(
                self.spark,
                lambda: self.clean.write(batch_id, clean_df),
                lambda: self.quarantine.write(
                    batch_id, csv_records.rejected_records(parsed_df)
                ),
            )
            self.accounts.write(batch_id, self._account_for(parsed_df))
        finally:
            parsed_df.unpersist()

    def _account_for(self, parsed_df: DataFrame) -> DataFrame:
        is_well_formed = csv_records.is_well_formed()
        is_clean_line = is_well_formed & is_clean(self.rules.non_product_codes)
        revenue = when(is_clean_line, line_amount())
        return parsed_df.groupBy("file_name").agg(
            count("*").alias("n_records"),
            count_if("is_header").alias("n_headers"),
            count("reject_reason").alias("n_rejected"),
            (count_if(is_well_formed) - count_if(is_clean_line)).alias("n_removed"),
            count_if(is_clean_line).alias("n_clean"),
            sum_or_zero(revenue).alias("revenue"),
        )

    def result(self) -> DataFrame:
        file_totals_df = self.accounts.read_all()
        sum_exprs = [
            F.sum(name).alias(name)
            for name in file_totals_df.columns
            if name != "file_name"
        ]
        return file_totals_df.groupBy("file_name").agg(*sum_exprs)
