"""Write a job's outputs concurrently."""

import functools
import logging
from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession

from custlens.plans.parallel import run_concurrently
from custlens.sinks.csv import CsvExport, write_csv

log = logging.getLogger(__name__)

OutputBuilders = Mapping[str, Callable[[], DataFrame]]


def publish(
    spark: SparkSession, outputs: OutputBuilders, folder: str
) -> dict[str, CsvExport]:
    """Build each named table and write it as CSV, overwriting any previous output."""

    def write_output(name: str) -> CsvExport:
        export = write_csv(outputs[name](), folder, name)
        log.info("wrote %s", export.path)
        return export

    exports = run_concurrently(
        spark, *(functools.partial(write_output, name) for name in outputs)
    )
    return dict(zip(outputs, exports, strict=True))
