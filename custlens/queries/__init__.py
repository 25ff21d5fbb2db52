"""Predefined queries over a directory of retail tables.

Each query takes a SparkSession and the data directory and returns a DataFrame with monetary values
as doubles. Queries that write output use a new working directory under `spark.checkpoint.dir`; to
choose the output directory, call the corresponding function in `custlens.jobs`.
"""
