"""Spark jobs. Each takes a SparkSession and a data directory and returns a DataFrame.

Jobs that write tables, models or a report also take `output_dir`, which defaults to a new directory under
`spark.checkpoint.dir`. The `*_sql` modules hold equivalent DuckDB reference queries, which the tests
compare with the Spark results.
"""
