"""Batch jobs.

Each job provides a composable DataFrame transformation and a `(spark, data_dir)` entry point that runs it on the
input tables in a directory. Entry points that write data also take an `output` directory, which defaults to a new
directory under `spark.checkpoint.dir`. A `.sql` file next to a job holds the DuckDB reference query used to test it.
"""
