"""Runnable jobs. Each takes a SparkSession and the input data directory and returns its main result.

Jobs that write output also take ``output_dir``, which defaults to a new directory under
``spark.checkpoint.dir``. Each module has a ``<module>_sql`` companion with equivalent DuckDB queries,
which the tests use as the reference for job results.
"""
