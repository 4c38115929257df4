"""Batch jobs. Each takes a SparkSession and a data directory, and returns its result as a DataFrame.

Jobs that write output also take ``output_dir``. Each job with an exact expected result has a ``.sql``
file of the same name next to it, containing an independent DuckDB reference query for the tests.
"""
