"""Structured Streaming jobs that incrementally update stored tables as data arrives.

Data can arrive more than a day late and must still be included, so no job sets a watermark. Each job
has a companion ``.sql`` file that computes its final result as a DuckDB batch query, for the tests.
"""
