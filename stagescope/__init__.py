"""Stagescope diagnoses slow Spark jobs by analyzing event logs across an entire fleet."""

__version__ = "0.1.0"
