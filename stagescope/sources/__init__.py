"""Data sources and sinks: tables, log archives and job outputs."""
