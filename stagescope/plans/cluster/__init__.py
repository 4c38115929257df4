"""Jobs that analyze logs containing Spark job, query plan and executor events."""
