"""Column names shared by the library's tables.

Stage and task ids are not unique across applications, so every key starts with ``log_id``.
"""

LOG_KEY = ["log_id"]
STAGE_KEY = ["log_id", "stage_id"]
STAGE_ATTEMPT_KEY = ["log_id", "stage_id", "stage_attempt_id"]

# Exported tasks are keyed by task id. In event logs, the key is the task index, which all attempts share.
TASK_KEY = ["log_id", "stage_id", "task_id"]
TASK_INDEX_KEY = ["log_id", "stage_id", "stage_attempt_id", "task_index"]

# The unique key of a line, and the sort order of lines within a log.
LINE_KEY = ["log_id", "file_name", "line_no"]
LOG_ORDER = ["file_index", "file_name", "line_no"]

TASK_METRICS = [
    "duration_ms",
    "shuffle_read_bytes",
    "executor_run_time_ms",
    "jvm_gc_time_ms",
    "shuffle_write_bytes",
    "spill_memory_bytes",
    "spill_disk_bytes",
    "input_bytes",
    "input_records",
    "shuffle_read_records",
]

# The ratios that the diagnosis rules compare with their thresholds.
SIGNALS = [
    "max_to_median",
    "shuffle_vs_uniform",
    "records_vs_uniform",
    "spill_share",
    "slowest_gc_share",
]

JOIN_RESULT_COLUMNS = ["fact_id", "join_key", "fact_value", "dim_value"]
