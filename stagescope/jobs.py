"""Job registry. Each job takes a SparkSession and the directory containing the input tables."""

from stagescope.plans.archive.analysis import analyze_log_archive, summarize_runs
from stagescope.plans.archive.inventory import (
    log_archive_catalog,
    read_log_archive,
    run_log_check,
)
from stagescope.plans.cluster.executors import executor_idle_time, executor_loss_impact
from stagescope.plans.cluster.queries import job_level_summary, query_operator_findings
from stagescope.plans.joins.comparison import (
    compare_join_mitigations,
    profile_join_mitigations,
)
from stagescope.plans.joins.keys import (
    approx_hot_keys,
    approx_join_size,
    copartition_join_tables,
    join_key_profile,
    join_size_forecast,
    shuffle_balance_forecast,
)
from stagescope.plans.joins.modes import (
    adaptive_skewed_join,
    baseline_skewed_join,
    generated_skew_join,
    salted_skewed_join,
)
from stagescope.plans.joins.salting import (
    auto_salted_outer_join,
    salt_bucket_balance,
    salted_dimension,
)
from stagescope.plans.learning.advice import recommend_mitigation
from stagescope.plans.learning.durations import task_duration_model
from stagescope.plans.learning.patterns import (
    stage_anomaly_scores,
    stage_profile_clusters,
)
from stagescope.plans.learning.verdicts import (
    calibrate_skew_thresholds,
    stage_cause_classifier,
)
from stagescope.plans.logs.analysis import (
    analyze_one_stage,
    analyze_shipped_logs,
    no_signal_triage,
)
from stagescope.plans.logs.audits import (
    logged_join_check,
    metric_coverage_by_version,
    run_control_audit,
)
from stagescope.plans.logs.excerpts import extract_stage_evidence
from stagescope.plans.logs.export import export_log_records
from stagescope.plans.logs.incremental import incremental_diagnosis_refresh
from stagescope.plans.logs.ingest import (
    bad_line_reasons,
    decode_log_events,
    ingest_log_stages,
    ingest_log_tasks,
    log_integrity,
)
from stagescope.plans.logs.retries import (
    speculation_payoff,
    stage_attempt_history,
    task_attempt_outcomes,
)
from stagescope.plans.runs.experiments import (
    experiment_conclusions,
    mitigation_scorecard,
    repeat_run_stability,
    run_comparison,
)
from stagescope.plans.runs.results import (
    result_differences,
    result_fingerprints,
    verify_run_results,
)
from stagescope.plans.runs.tuning import (
    run_lineage_gain,
    run_setting_changes,
    stage_regressions,
)
from stagescope.plans.stages.dependencies import (
    avoidable_shuffle_joins,
    skew_downstream_stages,
    stage_critical_path,
)
from stagescope.plans.stages.diagnosis import (
    data_skew_evidence,
    diagnose_stages,
    diagnose_with_profiles,
    heaviest_shuffle_stage,
    pressure_evidence,
)
from stagescope.plans.stages.fleet import (
    daily_finding_trend,
    finding_overlap,
    recurring_stage_findings,
)
from stagescope.plans.stages.measures import (
    approx_stage_quantiles,
    duration_data_fit,
    small_input_stages,
    stage_duration_stats,
    stage_memory_pressure,
    stage_shuffle_skew,
    stage_tail_time,
    task_duration_histogram,
)
from stagescope.plans.stages.reports import (
    application_summary,
    slowest_stages,
    stage_report,
    stage_task_lists,
)
from stagescope.plans.stages.stragglers import (
    approx_weekly_host_summary,
    slow_host_ranking,
    straggler_alignment,
    straggler_tasks,
)
from stagescope.streaming.archive import stream_log_archive
from stagescope.streaming.facts import stream_hot_keys, stream_skewed_join
from stagescope.streaming.lines import (
    stream_stage_status,
    stream_task_upserts,
    stream_unfinished_tasks,
)
from stagescope.streaming.tasks import (
    stream_activity_sessions,
    stream_pressure_windows,
    stream_stage_findings,
)

__all__ = sorted(name for name, job in globals().items() if callable(job))
