"""Predict task duration from the volume of data processed."""

import logging

from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stagescope.model import STAGE_KEY, TASK_KEY
from stagescope.operators.hot_groups import skew_safe_join
from stagescope.operators.quantiles import aggregate_with_quantiles
from stagescope.plans.learning.training import data_split, feature_vector
from stagescope.plans.stages.measures import read_exported_tasks
from stagescope.sources.sinks import claim_output_path, write_table
from stagescope.sources.workspace import resolve_output_dir, materialize_to_parquet

log = logging.getLogger(__name__)

FEATURES = {
    "records_read": "log1p(double(input_records) + shuffle_read_records)",
    "bytes_read": "log1p(double(input_bytes) + shuffle_read_bytes)",
    "records_shuffled": "log1p(shuffle_read_records)",
    "bytes_written": "log1p(shuffle_write_bytes)",
    "bytes_spilled": "log1p(double(spill_memory_bytes) + spill_disk_bytes)",
    "no_records": "double(input_records = 0 and shuffle_read_records = 0)",
    "no_bytes": "double(input_bytes = 0 and shuffle_read_bytes = 0)",
}

# Upper bound on predictions: the log of the largest duration that a table can store.
_MAX_LOG_DURATION = 44.0


def fit_duration_model(train: DataFrame, model_dir: str) -> None:
    """Fit and save a fleet-wide log-log regression of duration on data volume, with per-stage offsets.

    The offset (``pace``) captures the per-row cost of the stage's code. It is the median residual, which
    is robust to stragglers, and is shrunk towards zero for stages with few tasks.
    """
    examples = _with_features_and_label(train)
    model = LinearRegression(solver="normal", regParam=1e-3).fit(examples)
    claim_output_path(train.sparkSession, f"{model_dir}/fleet")
    model.write().overwrite().save(f"{model_dir}/fleet")
    residuals = model.transform(examples).selectExpr(
        *STAGE_KEY, "label - prediction as residual"
    )
    offsets = aggregate_with_quantiles(
        residuals,
        STAGE_KEY,
        "residual",
        {"typical": 0.5},
        [F.expr("count(*) as tasks")],
    )
    write_table(
        offsets.selectExpr(*STAGE_KEY, "typical * tasks / (tasks + 0.5d) as pace"),
        f"{model_dir}/stage_paces",
    )


def with_expected_ms(tasks: DataFrame, model_dir: str) -> DataFrame:
    """Add ``expected_ms`` using a saved model. Requires the ``FEATURES`` columns. Unseen stages get a zero offset."""
    scored = LinearRegressionModel.load(f"{model_dir}/fleet").transform(
        _with_features_and_label(tasks)
    )
    offsets = tasks.sparkSession.read.parquet(f"{model_dir}/stage_paces")
    expected_ms_sql = f"expm1(least(greatest(prediction + coalesce(pace, 0d), 0d), {_MAX_LOG_DURATION}d))"
    scored_with_offsets = skew_safe_join(
        scored.select(*tasks.columns, "prediction"), offsets, STAGE_KEY, "left"
    )
    return scored_with_offsets.selectExpr(
        *tasks.columns, f"{expected_ms_sql} as expected_ms"
    )


def _with_features_and_label(tasks: DataFrame) -> DataFrame:
    return tasks.withColumns(
        {"features": feature_vector(list(FEATURES)), "label": F.log1p("duration_ms")}
    )


def task_duration_model(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Predict task durations and report the time not explained by data volume as ``excess_ms``.

    Uses an 80/20 train/test split. Writes ``model``, ``predictions`` and ``evaluation``, which compares
    the test set's mean absolute error in log duration with that of always predicting the median.
    """
    output = resolve_output_dir(spark, output_dir, "task_duration_model")
    tasks = materialize_to_parquet(
        read_exported_tasks(spark, data_dir).select(
            *TASK_KEY,
            "duration_ms",
            data_split("task_id").alias("data_split"),
            *[F.expr(formula).alias(name) for name, formula in FEATURES.items()],
        )
    )
    train = tasks.filter("data_split = 'train'")
    median_ms = train.agg(F.percentile_approx("duration_ms", 0.5)).first()[0]
    if median_ms is None:
        scored = tasks.withColumn("expected_ms", F.lit(0.0))
    else:
        fit_duration_model(train, f"{output}/model")
        scored = with_expected_ms(tasks, f"{output}/model")
    predictions = write_table(
        scored.selectExpr(
            *TASK_KEY,
            "duration_ms",
            "data_split",
            "expected_ms",
            "duration_ms - expected_ms as excess_ms",
        ),
        f"{output}/predictions",
    )

    evaluation = predictions.filter("data_split = 'test'").selectExpr(
        "count(*) as test_tasks",
        "avg(abs(log1p(expected_ms) - log1p(duration_ms))) as model_error",
        f"avg(abs(log1p({median_ms or 0}) - log1p(duration_ms))) as constant_error",
    )
    metrics = write_table(evaluation, f"{output}/evaluation").first()
    log.info("%d test tasks: error %s, against %s for a constant", *metrics)
    return predictions
