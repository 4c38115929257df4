"""Recommend a mitigation for skewed runs using models trained on past experiments."""

import logging
from collections.abc import Mapping

from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stagescope.functions.features import signal_features
from stagescope.functions.numbers import positive_or_null, safe_divide
from stagescope.operators.rules import DEFAULT_THRESHOLDS, Thresholds
from stagescope.plans.learning.training import (
    data_split,
    feature_vector,
    save_and_reload_model,
)
from stagescope.plans.runs.experiments import (
    compute_run_metrics,
    pair_with_baselines,
    speedup,
)
from stagescope.sources.sinks import write_table
from stagescope.sources.workspace import checkpoint, resolve_output_dir

log = logging.getLogger(__name__)

MITIGATIONS = ("aqe", "salted")

# Regularization strength: shrinks the fit towards each mode's mean gain, like this many uninformative experiments.
_PRIOR_EXPERIMENTS = 20


def _run_features() -> Column:
    """Build a run's feature vector from the metrics available before any mitigation is applied."""
    # By Amdahl's law, the fraction of the run spent waiting for the straggler bounds the gain.
    wait_fraction = safe_divide(
        F.expr("(max_task_ms - median_task_ms) / 1000"),
        positive_or_null(F.col("wall_time_seconds")),
    )
    max_gain = -F.log1p(-F.least(wait_fraction, F.lit(0.95)))
    return feature_vector(
        [max_gain, *signal_features().values(), "records_share", F.log("task_count")]
    )


def _build_training_examples(runs: DataFrame) -> DataFrame:
    """Return one row per timed trial: its mode (``tried``), log speedup (``gain``), split and baseline features."""
    return checkpoint(
        pair_with_baselines(runs)
        .select(
            F.col("run_mode").alias("tried"),
            F.log(positive_or_null(speedup())).alias("gain"),
            "baseline.*",
        )
        .dropna(subset=["gain", "skewed"])
        .withColumns(
            {
                "split": data_split(F.xxhash64("experiment_id")),
                "features": _run_features(),
            }
        )
        .select("tried", "gain", "split", "features")
    )


def _with_predicted_gains(
    df: DataFrame, models: Mapping[str, LinearRegressionModel]
) -> DataFrame:
    """Add a predicted ``<mode>_gain`` column per mitigation, null for modes without a trained model."""
    for mode in MITIGATIONS:
        if mode in models:
            df = (
                models[mode]
                .transform(df)
                .withColumnRenamed("prediction", f"{mode}_gain")
            )
        else:
            df = df.withColumn(f"{mode}_gain", F.expr("double(null)"))
    return df


def _report_test_errors(test_predictions: DataFrame, path: str) -> None:
    evaluation = test_predictions.groupBy(F.col("tried").alias("run_mode")).agg(
        F.expr("count(*) as test_pairs"),
        F.expr(
            "avg(abs(gain - if(tried = 'aqe', aqe_gain, salted_gain))) as model_error"
        ),
        F.expr("avg(abs(gain - average_gain)) as constant_error"),
    )
    for metrics in write_table(evaluation, path).take(len(MITIGATIONS)):
        log.info("%s, %d test pairs: error %s, against %s for a constant", *metrics)


def recommend_mitigation(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    min_speedup: float = 1.05,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
) -> DataFrame:
    """Predict the speedup from AQE and from salting for every skewed baseline run.

    Fits one ridge regression per mode to predict log speedup from the baseline's heaviest shuffle stage.
    ``recommended_mode`` is the faster mode, or ``none`` below ``min_speedup``. Without training data it
    defaults to ``aqe``, which needs no code change. The 20% test set is split by experiment. Writes
    ``models``, and ``evaluation``, which compares the test error with that of predicting the mean gain.
    """
    output = resolve_output_dir(spark, output_dir, "recommend_mitigation")
    runs = checkpoint(compute_run_metrics(spark, data_dir, thresholds))
    examples = _build_training_examples(runs)
    train = examples.filter("split = 'train'")
    test = examples.filter("split = 'test'")
    # One row per mode.
    mode_stats = train.groupBy("tried").agg(
        F.expr("count(*) as trials"), F.expr("avg(gain) as average_gain")
    )
    trial_counts = dict(mode_stats.select("tried", "trials").collect())

    models = {}
    for mode, count in trial_counts.items():
        ridge = LinearRegression(
            labelCol="gain", solver="normal", regParam=_PRIOR_EXPERIMENTS / count
        )
        models[mode] = save_and_reload_model(
            spark,
            ridge.fit(train.filter(F.col("tried") == mode)),
            f"{output}/models/{mode}",
        )
    _report_test_errors(
        _with_predicted_gains(test, models).join(F.broadcast(mode_stats), "tried"),
        f"{output}/evaluation",
    )

    candidates = runs.filter("run_mode = 'baseline' and skewed").withColumn(
        "features", _run_features()
    )
    recommendation_sql = f"""
        case
            when exp(greatest(aqe_gain, salted_gain)) < {float(min_speedup)}d then 'none'
            when salted_gain > aqe_gain or (aqe_gain is null and salted_gain is not null) then 'salted'
            else 'aqe'
        end"""
    return _with_predicted_gains(candidates, models).selectExpr(
        "run_id",
        "experiment_id",
        "workload",
        "wall_time_seconds",
        "exp(aqe_gain) as aqe_speedup",
        "exp(salted_gain) as salted_speedup",
        f"{recommendation_sql} as recommended_mode",
        "exp(greatest(aqe_gain, salted_gain)) as expected_speedup",
        f"{sum(trial_counts.values())}L as learned_from",
    )
