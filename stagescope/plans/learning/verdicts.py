"""Threshold calibration and root cause classification, using reviewer verdicts as labels."""

import logging
from collections.abc import Sequence
from itertools import product

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stagescope.functions.features import signal_features
from stagescope.functions.numbers import safe_divide
from stagescope.model import STAGE_KEY
from stagescope.operators.hot_groups import skew_safe_join
from stagescope.operators.ordered import first_per_group
from stagescope.operators.rules import (
    DATA_SKEW,
    DEFAULT_THRESHOLDS,
    Thresholds,
    explode_thresholds,
    format_finding_codes,
    build_rule_conditions,
)
from stagescope.operators.stage_stats import IS_COMPARABLE
from stagescope.plans.learning.training import (
    data_split,
    repartition_deterministically,
    save_and_reload_model,
)
from stagescope.plans.stages.diagnosis import compute_exported_stage_stats
from stagescope.sources.sinks import write_table
from stagescope.sources.tables import read_table, create_local_dataframe
from stagescope.sources.workspace import checkpoint, resolve_output_dir

log = logging.getLogger(__name__)

VERDICTS = ["healthy", "skew", "spill", "gc", "slow_host"]


def stage_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest non-null ``verdict`` for each stage, with its ``review_id``."""
    labelled_reviews = read_table(spark, data_dir, "stage_reviews").filter(
        "verdict is not null"
    )
    latest_reviews = first_per_group(
        labelled_reviews, STAGE_KEY, [F.desc("reviewed_at"), F.desc("review_id")]
    )
    return latest_reviews.select(*STAGE_KEY, "review_id", "verdict")


def calibrate_skew_thresholds(
    spark: SparkSession,
    data_dir: str,
    *,
    time_thresholds: Sequence[float] = (1.5, 2.0, 3.0, 4.0, 6.0),
    uniform_thresholds: Sequence[float] = (1.5, 2.0, 2.5, 4.0, 6.0),
) -> DataFrame:
    """Grid search skew thresholds by F1 score against reviewer labels. Ties go to the highest thresholds."""
    pairs = {
        f"{time}/{uniform}": (time, uniform)
        for time, uniform in product(time_thresholds, uniform_thresholds)
    }
    grid = {
        name: Thresholds(time, uniform, uniform)
        for name, (time, uniform) in pairs.items()
    }
    confusion_counts = (
        compute_exported_stage_stats(spark, data_dir)
        .filter(IS_COMPARABLE)
        .join(stage_labels(spark, data_dir), STAGE_KEY)
        .withColumn("limits", explode_thresholds(grid))
        .withColumn("fires", build_rule_conditions(F.col("limits"))[DATA_SKEW])
        .groupBy("limits.name")
        .agg(
            F.expr("count_if(fires and verdict = 'skew') as true_positives"),
            F.expr("count_if(fires and verdict != 'skew') as false_positives"),
            F.expr("count_if(not fires and verdict = 'skew') as false_negatives"),
        )
    )
    rows = [
        {"name": name, "time_threshold": pair[0], "uniform_threshold": pair[1]}
        for name, pair in pairs.items()
    ]
    f1_score = safe_divide(
        F.expr("2 * true_positives"),
        F.expr("2 * true_positives + false_positives + false_negatives"),
    )
    scores = checkpoint(
        create_local_dataframe(
            spark, rows, "name string, time_threshold double, uniform_threshold double"
        )
        .join(confusion_counts, "name", "left")
        .fillna(0)
        .withColumn("f1_score", f1_score)
    )
    best = scores.orderBy(
        F.desc("f1_score"), F.desc("time_threshold"), F.desc("uniform_threshold")
    ).first()
    return scores.withColumn("is_best", F.col("name") == best.name).drop("name")


def _build_stage_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build features from the rule signals, the slowest task's shuffle read share and its host's straggler rate."""
    slowest_task_sql = "max_by(struct(host_name, shuffle_read_bytes, shuffle_read_records), struct(duration_ms, ~task_id))"
    slowest_task_share = F.greatest(
        safe_divide("longest.shuffle_read_bytes", "shuffle_read_bytes"),
        safe_divide("longest.shuffle_read_records", "shuffle_read_records"),
    )
    is_unexplained = (
        F.col("max_to_median") >= DEFAULT_THRESHOLDS.max_to_median_ratio
    ) & (format_finding_codes() == "")
    signals = [
        *signal_features().values(),
        F.log1p(slowest_task_share * F.col("task_count")),
        F.least("stage_gc_share", F.lit(1.0)),
        F.log("task_count"),
    ]
    stages = checkpoint(
        compute_exported_stage_stats(
            spark, data_dir, [F.expr(slowest_task_sql).alias("longest")]
        )
        .filter(IS_COMPARABLE)
        .select(
            *STAGE_KEY,
            "longest.host_name",
            F.array(*signals).alias("signals"),
            is_unexplained.alias("unexplained"),
        )
    )
    # Unexplained straggler rate over the stages whose slowest task ran on the host. The +5 smooths small samples.
    host_rates = checkpoint(
        stages.groupBy("host_name").agg(
            F.expr("count_if(unexplained) / (count(*) + 5) as blame")
        )
    )
    features = array_to_vector(F.expr("array_append(signals, coalesce(blame, 0d))"))
    return skew_safe_join(stages, host_rates, ["host_name"], "left").select(
        *STAGE_KEY, features.alias("features")
    )


def stage_cause_classifier(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, *, seed: int = 7
) -> DataFrame:
    """Train a classifier on reviewed stages and predict each stage's root cause, including slow hosts.

    Fits a random forest on 80% of the labelled stages. Writes ``model``, ``predictions`` and the
    ``accuracy`` per verdict on the held-out 20%.
    """
    output = resolve_output_dir(spark, output_dir, "stage_cause_classifier")
    stages = checkpoint(
        _build_stage_features(spark, data_dir)
        .join(stage_labels(spark, data_dir), STAGE_KEY, "left")
        .select(
            *STAGE_KEY,
            F.col("verdict").alias("reviewed_verdict"),
            F.when(F.isnull("verdict"), "unlabelled")
            .otherwise(data_split("review_id"))
            .alias("data_split"),
            "features",
        )
    )
    label = F.array_position(F.lit(VERDICTS), F.col("reviewed_verdict")) - 1.0
    metadata = {"ml_attr": {"type": "nominal", "vals": VERDICTS}}
    train = stages.filter("data_split = 'train'").select(
        *STAGE_KEY, "features", label.alias("label", metadata=metadata)
    )
    train = repartition_deterministically(train, STAGE_KEY)
    if train.isEmpty():
        scored = stages.withColumns(
            {"predicted_verdict": F.lit("healthy"), "confidence": F.lit(0.0)}
        )
    else:
        classifier = RandomForestClassifier(
            numTrees=30, maxDepth=6, minInstancesPerNode=2, seed=seed
        )
        scored = save_and_reload_model(
            spark, classifier.fit(train), f"{output}/model"
        ).transform(stages)
        scored = scored.withColumns(
            {
                "predicted_verdict": F.lit(VERDICTS)[F.col("prediction").cast("int")],
                "confidence": F.least(
                    F.array_max(vector_to_array("probability")), F.lit(1.0)
                ),
            }
        )
    columns = [
        *STAGE_KEY,
        "reviewed_verdict",
        "data_split",
        "predicted_verdict",
        "confidence",
    ]
    predictions = write_table(scored.select(*columns), f"{output}/predictions")

    accuracy = (
        predictions.filter("data_split = 'test'")
        .groupBy("reviewed_verdict")
        .agg(
            F.expr("count(*) as test_stages"),
            F.expr("avg(int(predicted_verdict = reviewed_verdict)) as accuracy"),
        )
    )
    for metrics in write_table(accuracy, f"{output}/accuracy").take(len(VERDICTS)):
        log.info("%s: %d test stages, accuracy %.2f", *metrics)
    return predictions
