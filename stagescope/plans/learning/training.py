"""Shared training utilities for the machine learning jobs."""

from collections.abc import Sequence
from typing import TypeVar

from pyspark.ml import Model
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stagescope.session import get_shuffle_partitions
from stagescope.sources.sinks import claim_output_path
from stagescope.sources.workspace import checkpoint

Fitted = TypeVar("Fitted", bound=Model)

# One in this many examples is held out for the test set.
TEST_SPLIT_MODULUS = 5


def data_split(identifier: Column | str) -> Column:
    return F.when(F.pmod(identifier, F.lit(TEST_SPLIT_MODULUS)) == 0, "test").otherwise(
        "train"
    )


def feature_vector(features: Sequence[Column | str]) -> Column:
    return array_to_vector(F.array(*features))


def repartition_deterministically(
    examples: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Repartition and sort by ``keys``. Seeded estimators are only reproducible with fixed partitions and row order."""
    num_partitions = get_shuffle_partitions(examples.sparkSession)
    return checkpoint(
        examples.repartition(num_partitions, *keys).sortWithinPartitions(*keys)
    )


def save_and_reload_model(spark: SparkSession, model: Fitted, path: str) -> Fitted:
    """Save and reload a model, so that this job scores with the same artifact that later jobs will load."""
    claim_output_path(spark, path)
    model.write().overwrite().save(path)
    return type(model).load(path)
