"""Deterministic synthetic data for a skewed join of any size, for testing a cluster or a skew mitigation."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

HOT_KEY = 0
DISTINCT_FACT_VALUES = 17


@dataclass(frozen=True)
class SkewedWorkload:
    """Join inputs where the first ``hot_rows`` fact rows share a hot key and the rest cycle through dimension keys."""

    fact_rows: int = 1_000_000
    hot_rows: int = 800_000
    dim_rows: int = 100_000

    def __post_init__(self):
        if not 0 <= self.hot_rows <= self.fact_rows or self.dim_rows < 1:
            raise ValueError(
                f"need 0 <= hot_rows <= fact_rows and a dimension row, got {self}"
            )

    @classmethod
    def of_size(
        cls, fact_rows: int, hot_rows: int | None = None, dim_rows: int | None = None
    ) -> "SkewedWorkload":
        """Create a workload, defaulting ``hot_rows`` to 80% and ``dim_rows`` to 10% of ``fact_rows``."""
        return cls(
            fact_rows,
            fact_rows * 4 // 5 if hot_rows is None else hot_rows,
            max(1, fact_rows // 10) if dim_rows is None else dim_rows,
        )

    def facts(self, spark: SparkSession) -> DataFrame:
        return spark.range(self.fact_rows).selectExpr(
            "id as fact_id",
            f"if(id < {self.hot_rows}, {HOT_KEY}, id % {self.dim_rows}) as join_key",
            f"id % {DISTINCT_FACT_VALUES} as fact_value",
        )

    def dimension(self, spark: SparkSession) -> DataFrame:
        return spark.range(self.dim_rows).selectExpr(
            "id as join_key", "id as dim_value"
        )
