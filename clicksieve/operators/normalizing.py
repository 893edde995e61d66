"""Normalization of heavy-tailed features: a Box-Cox transform, then scaling by median and interquartile range."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from clicksieve.operators.boxcox import BoxCox
from clicksieve.operators.scaling import Scaler


@dataclass(frozen=True)
class Normalizer:
    """A Box-Cox transform and the scaler fitted to its output. The two must be used together."""

    boxcox: BoxCox
    scaler: Scaler

    @classmethod
    def fit(
        cls, df: DataFrame, boxcox_cols: Sequence[str], scale_cols: Sequence[str]
    ) -> "Normalizer":
        """Fit both steps on a materialized DataFrame, ignoring nulls."""
        boxcox = BoxCox.fit(df, boxcox_cols)
        return cls(boxcox, Scaler.fit_robust(boxcox.apply(df), scale_cols))

    def apply(self, df: DataFrame) -> DataFrame:
        """Replace each feature with its normalized value, without a shuffle. Nulls are preserved."""
        return self.scaler.apply(self.boxcox.apply(df))

    def save(self, spark: SparkSession, directory: str) -> None:
        """Write the Box-Cox lambdas, medians and interquartile ranges to one directory."""
        self.boxcox.save(spark, directory)
        self.scaler.save(spark, directory)

    @classmethod
    def load(cls, spark: SparkSession, directory: str) -> "Normalizer":
        """Load a saved normalizer."""
        return cls(BoxCox.load(spark, directory), Scaler.load(spark, directory))
