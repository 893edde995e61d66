"""Scalers that are fitted once, saved, and reused on new clicks."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clicksieve.operators.distributions import QUARTILES, quantiles
from clicksieve.operators.reports import create_report_table
from clicksieve.sources import files

MIN_STDDEV = 1e-6

_TABLE_NAME = "scaler"


def moment_aggregate(
    features: Sequence[str], use_sample_stddev: bool = False
) -> Column:
    """Build an aggregate struct with one ``[mean, stddev]`` field per feature."""
    stddev_fn = "stddev_samp" if use_sample_stddev else "stddev_pop"
    fields = [
        f"array(avg(`{name}`), coalesce({stddev_fn}(`{name}`), 0)) AS `{name}`"
        for name in features
    ]
    return F.expr(f"struct({', '.join(fields)})")


def compute_moments(
    df: DataFrame, features: Sequence[str], use_sample_stddev: bool = False
) -> dict[str, Sequence[float]]:
    """Compute the mean and standard deviation of each feature in a single pass."""
    return df.agg(moment_aggregate(features, use_sample_stddev)).first()[0].asDict()


@dataclass(frozen=True)
class Scaler:
    """Scales each feature as ``(value - center) / scale``. A feature with no values at fit time becomes null."""

    parameters: Mapping[str, tuple[float | None, float]]

    @classmethod
    def fit_standard(
        cls, df: DataFrame, features: Sequence[str], use_sample_stddev: bool = False
    ) -> "Scaler":
        """Fit a :meth:`standard` scaler using the moments of ``df``."""
        return cls.standard(compute_moments(df, features, use_sample_stddev))

    @classmethod
    def standard(cls, moments: Mapping[str, Sequence[float]]) -> "Scaler":
        """Center on the mean and scale by the standard deviation. Near-constant features are only centered."""
        stats = moments.items()
        return cls(
            {
                name: (mean, stddev if stddev >= MIN_STDDEV else 1.0)
                for name, (mean, stddev) in stats
            }
        )

    @classmethod
    def from_moments(cls, moments: Mapping[str, Sequence[float]]) -> "Scaler":
        """Standardize with known means and standard deviations, adding ``MIN_STDDEV`` to avoid division by zero."""
        return cls(
            {
                name: (mean, stddev + MIN_STDDEV)
                for name, (mean, stddev) in moments.items()
            }
        )

    @classmethod
    def fit_robust(cls, df: DataFrame, features: Sequence[str]) -> "Scaler":
        """Center on the exact median and scale by the interquartile range, both of which are robust to outliers."""
        quartile_rows = quantiles(df, features, QUARTILES).collect()
        params = {
            row.feature: (row.median, (row.q3 - row.q1) or 1.0) for row in quartile_rows
        }
        return cls({name: params.get(name, (None, 1.0)) for name in features})

    def scale(self, feature: str, value: Column) -> Column:
        """Scale ``value`` using the parameters fitted for ``feature``."""
        center, scale = self.parameters[feature]
        return (value - F.lit(center)) / float(scale)

    def apply(self, df: DataFrame) -> DataFrame:
        """Replace each feature with its scaled value."""
        return df.withColumns(
            {name: self.scale(name, F.col(name)) for name in self.parameters}
        )

    def save(self, spark: SparkSession, directory: str) -> None:
        """Write the fitted parameters as a table under ``directory``."""
        records = [
            {"feature": name, "center": pair[0], "scale": pair[1]}
            for name, pair in self.parameters.items()
        ]
        params_df = create_report_table(
            spark, records, "feature string, center double, scale double"
        )
        files.write_table(params_df, files.join(directory, _TABLE_NAME))

    @classmethod
    def load(cls, spark: SparkSession, directory: str) -> "Scaler":
        """Load a saved scaler."""
        params_df = spark.read.parquet(
            files.require_path(
                spark, files.join(directory, _TABLE_NAME), "the fitted scaler"
            )
        )
        return cls(
            {row.feature: (row.center, row.scale) for row in params_df.collect()}
        )
