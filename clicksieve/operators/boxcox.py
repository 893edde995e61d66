"""The Box-Cox transform of ``1 + x``, which brings skewed counts closer to a normal distribution."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clicksieve.functions.numeric import nested_literal
from clicksieve.operators.distributions import value_counts
from clicksieve.operators.reports import create_report_table
from clicksieve.sources import files
from clicksieve.sources.scratch import materialize

MIN_POSITIVE_VALUE = 1e-6
POWER_TOLERANCE = 5e-4

_TABLE_NAME = "boxcox_powers"
_INITIAL_GRID = [0.0, *(2.0**exponent for exponent in range(-3, 25))]
_GRID_STEPS = 24


def _ensure_positive(value: Column) -> Column:
    return F.when(value <= 0, MIN_POSITIVE_VALUE).otherwise(value)


def _argmax_log_likelihood(
    log_values_df: DataFrame, grids: Mapping[str, dict]
) -> dict[str, int]:
    """Return the grid index of the power that maximizes the log-likelihood for each feature.

    The transform is computed relative to the feature's maximum, so that large powers cannot overflow.
    """
    grid = F.try_element_at(
        nested_literal(grids, "map<string,struct<top:double,powers:array<double>>>"),
        "feature",
    )
    n = F.col("n")
    power = F.col("power")
    log_ratio = F.col("gap")
    candidates = log_values_df.select(
        "feature",
        n,
        (F.col("log") - grid["top"]).alias("gap"),
        F.posexplode(grid["powers"]).alias("place", "power"),
    )
    transformed = F.when(power == 0, log_ratio).otherwise(
        F.try_divide(F.expm1(power * log_ratio), power)
    )

    def weighted_mean(value: Column) -> Column:
        return F.sum(n * value) / F.sum(n)

    log_likelihood = (
        power * weighted_mean(log_ratio)
        - F.log(
            weighted_mean(transformed * transformed) - weighted_mean(transformed) ** 2
        )
        / 2
    )
    scored_df = candidates.groupBy("feature", "place", "power").agg(
        log_likelihood.alias("likelihood")
    )
    return dict(
        scored_df.groupBy("feature")
        .agg(F.coalesce(F.max_by("place", "likelihood"), F.lit(0)))
        .collect()
    )


@dataclass(frozen=True)
class BoxCox:
    """A Box-Cox transform with one power per feature. A power <= 0 means log; None means no power could be fitted."""

    powers: Mapping[str, float | None]

    @classmethod
    def fit(cls, df: DataFrame, features: Sequence[str]) -> "BoxCox":
        """Find each feature's non-negative maximum likelihood power, processing all features together.

        The input is scanned once to compute value counts. The log-likelihood is concave in the power, so a
        coarse-to-fine grid search finds the maximum in a few passes over those counts.
        """
        positive_df = df.select(
            *[_ensure_positive(F.col(name)).alias(name) for name in features]
        )
        log_values_df = materialize(
            value_counts(positive_df, features).select(
                "feature", "n", F.log1p("value").alias("log")
            )
        )
        non_constant_df = (
            log_values_df.groupBy("feature")
            .agg(F.max("log"), F.count("*").alias("values"))
            .filter("values > 1")
        )
        grids = {
            feature: {"top": max_log, "powers": _INITIAL_GRID}
            for feature, max_log, _ in non_constant_df.collect()
        }
        powers: dict[str, float | None] = dict.fromkeys(features)
        while grids:
            for feature, best_index in _argmax_log_likelihood(
                log_values_df, grids
            ).items():
                grid = grids[feature]["powers"]
                powers[feature] = grid[best_index]
                low, high = (
                    grid[max(best_index - 1, 0)],
                    grid[min(best_index + 1, len(grid) - 1)],
                )
                grids[feature]["powers"] = [
                    low + (high - low) * step / _GRID_STEPS
                    for step in range(_GRID_STEPS + 1)
                ]
                if high - low <= 2 * POWER_TOLERANCE:
                    del grids[feature]
        return cls(powers)

    def transform(self, feature: str) -> Column:
        """Return the transformed feature. Non-positive values are first replaced with ``MIN_POSITIVE_VALUE``."""
        power = self.powers[feature] or 0.0
        log_value = F.log1p(_ensure_positive(F.col(feature)))
        return F.expm1(log_value * power) / power if power > 0 else log_value

    def apply(self, df: DataFrame) -> DataFrame:
        """Replace each feature with its transformed value."""
        return df.withColumns({name: self.transform(name) for name in self.powers})

    def invert(self, feature: str, transformed: Column) -> Column:
        """Map ``transformed`` back to the feature's original scale."""
        power = self.powers[feature] or 0.0
        return F.expm1(
            F.log1p(transformed * power) / power if power > 0 else transformed
        )

    def table(self, spark: SparkSession) -> DataFrame:
        """Return the powers as a DataFrame of ``feature`` and ``boxcox_lambda``."""
        records = [
            {"feature": feature, "boxcox_lambda": power}
            for feature, power in self.powers.items()
        ]
        return create_report_table(
            spark, records, "feature string, boxcox_lambda double"
        )

    def save(self, spark: SparkSession, directory: str) -> None:
        """Write the powers as a table under ``directory``."""
        files.write_table(self.table(spark), files.join(directory, _TABLE_NAME))

    @classmethod
    def load(cls, spark: SparkSession, directory: str) -> "BoxCox":
        """Read saved powers."""
        powers_df = spark.read.parquet(
            files.require_path(
                spark, files.join(directory, _TABLE_NAME), "the Box-Cox powers"
            )
        )
        return cls(dict(powers_df.select("feature", "boxcox_lambda").collect()))
