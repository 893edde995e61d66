"""Numeric column expressions that are safe in ANSI mode."""

import json
import operator
from collections.abc import Iterable, Sequence
from functools import reduce
from typing import Any

from pyspark.sql import Column
from pyspark.sql import functions as F


def nested_literal(value: Any, data_type: str) -> Column:
    """Build a nested literal, sent to the JVM as one JSON string. Catalyst constant-folds it at planning time."""
    return F.from_json(F.lit(json.dumps(value)), data_type)


def sum_columns(columns: Iterable[Column]) -> Column:
    """Return the row-wise sum of the columns."""
    return reduce(operator.add, columns)


def dot(values: Sequence[Column], weights: Sequence[float]) -> Column:
    """Return the row-wise dot product of the columns with a constant weight vector."""
    return sum_columns(
        value * float(weight) for value, weight in zip(values, weights, strict=True)
    )


def clip(value: Column, low: float, high: float) -> Column:
    """Clip a non-null value to ``[low, high]``."""
    return F.least(F.greatest(value, F.lit(low)), F.lit(high))


def is_finite(value: Column) -> Column:
    """Return whether the value is finite: false for NaN and either infinity, null for null."""
    return F.abs(value) < float("inf")


def finite_or(value: Column, fallback: float | None) -> Column:
    """Replace null, NaN and infinite values with ``fallback``."""
    return F.when(is_finite(value), value).otherwise(fallback)


def zero_if_missing(value: Column) -> Column:
    """Replace null and NaN with 0."""
    return F.when(value.isNull() | F.isnan(value), 0.0).otherwise(value)


def ratio_or_zero(numerator: Column, denominator: Column) -> Column:
    """Return ``numerator / denominator``, or 0 if the denominator is 0."""
    return F.when(denominator == 0, 0.0).otherwise(F.try_divide(numerator, denominator))


def percentage(part: Column, total: Column) -> Column:
    """Return ``part`` as a percentage of ``total``, or null if ``total`` is 0."""
    return F.try_divide(part * 100.0, total)


def sigmoid(logit: Column) -> Column:
    """Convert a logit to a probability."""
    return 1.0 / (1.0 + F.exp(-logit))


def softplus(value: Column) -> Column:
    """Compute ``ln(1 + exp(value))`` without overflowing for any finite value."""
    return F.greatest(value, F.lit(0.0)) + F.log1p(F.exp(-F.abs(value)))
