"""Declarative data quality rules for click tables. Violations can be counted, listed per row, or raised as errors."""

import operator
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clicksieve.columns import (
    BEHAVIOR_FEATURES,
    EVENT_TIME,
    ID_COLUMNS,
    LABEL,
    LOG_FEATURES,
)
from clicksieve.functions.numeric import is_finite
from clicksieve.functions.time import is_exact_time, parse_exact_time
from clicksieve.sources.tables import require_columns


class ValidationError(ValueError):
    """Raised when rows fail strict validation."""


@dataclass(frozen=True)
class Rule:
    """A named validation rule for one column. Without a ``check``, it is a not-null constraint."""

    column: str
    name: str = "not_null"
    check: Callable[[Column], Column] | None = None

    def broken(self) -> Column:
        """Return a predicate for rows that violate the rule. Nulls only violate ``not_null``."""
        value = F.col(self.column)
        return (
            value.isNull()
            if self.check is None
            else value.isNotNull() & ~self.check(value)
        )


@dataclass(frozen=True)
class RuleSet:
    """Validation rules for one type of table. Columns without a rule are allowed and not validated."""

    subject: str
    rules: tuple[Rule, ...]

    def _checked(self, df: DataFrame) -> DataFrame:
        require_columns(df, (rule.column for rule in self.rules), self.subject)
        return df

    def _is_valid(self) -> Column:
        """Build the validity filter. Required columns use plain comparisons to allow Parquet predicate pushdown."""
        required_cols = {rule.column for rule in self.rules if rule.check is None}
        predicates = [
            (
                rule.check(F.col(rule.column))
                if rule.check and rule.column in required_cols
                else ~rule.broken()
            )
            for rule in self.rules
        ]
        return reduce(operator.and_, predicates)

    def accepted(self, df: DataFrame) -> DataFrame:
        """Return the rows that pass every rule."""
        return self._checked(df).filter(self._is_valid())

    def rejected(self, df: DataFrame) -> DataFrame:
        """Return the invalid rows with ``reasons``, a comma-separated list of violations as ``column:rule``."""
        reasons = [
            F.when(rule.broken(), f"{rule.column}:{rule.name}") for rule in self.rules
        ]
        return (
            self._checked(df)
            .filter(~self._is_valid())
            .withColumn("reasons", F.concat_ws(",", *reasons))
        )

    def report(self, df: DataFrame) -> DataFrame:
        """Return one row per rule with its violation count, computed in a single pass."""
        rule_counts = [
            F.struct(
                F.lit(rule.column).alias("column_name"),
                F.lit(rule.name).alias("rule"),
                F.count_if(rule.broken()).alias("violations"),
            )
            for rule in self.rules
        ]
        totals_df = self._checked(df).agg(
            F.array(*rule_counts).alias("tallies"), F.count("*").alias("rows_checked")
        )
        return totals_df.select(F.inline("tallies"), "rows_checked").withColumn(
            "passed", F.col("violations") == 0
        )

    def violations(self) -> Column:
        """Return an aggregate expression for the array of per-rule violation counts."""
        return F.array(*[F.count_if(rule.broken()) for rule in self.rules])

    def refuse(self, violation_counts: Sequence[int]) -> None:
        """Raise :class:`ValidationError` if any count from :meth:`violations` is nonzero."""
        failures = [
            f"{rule.column}:{rule.name} ({count} rows)"
            for rule, count in zip(self.rules, violation_counts)
            if count
        ]
        if failures:
            raise ValidationError(
                f"{self.subject} breaks its rules: {', '.join(failures)}"
            )

    def enforce(self, df: DataFrame) -> None:
        """Validate in strict mode, raising :class:`ValidationError` if any row violates a rule."""
        self.refuse(self._checked(df).agg(self.violations()).first()[0])


def _required_column_rules(
    column: str, name: str, check: Callable[[Column], Column]
) -> tuple[Rule, Rule]:
    return Rule(column), Rule(column, name, check)


def _feature_rules(feature: str) -> tuple[Rule, Rule]:
    if feature == "hour":
        return _required_column_rules(
            feature, "in_range", lambda value: value.between(0, 23)
        )
    if feature == "day":
        return _required_column_rules(
            feature, "in_range", lambda value: value.between(1, 31)
        )
    if feature in LOG_FEATURES:
        return _required_column_rules(
            feature, "non_negative", lambda value: (value >= 0) & is_finite(value)
        )
    return _required_column_rules(feature, "at_least_one", lambda value: value >= 1)


_ID_RULES = tuple(
    rule
    for name in ID_COLUMNS
    for rule in _required_column_rules(name, "non_negative", lambda value: value >= 0)
)
_TIME_RULES = _required_column_rules("click_time", "valid_time", is_exact_time)
_LABEL_RULES = _required_column_rules(
    LABEL, "zero_or_one", lambda value: value.isin(0, 1)
)
_FEATURE_RULES = tuple(
    rule for feature in BEHAVIOR_FEATURES for rule in _feature_rules(feature)
)

RAW_CLICK_RULES = RuleSet("the click log", _ID_RULES + _TIME_RULES + _LABEL_RULES)
UNLABELED_CLICK_RULES = RuleSet("the unlabeled click log", _ID_RULES + _TIME_RULES)
PROCESSED_CLICK_RULES = RuleSet(
    "the feature table", _ID_RULES + _LABEL_RULES + _FEATURE_RULES
)


def filter_valid_clicks(raw_df: DataFrame, labeled: bool = True) -> DataFrame:
    """Return the valid clicks of a raw log, with a parsed ``event_timestamp``.

    The install time is dropped here to prevent label leakage.
    """
    rule_set = RAW_CLICK_RULES if labeled else UNLABELED_CLICK_RULES
    label = F.col(LABEL) if labeled else F.lit(None).cast("int").alias(LABEL)
    # Parsing also validates the timestamp. The explode stops Catalyst from repeating the parse in the scan filter.
    other_rules = replace(
        rule_set,
        rules=tuple(rule for rule in rule_set.rules if rule.check is not is_exact_time),
    )
    event_time = F.explode(F.array(parse_exact_time(F.col("click_time")))).alias(
        EVENT_TIME
    )
    parsed_df = other_rules.accepted(raw_df).select(
        "click_id", *ID_COLUMNS, label, event_time
    )
    return parsed_df.filter(F.col(EVENT_TIME).isNotNull())
