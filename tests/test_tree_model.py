"""Tests for the tree model's training sets, transforms, fitting and reports."""

import json
import re
import shutil

import numpy as np
import pytest
from clicksieve.operators import training_sets
from clicksieve.operators.boxcox import BoxCox
from clicksieve.operators.group_features import GroupFeature
from clicksieve.operators.scaling import Scaler
from clicksieve.plans import tree_features, tree_features_sql
from clicksieve.plans.inputs import load_pooled_clicks
from tests.support import assert_same_rows, run_sql, to_frame


def _reference_boxcox_power(values, powers):
    """Return the maximum-likelihood Box-Cox power, which minimizes variance after geometric-mean scaling."""
    logs = np.log1p(np.maximum(np.asarray(values), 1e-6))
    logs -= logs.mean()
    return powers[
        np.argmin(
            [
                np.var(np.expm1(power * logs) / power if power else logs)
                for power in powers
            ]
        )
    ]


def test_bucketed_sets_are_split_and_balanced_per_bucket(spark, awkward_dir):
    result_df = tree_features.bucketed_training_sets(spark, awkward_dir)
    assert_same_rows(
        result_df.drop("kept"),
        run_sql(tree_features_sql.BUCKETED_FEATURES, awkward_dir),
    )
    result_pdf = to_frame(result_df)
    assert result_pdf.query("subset != 'train' or is_attributed == 1")["kept"].all()
    for _, train_pdf in result_pdf.query("subset == 'train'").groupby("bucket"):
        negatives_pdf = train_pdf.query("is_attributed == 0")
        assert negatives_pdf["kept"].sum() == min(
            len(negatives_pdf), len(train_pdf) - len(negatives_pdf)
        )


def test_validation_clicks_per_bucket_are_limited(spark, small_dir, monkeypatch):
    monkeypatch.setattr(training_sets, "MAX_VAL_CLICKS_PER_BUCKET", 7)
    result_pdf = to_frame(
        training_sets.build_bucketed_sets(
            load_pooled_clicks(spark, small_dir), buckets=3
        )
    )
    assert result_pdf.query("subset == 'val'").groupby("bucket").size().tolist() == [
        7,
        7,
        7,
    ]


def test_rejects_invalid_statistics():
    with pytest.raises(ValueError, match="unknown statistic 'median'"):
        GroupFeature("median", ("ip",), "hh")
    with pytest.raises(ValueError, match="needs a column"):
        GroupFeature("nunique", ("ip",))


def test_boxcox_powers_maximize_the_likelihood(spark, awkward_dir, tmp_path):
    features_pdf = run_sql(tree_features_sql.POOLED_FEATURES, awkward_dir).to_pandas()
    fitted = tree_features.boxcox_fit(spark, awkward_dir, str(tmp_path)).collect()
    assert len(fitted) == 8
    for row in fitted:
        assert row.row_count == len(features_pdf)
        assert row.boxcox_lambda == pytest.approx(
            _reference_boxcox_power(features_pdf[row.feature], np.arange(0, 2, 0.002)),
            abs=0.003,
        )
    assert BoxCox.load(spark, str(tmp_path)).powers == {
        row.feature: row.boxcox_lambda for row in fitted
    }


def test_transforms_handle_left_skewed_constant_and_all_null_features(spark):
    values = np.array([100.0] * 30 + [99.0] * 10 + [97.0] * 4 + [90.0])
    records = [(value, 3.0, None) for value in values.tolist()]
    df = spark.createDataFrame(records, "left double, flat double, none double")
    powers = BoxCox.fit(df, df.columns).powers
    assert powers["left"] == pytest.approx(
        _reference_boxcox_power(values, np.arange(0, 200, 0.002)), abs=0.003
    )
    assert powers["flat"] is None and powers["none"] is None
    scaled_df = Scaler.fit_robust(df, df.columns).apply(df)
    assert {(row.flat, row.none) for row in scaled_df.collect()} == {(0.0, None)}


def test_normalized_counts_apply_the_fitted_powers_and_quartiles(
    spark, awkward_dir, tmp_path
):
    keys = ["origin", "click_id"]
    actual_pdf = to_frame(
        tree_features.normalized_count_features(spark, awkward_dir, str(tmp_path))
    ).sort_values(keys)
    features_pdf = (
        run_sql(tree_features_sql.POOLED_FEATURES, awkward_dir)
        .to_pandas()
        .sort_values(keys)
    )
    for name, power in BoxCox.load(spark, str(tmp_path)).powers.items():
        logs = np.log1p(np.maximum(features_pdf[name], 1e-6))
        transformed = np.expm1(power * logs) / power if power else logs
        q1, median, q3 = transformed[features_pdf["origin"] == "labeled"].quantile(
            [0.25, 0.5, 0.75]
        )
        np.testing.assert_allclose(
            actual_pdf[name], (transformed - median) / (q3 - q1 or 1), atol=1e-8
        )
