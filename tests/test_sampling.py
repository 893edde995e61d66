"""Test sample size, uniformity and reproducibility, and the error bounds of approximate statistics."""

import numpy as np
import pytest
from clicksieve.plans import samples
from clicksieve.plans.feature_analysis import approx_feature_quantiles
from clicksieve.plans.preprocessing_sql import GLOBAL_FEATURES
from clicksieve.plans.traffic import approx_entity_cardinality
from tests.support import assert_plausible_count, run_sql, to_frame


@pytest.fixture(scope="module")
def clicks(awkward_dir):
    features = run_sql(GLOBAL_FEATURES, awkward_dir).to_pandas()
    return features.assign(
        date=features["event_timestamp"].dt.strftime("%Y-%m-%d")
    ).set_index("click_id")


def test_fixed_size_samples_are_exact_and_uniform(spark, awkward_dir, clicks):
    sampled = to_frame(
        samples.fixed_size_sample(spark, awkward_dir, sizes=(1, 20, 2_000, 100_000))
    )
    assert sampled.groupby("sample_size").size().to_dict() == {
        1: 1,
        20: 20,
        2_000: 2_000,
        100_000: len(clicks),
    }
    assert not sampled.duplicated(["sample_size", "click_id"]).any()
    sampled_clicks = clicks.loc[sampled.query("sample_size == 2000")["click_id"]]
    for column in ("date", "ip", "is_attributed"):
        for value, fraction in (
            clicks[column].value_counts(normalize=True).head(12).items()
        ):
            assert_plausible_count(
                (sampled_clicks[column] == value).sum(), 2_000 * fraction
            )


@pytest.mark.parametrize("multiple", [1, 2.5, 1_000])
def test_downsampling_keeps_all_positives(spark, awkward_dir, clicks, multiple):
    sampled = to_frame(samples.downsample_majority(spark, awkward_dir, multiple))
    positive_ids = clicks.index[clicks["is_attributed"] == 1]
    assert set(sampled.query("is_attributed == 1")["click_id"]) == set(positive_ids)
    assert (
        sampled["click_id"].nunique()
        == len(sampled)
        == min(len(clicks), int((1 + multiple) * len(positive_ids)))
    )


def test_stratified_samples_preserve_test_split_class_proportions(
    spark, awkward_dir, clicks
):
    sampled = to_frame(
        samples.stratified_sample(spark, awkward_dir, sizes=(300, 100_000))
    )
    test_split = clicks.query("split == 'test'")
    assert set(sampled["click_id"]) == set(test_split.index)
    for label, count in test_split["is_attributed"].value_counts().items():
        assert len(
            sampled.query(f"sample_size == 300 and is_attributed == {label}")
        ) == 300 * count // len(test_split)


def test_cardinality_estimates_are_within_tolerance(spark, awkward_dir, clicks):
    estimates = approx_entity_cardinality(spark, awkward_dir).collect()
    assert len(estimates) == 5 * (clicks["date"].nunique() + 1)
    for row in estimates:
        period_clicks = (
            clicks if row.period == "all" else clicks[clicks["date"] == row.period]
        )
        assert row.clicks == len(period_clicks)
        assert row.distinct_estimate == pytest.approx(
            period_clicks[row.entity].nunique(), rel=0.05, abs=2
        )


def test_quantile_estimates_are_within_rank_error_bound(spark, awkward_dir, clicks):
    estimates = approx_feature_quantiles(spark, awkward_dir).collect()
    assert len(estimates) == 60
    for row in estimates:
        values = clicks[row.feature].to_numpy()
        quantile = row.pct / 100
        assert row.row_count == len(values)
        assert (
            np.sum(values < row.estimate - 1e-9) <= (quantile + 0.001) * len(values) + 1
        )
        assert (
            np.sum(values <= row.estimate + 1e-9)
            >= (quantile - 0.001) * len(values) - 1
        )
