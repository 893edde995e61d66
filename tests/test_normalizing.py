"""Test feature normalization against a NumPy reference, and reuse of the saved parameters."""

import numpy as np

from clicksieve.operators.group_features import BOOSTING_FEATURE_NAMES
from clicksieve.operators.normalizing import Normalizer
from clicksieve.plans import tree_features
from clicksieve.plans.tree_features_sql import POOLED_FEATURES
from tests.support import assert_same_rows, run_sql, to_frame

KEY = ["origin", "click_id"]


def test_applies_boxcox_then_scaling_and_reuses_saved_parameters(
    spark, awkward_dir, tmp_path
):
    normalized_df = tree_features.boxcox_scaled_features(
        spark, awkward_dir, str(tmp_path)
    )
    actual = to_frame(normalized_df).sort_values(KEY)
    raw = run_sql(POOLED_FEATURES, awkward_dir).to_pandas()
    powers = Normalizer.load(spark, str(tmp_path)).boxcox.powers
    assert len(powers) == 8
    for name in BOOSTING_FEATURE_NAMES:
        values = raw.sort_values(KEY)[name].to_numpy(float)
        if name in powers:
            shifted = 1 + np.where(values <= 0, 1e-6, values)
            values = (
                (shifted ** powers[name] - 1) / powers[name]
                if powers[name]
                else np.log(shifted)
            )
        if name in powers or name.startswith("nxt_itvl"):
            q1, median, q3 = np.nanquantile(values, [0.25, 0.5, 0.75])
            values = (values - median) / ((q3 - q1) or 1)
        np.testing.assert_allclose(
            actual[name], values, rtol=1e-7, atol=1e-7, err_msg=name
        )

    tree_features.boosting_feature_set(spark, awkward_dir).drop("hh").write.parquet(
        str(tmp_path / "raw")
    )
    reapplied_df = tree_features.run_normalization(
        spark, str(tmp_path / "raw"), str(tmp_path), str(tmp_path)
    )
    assert_same_rows(reapplied_df, normalized_df)


def test_handles_constant_and_all_null_features(spark):
    df = spark.createDataFrame(
        [(3, None), (3, None), (None, None)], "constant bigint, missing double"
    )
    normalized_df = Normalizer.fit(df, ["constant"], ["constant", "missing"]).apply(df)
    assert normalized_df.collect() == [(0.0, None), (0.0, None), (None, None)]
