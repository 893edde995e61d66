"""The tree model's split and sampling expressions stay small enough for code generation."""

from clicksieve.columns import EVENT_TIME, LABEL
from clicksieve.operators import training_sets


def test_negative_sampling_does_not_duplicate_split_expression(spark):
    clicks_df = spark.range(200, numPartitions=1).selectExpr(
        "id AS click_id",
        "'labeled' AS origin",
        "int(id % 2) AS bucket",
        f"timestamp_seconds(id) AS {EVENT_TIME}",
        f"int(id % 5 = 0) AS {LABEL}",
    )
    columns = training_sets._subset_and_sampling_columns(clicks_df, 2, seed=1)
    assert str(columns["kept"]).count(EVENT_TIME) <= str(columns["subset"]).count(
        EVENT_TIME
    )
    actual = (
        clicks_df.withColumns(columns)
        .filter("kept")
        .groupBy("bucket", "subset", LABEL)
        .count()
        .collect()
    )
    sizes = {("train", 0): 16, ("train", 1): 16, ("val", 0): 16, ("val", 1): 4}
    assert set(map(tuple, actual)) == {
        (bucket, *group, size) for bucket in (0, 1) for group, size in sizes.items()
    }
