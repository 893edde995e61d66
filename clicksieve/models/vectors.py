"""Training data preparation for Spark ML's iterative estimators."""

import math
from collections.abc import Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame
from pyspark.sql.types import StructField, StructType

from clicksieve.sources.scratch import materialize

# An estimator runs hundreds of short jobs, so tasks must justify their scheduling overhead. Task count and size both
# grow with the square root of the row count, from one task of the minimum size until tasks reach the maximum.
MIN_ROWS_PER_TASK = 5_000
MAX_ROWS_PER_TASK = 1_000_000


def as_categorical(code: Column, name: str, cardinality: int) -> Column:
    """Mark codes below ``cardinality`` as nominal, so Spark ML treats them as unordered and need not count them."""
    return code.cast("double").alias(
        name, metadata={"ml_attr": {"type": "nominal", "num_vals": max(cardinality, 2)}}
    )


def extract_values_and_indices(
    batch: pa.RecordBatch, numeric_cols: Sequence[str], vocab_sizes: Mapping[str, int]
) -> tuple[np.ndarray, np.ndarray]:
    """Return each row's numeric values and its one-hot indices in the feature vector, where numeric values come first."""
    numeric_values, codes = (
        np.array([np.asarray(batch[name]) for name in names]).T
        for names in (numeric_cols, vocab_sizes)
    )
    if not ((codes >= 0) & (codes < list(vocab_sizes.values()))).all():
        raise ValueError("a category code is null or outside its vocabulary")
    return (
        numeric_values,
        codes + np.cumsum([len(numeric_cols), *vocab_sizes.values()])[:-1],
    )


def one_hot_vectors(
    df: DataFrame,
    numeric_cols: Sequence[str],
    vocab_sizes: Mapping[str, int],
    *passthrough_cols: str,
) -> DataFrame:
    """Return sparse ``features`` (numeric values, then one-hot encoded codes) along with ``passthrough_cols``.

    ``OneHotEncoder`` and ``VectorAssembler`` give the same vectors row by row. Whole batches are cheap enough to
    rebuild on every training pass, so the vectors, which are larger than their columns, need not be materialized.
    """
    vector_size = len(numeric_cols) + sum(vocab_sizes.values())
    field_names = VectorUDT.sqlType().names

    def assemble_vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            num_rows, (numeric_values, code_indices) = (
                batch.num_rows,
                extract_values_and_indices(batch, numeric_cols, vocab_sizes),
            )
            indices = np.hstack(
                [np.tile(np.arange(len(numeric_cols)), (num_rows, 1)), code_indices]
            ).astype(np.int32)
            values = np.hstack([numeric_values, np.ones(code_indices.shape)])
            offsets = np.arange(num_rows + 1, dtype=np.int32) * indices.shape[1]
            list_arrays = [
                pa.ListArray.from_arrays(offsets, entries.ravel())
                for entries in (indices, values)
            ]
            type_and_size = [
                pa.array(np.zeros(num_rows, np.int8)),
                pa.array(np.full(num_rows, vector_size, np.int32)),
            ]
            vectors = pa.StructArray.from_arrays(
                [*type_and_size, *list_arrays], names=field_names
            )
            yield pa.record_batch(
                [vectors, *[batch[name] for name in passthrough_cols]],
                names=["features", *passthrough_cols],
            )

    schema = StructType(
        [
            StructField("features", VectorUDT()),
            *[df.schema[name] for name in passthrough_cols],
        ]
    )
    return df.select(*numeric_cols, *vocab_sizes, *passthrough_cols).mapInArrow(
        assemble_vectors, schema
    )


def get_fit_task_count(row_count: int) -> int:
    """Return the number of tasks to use when fitting on ``row_count`` examples."""
    return math.ceil(
        max(1, math.sqrt(row_count / MIN_ROWS_PER_TASK), row_count / MAX_ROWS_PER_TASK)
    )


def materialize_for_fitting(
    clicks: DataFrame, columns: Sequence[str], row_count: int
) -> DataFrame:
    """Materialize the training columns, then partition and sort them deterministically.

    Estimators sample and sum by partition, so this is required for a seed to give the same model on every cluster.
    """
    materialized_df = materialize(clicks.select("click_id", *columns))
    return (
        materialized_df.repartition(get_fit_task_count(row_count), "click_id")
        .sortWithinPartitions("click_id")
        .select(*columns)
    )
