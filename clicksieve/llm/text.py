"""Text column expressions, and Arrow UDF helpers that pass texts to NumPy in size-bounded slices."""

import string
from collections.abc import Callable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clicksieve.llm.arrays import bounded_slices

# Words are delimited by ASCII whitespace, matching ``bytes.split``.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# Intermediate arrays take tens of bytes per byte of text, so this slice size keeps the working set small and in cache.
SLICE_BYTES = 1 << 19
BATCH_BYTES = 4 * SLICE_BYTES

_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"


def text_or_empty(name: str = "text") -> Column:
    """Return a text column with nulls replaced by empty strings."""
    return F.coalesce(F.col(name), F.lit(""))


def ascii_lower(text: Column) -> Column:
    """Lowercase only ASCII letters, so that the result is independent of locale and Unicode version."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def word_count(text: Column) -> Column:
    """Count the words delimited by ASCII whitespace."""
    return F.regexp_count(text, F.lit(WORD_PATTERN)).cast("bigint")


def limit_arrow_batch_size(df: DataFrame) -> None:
    """Limit Arrow batches sent to Python workers to ``BATCH_BYTES``, unless the session already sets a limit.

    Spark's default of 64 MB suits narrow rows. With text columns, the JVM and each Python worker both hold several
    such buffers off-heap. The setting does not affect results.
    """
    conf = df.sparkSession.conf
    if conf.get(_BATCH_BYTES_CONF, None) is None:
        conf.set(_BATCH_BYTES_CONF, BATCH_BYTES)


def text_slices(values: pa.Array) -> Iterator[slice]:
    """Split a text or list column at row boundaries into slices of about ``SLICE_BYTES`` bytes or items."""
    sizes = (
        pc.list_value_length(values)
        if pa.types.is_list(values.type)
        else pc.binary_length(values)
    )
    return bounded_slices(sizes.fill_null(0).to_numpy(), SLICE_BYTES)


def apply_per_task(
    start: Callable[[], Callable[..., pa.Array]], result_type: str, *columns: Column
) -> Column:
    """Like :func:`apply_in_slices`, but call ``start`` once per task to create the function, e.g. to load a model."""

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        func = start()
        for batch in batches:
            arrays = batch if isinstance(batch, tuple) else (batch,)
            for row_slice in text_slices(arrays[0]):
                yield func(*(array[row_slice] for array in arrays))
        pa.default_memory_pool().release_unused()

    return F.arrow_udf(apply, result_type)(*columns)


def apply_in_slices(
    func: Callable[..., pa.Array], result_type: str, *columns: Column
) -> Column:
    """Apply ``func`` as an Arrow UDF, slicing all columns by the :func:`text_slices` of the first."""
    return apply_per_task(lambda: func, result_type, *columns)
