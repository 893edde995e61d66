"""Test helpers for comparing Spark results, preparing job inputs and injecting failures."""

import itertools
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame

from clicksieve.columns import BEHAVIOR_FEATURES, ID_COLUMNS, LABEL
from clicksieve.models.classifier import ClickClassifier
from clicksieve.streaming.job import StreamJob


def _strip_time_zones(table: pa.Table) -> pa.Table:
    fields = [
        (f.name, pa.timestamp("us") if pa.types.is_timestamp(f.type) else f.type)
        for f in table.schema
    ]
    return table.cast(pa.schema(fields))


def to_frame(df: DataFrame) -> pd.DataFrame:
    """Convert a Spark DataFrame to pandas, with timezone-naive UTC timestamps."""
    return _strip_time_zones(df.toArrow()).to_pandas()


def to_records(df: DataFrame) -> list[dict]:
    """Collect a Spark DataFrame as a list of dicts, with timezone-naive UTC timestamps."""
    return _strip_time_zones(df.toArrow()).to_pylist()


def run_sql(query: str, data_dir: str) -> pa.Table:
    """Run a DuckDB query against the Parquet tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(path.stem)
        return connection.sql(query).to_arrow_table()


def _sort_table(table: pa.Table) -> pa.Table:
    """Sort by non-float columns, then by floats cast to float32 so rounding errors do not affect the order."""
    float_columns = [
        field.name for field in table.schema if pa.types.is_floating(field.type)
    ]
    sort_keys = table.drop_columns(float_columns)
    for name in float_columns:
        sort_keys = sort_keys.append_column(
            name, table[name].cast(pa.float32(), safe=False)
        )
    indices = pc.sort_indices(
        sort_keys, [(name, "ascending") for name in sort_keys.column_names]
    )
    return table.take(indices)


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table | Sequence[dict]
) -> None:
    """Assert that schemas and rows match, ignoring row order and comparing floats with a tolerance."""
    actual, expected = (
        data.toArrow() if isinstance(data, DataFrame) else data
        for data in (actual, expected)
    )
    actual = _strip_time_zones(actual)
    is_table = isinstance(expected, pa.Table)
    expected = (
        _strip_time_zones(expected)
        if is_table
        else pa.Table.from_pylist(expected, actual.schema)
    )
    assert actual.schema == expected.schema
    assert len(actual) == len(expected)
    actual, expected = _sort_table(actual), _sort_table(expected)
    for name in actual.column_names:
        actual_col, expected_col = actual[name], expected[name]
        if pa.types.is_floating(actual_col.type):
            assert actual_col.is_null().equals(
                expected_col.is_null()
            ), f"nulls differ in {name}"
            np.testing.assert_allclose(
                actual_col.to_numpy(),
                expected_col.to_numpy(),
                rtol=1e-9,
                atol=1e-9,
                err_msg=name,
            )
        elif not actual_col.equals(expected_col):
            index = next(
                i for i, (a, b) in enumerate(zip(actual_col, expected_col)) if a != b
            )
            raise AssertionError(
                f"{name}: {actual.take([index]).to_pylist()} != {expected.take([index]).to_pylist()}"
            )


def read_records(data_dir: str, table_name: str) -> list[dict]:
    """Read an input table as a list of dicts without using Spark."""
    return pq.read_table(Path(data_dir) / f"{table_name}.parquet").to_pylist()


def write_clicks(data_dir: Path, rows: Sequence[tuple]) -> str:
    """Write a log of (click_id, ip, app, device, os, channel, click_time, label) rows and return its directory."""
    schema = pa.schema(
        [
            *[(name, pa.int64()) for name in ("click_id", *ID_COLUMNS)],
            ("click_time", pa.string()),
            (LABEL, pa.int32()),
        ]
    )
    data_dir.mkdir(exist_ok=True)
    records = [dict(zip(schema.names, row)) for row in rows]
    pq.write_table(
        pa.Table.from_pylist(records, schema), data_dir / "ad_clicks.parquet"
    )
    return str(data_dir)


def assert_plausible_count(actual: int, expected: float) -> None:
    """Assert that a random count is within about five standard deviations of its expected value."""
    assert abs(actual - expected) <= 5 * expected**0.5 + 5


def roc_auc(scored: pd.DataFrame) -> float:
    """Compute ROC AUC as the fraction of positive-negative pairs ranked correctly by ``score``; ties count half."""
    positives, negatives = (
        scored.loc[scored[LABEL] == label, "score"].to_numpy() for label in (1, 0)
    )
    return float(np.mean(np.sign(positives[:, None] - negatives[None, :])) + 1) / 2


def compute_reference_scores(
    model: ClickClassifier, nodes: pd.DataFrame, edges: pd.DataFrame
) -> pd.Series:
    """Compute scores by averaging full neighbor feature vectors at each hop before applying the weights."""
    nodes = nodes.set_index("click_id")
    features = nodes[list(BEHAVIOR_FEATURES)]
    logit = model.intercept + sum(
        np.array(weights)[nodes[name]] for name, weights in model.code_weights.items()
    )
    for weights in model.hop_weights:
        logit = logit + features.to_numpy() @ weights
        features = (
            features.loc[edges["dst"]]
            .groupby(edges["src"].to_numpy())
            .mean()
            .reindex(nodes.index, fill_value=0)
        )
    return pd.Series(1 / (1 + np.exp(-logit)), nodes.index)


def data_files(directory: Path, glob_prefix: str = "**/") -> dict[Path, int]:
    """Map each Parquet file under ``directory`` to its modification time."""
    return {
        path: path.stat().st_mtime_ns
        for path in directory.glob(f"{glob_prefix}*.parquet")
    }


def ingest_batch(job: StreamJob, batch_df: DataFrame, base_dir: Path) -> None:
    """Append a batch to the inbox under ``base_dir`` and run the job on all pending input."""
    batch_df.write.mode("append").parquet(str(base_dir / "inbox"))
    job.catch_up(str(base_dir / "inbox"))


@contextmanager
def stopping(owner: object, name: str, after_calls: int = 1) -> Iterator[None]:
    """Patch a function to raise after completing ``after_calls`` calls, and assert that the block fails."""
    original = getattr(owner, name)
    call_counter = itertools.count(1)

    def call_then_fail(*args: object, **kwargs: object) -> object:
        result = original(*args, **kwargs)
        if next(call_counter) >= after_calls:
            raise OSError("stopped for the test")
        return result

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(owner, name, call_then_fail)
        with pytest.raises(
            (OSError, StreamingQueryException), match="stopped for the test"
        ):
            yield
