"""Small test corpora. All texts are synthetic."""

import random
from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

SCHEMA = pa.schema({"doc_id": pa.int64(), "text": pa.string(), "source": pa.string()})

# Names that the operators use for their temporary columns.
CONFLICTING_COLUMNS = (
    "row",
    "row_key",
    "id",
    "mark",
    "key",
    "group",
    "digest",
    "fingerprint",
    "salt",
    "range",
    "a.b",
)


def random_text(seed: int, num_words: int, vocabulary: int = 5000) -> str:
    """Generate a string of random words, deterministic for a given seed."""
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(num_words))


EDGE_CASE_ROWS = [
    (9001, None, "a"),
    (9002, "", None),
    (9003, " \t\n\x0b\x0c\r", "b"),
    (9004, "One", "b"),
    (9005, "oNE", None),
    (9006, "Éa b c K İ 😀 \x00 ▁x", "é"),
    (9007, "éa b c k i̇ 😀 \x00 ▁x", "😀"),
    (9008, random_text(1, 120_000), "a"),
    *[(9009, random_text(2, 60), "a")] * 3,
    (9010, random_text(3, 60), "a"),
    (9010, random_text(4, 60), "b"),
    (None, random_text(3, 60), "a"),
    (None, random_text(5, 60), None),
    (None, random_text(5, 60), "b"),
    (None, None, None),
    (-(2**63), random_text(6, 60), "a"),
    (2**63 - 2, random_text(6, 60), "b"),
]


def make_documents(
    spark: SparkSession, rows: Iterable[Sequence], num_partitions: int = 3
) -> DataFrame:
    """Build a DataFrame from ``(doc_id, text[, source])`` rows, adding columns that collide with operator internals."""
    table = pa.Table.from_pylist([dict(zip(SCHEMA.names, row)) for row in rows], SCHEMA)
    for name in CONFLICTING_COLUMNS:
        table = table.append_column(name, pa.array([name] * len(table), pa.string()))
    return spark.createDataFrame(table).repartition(num_partitions)


def collect_documents(df: DataFrame) -> list[tuple]:
    """Collect ``(doc_id, text, source)`` tuples, asserting that the column list and extra values are unchanged."""
    assert df.columns == [*SCHEMA.names, *CONFLICTING_COLUMNS]
    rows = df.collect()
    assert all(row[3:] == CONFLICTING_COLUMNS for row in rows)
    return [row[:3] for row in rows]
