"""Shared corpus and join strategy fixtures."""

import pytest

from clicksieve.llm import rows
from tests.llm.corpora import EDGE_CASE_ROWS
from tests.support import read_records


@pytest.fixture(scope="session")
def corpus(small_dir: str) -> list[tuple]:
    """Return ``(doc_id, text, source)`` tuples for the small documents table, followed by the edge-case rows."""
    return [
        (row["doc_id"], row["text"], row["source"])
        for row in read_records(small_dir, "documents")
    ] + EDGE_CASE_ROWS


@pytest.fixture(params=["broadcast", "salted"])
def either_join(
    request: pytest.FixtureRequest, monkeypatch: pytest.MonkeyPatch
) -> None:
    """Run a test once with broadcast joins and once with salted joins, as if every table were too large to broadcast."""
    if request.param == "salted":
        monkeypatch.setattr(rows, "MAX_BROADCAST_ROWS", 0)
        monkeypatch.setattr(rows, "SALTS", 16)
