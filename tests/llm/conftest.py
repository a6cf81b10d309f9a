"""Shared corpus fixtures for the operator tests. All text except the sample dataset is synthetic."""

from __future__ import annotations

import pyarrow.parquet as pq
import pytest

from tests.llm.corpora import make_edge_case_documents


@pytest.fixture(scope="session")
def sample_texts(sample) -> list[tuple[int, str]]:
    table = pq.read_table(f"{sample}/documents.parquet")
    return sorted(zip(table["doc_id"].to_pylist(), table["text"].to_pylist()))


@pytest.fixture(scope="session")
def sample_labels(sample) -> dict[int, dict]:
    return {
        row["doc_id"]: row
        for row in pq.read_table(f"{sample}/labels.parquet").to_pylist()
    }


@pytest.fixture(scope="session")
def odd_texts() -> list[tuple[int | None, str | None]]:
    return make_edge_case_documents()
