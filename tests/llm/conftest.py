"""Sample corpus fixture."""

import pyarrow.parquet as pq
import pytest

from tests.llm.corpora import Rows


@pytest.fixture(scope="session")
def sample_rows(tiny) -> Rows:
    """The `(doc_id, text)` pairs from the smallest sample dataset."""
    rows = pq.read_table(f"{tiny.folder}/documents.parquet").to_pylist()
    return [(row["doc_id"], row["text"]) for row in rows]
