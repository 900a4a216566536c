"""Shared corpus fixtures for the text operator tests."""

import pyarrow.parquet as pq
import pytest

from tests.llm.corpus import edge_case_documents
from tests.support import create_df


@pytest.fixture(scope="session")
def odd_rows() -> list[tuple]:
    return edge_case_documents()


@pytest.fixture(scope="session")
def odd_docs(spark, odd_rows):
    """Edge-case documents spread across multiple partitions."""
    return create_df(spark, "doc_id long, text string", odd_rows).coalesce(3)


@pytest.fixture(scope="session")
def no_docs(spark):
    return create_df(spark, "doc_id long, text string, source string", [])


@pytest.fixture(scope="session")
def sample_texts(sample) -> dict[int, str]:
    """The texts of the smallest realistic corpus, keyed by document ID."""
    table = pq.read_table(f"{sample}/documents.parquet").to_pydict()
    return dict(zip(table["doc_id"], table["text"]))
