import pyarrow.parquet as pq
import pytest

from playmart.sources.dataset import table_path
from playmart.sources.scratch import snapshot
from tests.llm.corpus import documents, edge_case_rows, with_conflicting_columns


@pytest.fixture(scope="session")
def odd_docs(spark):
    return snapshot(with_conflicting_columns(documents(spark, edge_case_rows())))


@pytest.fixture(scope="session")
def no_docs(odd_docs):
    return snapshot(odd_docs.limit(0))


@pytest.fixture(scope="session")
def sample(sample_dir):
    """Return a function that reads a sample table as a list of dictionaries."""
    return lambda name: pq.read_table(table_path(sample_dir, name)).to_pylist()
