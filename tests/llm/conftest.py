import pyarrow.parquet as pq
import pytest


@pytest.fixture(scope="session")
def corpus_dir(test_data_dir):
    return str(test_data_dir / "sf0.01")


@pytest.fixture(scope="session")
def corpus(corpus_dir):
    """The rows of the `documents` table, keyed by `doc_id`."""
    return {
        row["doc_id"]: row
        for row in pq.read_table(f"{corpus_dir}/documents.parquet").to_pylist()
    }
