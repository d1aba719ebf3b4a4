import os

import pyarrow.parquet as pq
import pytest


@pytest.fixture(scope="session")
def sample_documents(sample_dir):
    """The 1,000 realistic sample documents as dictionaries."""
    return pq.read_table(os.path.join(sample_dir, "documents.parquet")).to_pylist()


@pytest.fixture(scope="session")
def vocabulary():
    """Return a function that resolves a public tokenizer file name to its path."""
    return lambda name: os.path.join(os.environ["TOKENIZER_DIR"], name)
