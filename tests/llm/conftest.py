import os

import pytest


@pytest.fixture(scope="session")
def tokenizer_dir():
    return os.environ["TOKENIZER_DIR"]


@pytest.fixture(scope="session")
def table(spark):
    """Rows as a DataFrame."""
    return lambda rows, schema: spark.createDataFrame(rows, schema)
