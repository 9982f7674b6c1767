"""Small frames for the training-data operators; every text here is made up for the tests."""

import pytest


@pytest.fixture
def documents(spark):
    def make(texts, **columns):
        rows = [(i, t, *(v[i] for v in columns.values())) for i, t in enumerate(texts)]
        kinds = "".join(f", {name} {'string' if name == 'source' else 'long'}" for name in columns)
        return spark.createDataFrame(rows, f"doc_id long, text string{kinds}")

    return make
