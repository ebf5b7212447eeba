from __future__ import annotations

import pytest


@pytest.fixture
def make(spark):
    """Build a small table from rows and a schema."""
    return lambda rows, schema: spark.createDataFrame(rows, schema)
