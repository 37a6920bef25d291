from __future__ import annotations

import pytest


@pytest.fixture(scope="session")
def table(spark):
    """Build a documents-like DataFrame from texts; ids count from 1."""

    def build(texts, extra: str = ""):
        rows = [(i, t, "x") for i, t in enumerate(texts, 1)]
        df = spark.createDataFrame(rows, "doc_id long, text string, extra string")
        return df.withColumnRenamed("extra", extra) if extra else df.drop("extra")

    return build
