from __future__ import annotations

import pytest


@pytest.fixture
def documents(spark):
    """Build a table of documents from texts; ids count from 0, and extra columns clash with internal names."""

    def build(texts, **columns):
        rows = [(i, t, *(v[i] for v in columns.values()), 7, "x") for i, t in enumerate(texts)]
        kinds = {"lang": "string", "source": "string"}
        schema = ", ".join(["doc_id long", "text string", *(f"{k} {kinds[k]}" for k in columns), "id int", "n string"])
        return spark.createDataFrame(rows, schema).repartition(3)

    return build
