"""A small session for the corpus operators, shared with the other tests' settings."""

from __future__ import annotations

import pytest


@pytest.fixture()
def docs(spark):
    """Make a documents table from ``(doc_id, text)`` rows; a clashing extra column rides along."""

    def make(rows):
        full = [(i, t, "en", "src", len(t or ""), "x") for i, t in rows]
        return spark.createDataFrame(full, "doc_id BIGINT, text STRING, lang STRING, source STRING, n_chars BIGINT, r STRING")

    return make
