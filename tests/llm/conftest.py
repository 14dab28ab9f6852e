"""Helpers for tests that build their own small document tables."""

from __future__ import annotations

import pytest

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture()
def documents(spark):
    """Build a documents table from (doc_id, text) or (doc_id, text, source) rows."""
    def build(rows):
        full = [(r[0], r[1], None, r[2] if len(r) > 2 else "web", len(r[1]) if r[1] else None) for r in rows]
        return spark.createDataFrame(full, DOCUMENTS)
    return build
