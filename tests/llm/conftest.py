from __future__ import annotations

import pytest


@pytest.fixture()
def documents(spark):
    """Make a table of documents with columns that some operators add themselves."""

    def make(texts: list[str | None], ids: list[int | None] | None = None):
        ids = ids or list(range(len(texts)))
        rows = [(i, text, "en", "made", None, "mine", "mine") for i, text in zip(ids, texts)]
        return spark.createDataFrame(rows, "doc_id bigint, text string, lang string, source string, n_chars bigint, quality string, findings string")

    return make
