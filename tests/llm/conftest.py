from __future__ import annotations

from collections.abc import Callable, Sequence

import pytest
from pyspark.sql import DataFrame, SparkSession

from tests.llm.corpora import DOCUMENT_COLUMNS


@pytest.fixture
def corpus(spark: SparkSession) -> Callable[..., DataFrame]:
    """Return a factory that builds a documents DataFrame from texts (IDs start at 0) or ``(doc_id, text)`` pairs."""

    def build_corpus(texts: Sequence, partitions: int = 2) -> DataFrame:
        rows = [
            text if isinstance(text, tuple) else (doc_id, text)
            for doc_id, text in enumerate(texts)
        ]
        return spark.createDataFrame(rows, DOCUMENT_COLUMNS).coalesce(partitions)

    return build_corpus
