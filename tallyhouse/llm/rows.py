"""Helpers for passing input rows through an operator without column name collisions."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, struct, xxhash64


def pack_row(df: DataFrame, exclude: Collection[str] = ()) -> Column:
    """Pack all columns except the operator's outputs (``exclude``) into a ``row`` struct. Unpack with ``row.*``."""
    columns = (name for name in df.columns if name.lower() not in exclude)
    return struct(*(f"`{name.replace('`', '``')}`" for name in columns)).alias("row")


def document_key() -> Column:
    """Build a composite join ``key`` from the document id and text hash, safe for null or duplicate ids."""
    return struct(
        col("doc_id"), xxhash64(col("text").cast("string")).alias("text_hash")
    ).alias("key")
