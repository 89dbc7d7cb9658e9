"""Repartitioning with a partition count based on input size."""

from __future__ import annotations

from math import ceil

from pyspark.sql import DataFrame

from tallyhouse.settings import TASK_BYTES

# The size Spark reports for a source of unknown size.
_UNKNOWN_BYTES = 2**63 - 1


def repartition_by_input_size(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition by ``keys``, with one partition per ``TASK_BYTES`` of source data.

    Spark sizes partitions by compressed shuffle bytes, but rows need many times that memory once widened and
    sorted. Falls back to Spark's own sizing if the input size is unknown or too small to give each core a task.
    """
    spark = df.sparkSession
    num_tasks = ceil(_input_bytes(df) / TASK_BYTES.value(spark))
    return (
        df.repartition(num_tasks, *keys)
        if num_tasks > spark.sparkContext.defaultParallelism
        else df.repartition(*keys)
    )


def _input_bytes(df: DataFrame) -> int:
    """Sum the known sizes of a DataFrame's sources. Its own estimate would multiply the sides of each join."""
    sources = df._jdf.queryExecution().analyzed().collectLeaves()
    sizes = (sources.apply(i).stats().sizeInBytes() for i in range(sources.size()))
    return sum(size for size in sizes if size < _UNKNOWN_BYTES)
