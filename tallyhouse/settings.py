"""Tuning settings read from the Spark session. They affect how work is distributed, never the results."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class Setting:
    name: str
    default: int

    def value(self, spark: SparkSession) -> int:
        return int(spark.conf.get(self.name, str(self.default)))


# Maximum size of a dimension table to broadcast in a lookup, in Parquet bytes.
BROADCAST_BYTES = Setting("spark.tallyhouse.broadcastBytes", 10 * 1024 * 1024)

# Row count at which a join key is considered hot and is salted.
HOT_KEY_ROWS = Setting("spark.tallyhouse.hotKeyRows", 500_000)

# Target input size per sort task, in Parquet bytes.
TASK_BYTES = Setting("spark.tallyhouse.taskBytes", 8 * 1024 * 1024)


@contextmanager
def overridden(spark: SparkSession, overrides: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override session settings, restoring the original values on exit."""
    original_conf = {name: spark.conf.get(name, None) for name in overrides}
    for name, value in overrides.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_conf.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)
