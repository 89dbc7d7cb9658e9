"""Ready-made queries on delivered files and databases. Each takes a session and the folder of an extract."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.schemas import SNAPSHOTS
from tallyhouse.sources.deliveries import Deliveries
from tallyhouse.sources.warehouse import Extract


def feed_file_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each delivered file's header with its table schema and count lines with the wrong number of fields."""
    return Deliveries.in_folder(spark, data_dir).files()


def constraint_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every validation error that blocks a delivery from loading, by file, line and column."""
    return Deliveries.in_folder(spark, data_dir).violations()
