"""Entry points for the warehouse jobs. Each takes a Spark session and an extract directory.

The extract is read-only: each run creates a new warehouse under ``spark.checkpoint.dir``, seeds it
with the extract's tables, and returns the data it wrote there.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.controls.changes import find_restated_balances
from tallyhouse.defaults import (
    INTERIM_REPORT_DATE,
    MONTH,
    MONTHLY_REPORT_DATES,
    OPENING_DAY,
    REPORT_DATE,
)
from tallyhouse.periods import ONE_DAY, Period
from tallyhouse.plans.loads import load_feed, load_folder, steps_to_dataframe
from tallyhouse.plans.month_end import close_month
from tallyhouse.plans.quarantine import stage_postings
from tallyhouse.schemas import (
    BALANCES,
    DETAIL_TABLES,
    REPORT,
    REPORT_ARCHIVE,
    REPORT_COPY,
    RUN_LOG,
    STAMPED_POSTINGS,
)
from tallyhouse.scratch import workspace
from tallyhouse.sources import feeds
from tallyhouse.sources.deliveries import Deliveries
from tallyhouse.sources.warehouse import Extract, Warehouse

# Feeds that can restate a report, in the order their corrections are applied.
CORRECTIONS = (
    feeds.BALANCE_FEED,
    feeds.RATE_FEED,
    feeds.ACCOUNT_FEED,
    feeds.CHART_FEED,
    feeds.POSTING_FEED,
)


def load_balances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the balance deliveries and return the balance snapshots."""
    return _load_and_read_table(spark, data_dir, feeds.BALANCE_FEED)


def load_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load each valid posting delivery as a full refresh and return the postings."""
    return _load_and_read_table(spark, data_dir, feeds.POSTING_FEED)


def load_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the account deliveries and return the account versions. A new version never end-dates an old one."""
    return _load_and_read_table(spark, data_dir, feeds.ACCOUNT_FEED)


def load_currencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the Latin-1 currency deliveries, truncating codes to three characters, and return the versions."""
    return _load_and_read_table(spark, data_dir, feeds.CURRENCY_FEED)


def load_exchange_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the exchange rate deliveries and return the rates."""
    return _load_and_read_table(spark, data_dir, feeds.RATE_FEED)


def load_ledger_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert and return the chart of accounts. Only chapter, name and end date are updated on existing rows."""
    return _load_and_read_table(spark, data_dir, feeds.CHART_FEED)


def load_all_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all six feeds of every delivery in order and return the outcome of each step."""
    steps = load_folder(spark, data_dir, _copy_detail_tables(spark, data_dir).location)
    return steps_to_dataframe(spark, steps).drop("error_message")


def load_postings_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage valid posting lines, quarantine invalid ones, and return the control totals per delivery."""
    deliveries = Deliveries.in_folder(spark, data_dir, [feeds.POSTING_FEED])
    return stage_postings(Extract(spark, data_dir).working_copy(), deliveries)


def month_end_close(
    spark: SparkSession, data_dir: str, report_date: date = REPORT_DATE
) -> DataFrame:
    """Run the full close, including loading all deliveries, and return the re-imported trial balance."""
    warehouse = _copy_detail_tables(spark, data_dir)
    close_month(spark, data_dir, warehouse.location, report_date)
    return warehouse.read(REPORT_COPY)


def _copy_detail_tables(spark: SparkSession, data_dir: str) -> Warehouse:
    return Extract(spark, data_dir).working_copy(*DETAIL_TABLES)


def _load_and_read_table(
    spark: SparkSession, data_dir: str, feed: feeds.Feed
) -> DataFrame:
    warehouse = Extract(spark, data_dir).working_copy(feed.table)
    _reload(warehouse, data_dir, feed)
    return warehouse.read(feed.table)


def _reload(warehouse: Warehouse, data_dir: str, feed: feeds.Feed) -> None:
    with workspace(warehouse.spark):
        load_feed(
            warehouse, Deliveries.in_folder(warehouse.spark, data_dir, [feed]), feed
        )
