"""Predefined checks and reconciliations. Each takes a Spark session and an extract directory."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse import schemas
from tallyhouse.controls import changes, dimensions, postings, runs, sampling, turnover
from tallyhouse.defaults import MONTHLY_REPORT_DATES, QUARTER, REPORT_DATE
from tallyhouse.marts.balances import balances_on_dates
from tallyhouse.marts.books import Ledger
from tallyhouse.marts.trial_balance import drilldown, in_periods
from tallyhouse.marts.turnover import daily_sums
from tallyhouse.periods import Period
from tallyhouse.plans.loads import preview_load
from tallyhouse.scratch import materialize
from tallyhouse.sources.deliveries import Deliveries
from tallyhouse.sources.feeds import (
    ACCOUNT_FEED,
    BALANCE_FEED,
    CHART_FEED,
    POSTING_FEED,
    RATE_FEED,
    Feed,
)
from tallyhouse.sources.warehouse import Extract


def version_overlaps_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find overlaps, gaps and inverted intervals in all four versioned dimensions."""
    extract = Extract(spark, data_dir)
    histories = {
        schemas.ACCOUNTS: schemas.ACCOUNT_HISTORY,
        schemas.CURRENCIES: schemas.CURRENCY_HISTORY,
        schemas.RATES: schemas.RATE_HISTORY,
        schemas.CHART: schemas.CHART_HISTORY,
    }
    return dimensions.find_interval_issues(
        {
            spec.name: (extract.read(spec), history)
            for spec, history in histories.items()
        }
    )


def account_master_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find account versions that are malformed or inconsistent with the chart of accounts or currency dimension."""
    ledger = Ledger.of_extract(spark, data_dir)
    return dimensions.find_account_issues(
        ledger.accounts, ledger.chart, ledger.currencies
    )


def posting_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate postings, which the marts count without deduplication."""
    return postings.find_duplicates(Ledger.of_extract(spark, data_dir).stamped_postings)


def posting_reversals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find postings that reverse an earlier posting within three days."""
    return postings.find_reversals(Ledger.of_extract(spark, data_dir).stamped_postings)


def double_entry_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether the debit and credit legs of the postings balance on each business day."""
    ledger = Ledger.of_extract(spark, data_dir)
    return postings.check_double_entry(
        ledger.postings, ledger.accounts, ledger.turnover()
    )


def posting_audit_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a deterministic sample of 200 postings per month, weighted by rouble amount."""
    ledger = Ledger.of_extract(spark, data_dir)
    return sampling.monetary_unit_sample(ledger.postings, ledger.accounts, ledger.rates)


def unbooked_turnover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the turnover that cannot be applied to any balance, with the reason."""
    ledger = Ledger.of_extract(spark, data_dir)
    return turnover.find_unbooked_turnover(
        daily_sums(ledger.postings), ledger.accounts, ledger.rates
    )


def rate_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily exchange rate coverage of foreign-currency turnover, and how much fell back to a rate of 1."""
    ledger = Ledger.of_extract(spark, data_dir)
    return turnover.check_rate_coverage(
        daily_sums(ledger.postings), ledger.accounts, ledger.rates
    )


def snapshot_reconciliation(
    spark: SparkSession, data_dir: str, last_day: date = QUARTER.last
) -> DataFrame:
    """Reconcile computed balances with each source system snapshot after the opening day."""
    ledger = Ledger.of_extract(spark, data_dir)
    snapshots = ledger.snapshots.filter(ledger.through(last_day).contains("on_date"))
    dates = [row.on_date for row in snapshots.select("on_date").distinct().collect()]
    return changes.reconcile_snapshots(
        snapshots, balances_on_dates(ledger.own_currency_steps(last_day), dates)
    )


def balance_load_dry_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the snapshots after upserting all deliveries, keeping the last row per key. Nothing is loaded."""
    return _dry_run_load(spark, data_dir, BALANCE_FEED)


def chart_load_dry_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the chart of accounts after all deliveries, with partial updates to existing rows. Nothing is loaded."""
    return _dry_run_load(spark, data_dir, CHART_FEED)


def balance_lookup(
    spark: SparkSession, data_dir: str, account_rk: int | None = None
) -> DataFrame:
    """Compare one account's snapshot balances before and after the deliveries. Defaults to the smallest account key."""
    before = Extract(spark, data_dir).read(schemas.SNAPSHOTS)
    if account_rk is None:
        account_rk = before.agg(F.min("account_rk")).first()[0]
    return changes.compare_account_snapshots(
        before, _dry_run_load(spark, data_dir, BALANCE_FEED), account_rk
    )


def balance_upsert_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the snapshot rows that each accepted delivery inserts or updates, with their old and new values."""
    deliveries = Deliveries.in_folder(spark, data_dir, [BALANCE_FEED])
    incoming = deliveries.rows(BALANCE_FEED, deliveries.accepted(BALANCE_FEED))
    return changes.build_upsert_history(
        Extract(spark, data_dir).read(schemas.SNAPSHOTS),
        incoming,
        schemas.SNAPSHOTS.key,
    )


def posting_refresh_delta(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which business days are changed by the posting deliveries and need recomputing."""
    existing = Extract(spark, data_dir).read(schemas.POSTINGS)
    return changes.compute_refresh_delta(
        existing, _dry_run_load(spark, data_dir, POSTING_FEED)
    )


def dimension_reload_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the turnover rows that become stale when the delivered accounts and rates are loaded."""
    ledger = Ledger.of_extract(spark, data_dir)
    deliveries = Deliveries.in_folder(spark, data_dir, [ACCOUNT_FEED, RATE_FEED])
    accounts = materialize(preview_load(ledger.accounts, deliveries, ACCOUNT_FEED))
    rates = materialize(preview_load(ledger.rates, deliveries, RATE_FEED))
    return changes.compute_reload_impact(
        daily_sums(ledger.postings), (ledger.accounts, ledger.rates), (accounts, rates)
    )


def audit_latest_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest twenty daily mart runs and the latest five report runs."""
    return runs.get_latest_runs(
        Extract(spark, data_dir).read(schemas.RUN_LOG),
        runs.RunListSpec(
            "daily_marts", [schemas.TURNOVER.full_name, schemas.BALANCES.full_name], 20
        ),
        runs.RunListSpec("report", [schemas.REPORT.full_name], 5),
    )


def audit_run_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the run log per table."""
    return runs.summarize_run_health(Extract(spark, data_dir).read(schemas.RUN_LOG))


def _dry_run_load(spark: SparkSession, data_dir: str, feed: Feed) -> DataFrame:
    return preview_load(
        Extract(spark, data_dir).read(feed.table),
        Deliveries.in_folder(spark, data_dir, [feed]),
        feed,
    )
