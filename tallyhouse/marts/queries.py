"""Predefined account, turnover and trial balance queries. Each takes a SparkSession and an extract directory."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.defaults import MID_MONTH, MONTH, OPENING_DAY, QUARTER, REPORT_DATE
from tallyhouse.marts.accounts import (
    repair_account_history,
    versions_in_period,
    with_leg_accounts,
)
from tallyhouse.marts.balances import (
    active_account_spans,
    daily_row_counts,
    convert_snapshot_to_roubles,
)
from tallyhouse.marts.books import Ledger
from tallyhouse.marts.rates import RateMatch
from tallyhouse.marts.trial_balance import (
    Versions,
    classify_account_versions,
    drilldown,
    hierarchy_rollup,
    with_chart,
)
from tallyhouse.marts.turnover import daily_sums, convert_to_roubles, monthly_turnover
from tallyhouse.operators.versions import versions_as_of
from tallyhouse.periods import Period
from tallyhouse.schemas import ACCOUNT_HISTORY, TURNOVER


def accounts_as_of(
    spark: SparkSession, data_dir: str, day: date = MID_MONTH
) -> DataFrame:
    """Return the account dimension as of the given date."""
    return versions_as_of(
        Ledger.of_extract(spark, data_dir).accounts, ACCOUNT_HISTORY, day
    )


def accounts_in_period(
    spark: SparkSession, data_dir: str, period: Period = MONTH
) -> DataFrame:
    """Return the account versions that overlap a reporting period."""
    return versions_in_period(Ledger.of_extract(spark, data_dir).accounts, period)


def account_history_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the account dimension without overlapping or redundant versions."""
    return repair_account_history(Ledger.of_extract(spark, data_dir).accounts)


def scd2_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each posting with the number, type and currency of both accounts as of its business date."""
    ledger = Ledger.of_extract(spark, data_dir)
    return with_leg_accounts(
        ledger.postings,
        ledger.accounts,
        ["account_number", "char_type", "currency_code"],
    )


def ledger_classification(
    spark: SparkSession, data_dir: str, period: Period = MONTH
) -> DataFrame:
    """Return each account version in a period with its chart of accounts hierarchy and currency class."""
    ledger = Ledger.of_extract(spark, data_dir)
    chart_columns = [
        "chapter",
        "section_number",
        "ledger1_account",
        "ledger_account_name",
    ]
    classified_versions = with_chart(
        classify_account_versions(ledger.accounts, [period]),
        ledger.chart,
        [period],
        chart_columns,
    )
    return classified_versions.select(
        "account_rk",
        "data_actual_date",
        "ledger_account",
        *chart_columns,
        "characteristic",
        "currency_class",
    )


def fx_exact_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily turnover converted as in the mart, with each row's rate and whether a rate was found."""
    return _converted_turnover(Ledger.of_extract(spark, data_dir), RateMatch.START_DATE)


def fx_interval(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily turnover with each rate applied throughout its validity interval."""
    return _converted_turnover(Ledger.of_extract(spark, data_dir), RateMatch.INTERVAL)


def period_turnover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each account's rouble turnover per calendar month."""
    return monthly_turnover(Ledger.of_extract(spark, data_dir).turnover())


def opening_balances_own_currency(
    spark: SparkSession, data_dir: str, day: date = OPENING_DAY
) -> DataFrame:
    """Convert a snapshot to roubles using its own currency, so accounts that are not yet open are also converted."""
    ledger = Ledger.of_extract(spark, data_dir)
    return convert_snapshot_to_roubles(ledger.snapshots, ledger.rates, day)


def mart_daily_counts(
    spark: SparkSession, data_dir: str, last_day: date = QUARTER.last
) -> DataFrame:
    """Return daily row counts for the turnover mart and, up to ``last_day``, the balance mart."""
    ledger = Ledger.of_extract(spark, data_dir)
    spans = active_account_spans(ledger.accounts, ledger.through(last_day))
    return daily_row_counts(
        daily_sums(ledger.postings),
        ledger.own_currency_balances(ledger.opening_day),
        spans,
    )


def f101_latest_version(
    spark: SparkSession, data_dir: str, report_date: date = REPORT_DATE
) -> DataFrame:
    """Return the trial balance with each account counted once, using its latest version."""
    return Ledger.of_extract(spark, data_dir).report([report_date], Versions.LATEST)


def f101_drilldown(
    spark: SparkSession, data_dir: str, report_date: date = REPORT_DATE
) -> DataFrame:
    """Return the account versions that contribute to each trial balance row."""
    ledger = Ledger.of_extract(spark, data_dir)
    period = Period.reported_on(report_date)
    return drilldown(
        *ledger.report_inputs([period]), ledger.accounts, ledger.chart, period
    )


def f101_hierarchy_rollup(
    spark: SparkSession, data_dir: str, report_date: date = REPORT_DATE
) -> DataFrame:
    """Roll up the trial balance along the chart of accounts hierarchy."""
    ledger = Ledger.of_extract(spark, data_dir)
    return hierarchy_rollup(
        ledger.report([report_date]), ledger.chart, Period.reported_on(report_date)
    )


def _converted_turnover(ledger: Ledger, match: RateMatch) -> DataFrame:
    converted = convert_to_roubles(
        daily_sums(ledger.postings), ledger.accounts, ledger.rates, match=match
    )
    return converted.select(*TURNOVER.columns, "rate", "rate_found")
