"""Analytics query entry points. Each takes a SparkSession and the directory of a data extract."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.analytics import (
    anomalies,
    balances,
    behaviour,
    estimates,
    flows,
    forecast,
    statements,
    turnover,
)
from tallyhouse.defaults import FORECAST_TRAINING, MONTH, QUARTER
from tallyhouse.marts.books import Ledger
from tallyhouse.marts.turnover import daily_sums
from tallyhouse.periods import Period


def account_statement(
    spark: SparkSession, data_dir: str, period: Period = MONTH
) -> DataFrame:
    """Build every account's statement for ``period``, starting from the prior day's computed closing balances."""
    ledger = Ledger.of_extract(spark, data_dir)
    opening_balances = ledger.own_currency_balances(period.eve)
    return statements.build_statements(
        ledger.stamped_postings, opening_balances, ledger.accounts, period
    )


def average_daily_balance(
    spark: SparkSession, data_dir: str, end_date: date = QUARTER.last
) -> DataFrame:
    """Compute each account's monthly average, minimum and maximum balance, the basis for interest and reserves."""
    return balances.compute_monthly_balance_stats(
        Ledger.of_extract(spark, data_dir).steps(end_date)
    )


def negative_balance_spells(
    spark: SparkSession, data_dir: str, end_date: date = QUARTER.last
) -> DataFrame:
    """Find each contiguous period in which an account was overdrawn."""
    return balances.find_negative_balance_periods(
        Ledger.of_extract(spark, data_dir).own_currency_steps(end_date), end_date
    )


def currency_position(
    spark: SparkSession, data_dir: str, end_date: date = QUARTER.last
) -> DataFrame:
    """Compute the bank's daily open position in each currency."""
    ledger = Ledger.of_extract(spark, data_dir)
    return balances.compute_open_positions(
        ledger.own_currency_steps(end_date, ["currency_rk"]), ledger.currencies
    )


def balance_revaluation(
    spark: SparkSession, data_dir: str, end_date: date = QUARTER.last
) -> DataFrame:
    """Compute the exchange difference on each foreign-currency balance at each month end."""
    ledger = Ledger.of_extract(spark, data_dir)
    steps = ledger.steps(end_date, ["currency_rk", "currency_code"])
    return balances.revalue_balances(
        steps, ledger.rates, ledger.through(end_date).month_ends()
    )


def dormant_accounts(
    spark: SparkSession, data_dir: str, day: date = QUARTER.last
) -> DataFrame:
    """Return open accounts with no postings in the last 60 days, along with their balances."""
    ledger = Ledger.of_extract(spark, data_dir)
    return balances.find_dormant_accounts(
        ledger.steps(day, ["account_number"]), ledger.postings, day
    )


def ledger_correspondence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the monthly correspondence report: turnover between each pair of ledger accounts."""
    ledger = Ledger.of_extract(spark, data_dir)
    return turnover.compute_ledger_correspondence(
        ledger.postings, ledger.accounts, ledger.rates
    )


def top_accounts_per_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five accounts by monthly turnover within each ledger account."""
    ledger = Ledger.of_extract(spark, data_dir)
    return turnover.find_top_accounts(
        daily_sums(ledger.postings), ledger.accounts, ledger.rates
    )


def turnover_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find days on which an account's turnover is far above its own median."""
    return turnover.find_outlier_days(Ledger.of_extract(spark, data_dir).postings)


def account_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find groups of accounts that post only to each other (connected components)."""
    return flows.find_account_clusters(Ledger.of_extract(spark, data_dir).postings)


def funds_trace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find accounts that funds from unknown payers could have reached."""
    ledger = Ledger.of_extract(spark, data_dir)
    return flows.trace_unknown_payers(ledger.postings, ledger.accounts)


def account_flow_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each account's PageRank centrality in the payment graph."""
    return flows.compute_pagerank(Ledger.of_extract(spark, data_dir).postings)


def circular_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find same-day transfer cycles through three accounts."""
    return flows.find_same_day_cycles(Ledger.of_extract(spark, data_dir).postings)


def approx_active_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct active accounts per day, per month and overall."""
    return estimates.active_accounts(Ledger.of_extract(spark, data_dir).postings)


def approx_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate posting amount quantiles per month and currency, for setting review thresholds."""
    ledger = Ledger.of_extract(spark, data_dir)
    return estimates.estimate_amount_quantiles(ledger.postings, ledger.accounts)


def approx_heavy_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy hitters: accounts with a large share of all posting legs."""
    return estimates.find_heavy_hitter_accounts(
        Ledger.of_extract(spark, data_dir).postings
    )


def ledger_activity_forecast(
    spark: SparkSession, data_dir: str, training: Period = FORECAST_TRAINING
) -> DataFrame:
    """Forecast each ledger account's daily posting leg count for the two weeks after ``training``."""
    ledger = Ledger.of_extract(spark, data_dir)
    return forecast.forecast_activity(ledger.postings, ledger.accounts, training)


def account_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster accounts into five segments by debit and credit frequency and volume."""
    return behaviour.segment_accounts(Ledger.of_extract(spark, data_dir).postings)


def account_type_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each account's type from its posting behaviour."""
    ledger = Ledger.of_extract(spark, data_dir)
    return behaviour.predict_account_types(ledger.postings, ledger.accounts)


def posting_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every posting with an anomaly score relative to its accounts' activity."""
    ledger = Ledger.of_extract(spark, data_dir)
    return anomalies.score_postings(ledger.stamped_postings, ledger.accounts)
