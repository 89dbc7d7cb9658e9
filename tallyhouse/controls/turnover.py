"""Checks for missing accounts and exchange rates, which the turnover mart silently tolerates."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import count

from tallyhouse.functions.accounts import balance_sign, is_rouble
from tallyhouse.functions.money import total
from tallyhouse.marts.accounts import with_account_attributes
from tallyhouse.marts.rates import RateMatch, with_rate
from tallyhouse.marts.turnover import convert_to_roubles
from tallyhouse.operators.lookup import lookup
from tallyhouse.schemas import TURNOVER


def find_unbooked_turnover(
    daily_sums: DataFrame, accounts: DataFrame, rates: DataFrame
) -> DataFrame:
    """Return the daily turnover rows that are never applied to a balance, with the ``reason``."""
    unbooked = convert_to_roubles(
        daily_sums, accounts, rates, attributes=["char_type"]
    ).filter(balance_sign() == 0)
    account_keys = accounts.selectExpr("account_rk", "true AS known").distinct()
    reason_sql = """CASE WHEN known IS NULL THEN 'unknown_account'
                     WHEN char_type IS NULL THEN 'no_version'
                     ELSE 'unknown_type' END"""
    return lookup(unbooked, account_keys, ["account_rk"], skewed=False).selectExpr(
        *TURNOVER.columns, f"{reason_sql} AS reason"
    )


def check_rate_coverage(
    daily_sums: DataFrame, accounts: DataFrame, rates: DataFrame
) -> DataFrame:
    """Aggregate foreign-currency turnover by day and currency, and classify its exchange rate ``coverage``.

    The mart only converts turnover with ``exact`` coverage. ``interval_only`` means an earlier rate is
    still valid but is not used, and ``none`` means no rate is available.
    """
    foreign_turnover = (
        with_account_attributes(daily_sums, accounts, ["currency_rk", "currency_code"])
        .filter(~is_rouble())
        .groupBy("on_date", "currency_rk")
        .agg(
            count("*").alias("accounts"),
            total("debet_amount").alias("debet_amount"),
            total("credit_amount").alias("credit_amount"),
        )
    )
    with_exact_flag = (
        with_rate(foreign_turnover, rates)
        .drop("rate")
        .withColumnRenamed("rate_found", "quoted_today")
    )
    return with_rate(with_exact_flag, rates, RateMatch.INTERVAL).selectExpr(
        "on_date",
        "currency_rk",
        "CASE WHEN quoted_today THEN 'exact' WHEN rate_found THEN 'interval_only' ELSE 'none' END AS coverage",
        "accounts",
        "debet_amount",
        "credit_amount",
    )
