"""Daily turnover: credit and debit totals per account, in account currency and in roubles."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, last_day, trunc

from tallyhouse.functions.money import to_roubles, total
from tallyhouse.marts.accounts import (
    profile_postings,
    with_account_attributes,
    with_leg_accounts,
)
from tallyhouse.marts.rates import RateMatch, with_rate
from tallyhouse.operators.lookup import KeySample
from tallyhouse.operators.profile import FactProfile
from tallyhouse.periods import Period
from tallyhouse.schemas import AMOUNT, TOTAL, TURNOVER


def explode_legs(postings: DataFrame, *passthrough_columns: str) -> DataFrame:
    """Unpivot each posting into a credit row and a debit row in a single scan.

    Returns ``oper_date``, any passthrough columns, ``side``, ``account_rk``, ``counterparty_rk`` and ``amount``.
    """
    return postings.selectExpr(
        "oper_date",
        *passthrough_columns,
        """stack(2,
            'credit', credit_account_rk, debet_account_rk, credit_amount,
            'debet', debet_account_rk, credit_account_rk, debet_amount
        ) AS (side, account_rk, counterparty_rk, amount)""",
    )


def daily_sums(postings: DataFrame) -> DataFrame:
    """Sum credits and debits in account currency and count ``legs`` per ``on_date`` and ``account_rk``.

    This is the only step that processes individual postings. Partial aggregation reduces a hot account
    to one row per day before the shuffle.
    """
    return (
        explode_legs(postings)
        .groupBy(col("oper_date").alias("on_date"), "account_rk")
        .agg(
            total("amount", AMOUNT, where="side = 'credit'").alias("credit_amount"),
            total("amount", AMOUNT, where="side = 'debet'").alias("debet_amount"),
            count("*").alias("legs"),
        )
    )


def convert_to_roubles(
    daily_totals: DataFrame,
    accounts: DataFrame,
    rates: DataFrame,
    *,
    match: RateMatch = RateMatch.START_DATE,
    attributes: Sequence[str] = (),
    within: Period | None = None,
) -> DataFrame:
    """Add rouble amounts, the applied rate, ``currency_rk`` and any extra account ``attributes`` to daily totals.

    Conversion applies to the daily total, not to each posting. Accounts with no effective version are kept at rate 1.
    """
    totals_with_rate = with_rate(
        with_account_attributes(
            daily_totals, accounts, ["currency_rk", *attributes], within
        ),
        rates,
        match,
    )
    return totals_with_rate.withColumns(
        {
            "credit_amount_rub": to_roubles("credit_amount"),
            "debet_amount_rub": to_roubles("debet_amount"),
        }
    )


def daily_turnover(
    postings: DataFrame,
    accounts: DataFrame,
    rates: DataFrame,
    period: Period | None = None,
    match: RateMatch = RateMatch.START_DATE,
) -> DataFrame:
    """Build turnover mart rows for a period, or for all dates if no period is given."""
    if period:
        postings = postings.filter(period.contains("oper_date"))
    return convert_to_roubles(
        daily_sums(postings), accounts, rates, match=match, within=period
    ).select(*TURNOVER.columns)


def monthly_turnover(turnover: DataFrame) -> DataFrame:
    """Aggregate rouble turnover and count active days per account and calendar month."""
    return turnover.groupBy(
        trunc("on_date", "month").alias("from_date"),
        last_day("on_date").alias("to_date"),
        "account_rk",
    ).agg(
        total("debet_amount_rub", AMOUNT).alias("turn_deb"),
        total("credit_amount_rub", AMOUNT).alias("turn_cre"),
        count("*").cast("int").alias("active_days"),
    )


def valued_postings(
    postings: DataFrame,
    accounts: DataFrame,
    rates: DataFrame,
    attributes: Sequence[str] = (),
    sides: Sequence[str] = ("debet",),
    profile: FactProfile | None = None,
) -> DataFrame:
    """Add ``amount_rub`` (the debit leg at the turnover mart's rate) and account ``attributes`` for the given ``sides``."""
    profile = profile or profile_postings(postings)
    lookup_args = (accounts, ["currency_rk", *attributes], sides, profile)
    key_sample = KeySample(
        with_leg_accounts(profile.sample.rows, *lookup_args, skewed=False)
    )
    enriched = with_leg_accounts(postings, *lookup_args)
    postings_with_rate = with_rate(
        enriched,
        rates,
        currency="debet_currency_rk",
        day="oper_date",
        keys_from=key_sample,
    )
    return postings_with_rate.withColumn(
        "amount_rub", to_roubles("debet_amount", result=TOTAL)
    )
