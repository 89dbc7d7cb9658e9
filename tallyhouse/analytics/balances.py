"""Daily balance aggregates, computed on balance steps (constant-balance intervals) without exploding each by day."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from tallyhouse.functions.accounts import is_rouble
from tallyhouse.functions.money import to_roubles, total
from tallyhouse.marts.balances import balances_on_dates
from tallyhouse.marts.rates import last_quoted_rates
from tallyhouse.marts.turnover import explode_legs
from tallyhouse.operators.lookup import lookup
from tallyhouse.operators.versions import (
    build_effective_spans,
    join_point_in_time,
    assign_island_ids,
)
from tallyhouse.schemas import CURRENCY_HISTORY, TOTAL

# One digit less precision than TOTAL, so subtraction preserves all eight decimal places.
_SUBTRACTION_SAFE_DECIMAL = "decimal(37,8)"


def compute_monthly_balance_stats(steps: DataFrame) -> DataFrame:
    """Compute the average, minimum and maximum daily balance per account and calendar month."""
    first_month = "trunc(valid_from, 'month')"
    max_month_offset = f"int(months_between(trunc(valid_to, 'month'), {first_month}))"
    return (
        steps.selectExpr("*", f"explode(sequence(0, {max_month_offset})) AS offset")
        .selectExpr("*", f"add_months({first_month}, offset) AS from_date")
        .selectExpr(
            "*",
            "datediff(least(valid_to, last_day(from_date)), greatest(valid_from, from_date)) + 1 AS held",
        )
        .groupBy("from_date", "account_rk")
        .agg(
            expr("int(sum(held)) AS days"),
            expr("double(sum(balance_out * held)) / sum(held) AS average_balance"),
            expr(
                "double(sum(balance_out_rub * held)) / sum(held) AS average_balance_rub"
            ),
            expr("min(balance_out) AS lowest_balance"),
            expr("max(balance_out) AS highest_balance"),
        )
    )


def find_negative_balance_periods(steps: DataFrame, end_date: date) -> DataFrame:
    """Return each contiguous negative-balance period, its minimum balance and whether it is ongoing at ``end_date``."""
    return (
        assign_island_ids(steps.filter("balance_out < 0"), "account_rk")
        .groupBy("account_rk", "stretch")
        .agg(
            expr("min(valid_from) AS from_date"),
            expr("max(valid_to) AS to_date"),
            expr("min(struct(balance_out, valid_from)) AS lowest"),
        )
        .selectExpr(
            "account_rk",
            "from_date",
            "to_date",
            "datediff(to_date, from_date) + 1 AS days",
            "lowest.balance_out AS lowest_balance",
            "lowest.valid_from AS lowest_date",
            f"to_date = DATE'{end_date}' AS ongoing",
        )
    )


def compute_open_positions(steps: DataFrame, currencies: DataFrame) -> DataFrame:
    """Compute assets minus liabilities per day and currency. ``steps`` must include ``currency_rk``.

    Steps are pre-aggregated by currency and date range before being exploded into daily rows.
    """
    daily_positions = (
        steps.groupBy("currency_rk", "valid_from", "valid_to")
        .agg(
            expr("count(*) AS accounts"),
            expr("sum(balance_out) FILTER (WHERE sign = 1) AS assets"),
            expr("sum(balance_out) FILTER (WHERE sign = -1) AS liabilities"),
        )
        .selectExpr(
            "*", "explode(sequence(0, datediff(valid_to, valid_from))) AS offset"
        )
        .groupBy(expr("valid_from + offset AS on_date"), "currency_rk")
        .agg(
            F.sum("accounts").alias("accounts"),
            total("assets", _SUBTRACTION_SAFE_DECIMAL).alias("assets"),
            total("liabilities", _SUBTRACTION_SAFE_DECIMAL).alias("liabilities"),
        )
    )
    currency_codes = build_effective_spans(
        currencies, CURRENCY_HISTORY, ["code_iso_char"]
    )
    return join_point_in_time(
        daily_positions, currency_codes, "currency_rk", "on_date", skewed=False
    ).selectExpr(
        "on_date",
        "currency_rk",
        "code_iso_char",
        "accounts",
        f"CAST(assets AS {TOTAL}) AS assets",
        f"CAST(liabilities AS {TOTAL}) AS liabilities",
        "assets - liabilities AS net_position",
    )


def revalue_balances(
    steps: DataFrame, rates: DataFrame, dates: Sequence[date]
) -> DataFrame:
    """Revalue foreign-currency balances on ``dates`` at the last quoted rate and compare with their rouble book value.

    ``steps`` must include ``currency_rk`` and ``currency_code``. Results are null where no rate is available.
    """
    fx_balances = balances_on_dates(steps.filter(~is_rouble()), dates)
    return (
        lookup(fx_balances, last_quoted_rates(rates, dates), ["on_date", "currency_rk"])
        .withColumn(
            "revalued", to_roubles("balance_out", result=_SUBTRACTION_SAFE_DECIMAL)
        )
        .selectExpr(
            "on_date",
            "account_rk",
            "currency_rk",
            "balance_out",
            "balance_out_rub",
            "rate",
            f"CAST(revalued AS {TOTAL}) AS revalued_rub",
            "revalued - balance_out_rub AS difference_rub",
        )
    )


def find_dormant_accounts(
    steps: DataFrame, postings: DataFrame, as_of: date, idle_days: int = 60
) -> DataFrame:
    """Find accounts open on ``as_of`` with no postings in the last ``idle_days``. ``steps`` needs ``account_number``."""
    last_postings = (
        explode_legs(postings.filter(col("oper_date") <= as_of))
        .groupBy("account_rk")
        .agg(F.max("oper_date").alias("last_posting_date"))
    )
    return (
        balances_on_dates(steps, [as_of])
        .join(last_postings, "account_rk", "left")
        .filter(
            f"last_posting_date IS NULL OR last_posting_date <= DATE'{as_of - timedelta(days=idle_days)}'"
        )
        .select(
            "account_rk",
            "account_number",
            "last_posting_date",
            "balance_out",
            "balance_out_rub",
        )
    )
