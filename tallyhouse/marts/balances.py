"""Daily balances.

A balance is the previous day's balance plus the day's signed turnover. An account only has a balance while
it has an effective version, so the balance resets to 0 after a gap in its history. Rouble balances accumulate
rouble turnover and are never revalued.

A balance changes only on days with turnover. The running sum is therefore computed over *intervals*, date
ranges with a constant balance, which are exploded to daily rows only after all shuffles.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, explode, expr, lit, struct

from tallyhouse.functions.accounts import balance_sign
from tallyhouse.functions.money import to_roubles, apply_sign
from tallyhouse.marts.accounts import with_account_attributes
from tallyhouse.marts.rates import RateMatch, with_rate
from tallyhouse.operators.spreading import repartition_by_input_size
from tallyhouse.operators.versions import build_effective_spans, assign_island_ids
from tallyhouse.periods import Period
from tallyhouse.schemas import ACCOUNT_HISTORY, AMOUNT, BALANCES, SNAPSHOTS


def opening_balances(
    snapshots: DataFrame,
    accounts: DataFrame,
    rates: DataFrame,
    day: date,
    match: RateMatch = RateMatch.START_DATE,
) -> DataFrame:
    """Convert a day's snapshot to balance mart rows, using the currency of the effective account version.

    Accounts with no version on that day are left unconverted.
    """
    snapshot = snapshots.filter(col("on_date") == day).drop("currency_rk")
    snapshot_with_currency = with_account_attributes(
        snapshot, accounts, ["currency_rk"], Period.day(day)
    )
    return convert_snapshot_to_roubles(
        snapshot_with_currency, rates, day, match
    ).select(*BALANCES.columns)


def convert_snapshot_to_roubles(
    snapshots: DataFrame,
    rates: DataFrame,
    day: date,
    match: RateMatch = RateMatch.START_DATE,
) -> DataFrame:
    """Return a day's snapshot with ``balance_out_rub``, converted from the snapshot's own currency."""
    snapshot_with_rate = with_rate(
        snapshots.filter(col("on_date") == day), rates, match
    )
    return snapshot_with_rate.select(
        *SNAPSHOTS.columns, to_roubles("balance_out").alias("balance_out_rub")
    )


def active_account_spans(
    accounts: DataFrame, period: Period, attributes: Sequence[str] = ()
) -> DataFrame:
    """Return the spans of a period in which each account has a balance, with ``sign`` and island ID (``stretch``)."""
    spans = build_effective_spans(
        accounts.withColumn("sign", balance_sign()),
        ACCOUNT_HISTORY,
        ["sign", *attributes],
        period,
    )
    return assign_island_ids(spans, "account_rk")


def build_balance_intervals(
    turnover: DataFrame,
    previous_balances: DataFrame,
    accounts: DataFrame,
    period: Period,
    attributes: Sequence[str] = (),
) -> DataFrame:
    """Compute each account's balances over a period as intervals from ``valid_from`` to ``valid_to``.

    ``previous_balances`` holds the balances for the day before the period. Each interval has ``balance_out``,
    the version's ``sign`` and ``attributes`` and, if the turnover has rouble columns, ``balance_out_rub``.
    An account has at most a few rows per day regardless of its posting volume, and the number of sort tasks
    scales with the number of accounts.
    """
    suffixes = ["", "_rub"] if "debet_amount_rub" in turnover.columns else [""]
    span = struct("valid_to", "stretch", "sign", *attributes)
    span_starts = active_account_spans(accounts, period, attributes).select(
        "account_rk", col("valid_from").alias("on_date"), span.alias("span")
    )
    brought_forward = previous_balances.filter(col("on_date") == period.eve).selectExpr(
        "account_rk",
        "on_date + 1 AS on_date",
        *(f"balance_out{suffix} AS brought{suffix}" for suffix in suffixes),
    )
    net_turnover = turnover.filter(period.contains("on_date")).selectExpr(
        "account_rk",
        "on_date",
        *(
            f"debet_amount{suffix} - credit_amount{suffix} AS net{suffix}"
            for suffix in suffixes
        ),
    )

    # Union the three inputs into one timeline per account to combine them in a single shuffle.
    timeline = span_starts.unionByName(brought_forward, allowMissingColumns=True)
    timeline = repartition_by_input_size(
        timeline.unionByName(net_turnover, allowMissingColumns=True), "account_rk"
    )
    forward_fill_window = "PARTITION BY account_rk ORDER BY on_date, span IS NULL ROWS UNBOUNDED PRECEDING"
    balance_changes = (
        timeline.withColumn(
            "span", expr(f"last(span) IGNORE NULLS OVER ({forward_fill_window})")
        )
        .filter("on_date <= span.valid_to")
        .select(
            "account_rk",
            "on_date",
            "span.*",
            *(
                coalesce(f"brought{suffix}", apply_sign(f"net{suffix}")).alias(
                    f"change{suffix}"
                )
                for suffix in suffixes
            ),
        )
    )
    island_window = "PARTITION BY account_rk, stretch ORDER BY on_date"
    return balance_changes.selectExpr(
        "account_rk",
        "on_date AS valid_from",
        f"least(lead(on_date) OVER ({island_window}) - 1, valid_to) AS valid_to",
        *(
            f"CAST(sum(change{suffix}) OVER ({island_window} ROWS UNBOUNDED PRECEDING) AS {AMOUNT}) AS balance_out{suffix}"
            for suffix in suffixes
        ),
        "sign",
        *attributes,
    ).filter("valid_from <= valid_to")


def explode_to_daily_balances(intervals: DataFrame) -> DataFrame:
    """Explode balance intervals into one balance mart row per day."""
    offset_expr = "explode(sequence(0, datediff(valid_to, valid_from))) AS offset"
    return intervals.selectExpr("*", offset_expr).selectExpr(
        "valid_from + offset AS on_date", *BALANCES.columns[1:]
    )


def balances_on_dates(intervals: DataFrame, days: Iterable[date]) -> DataFrame:
    """Return the balances effective on each of a small set of dates, with the date as ``on_date``."""
    date_array = lit(sorted(set(days))).cast("array<date>")
    return (
        intervals.select(explode(date_array).alias("on_date"), "*")
        .filter("on_date BETWEEN valid_from AND valid_to")
        .drop("valid_from", "valid_to")
    )


def daily_row_counts(
    turnover: DataFrame, opening_snapshot: DataFrame, spans: DataFrame
) -> DataFrame:
    """Return the expected daily row counts of both marts, ordered by date, for validating a backfill.

    Balance rows are the ``opening_snapshot`` rows plus one per day of each active span. Spans with the same
    date range are aggregated before being exploded.
    """
    turnover_counts = turnover.selectExpr(
        "on_date", "1L AS turnover_rows", "0L AS balance_rows"
    )
    span_counts = spans.groupBy("valid_from", "valid_to").count()
    daily_span_counts = span_counts.selectExpr(
        "*", "explode(sequence(0, datediff(valid_to, valid_from))) AS offset"
    )
    return (
        turnover_counts.union(opening_snapshot.selectExpr("on_date", "0", "1"))
        .union(daily_span_counts.selectExpr("valid_from + offset", "0", "count"))
        .groupBy("on_date")
        .agg(
            F.sum("turnover_rows").alias("turnover_rows"),
            F.sum("balance_rows").alias("balance_rows"),
        )
        .orderBy("on_date")
    )
