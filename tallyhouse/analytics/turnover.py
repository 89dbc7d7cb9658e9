"""Turnover analytics: ledger correspondence, top accounts per ledger account and per-account outliers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr, size, trunc

from tallyhouse.functions.money import total
from tallyhouse.marts.accounts import SIDES, with_ledger_account
from tallyhouse.marts.turnover import convert_to_roubles, explode_legs, valued_postings
from tallyhouse.operators.ranking import top_n_per_group
from tallyhouse.schemas import TOTAL


def compute_ledger_correspondence(
    postings: DataFrame, accounts: DataFrame, rates: DataFrame
) -> DataFrame:
    """Aggregate posting counts and rouble amounts by calendar month and debit/credit ledger account pair."""
    return (
        valued_postings(
            postings, with_ledger_account(accounts), rates, ["ledger_account"], SIDES
        )
        .groupBy(
            trunc("oper_date", "month").alias("from_date"),
            "debet_ledger_account",
            "credit_ledger_account",
        )
        .agg(F.count("*").alias("postings"), total("amount_rub").alias("amount_rub"))
    )


def find_top_accounts(
    daily_totals: DataFrame, accounts: DataFrame, rates: DataFrame, count: int = 5
) -> DataFrame:
    """Return each ledger account's top ``count`` accounts by monthly rouble turnover, with their share of its total."""
    group_cols = ["from_date", "ledger_account"]
    monthly_volumes = (
        convert_to_roubles(
            daily_totals,
            with_ledger_account(accounts),
            rates,
            attributes=["ledger_account"],
        )
        .filter("ledger_account IS NOT NULL")
        .groupBy(
            trunc("on_date", "month").alias("from_date"), "ledger_account", "account_rk"
        )
        .agg(total("debet_amount_rub + credit_amount_rub").alias("volume_rub"))
    )
    ledger_totals = monthly_volumes.groupBy(*group_cols).agg(
        F.sum("volume_rub").alias("ledger_volume")
    )
    return (
        top_n_per_group(
            monthly_volumes, group_cols, [desc("volume_rub"), "account_rk"], count
        )
        .join(ledger_totals, group_cols)
        .selectExpr(
            *group_cols,
            "row_no",
            "account_rk",
            "volume_rub",
            "try_divide(double(volume_rub), double(ledger_volume)) AS share",
        )
    )


def find_outlier_days(
    postings: DataFrame, threshold: int = 10, min_days: int = 10
) -> DataFrame:
    """Find days when an account's volume is more than ``threshold`` median absolute deviations above its median.

    Medians are exact and computed over the account's daily volumes (at most one per calendar day).
    They are stored doubled to avoid rounding when averaging the two middle values.
    """
    account_stats = (
        explode_legs(postings)
        .groupBy("account_rk", col("oper_date").alias("on_date"))
        .agg(total("amount", "decimal(30,8)").alias("volume"))
        .groupBy("account_rk")
        .agg(expr("sort_array(collect_list(struct(volume, on_date))) AS days"))
        .filter(size("days") >= min_days)
        .selectExpr("*", f"{_doubled_median_sql('days.volume')} AS median_x2")
        .selectExpr(
            "*",
            "sort_array(transform(days, day -> abs(day.volume * 2 - median_x2))) AS deviations_x2",
        )
        .selectExpr("*", f"{_doubled_median_sql('deviations_x2')} AS deviation_x4")
    )
    return (
        account_stats.selectExpr(
            "account_rk", "median_x2", "deviation_x4", "inline(days)"
        )
        .selectExpr("*", "volume * 4 - median_x2 * 2 AS excess_x4")
        .filter(f"excess_x4 > nullif(deviation_x4, 0) * {threshold}")
        .selectExpr(
            "on_date",
            "account_rk",
            f"CAST(volume AS {TOTAL}) AS volume",
            "double(median_x2) / 2 AS median_volume",
            "double(deviation_x4) / 4 AS median_deviation",
            "double(excess_x4) / double(deviation_x4) AS score",
        )
    )


def _doubled_median_sql(sorted_array: str) -> str:
    return f"{sorted_array}[int((size({sorted_array}) - 1) / 2)] + {sorted_array}[int(size({sorted_array}) / 2)]"
