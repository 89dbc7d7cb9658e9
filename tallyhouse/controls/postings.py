"""Data quality checks for individual postings."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr

from tallyhouse.functions.money import total
from tallyhouse.marts.accounts import build_version_coverage, with_leg_accounts
from tallyhouse.operators.lookup import lookup, materialize_if_large
from tallyhouse.schemas import POSTINGS, TOTAL

_MISSING_AMOUNT_CONDITION = "credit_amount IS NULL OR debet_amount IS NULL"


def find_duplicates(timestamped_postings: DataFrame) -> DataFrame:
    """Find duplicate postings and the excess debit amount that they add to the marts."""
    return (
        timestamped_postings.groupBy(*POSTINGS.columns)
        .agg(
            count("*").alias("copies"),
            F.min("arrived_at").alias("first_arrived_at"),
            F.max("arrived_at").alias("last_arrived_at"),
        )
        .filter("copies > 1")
        # Cast the count: a bigint would exceed the maximum decimal precision and make Spark reduce the product's scale.
        .selectExpr(
            "*",
            f"CAST(debet_amount * CAST(copies - 1 AS decimal(14,0)) AS {TOTAL}) AS excess_debet_amount",
        )
    )


def find_reversals(timestamped_postings: DataFrame, max_days: int = 3) -> DataFrame:
    """Find postings that reverse a posting that arrived before them and is dated at most ``max_days`` earlier.

    A hash-based prefilter drops the many postings with no match in the opposite direction. The rest are
    deduplicated, so a posting and its reversal have at most two rows per day between them, and a short
    range window finds the original without a pairwise self-join.
    """
    symmetric_key = """least(credit_account_rk, debet_account_rk), greatest(credit_account_rk, debet_account_rk),
        IF(upward, credit_amount, debet_amount), IF(upward, debet_amount, credit_amount)"""
    hashed = (
        timestamped_postings.filter(
            f"NOT ({_MISSING_AMOUNT_CONDITION}) AND credit_account_rk <> debet_account_rk"
        )
        .selectExpr("*", "debet_account_rk < credit_account_rk AS upward")
        .selectExpr("*", f"xxhash64({symmetric_key}) AS shape")
    )
    directions = hashed.groupBy("shape").agg(
        expr("any(upward) AND any(NOT upward) AS both_ways")
    )
    candidates = (
        lookup(
            hashed,
            materialize_if_large(directions.filter("both_ways").select("shape")),
            ["shape"],
            how="left_semi",
        )
        .groupBy(*POSTINGS.columns, "upward")
        .agg(F.min("arrived_at").alias("arrived_at"))
    )
    recent_postings_sql = f"""collect_list(struct(oper_date, arrived_at, upward)) OVER (
        PARTITION BY {symmetric_key} ORDER BY oper_date RANGE BETWEEN {max_days} PRECEDING AND CURRENT ROW)"""
    originals_sql = "filter(recent, other -> other.upward <> upward AND other.arrived_at < arrived_at)"
    return (
        candidates.selectExpr("*", f"{recent_postings_sql} AS recent")
        .filter("size(recent) > 1")
        .selectExpr(
            *POSTINGS.columns, f"array_max({originals_sql}.oper_date) AS original_date"
        )
        .filter("original_date IS NOT NULL")
    )


def check_double_entry(
    postings: DataFrame, accounts: DataFrame, turnover: DataFrame
) -> DataFrame:
    """Count postings by double-entry status and compute the debit/credit imbalance in roubles per business day."""
    # Order matters: each posting gets the first status that matches.
    statuses = {
        "missing_amount": _MISSING_AMOUNT_CONDITION,
        "missing_version": "credit_currency_rk IS NULL OR debet_currency_rk IS NULL",
        "cross_currency": "credit_currency_rk <> debet_currency_rk",
        "unequal": "credit_amount <> debet_amount",
        "balanced": "true",
    }
    status_counts = (
        with_leg_accounts(postings, accounts, ["currency_rk"])
        .selectExpr("oper_date", f"{_case_when_sql(statuses)} AS verdict")
        .groupBy("oper_date")
        .agg(
            count("*").alias("postings"),
            *(expr(f"count_if(verdict = '{name}') AS {name}") for name in statuses),
        )
    )
    rouble_totals = turnover.groupBy(col("on_date").alias("oper_date")).agg(
        total("debet_amount_rub").alias("debet_rub"),
        total("credit_amount_rub").alias("credit_rub"),
        expr(
            f"CAST(sum(debet_amount_rub) - sum(credit_amount_rub) AS {TOTAL}) AS imbalance_rub"
        ),
    )
    return status_counts.join(rouble_totals, "oper_date")


def flag_for_review(timestamped_postings: DataFrame, accounts: DataFrame) -> DataFrame:
    """Add a ``reason`` column with the first manual review rule that a posting matches, or null if none does."""
    review_rules = {
        "missing_amount": _MISSING_AMOUNT_CONDITION,
        "unknown_account": "credit_has_version IS NULL OR debet_has_version IS NULL",
        "no_version": "NOT (credit_has_version AND debet_has_version)",
        "same_account": "credit_account_rk = debet_account_rk",
        "closed_month": "CAST(arrived_at AS date) > last_day(oper_date)",
    }
    with_coverage = with_leg_accounts(
        timestamped_postings,
        build_version_coverage(accounts, accounts),
        ["has_version"],
    )
    return with_coverage.selectExpr(
        *timestamped_postings.columns, f"{_case_when_sql(review_rules)} AS reason"
    )


def _case_when_sql(conditions: dict[str, str]) -> str:
    when_clauses = " ".join(
        f"WHEN {condition} THEN '{name}'" for name, condition in conditions.items()
    )
    return f"CASE {when_clauses} END"
