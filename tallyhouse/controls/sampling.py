"""Monetary-unit sampling of postings for audit."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, expr, trunc

from tallyhouse.marts.accounts import profile_postings
from tallyhouse.marts.turnover import valued_postings
from tallyhouse.operators.running import (
    RunningTotal,
    block_totals,
    assign_range_blocks,
    sum_within_block,
)
from tallyhouse.schemas import POSTINGS

_SORT_COLUMNS = [
    "oper_date",
    "debet_account_rk",
    "credit_account_rk",
    "debet_amount",
    "credit_amount",
]
_SAMPLE_COLUMNS = [*POSTINGS.columns, "amount_rub"]
# Keep blocks small so that most postings fall in blocks without a draw and can be skipped.
_BLOCK_ROWS = 100


def monetary_unit_sample(
    postings: DataFrame, accounts: DataFrame, rates: DataFrame, draws: int = 200
) -> DataFrame:
    """Sample ``draws`` postings per calendar month, weighted by debit amount in roubles.

    Each month's running total, in a fixed sort order, is split into ``draws`` equal sampling intervals
    and the posting at each midpoint is selected. The sample is therefore deterministic, and a large
    posting can be selected several times. Only blocks that contain a draw are shuffled and sorted,
    with duplicates aggregated first.
    """
    profile = profile_postings(postings)
    blocks = assign_range_blocks(
        postings, _SORT_COLUMNS, _BLOCK_ROWS, split_copies=False, row_count=profile.rows
    )
    blocks = blocks.withColumn("from_date", trunc("oper_date", "month"))
    running_total = RunningTotal("reached", "units", ["from_date"])

    def with_monetary_units(df: DataFrame) -> DataFrame:
        # Scale amounts to integer units of the last decimal place to keep comparisons exact.
        converted = valued_postings(df, accounts, rates, profile=profile)
        return converted.selectExpr(
            "*", "CAST(amount_rub * 100000000 AS decimal(29,0)) AS units"
        ).filter("amount_rub > 0")

    def draw_count_sql(units_sql: str) -> str:
        return f"int((2 * {draws} * ({units_sql}) + month_units) DIV (2 * month_units))"

    # At most one row per month and draw.
    sampled_blocks = (
        block_totals(with_monetary_units(blocks), running_total)[0]
        .withColumn("month_units", expr("sum(inside) OVER (PARTITION BY from_date)"))
        .filter(f"{draw_count_sql('before + inside')} > {draw_count_sql('before')}")
    )
    return (
        with_monetary_units(
            blocks.join(broadcast(sampled_blocks), ["from_date", "block"])
        )
        .groupBy("from_date", "block", "before", "month_units", *_SAMPLE_COLUMNS)
        .agg(F.sum("units").alias("units"))
        .selectExpr(
            "*", f"before + {sum_within_block(running_total, _SORT_COLUMNS)} AS reached"
        )
        .selectExpr(
            "*",
            f"{draw_count_sql('reached - units')} + 1 AS first",
            f"{draw_count_sql('reached')} AS last",
        )
        .filter("first <= last")
        .selectExpr(
            "from_date", "explode(sequence(first, last)) AS draw_no", *_SAMPLE_COLUMNS
        )
    )
