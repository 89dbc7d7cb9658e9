"""Approximate aggregates using fixed-size sketches, which shuffle a few kilobytes per group instead of raw rows."""

from __future__ import annotations

from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    expr,
    hll_sketch_agg,
    percentile_approx,
    spark_partition_id,
)

from tallyhouse.marts.accounts import with_leg_accounts
from tallyhouse.marts.turnover import explode_legs
from tallyhouse.operators.lookup import lookup
from tallyhouse.schemas import AMOUNT
from tallyhouse.scratch import materialize

QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}

# Amounts below this have at most 15 significant digits, so they round-trip through a double exactly.
_EXACT_DOUBLE_LIMIT = 10_000_000
# Per-partition sketches are merged in parallel into this many groups before the final single-task merge.
_SKETCH_MERGES = 256


def active_accounts(postings: DataFrame, sketch_bits: int = 14) -> DataFrame:
    """Count postings and approximate distinct accounts at the ``day``, ``month`` and ``all`` grains.

    A single scan builds daily HyperLogLog sketches, which are then merged. With 14 bits the
    standard error is 0.8%.
    """
    daily_sketches = (
        explode_legs(postings)
        .groupBy("oper_date")
        .agg(
            expr("count(*) DIV 2 AS postings"),
            hll_sketch_agg("account_rk", sketch_bits).alias("accounts"),
        )
        .selectExpr("*", "trunc(oper_date, 'month') AS month", "oper_date AS day")
    )
    return (
        daily_sketches.rollup("month", "day")
        .agg(
            expr(
                "IF(grouping(month) = 1, 'all', IF(grouping(day) = 1, 'month', 'day')) AS grain"
            ),
            expr("coalesce(day, month, min(oper_date)) AS period_start"),
            expr("sum(postings) AS postings"),
            expr("hll_sketch_estimate(hll_union_agg(accounts)) AS active_accounts"),
        )
        .drop("month", "day")
    )


def estimate_amount_quantiles(
    postings: DataFrame, accounts: DataFrame, rank_error: float = 0.0005
) -> DataFrame:
    """Estimate debit amount quantiles per calendar month and currency. Each is an actual amount from its group."""
    with_currency = with_leg_accounts(
        postings.filter("debet_amount IS NOT NULL"),
        accounts,
        ["currency_rk"],
        ["debet"],
    )
    amounts = with_currency.selectExpr(
        "struct(trunc(oper_date, 'month') AS from_date, debet_currency_rk AS currency_rk) AS bucket",
        "debet_amount",
    )
    sketch = percentile_approx(
        expr("double(debet_amount)"), list(QUANTILES.values()), int(1 / rank_error)
    )
    estimates = materialize(
        amounts.groupBy("bucket").agg(
            count("*").alias("postings"), sketch.alias("estimates")
        )
    )

    # The sketch stores doubles, so large estimates lose precision. Recover the exact decimals from the source amounts.
    large_amounts = amounts.filter(
        f"debet_amount >= {_EXACT_DOUBLE_LIMIT} OR debet_amount <= -{_EXACT_DOUBLE_LIMIT}"
    )
    exact_amounts = (
        lookup(
            materialize(large_amounts.distinct()), estimates, ["bucket"], how="inner"
        )
        .groupBy("bucket")
        .agg(
            *(
                expr(
                    f"min(debet_amount) FILTER (WHERE double(debet_amount) = estimates[{index}]) AS {name}"
                )
                for index, name in enumerate(QUANTILES)
            )
        )
    )
    return estimates.join(exact_amounts, "bucket", "left").selectExpr(
        "bucket.*",
        "postings",
        *(
            f"coalesce({name}, CAST(estimates[{index}] AS {AMOUNT})) AS {name}"
            for index, name in enumerate(QUANTILES)
        ),
    )


def find_heavy_hitter_accounts(
    postings: DataFrame, min_share: float = 0.001
) -> DataFrame:
    """Find accounts with more than ``min_share`` of all posting legs.

    A frequent-items sketch with error below ``min_share / 3`` yields at most ``2 / min_share`` candidates with no
    false negatives. A second scan counts only the candidates, so the long tail of accounts is never shuffled.
    """
    account_keys = explode_legs(postings).select("account_rk")
    max_items_tracked = ceil(10 / min_share)
    max_candidates = ceil(2 / min_share)
    candidates, total_legs = (
        account_keys.withColumn("merge", spark_partition_id() % _SKETCH_MERGES)
        .groupBy("merge")
        .agg(
            expr(f"approx_top_k_accumulate(account_rk, {max_items_tracked}) AS sketch"),
            count("*").alias("legs"),
        )
        .agg(
            expr(f"approx_top_k_combine(sketch, {max_items_tracked}) AS sketch"),
            F.sum("legs").alias("legs"),
        )
        .selectExpr(
            f"IF(legs > 0, approx_top_k_estimate(sketch, {max_candidates}).item, array())",
            "coalesce(legs, 0)",
        )
        .first()
    )
    counts = account_keys.filter(
        f"account_rk IN ({', '.join(['NULL', *(f'{account}L' for account in candidates)])})"
    )
    counts = counts.groupBy("account_rk").agg(count("*").alias("estimated_legs"))
    return counts.selectExpr("*", f"{total_legs}L AS total_legs").filter(
        f"estimated_legs > {min_share} * total_legs"
    )
