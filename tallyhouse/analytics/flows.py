"""Graph analytics on postings, with each posting as a directed edge from its debit account to its credit account."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tallyhouse.operators.graph import (
    connected_components,
    earliest_arrivals,
    page_rank,
    find_directed_triangles,
)


def find_account_clusters(postings: DataFrame) -> DataFrame:
    """Find the connected components of the account graph. Each can be reconciled independently."""
    return connected_components(_build_edges(postings)).toDF(
        "account_rk", "cluster_rk", "cluster_accounts"
    )


def trace_unknown_payers(postings: DataFrame, accounts: DataFrame) -> DataFrame:
    """Find accounts reachable by funds from unknown payers, with the earliest arrival date and minimum hop count."""
    transfers = _build_transfer_edges(postings)
    payers = transfers.selectExpr("src AS node").distinct()
    unknown_payers = payers.join(
        accounts.selectExpr("account_rk AS node"), "node", "left_anti"
    )
    return earliest_arrivals(transfers, unknown_payers).toDF(
        "account_rk", "first_date", "min_steps"
    )


def compute_pagerank(postings: DataFrame, iterations: int = 20) -> DataFrame:
    """Compute each account's PageRank, with one edge per posting. The scores sum to 1."""
    return page_rank(_build_edges(postings), iterations).toDF("account_rk", "score")


def find_same_day_cycles(postings: DataFrame) -> DataFrame:
    """Find same-day transfer cycles through three accounts, which inflate turnover."""
    return find_directed_triangles(_build_transfer_edges(postings), "day").toDF(
        "oper_date", "first_rk", "second_rk", "third_rk", "postings"
    )


def _build_transfer_edges(postings: DataFrame) -> DataFrame:
    return _build_edges(postings.filter("debet_amount > 0"))


def _build_edges(postings: DataFrame) -> DataFrame:
    return postings.selectExpr(
        "debet_account_rk AS src", "credit_account_rk AS dst", "oper_date AS day"
    )
