"""Change detection for loads, reloads and restatements, and balance reconciliation."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from tallyhouse.marts.turnover import convert_to_roubles
from tallyhouse.schemas import BALANCES, POSTINGS, SNAPSHOTS, TOTAL, TURNOVER


def build_upsert_history(
    existing: DataFrame, incoming: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return each ``insert`` and ``update`` that deliveries make to a keyed table, with ``old_`` and ``new_`` values.

    ``incoming`` holds the rows of accepted deliveries. A key that is redelivered unchanged produces no row.
    """
    value_columns = [name for name in existing.columns if name not in keys]
    value_struct = f"struct({', '.join(value_columns)})"
    latest = incoming.groupBy("delivery", *keys).agg(
        expr(f"max_by({value_struct}, struct(file_id, line_no)) AS new")
    )
    return (
        latest.unionByName(
            existing.selectExpr(*keys, f"{value_struct} AS new"),
            allowMissingColumns=True,
        )
        .selectExpr(
            "*",
            f"lag(new) OVER (PARTITION BY {', '.join(keys)} ORDER BY delivery NULLS FIRST) AS old",
        )
        .filter("delivery IS NOT NULL AND NOT old <=> new")
        .selectExpr(
            "delivery",
            *keys,
            "IF(old IS NULL, 'insert', 'update') AS action",
            *(
                f"{prefix}.{name} AS {prefix}_{name}"
                for name in value_columns
                for prefix in ("old", "new")
            ),
        )
    )


def compare_account_snapshots(
    before: DataFrame, after: DataFrame, account_rk: int | None
) -> DataFrame:
    """Compare one account's snapshot balances before and after a reload."""
    account_filter = col("account_rk") == account_rk
    old = before.filter(account_filter).selectExpr(
        *SNAPSHOTS.key, "true AS stored", "balance_out AS balance_before"
    )
    return (
        after.filter(account_filter)
        .withColumnRenamed("balance_out", "balance_after")
        .join(old, list(SNAPSHOTS.key), "left")
        .selectExpr(
            *SNAPSHOTS.key,
            "stored IS NOT NULL AS was_stored",
            "balance_before",
            "balance_after",
        )
    )


def compute_refresh_delta(
    old_postings: DataFrame, new_postings: DataFrame
) -> DataFrame:
    """Count the postings that a full refresh keeps, removes and adds per business day, including duplicates."""
    combined = old_postings.selectExpr(*POSTINGS.columns, "false AS fresh").union(
        new_postings.selectExpr(*POSTINGS.columns, "true")
    )
    return (
        combined.groupBy(*POSTINGS.columns)
        .agg(expr("count_if(NOT fresh) AS old"), expr("count_if(fresh) AS new"))
        .groupBy("oper_date")
        .agg(
            expr("sum(least(old, new)) AS kept_rows"),
            expr("sum(greatest(old - new, 0)) AS removed_rows"),
            expr("sum(greatest(new - old, 0)) AS added_rows"),
            expr("any(old <> new) AS needs_recompute"),
        )
    )


def compute_reload_impact(
    daily_sums: DataFrame,
    old: tuple[DataFrame, DataFrame],
    new: tuple[DataFrame, DataFrame],
) -> DataFrame:
    """Return the turnover rows whose rouble amounts differ between the old and new ``(accounts, rates)`` pairs."""
    compare_columns = ("rate", "credit_amount_rub", "debet_amount_rub")
    for prefix, (accounts, rates) in {"old": old, "new": new}.items():
        prefixed_columns = (f"{name} AS {prefix}_{name}" for name in compare_columns)
        daily_sums = convert_to_roubles(daily_sums, accounts, rates).selectExpr(
            *daily_sums.columns, *prefixed_columns
        )
    return daily_sums.filter(
        "old_credit_amount_rub <> new_credit_amount_rub OR old_debet_amount_rub <> new_debet_amount_rub"
    ).select(*TURNOVER.key, *_old_and_new_columns(compare_columns))


def find_restated_balances(old: DataFrame, new: DataFrame) -> DataFrame:
    """Return the rows whose balances differ between two versions of the balance mart."""
    join_keys = list(BALANCES.key)
    compare_columns = ("balance_out", "balance_out_rub")
    return (
        old.selectExpr(
            *join_keys, *(f"{name} AS old_{name}" for name in compare_columns)
        )
        .join(
            new.selectExpr(
                *join_keys, *(f"{name} AS new_{name}" for name in compare_columns)
            ),
            join_keys,
        )
        .filter(
            " OR ".join(f"NOT old_{name} <=> new_{name}" for name in compare_columns)
        )
        .select(*join_keys, *_old_and_new_columns(compare_columns))
    )


def reconcile_snapshots(snapshots: DataFrame, balances: DataFrame) -> DataFrame:
    """Compare snapshot and computed balances for the same days, in account currency, and assign a ``status``."""
    join_keys = list(SNAPSHOTS.key)
    snapshot_balances = snapshots.selectExpr(
        *join_keys, "balance_out AS snapshot_balance", "true AS sent"
    )
    computed_balances = balances.selectExpr(
        *join_keys, "balance_out AS computed_balance", "true AS computed"
    )
    return snapshot_balances.join(computed_balances, join_keys, "full").selectExpr(
        *join_keys,
        "snapshot_balance",
        "computed_balance",
        f"CAST(snapshot_balance - computed_balance AS {TOTAL}) AS difference",
        """CASE WHEN computed IS NULL THEN 'snapshot_only'
                WHEN sent IS NULL THEN 'computed_only'
                WHEN snapshot_balance = computed_balance THEN 'match'
                ELSE 'differs' END AS status""",
    )


def _old_and_new_columns(columns: Sequence[str]) -> list[str]:
    return [f"{prefix}_{name}" for name in columns for prefix in ("old", "new")]
