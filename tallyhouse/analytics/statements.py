"""Account statements."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tallyhouse.functions.money import apply_sign
from tallyhouse.marts.accounts import profile_postings
from tallyhouse.marts.balances import active_account_spans
from tallyhouse.marts.turnover import explode_legs
from tallyhouse.operators.lookup import KeySample
from tallyhouse.operators.running import (
    RunningTotal,
    assign_range_blocks,
    running_totals,
)
from tallyhouse.operators.versions import join_point_in_time
from tallyhouse.periods import Period
from tallyhouse.schemas import AMOUNT
from tallyhouse.scratch import materialize

_SORT_COLUMNS = [
    "account_rk",
    "oper_date",
    "arrived_at",
    "side",
    "counterparty_rk",
    "amount",
]


def build_statements(
    stamped_postings: DataFrame,
    prior_balances: DataFrame,
    accounts: DataFrame,
    period: Period,
) -> DataFrame:
    """Return each account's posting legs in ``period`` with line numbers and a running balance.

    ``prior_balances`` holds closing balances for the day before the period. The running balance follows the balance
    mart's rules and is null on days with no effective account version. High-volume accounts are split across tasks.
    """
    opening_balances = prior_balances.filter(col("on_date") == period.eve).select(
        "account_rk", "balance_out"
    )
    is_open_at_start = f"min(valid_from) OVER (PARTITION BY account_rk, stretch) = DATE'{period.first}'"
    spans = materialize(
        active_account_spans(accounts, period)
        .join(opening_balances, "account_rk", "left")
        .selectExpr(
            "* EXCEPT (balance_out)",
            f"IF({is_open_at_start}, coalesce(balance_out, 0), 0) AS brought",
        )
    )
    postings = stamped_postings.filter(period.contains("oper_date"))
    profile = profile_postings(postings)
    key_sample = KeySample(
        profile.sample.rows.selectExpr(
            "stack(2, credit_account_rk, debet_account_rk) AS account_rk"
        )
    )
    lines = assign_range_blocks(
        explode_legs(postings, "arrived_at"), _SORT_COLUMNS, row_count=2 * profile.rows
    )
    enriched = join_point_in_time(
        lines, spans, "account_rk", "oper_date", keys_from=key_sample
    )
    enriched = enriched.withColumn(
        "change", apply_sign("IF(side = 'debet', amount, -amount)")
    )
    line_no = RunningTotal("line_no", "1L", ["account_rk"])
    cumulative_change = RunningTotal("moved", "change", ["account_rk", "stretch"])
    return running_totals(
        enriched, _SORT_COLUMNS, line_no, cumulative_change
    ).selectExpr(
        "account_rk",
        "line_no",
        "oper_date",
        "side",
        "counterparty_rk",
        "amount",
        f"CAST(brought + CAST(moved AS {AMOUNT}) AS {AMOUNT}) AS balance_after",
    )
