"""Incrementally update turnover, balances and ledger totals from a stream of postings.

Accounts, rates and snapshots are read from the warehouse and assumed to be static while the stream runs.
Each batch converts and writes amounts only for the affected keys. A partition is compacted once it reaches
``MOST_PIECES`` folders.
"""

from __future__ import annotations

from abc import abstractmethod
from collections.abc import Callable, Sequence
from dataclasses import replace
from functools import cached_property
from typing import ClassVar

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, struct

from tallyhouse.functions.money import to_roubles, apply_sign
from tallyhouse.marts.accounts import SIDES, with_ledger_account
from tallyhouse.marts.balances import active_account_spans, opening_balances
from tallyhouse.marts.rates import with_rate
from tallyhouse.marts.turnover import daily_sums
from tallyhouse.operators.lookup import lookup, materialize_if_large
from tallyhouse.operators.versions import build_effective_spans, join_point_in_time
from tallyhouse.periods import Period
from tallyhouse.plans.daily_marts import HOLDS_ALL_DAYS, DailyMarts
from tallyhouse.schemas import (
    ACCOUNT_HISTORY,
    ACCOUNTS,
    AMOUNT,
    BALANCES,
    RATE,
    RATES,
    SNAPSHOTS,
    TOTAL,
    TURNOVER,
    Field,
    TableSpec,
)
from tallyhouse.scratch import materialize, workspace
from tallyhouse.sources.tables import Table
from tallyhouse.sources.warehouse import Warehouse
from tallyhouse.streaming.runner import StreamJob

MOST_PIECES = 8

CURRENT_BALANCES = TableSpec(
    "dm", "dm_current_balance_f", BALANCES.fields[1:], key=("account_rk",)
)

LEDGER_TURNOVER = TableSpec(
    "dm",
    "dm_ledger_turnover_f",
    (
        Field("from_date", "date"),
        Field("ledger_account", "string"),
        Field("characteristic", "string"),
        Field("legs", "bigint"),
        Field("turn_deb_total", TOTAL),
        Field("turn_cre_total", TOTAL),
    ),
    key=("from_date", "ledger_account", "characteristic"),
)

_AMOUNTS = [f"{side}_amount" for side in SIDES]

_CONVERTED_SUMS = TableSpec(
    "stg",
    "converted_sums",
    (
        Field("on_date", "date"),
        Field("account_rk", "bigint"),
        *(Field(name, AMOUNT) for name in _AMOUNTS),
        Field("batch_id", "bigint"),
        Field("month", "date"),
    ),
    partition="month",
)


class _CurrencyConversionStream(StreamJob):
    """Base class for jobs that join a batch's daily sums to accounts and rates, then merge them into ``target``."""

    target: ClassVar[TableSpec]

    def process(self, batch: DataFrame, batch_id: int) -> None:
        table = self.warehouse.table(self.target)
        if not self._lacks(table, batch_id):
            return
        enriched_df = join_point_in_time(
            daily_sums(batch), self._stored_spans, "account_rk", "on_date", skewed=False
        )
        with workspace(self.warehouse.spark):
            self._fold(
                materialize(with_rate(enriched_df, self.warehouse.read(RATES))),
                table,
                batch_id,
            )
            _compact(table)

    @cached_property
    def _stored_spans(self) -> DataFrame:
        return materialize(self._spans())

    @abstractmethod
    def _spans(self) -> DataFrame:
        """Return the account validity spans for the point-in-time join. Must include ``currency_rk``."""

    @abstractmethod
    def _fold(self, sums: DataFrame, table: Table, batch_id: int) -> None:
        """Merge a batch's daily sums, enriched with account attributes and ``rate``, into the target table."""


class TurnoverStream(_CurrencyConversionStream):
    """Adds postings to the turnover mart and marks stored balances that depend on the affected days as stale."""

    name = "account_turnover"
    target = TURNOVER

    def _spans(self) -> DataFrame:
        return build_effective_spans(
            self.warehouse.read(ACCOUNTS), ACCOUNT_HISTORY, ["currency_rk"]
        )

    def _fold(self, sums: DataFrame, table: Table, batch_id: int) -> None:
        days = [row.on_date for row in sums.select("on_date").distinct().collect()]
        # Summing the rate is safe: each key has one row in the batch, and stored rows have no rate.
        totals = _apply_deltas(
            table.read(days), sums, TURNOVER.key, [*_AMOUNTS, "rate"]
        )
        totals_with_rate = totals.withColumn("rate", col("rate").cast(RATE))
        DailyMarts(self.warehouse).mark_stale(days)
        updates = totals_with_rate.withColumns(
            {f"{name}_rub": to_roubles(name) for name in _AMOUNTS}
        )
        table.amend(updates, self._note(batch_id) | HOLDS_ALL_DAYS)


class _RoubleTotalsStream(_CurrencyConversionStream):
    """Base class for jobs that add each batch's rouble turnover delta to a table of running totals.

    Each daily sum is converted and rounded once, so the delta is not simply the batch amount times the rate.
    It is the rounded daily sum after the batch minus the rounded sum before it. Previous sums are kept in a
    state table for this, but only where the rate is not 1, since other sums are never rounded.
    """

    def _fold(self, sums: DataFrame, table: Table, batch_id: int) -> None:
        deltas = materialize(self._changes(self._with_rouble_changes(sums, batch_id)))
        value_cols = [
            name for name in self.target.columns if name not in self.target.key
        ]
        table.amend(
            _apply_deltas(table.read(), deltas, self.target.key, value_cols),
            self._note(batch_id),
        )

    @abstractmethod
    def _changes(self, turnover: DataFrame) -> DataFrame:
        """Compute the deltas to add to the totals from a batch's turnover and account attributes."""

    def _with_rouble_changes(self, sums: DataFrame, batch_id: int) -> DataFrame:
        state_table = self.warehouse.table(
            replace(_CONVERTED_SUMS, name=f"{self.name}_sums")
        )
        fx_sums = sums.filter("rate <> 1")
        days = [row.on_date for row in fx_sums.select("on_date").distinct().collect()]
        previous_sums = (
            state_table.read({day.replace(day=1) for day in days})
            .filter(col("on_date").isin(days) & (col("batch_id") < batch_id))
            .groupBy(*TURNOVER.key)
            .agg(*(F.sum(name).alias(f"earlier_{name}") for name in _AMOUNTS))
        )
        if self._lacks(state_table, batch_id):
            # All stored batches are complete and will not be replayed, so their rows can be aggregated together.
            agg_exprs = (
                *(F.sum(name).alias(name) for name in _AMOUNTS),
                F.max("batch_id").alias("batch_id"),
            )
            _compact(
                state_table,
                lambda df: df.groupBy("month", *TURNOVER.key).agg(*agg_exprs),
            )
            batch_state = fx_sums.selectExpr(
                "*", f"{batch_id} AS batch_id", "trunc(on_date, 'month') AS month"
            )
            state_table.append(batch_state, self._note(batch_id))
        previous = {name: f"coalesce(earlier_{name}, 0)" for name in _AMOUNTS}
        return lookup(sums, previous_sums, TURNOVER.key, skewed=False).withColumns(
            {
                f"{name}_rub": to_roubles(f"{previous[name]} + {name}")
                - to_roubles(previous[name])
                for name in _AMOUNTS
            }
        )


class BalanceStream(_RoubleTotalsStream):
    """Maintains each account's closing balance for a period, starting from the snapshot of the day before it.

    That balance is the sum of the signed turnover since the account was last reset to zero, so the
    order in which postings arrive does not matter.
    """

    name = "account_balances"
    target = CURRENT_BALANCES

    def __init__(self, warehouse: Warehouse, period: Period) -> None:
        super().__init__(warehouse)
        self.period = period

    def open(self) -> None:
        """Initialize the table with opening balances if it does not exist."""
        balances = self.warehouse.table(CURRENT_BALANCES)
        read = self.warehouse.read
        if balances.exists:
            return
        opening_df = opening_balances(
            read(SNAPSHOTS), read(ACCOUNTS), read(RATES), self.period.eve
        )
        balances.overwrite(
            self._stored_spans.groupBy("account_rk")
            .agg(expr("min(valid_from) - 1 AS on_date"))
            .join(opening_df, list(BALANCES.key), "left")
            .fillna(0, ["balance_out", "balance_out_rub"])
        )

    def process(self, batch: DataFrame, batch_id: int) -> None:
        self.open()
        super().process(batch.filter(self.period.contains("oper_date")), batch_id)

    def _spans(self) -> DataFrame:
        """Return the contiguous spans that reach the period end. Other turnover does not affect the closing balance."""
        stretch_end = (
            "max(valid_to) OVER (PARTITION BY account_rk, stretch) AS stretch_end"
        )
        spans = active_account_spans(
            self.warehouse.read(ACCOUNTS), self.period, ["currency_rk"]
        ).selectExpr("*", stretch_end)
        return spans.filter(col("stretch_end") == self.period.last).drop(
            "stretch", "stretch_end"
        )

    def _changes(self, turnover: DataFrame) -> DataFrame:
        return turnover.filter("sign IS NOT NULL").select(
            "account_rk",
            apply_sign("debet_amount - credit_amount").alias("balance_out"),
            apply_sign("debet_amount_rub - credit_amount_rub").alias("balance_out_rub"),
        )


class LedgerTurnoverStream(_RoubleTotalsStream):
    """Maintains monthly rouble turnover per ledger account and type, as a preview of the trial balance."""

    name = "ledger_turnover"
    target = LEDGER_TURNOVER

    def _spans(self) -> DataFrame:
        accounts = with_ledger_account(self.warehouse.read(ACCOUNTS))
        return build_effective_spans(
            accounts, ACCOUNT_HISTORY, ["currency_rk", "ledger_account", "char_type"]
        )

    def _changes(self, turnover: DataFrame) -> DataFrame:
        return turnover.selectExpr(
            "trunc(on_date, 'month') AS from_date",
            "ledger_account",
            "char_type AS characteristic",
            "legs",
            "debet_amount_rub AS turn_deb_total",
            "credit_amount_rub AS turn_cre_total",
        )


def _apply_deltas(
    totals: DataFrame, deltas: DataFrame, key: Sequence[str], value_cols: Sequence[str]
) -> DataFrame:
    """Return the updated totals for the keys in ``deltas``. Key matching is null-safe."""
    join_key = struct(*key).alias("_key")
    changed_keys = materialize_if_large(deltas.select(join_key).distinct())
    matched_df = lookup(
        totals.select("*", join_key),
        changed_keys,
        ["_key"],
        how="left_semi",
        skewed=False,
    )
    combined_df = deltas.select(*key, *value_cols).unionByName(
        matched_df, allowMissingColumns=True
    )
    return combined_df.groupBy(*key).agg(
        *(F.sum(name).alias(name) for name in value_cols)
    )


def _compact(
    table: Table, merge: Callable[[DataFrame], DataFrame] = lambda df: df
) -> None:
    fragmented = [
        value
        for value, folder_count in table.pieces.items()
        if folder_count >= MOST_PIECES
    ]
    if fragmented:
        partitions = fragmented if table.spec.partition else None
        table.publish(table.draft(merge(table.read(partitions)), partitions))
