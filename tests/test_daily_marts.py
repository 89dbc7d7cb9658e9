from __future__ import annotations

from datetime import date

import pytest
from tallyhouse.marts.turnover import daily_turnover
from tallyhouse.periods import Period
from tallyhouse.schemas import ACCOUNTS, POSTINGS, RATES, RUN_LOG, SNAPSHOTS
from tests import example
from tests.building import stop
from tests.comparing import assert_rows

JANUARY = Period.month(2018, 1)


def assert_example_marts(marts):
    assert_rows(marts.turnover.read(), example.TURNOVER_ROWS)
    assert_rows(
        marts.balances.read(map(date.fromisoformat, example.BALANCES_BY_DATE)),
        [
            (day, account, *balances)
            for day, accounts in example.BALANCES_BY_DATE.items()
            for account, balances in accounts.items()
        ],
    )
    assert marts.balances.read().count() == 7 + 177


def test_daily_total_is_rounded_once_half_away_from_zero(ledger, frame):
    postings = frame(POSTINGS, [("2018-01-05", 2, 2, "0.00000001", "-0.00000001")] * 3)
    turnover = daily_turnover(
        postings,
        ledger.read(ACCOUNTS),
        frame(RATES, [("2018-01-05", None, 2, "0.5", None)]),
    )
    assert_rows(
        turnover.select("credit_amount_rub", "debet_amount_rub"),
        [("0.00000002", "-0.00000002")],
    )


def test_turnover_scans_postings_once_with_predicate_pushdown(ledger, capsys):
    daily_turnover(
        ledger.read(POSTINGS), ledger.read(ACCOUNTS), ledger.read(RATES), JANUARY
    ).explain("formatted")
    plan = capsys.readouterr().out
    assert plan.count("ft_posting_f.parquet") == 1
    assert "GreaterThanOrEqual(oper_date,2018-01-01)" in plan
    assert "partial_sum" in plan
