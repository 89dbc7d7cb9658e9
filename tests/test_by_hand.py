"""Edge-case tests for analytics and controls, using synthetic rows with hand-calculated expected results."""

from __future__ import annotations

from datetime import date

import pytest
from pyspark.sql.functions import to_date

from tallyhouse.analytics import balances, queries
from tallyhouse.analytics.turnover import find_top_accounts, find_outlier_days
from tallyhouse.controls import changes, dimensions, runs
from tallyhouse.controls import queries as controls
from tallyhouse.controls.sampling import monetary_unit_sample
from tallyhouse.functions.accounts import ACTIVE, PASSIVE
from tallyhouse.marts.books import Ledger
from tallyhouse.marts.turnover import daily_sums
from tallyhouse.periods import Period
from tallyhouse.schemas import (
    ACCOUNTS,
    CHART,
    CURRENCIES,
    CURRENCY_HISTORY,
    POSTINGS,
    RUN_LOG,
    SNAPSHOTS,
)
from tests import example
from tests.building import write_table
from tests.comparing import assert_rows

BALANCE_INTERVAL_SCHEMA = "account_rk bigint, valid_from date, valid_to date, balance_out decimal(23,8), balance_out_rub decimal(23,8)"


@pytest.fixture
def books(spark, example_dir):
    return Ledger.of_extract(spark, example_dir)


def test_monthly_average_weights_each_interval_by_its_days_in_month(frame):
    intervals = frame(
        BALANCE_INTERVAL_SCHEMA,
        [
            (1, "2018-01-28", "2018-01-30", 10, 20),
            (1, "2018-01-31", "2018-02-02", -2, -4),
        ],
    )
    expected = [
        ("2018-01-01", 1, 4, 7, 14, -2, 10),
        ("2018-02-01", 1, 2, -2, -4, -2, -2),
    ]
    assert_rows(balances.compute_monthly_balance_stats(intervals), expected)


def test_negative_balance_period_ends_at_zero_or_gap_and_reports_first_date_of_minimum(
    frame,
):
    rows = [(1, 2, -5), (3, 3, -1), (4, 4, -5), (5, 5, 0), (6, 6, -3), (8, 9, -2)]
    intervals = frame(
        BALANCE_INTERVAL_SCHEMA,
        [
            (1, date(2018, 1, start), date(2018, 1, end), balance, 0)
            for start, end, balance in rows
        ],
    )
    assert_rows(
        balances.find_negative_balance_periods(intervals, date(2018, 1, 9)),
        [
            (1, "2018-01-01", "2018-01-04", 4, -5, "2018-01-01", False),
            (1, "2018-01-06", "2018-01-06", 1, -3, "2018-01-06", False),
            (1, "2018-01-08", "2018-01-09", 2, -2, "2018-01-08", True),
        ],
    )


def test_currency_position_excludes_unknown_account_type_from_assets_and_liabilities(
    spark, example_dir
):
    positions = queries.currency_position(spark, example_dir, date(2018, 1, 15)).filter(
        "on_date = '2018-01-15'"
    )
    assert_rows(
        positions.drop("on_date"), [(1, "RUB", 3, 40, 40, 0), (2, "USD", 2, 15, 24, -9)]
    )


def test_revaluation_uses_latest_rate_even_if_expired(spark, example_dir):
    revalued = queries.balance_revaluation(
        spark, example_dir, date(2018, 2, 28)
    ).filter("on_date = '2018-02-28'")
    assert_rows(
        revalued.drop("on_date"),
        [(2, 2, 15, 623, 60, 900, 277), (3, 2, 24, 83, 60, 1440, 1357)],
    )


def test_account_is_dormant_from_sixtieth_inactive_day(spark, example_dir):
    dormant = queries.dormant_accounts(spark, example_dir, date(2018, 3, 10))
    expected = [(1, "2018-01-09", 40), (4, None, 40)]
    assert_rows(
        dormant.select("account_rk", "last_posting_date", "balance_out"), expected
    )


def test_statement_opens_with_computed_balance_and_resets_after_gap(spark, tmp_path):
    example.write_extract(tmp_path)
    write_table(
        tmp_path,
        SNAPSHOTS.name,
        SNAPSHOTS,
        [*example.TABLES[SNAPSHOTS], ("2018-01-09", 2, 2, 999)],
    )
    statement = queries.account_statement(
        spark, tmp_path, Period(date(2018, 1, 10), date(2018, 1, 31))
    )
    assert_rows(
        statement.filter("account_rk IN (2, 5)"),
        [
            (2, 1, "2018-01-10", "debet", 3, 3, 15),
            (5, 1, "2018-01-15", "debet", 6, 8, None),
            (5, 2, "2018-01-25", "debet", 99, 5, 5),
            (5, 3, "2018-01-25", "debet", 99, 5, 10),
        ],
    )


def test_correspondence_keeps_legs_without_account_version_and_converts_only_on_rate_dates(
    spark, example_dir
):
    assert_rows(
        queries.ledger_correspondence(spark, example_dir).drop("from_date"),
        [
            ("10101", "10101", 1, 120),
            ("10101", "20202", 2, 63),
            (None, "50505", 1, 8),
            ("40404", None, 2, 10),
        ],
    )


def test_top_accounts_break_ties_by_lowest_key_and_zero_volume_has_null_share(
    books, frame
):
    postings = frame(
        POSTINGS, [("2018-01-05", 2, 1, 7, 7), ("2018-01-05", 4, 99, 0, 5)]
    )
    top_accounts = find_top_accounts(
        daily_sums(postings), books.accounts, books.rates, count=1
    )
    assert_rows(
        top_accounts.drop("from_date"),
        [("10101", 1, 1, 7, 0.5), ("30303", 1, 4, 0, None)],
    )


def test_outlier_must_strictly_exceed_threshold_and_requires_nonzero_deviation(frame):
    volumes = {
        1: [1, 2, 3, 4, 14],
        2: [1, 2, 3, 4, 13],
        3: [5, 5, 5, 5, 900],
        4: [1, 2, 3, 900],
    }
    rows = [
        (date(2018, 1, day), 9, account, None, volume)
        for account, series in volumes.items()
        for day, volume in enumerate(series, start=1)
    ]
    assert_rows(
        find_outlier_days(frame(POSTINGS, rows), min_days=5),
        [("2018-01-05", 1, 14, 3, 1, 11)],
    )


def test_monetary_unit_sample_repeats_large_posting_and_assigns_boundary_to_earlier_posting(
    books, frame
):
    amounts = [10, -50, None, 5, 60, 0, 5]
    postings = frame(
        POSTINGS,
        [
            (date(2018, 1, 1 + i), 4, 1, None, amount)
            for i, amount in enumerate(amounts)
        ],
    )
    sample = monetary_unit_sample(postings, books.accounts, books.rates, draws=4)
    assert_rows(
        sample.select("draw_no", "amount_rub"), [(1, 10), (2, 60), (3, 60), (4, 60)]
    )


def test_upsert_history_skips_unchanged_keys_and_detects_updates_to_null(frame):
    existing = frame("id int, value int", [(1, 5), (2, None)])
    rows = [
        (1, 1, 1, 1, 9),
        (1, 1, 2, 1, 5),
        (1, 1, 3, 2, None),
        (1, 1, 4, 3, None),
        (2, 1, 1, 1, None),
    ]
    incoming = frame("delivery int, file_id int, line_no int, id int, value int", rows)
    history = changes.build_upsert_history(existing, incoming, ["id"])
    assert_rows(history, [(1, 3, "insert", None, None), (2, 1, "update", 5, None)])


def test_refresh_delta_counts_duplicate_rows_individually(frame):
    duplicate = ("2018-01-01", 1, 2, None, 3)
    unchanged = ("2018-01-02", 1, 2, 3, 3)
    added = ("2018-01-03", 1, 2, 3, 3)
    delta = changes.compute_refresh_delta(
        frame(POSTINGS, [duplicate, duplicate, unchanged]),
        frame(POSTINGS, [duplicate, unchanged, added]),
    )
    assert_rows(
        delta,
        [
            ("2018-01-01", 1, 1, 0, True),
            ("2018-01-02", 1, 0, 0, False),
            ("2018-01-03", 0, 0, 1, True),
        ],
    )


def test_null_snapshot_balance_differs_from_any_computed_balance(frame):
    snapshots, computed = (
        frame(
            SNAPSHOTS,
            [
                ("2018-01-31", account, None, balance)
                for account, balance in balance_by_account.items()
            ],
        )
        for balance_by_account in (
            {1: 5, 2: None, 3: 1, 5: 9},
            {1: 5, 2: 0, 4: 1, 5: 2},
        )
    )
    assert_rows(
        changes.reconcile_snapshots(snapshots, computed).select(
            "account_rk", "difference", "status"
        ),
        [
            (1, 0, "match"),
            (2, None, "differs"),
            (3, None, "snapshot_only"),
            (4, None, "computed_only"),
            (5, 7, "differs"),
        ],
    )


def test_adjacent_intervals_are_valid_and_inverted_interval_covers_no_dates(frame):
    intervals = [(1, 5), (6, 9), (8, 8), (11, 2), (12, None), (20, None)]
    rows = [
        (1, date(2018, 1, start), end and date(2018, 1, end), None, None)
        for start, end in intervals
    ]
    issues = dimensions.find_interval_issues(
        {"currencies": (frame(CURRENCIES, rows), CURRENCY_HISTORY)}
    )
    assert_rows(
        issues.select("issue", "from_date", "to_date"),
        [
            ("overlap", "2018-01-08", "2018-01-08"),
            ("inverted", "2018-01-11", "2018-01-02"),
            ("gap", "2018-01-10", "2018-01-11"),
            ("overlap", "2018-01-20", None),
        ],
    )


def test_both_rouble_codes_are_accepted_and_unknown_type_is_not_a_mismatch(
    books, frame
):
    chart = frame(CHART, [(*[None] * 7, 10101, None, ACTIVE, "2010-01-01", None)])
    number = "10101" + "0" * 15
    versions = [
        (number, ACTIVE, 1, "810"),
        (number, PASSIVE, 2, "978"),
        (number, "?", 1, "643"),
        ("X", ACTIVE, 7, "1"),
    ]
    accounts = frame(
        ACCOUNTS,
        [
            ("2018-01-01", "2018-12-31", key, *fields)
            for key, fields in enumerate(versions)
        ],
    )
    assert_rows(
        dimensions.find_account_issues(accounts, chart, books.currencies).drop(
            "data_actual_date"
        ),
        [
            (1, "type_mismatch"),
            (1, "code_mismatch"),
            (2, "bad_type"),
            (3, "bad_number"),
            (3, "no_chart_row"),
            (3, "no_currency_row"),
        ],
    )


def test_run_order_breaks_timestamp_ties_by_id_and_treats_null_as_oldest(frame):
    log = frame(
        RUN_LOG,
        [
            (1, None, None, "a", "started", None, None),
            (2, "2018-01-01", "2018-01-02", "a", "success", 5, None),
            (4, "2018-01-03", "2018-01-04", "a", "error", 9, "failed"),
            (3, "2018-01-03", None, "a", None, None, None),
            (5, "2018-01-09", None, "A", "success", None, None),
        ],
    )
    latest = runs.get_latest_runs(log, runs.RunListSpec("list", ["a"], 3))
    assert_rows(latest.select("row_no", "log_id"), [(1, 3), (2, 4), (3, 2)])
    expected = [
        ("a", 4, 1, 1, 1, 2, "error", 5, "2018-01-02"),
        ("A", 1, 1, 0, 0, 0, "success", 0, None),
    ]
    assert_rows(
        runs.summarize_run_health(log).withColumn(
            "last_success_at", to_date("last_success_at")
        ),
        expected,
    )


def test_reports_each_unbooked_turnover_reason_and_rate_coverage_type(
    spark, example_dir
):
    unbooked = controls.unbooked_turnover(spark, example_dir).select(
        "account_rk", "reason"
    )
    assert_rows(
        unbooked, [(5, "no_version"), (6, "unknown_type"), (99, "unknown_account")]
    )
    expected = [
        ("2018-01-09", 2, "exact", 2, 2, 1),
        ("2018-01-10", 2, "interval_only", 2, 3, 3),
    ]
    assert_rows(controls.rate_coverage(spark, example_dir), expected)
