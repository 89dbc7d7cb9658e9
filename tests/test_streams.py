from __future__ import annotations

from datetime import datetime, timedelta
from functools import partial

import pytest
from pyspark.errors import StreamingQueryException

from tallyhouse.periods import Period
from tallyhouse.schemas import POSTINGS, RATES, STAMPED_POSTINGS, TURNOVER
from tallyhouse.settings import overridden
from tallyhouse.sources.feeds import BALANCE_FEED
from tallyhouse.sources.tables import Table
from tallyhouse.sources.warehouse import Warehouse
from tallyhouse.streaming import marts, monitors
from tallyhouse.streaming.feeds import READY_MARKER, FeedStream, with_delivery_tracking
from tests import example
from tests.building import write_file, write_table
from tests.comparing import assert_rows

JANUARY = Period.month(2018, 1)
# This local time does not exist in New York because of the DST transition.
ARRIVAL_TIMESTAMP = "2018-03-11 02:30:00"
TIMESTAMPED_POSTINGS = [
    (*posting, ARRIVAL_TIMESTAMP) for posting in example.TABLES[POSTINGS]
]
EXPECTED_REJECTION_REASONS = (
    ["closed_month"] * 3 + ["no_version"] + ["unknown_account"] * 2
)

JOBS = {
    "turnover": (marts.TurnoverStream, TURNOVER, example.TURNOVER_ROWS),
    "balances": (
        partial(marts.BalanceStream, period=JANUARY),
        marts.CURRENT_BALANCES,
        [
            (account, *balances)
            for account, balances in example.BALANCES_BY_DATE["2018-01-31"].items()
        ],
    ),
    "ledger": (
        marts.LedgerTurnoverStream,
        marts.LEDGER_TURNOVER,
        [
            ("2018-01-01", "10101", "А", 4, 183, 120),
            ("2018-01-01", "20202", "П", 2, 0, 63),
            ("2018-01-01", "40404", "А", 2, 10, 0),
            ("2018-01-01", "50505", example.LATIN_A, 1, 0, 8),
            ("2018-01-01", None, None, 3, 8, 10),
        ],
    ),
    "exceptions": (
        monitors.ExceptionStream,
        monitors.POSTING_EXCEPTIONS,
        [
            (*posting, reason)
            for posting, reason in zip(TIMESTAMPED_POSTINGS, EXPECTED_REJECTION_REASONS)
        ],
    ),
    "arrivals": (
        monitors.ArrivalStream,
        monitors.ARRIVAL_HOURS,
        [("2018-03-11 02:00:00", 6, 6, 61, "2018-01-09")],
    ),
}


@pytest.fixture
def landing(tmp_path):
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()
    return landing_dir


def reopen_warehouse(warehouse):
    return Warehouse(warehouse.spark, warehouse.location)


@pytest.mark.parametrize("name", JOBS)
def test_batch_replay_after_crash_is_idempotent(
    spark, ledger, landing, monkeypatch, name
):
    make_job, output_spec, expected = JOBS[name]
    for file_index in range(3):
        write_table(
            landing,
            str(file_index),
            STAMPED_POSTINGS,
            TIMESTAMPED_POSTINGS[2 - file_index :: 3],
        )
    failing_job = make_job(ledger)
    original_process = failing_job.process

    def crash_after_writing(batch_df, batch_id):
        original_process(batch_df, batch_id)
        assert batch_id < 1, "crashed before the checkpoint"

    monkeypatch.setattr(failing_job, "process", crash_after_writing)
    with overridden(spark, {"spark.sql.session.timeZone": "America/New_York"}):
        with pytest.raises(
            StreamingQueryException, match="crashed before the checkpoint"
        ):
            failing_job.catch_up(landing, files_per_batch=1)
        assert not ledger.read(output_spec).isEmpty()
        make_job(reopen_warehouse(ledger)).catch_up(landing, files_per_batch=1)
    assert_rows(ledger.read(output_spec), expected)


def test_retry_after_crash_between_sinks_writes_each_posting_exactly_once(
    ledger, frame, monkeypatch
):
    valid_row, invalid_row = (
        ("2018-01-09", 1, debit_account, 1, 1, "2018-01-31 23:59:59")
        for debit_account in (2, 1)
    )
    batch_df = frame(STAMPED_POSTINGS, [valid_row, valid_row, invalid_row])
    original_append = Table.append

    def append_exceptions_only(table, rows, notes):
        if table.spec is monitors.PASSED_POSTINGS:
            raise InterruptedError
        original_append(table, rows, notes)

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Table, "append", append_exceptions_only)
        monitors.ExceptionStream(ledger).process(batch_df, 0)
    monitors.ExceptionStream(reopen_warehouse(ledger)).process(batch_df, 0)
    assert_rows(ledger.read(monitors.PASSED_POSTINGS), [valid_row, valid_row])
    assert_rows(
        ledger.read(monitors.POSTING_EXCEPTIONS), [(*invalid_row, "same_account")]
    )


@pytest.mark.parametrize(
    ("name", "column"),
    [
        ("turnover", "debet_amount_rub"),
        ("balances", "balance_out_rub"),
        ("ledger", "turn_deb_total"),
    ],
)
def test_daily_total_is_rounded_once_across_batches(ledger, frame, name, column):
    make_job, output_spec, _ = JOBS[name]
    ledger.table(RATES).overwrite(frame(RATES, [("2018-01-05", None, 2, "0.5", None)]))
    job = make_job(ledger)
    for batch_id in range(3):
        job.process(
            frame(
                STAMPED_POSTINGS,
                [("2018-01-05", 1, 2, None, "0.00000001", ARRIVAL_TIMESTAMP)],
            ),
            batch_id,
        )
    assert_rows(
        ledger.read(output_spec).selectExpr(f"double(sum({column}) % 1) AS fraction"),
        [(2e-8,)],
    )


@pytest.mark.parametrize("name", ["turnover", "balances"])
def test_compaction_limits_directories_per_partition_and_preserves_totals(
    ledger, frame, monkeypatch, name
):
    make_job, output_spec, expected = JOBS[name]
    monkeypatch.setattr(marts, "MOST_PIECES", 2)
    job = make_job(ledger)
    halved_postings = [
        (
            day,
            credit_account,
            debit_account,
            credit_amount / 2,
            debit_amount / 2,
            ARRIVAL_TIMESTAMP,
        )
        for day, credit_account, debit_account, credit_amount, debit_amount, _ in TIMESTAMPED_POSTINGS
    ]
    for batch_id, batch_rows in enumerate(
        [halved_postings, halved_postings[:1], halved_postings[1:]]
    ):
        job.process(frame(STAMPED_POSTINGS, batch_rows), batch_id)
    assert_rows(ledger.read(output_spec), expected)
    assert set(ledger.table(output_spec).pieces.values()) == {1}


def test_alerts_use_event_time_and_are_corrected_by_late_events(warehouse, landing):
    def ingest_and_get_alerts(*events):
        rows = [
            (log_id, None, event_type, datetime(2018, 1, 1) + timedelta(minutes=minute))
            for log_id, event_type, minute in events
        ]
        write_table(
            landing, str(len(list(landing.iterdir()))), monitors.RUN_EVENTS, rows
        )
        monitors.HungRunStream(reopen_warehouse(warehouse)).catch_up(landing)
        return {
            row.log_id: row.alert
            for row in warehouse.read(monitors.RUN_ALERTS).collect()
        }

    assert (
        ingest_and_get_alerts((1, "start", 0), (2, "start", 0), (3, "start", 5)) == {}
    )
    assert ingest_and_get_alerts((4, "end", 10)) == {1: "hung", 2: "hung"}
    late_events = [(1, "end", 5), (2, "end", 6), (4, "start", 1), (5, "start", 4)]
    assert ingest_and_get_alerts(*late_events) == {2: "slow", 4: "slow", 5: "hung"}
    assert_rows(
        warehouse.read(monitors.WATCHED_RUNS).select("log_id"), [(2,), (3,), (4,), (5,)]
    )


def test_feed_stream_loads_ready_deliveries_once_and_continues_after_errors(
    warehouse, frame, landing
):
    # Synthetic CSV records, one of which is malformed.
    for delivery_id, line in {
        1: "1.1.2018;1;;1",
        2: "1.1.2018;1;;x",
        10: "1.1.2018;2;;3",
        11: "1.1.2018;1;;1",
    }.items():
        write_file(
            landing / str(delivery_id) / "ft_balance_f.csv",
            "on_date;account_rk;currency_rk;balance_out",
            line,
        )
    markers = [
        write_file(landing / name / READY_MARKER, "ready")
        for name in ("10", "2", "1", "3")
    ]
    FeedStream(warehouse, BALANCE_FEED).catch_up(landing)
    assert_rows(
        warehouse.read(with_delivery_tracking(BALANCE_FEED)).select(
            "account_rk", "last_delivery"
        ),
        [(1, 1), (2, 10)],
    )

    write_file(landing / "11" / READY_MARKER, "ready")
    restarted_stream = FeedStream(reopen_warehouse(warehouse), BALANCE_FEED)
    restarted_stream.process(
        frame(
            "marker string, landing string", [(marker, landing) for marker in markers]
        ),
        0,
    )
    restarted_stream.catch_up(landing)
    assert_rows(
        warehouse.read(with_delivery_tracking(BALANCE_FEED)),
        [("2018-01-01", 1, None, 1, 11), ("2018-01-01", 2, None, 3, 10)],
    )
    expected_statuses = [
        (1, "success"),
        (2, "error"),
        (3, "error"),
        (10, "success"),
        (11, "success"),
    ]
    assert_rows(warehouse.log.read().select("delivery", "status"), expected_statuses)
