"""Tests for report publishing, export/import and month-end close. The edited and corrupt files are synthetic."""

from __future__ import annotations

from datetime import date
from itertools import product

import pytest
from tallyhouse.plans import month_end
from tallyhouse.plans.queries import month_end_close
from tallyhouse.schemas import (
    ACCOUNTS,
    CHART,
    POSTINGS,
    RATES,
    REPORT,
    REPORT_COPY,
    SNAPSHOTS,
)
from tallyhouse.sources.exports import read_export, write_export
from tests import example
from tests.building import with_runtime_error, stop, write_file
from tests.comparing import assert_rows

REPORT_DATE = date(2018, 2, 1)
STALE_ROW = ("2018-01-01", "2018-01-31", None, "77777", None, *[1] * 12)
OTHER_PERIOD_ROWS = [
    ("2018-01-01", "2018-02-14", *STALE_ROW[2:]),
    (None, "2018-01-31", *STALE_ROW[2:]),
] * 2


def first_report_line_totals(warehouse, month_start="2018-01-01"):
    report_line = warehouse.read(REPORT).filter(
        f"ledger_account = '10101' AND from_date = '{month_start}'"
    )
    return report_line.select(
        "balance_in_total", "turn_deb_total", "turn_cre_total", "balance_out_total"
    )


def test_initial_february_close_uses_computed_january_balances_as_opening_balances(
    spark, warehouse, tmp_path
):
    inbox = example.write_feeds(tmp_path / "inbox")
    write_file(
        inbox / "ft_balance_f-later.csv",
        ";".join(SNAPSHOTS.columns),
        "31.01.2018;1;1;999",
    )
    month_end.close_month(spark, inbox, warehouse.location, date(2018, 3, 1))
    assert_rows(first_report_line_totals(warehouse, "2018-02-01"), [(663, 0, 0, 663)])


def test_export_round_trip_preserves_special_characters_and_precision(
    spark, frame, tmp_path
):
    tokens = [" ", "\t", "\n", "\r", ",", '"', "\\", "#", "Я", "NULL", "\ufeff"]
    texts = ["".join(pair) for pair in product(tokens, repeat=2)]
    amounts = [None, 0, "-0.00000001", "999999999999999.99999999"] * 3
    rows = [
        ("0001-01-01", "9999-12-31", text, text[0], None, *amounts) for text in texts
    ] + [(None,) * 17]
    write_export(frame(REPORT, [*rows, (None, None, "", *[None] * 14)]), tmp_path)
    assert_rows(read_export(spark, tmp_path, REPORT), [*rows, (None,) * 17])


def test_only_a_complete_export_replaces_previous_export(spark, frame, tmp_path):
    unrelated_file = write_file(tmp_path / "notes.txt", "not part of any export")
    with pytest.raises(FileNotFoundError):
        read_export(spark, tmp_path, REPORT)
    write_export(frame(REPORT, OTHER_PERIOD_ROWS), tmp_path)
    write_export(frame(REPORT, [STALE_ROW]), tmp_path)
    with pytest.raises(Exception, match="task lost"):
        write_export(with_runtime_error(frame(REPORT, OTHER_PERIOD_ROWS)), tmp_path)
    assert_rows(read_export(spark, tmp_path, REPORT), [STALE_ROW])
    assert unrelated_file.exists()
    assert {file.parent for file in tmp_path.rglob("*.csv")} == {tmp_path / "current"}
    assert (
        spark.read.csv(
            str(tmp_path), header=True, recursiveFileLookup=True, pathGlobFilter="*.csv"
        ).count()
        == 1
    )


def test_export_does_not_overwrite_non_export_folder(frame, tmp_path):
    unrelated_file = write_file(
        tmp_path / "current" / "mine.csv", "somebody's own file"
    )
    with pytest.raises(FileExistsError):
        write_export(frame(REPORT, [STALE_ROW]), tmp_path)
    assert unrelated_file.exists()


@pytest.mark.parametrize("stop_at", ["publish_reports", "Close"])
def test_interrupted_month_end_close_can_be_rerun(
    spark, warehouse, tmp_path, monkeypatch, stop_at
):
    inbox = example.write_feeds(tmp_path / "inbox")
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(month_end, stop_at, stop)
        month_end.close_month(spark, inbox, warehouse.location, REPORT_DATE)
    month_end.close_month(spark, inbox, warehouse.location, REPORT_DATE)
    assert_rows(warehouse.read(REPORT_COPY), example.REPORT_ROWS)
