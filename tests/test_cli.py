from __future__ import annotations

from pathlib import Path
from urllib.parse import urlparse

import pytest

from tallyhouse.cli import DONE, INPUT_REJECTED, main
from tallyhouse.schemas import POSTINGS, REPORT_COPY, STAMPED_POSTINGS, TURNOVER
from tests import example
from tests.building import write_file, write_table
from tests.comparing import assert_rows


@pytest.fixture
def run(warehouse, capsys):
    def run_cli(*args, status=DONE):
        assert main([warehouse.location, *map(str, args)]) == status
        return capsys.readouterr().out

    return run_cli


def test_monthly_workflow_end_to_end(run, warehouse, tmp_path):
    run("load", example.write_feeds(tmp_path / "inbox"))
    run("open", "2017-12-31")
    run("turnover", "2018-01-01", "2018-01-09")
    run("balances", "2018-01-01")
    run("backfill", "2018-01-01", "2018-01-31", "--resume")
    assert "nothing changed" in run("restate", "2018-01-01", "2018-01-31")
    run("report", "2018-02-01")
    export_dir = Path(
        urlparse(run("export", tmp_path / "out", "--one-file").strip()).path
    )
    assert "removed" in run("diff")
    run("import", *export_dir.glob("*.csv"), "--mode", "replace-periods")

    assert_rows(warehouse.read(REPORT_COPY), example.REPORT_ROWS)
    assert "removed" not in run("diff")
    assert "dm.dm_f101_round_f_v2" in run("runs")
    assert "184" in run("sql", "SELECT count(*) FROM dm_account_balance_f")


def test_report_on_stale_marts_requires_restatement_or_as_stored_flag(
    run, ledger, frame
):
    run("backfill", "2018-01-01", "2018-01-31", "--rates", "interval")
    ledger.table(POSTINGS).overwrite(frame(POSTINGS, example.TABLES[POSTINGS]))
    run("report", "2018-02-01", "--rates", "interval")
    ledger.table(POSTINGS).overwrite(frame(POSTINGS, example.TABLES[POSTINGS][:-1]))
    assert "figures of 2018-01-25" in run(
        "report", "2018-02-01", "--rates", "interval", status=INPUT_REJECTED
    )
    run("report", "2018-02-01", "--as-stored")


def test_rejected_input_is_reported_in_output_and_exit_code(run, tmp_path):
    # The invalid line is synthetic test data.
    inbox = tmp_path / "inbox"
    write_file(
        inbox / "ft_balance_f.csv",
        "on_date;account_rk;currency_rk;balance_out",
        "x;1;;",
    )
    assert "ft_balance_f.csv:2: bad_date on_date x" in run(
        "validate", inbox, status=INPUT_REJECTED
    )
    assert "ds.ft_balance_f: error" in run(
        "close", inbox, "2018-02-01", status=INPUT_REJECTED
    )


def test_validate_counts_and_saves_all_errors(spark, run, tmp_path):
    # The invalid lines are synthetic test data.
    write_file(
        tmp_path / "inbox" / "ft_balance_f.csv",
        "on_date;account_rk;currency_rk;balance_out",
        *["x;1;;"] * 60,
    )
    output = run(
        "validate",
        tmp_path / "inbox",
        "--feed",
        "ft_balance_f",
        "--save",
        tmp_path / "faults",
        status=1,
    )
    assert "60 fault(s), 50 of them shown" in output
    assert spark.read.csv(str(tmp_path / "faults"), header=True).count() == 60


def test_close_fails_on_empty_inbox_and_report_fails_on_missing_balances(run, tmp_path):
    (tmp_path / "inbox").mkdir()
    assert "has no file" in run(
        "close", tmp_path / "inbox", "2018-02-01", status=INPUT_REJECTED
    )
    assert "have not been computed" in run(
        "report", "2018-02-01", status=INPUT_REJECTED
    )
