"""Tests for single-feed loads, the report edit cycle and database refreshes. All files and rows are synthetic."""

from __future__ import annotations

from dataclasses import astuple

import pytest
from tallyhouse.plans.loads import load_named_feed
from tallyhouse.schemas import POSTINGS, RATES, REPORT
from tallyhouse.sources.feeds import POSTING_FEED, RejectedDelivery
from tests import example
from tests.building import write_file
from tests.comparing import assert_rows

HEADER = ";".join(POSTINGS.columns)
GOOD_LINE = "9-1-2018;1;2;.5;7"
BAD_LINE = "31-2-2018;1;2;3;4"


def read_run_log(warehouse):
    return warehouse.log.read().selectExpr(
        "status", "rows_loaded", "error_message IS NOT NULL AS explained"
    )


def test_single_feed_load_ignores_files_of_other_feeds(spark, ledger, tmp_path):
    write_file(tmp_path / "inbox" / "ft_posting_f.csv", HEADER, GOOD_LINE)
    write_file(tmp_path / "inbox" / "FT_POSTING_F-2.CSV", HEADER, GOOD_LINE, GOOD_LINE)
    write_file(tmp_path / "inbox" / "md_exchange_rate_d.csv", "nonsense")
    run = load_named_feed(spark, POSTINGS.name, tmp_path / "inbox", ledger.location)
    assert astuple(run) == (2, "success", None, 3, 3, None)
    assert_rows(ledger.read(POSTINGS), [("2018-01-09", 1, 2, "0.5", 7)] * 3)
    assert_rows(ledger.read(RATES), example.TABLES[RATES])
    assert_rows(read_run_log(ledger), [("success", 3, False)])


@pytest.mark.parametrize(
    ("files", "reason"),
    [
        ({}, "no_file"),
        ({"md_account_d.csv": ["account_rk"]}, "no_file"),
        (
            {
                "1/ft_posting_f.csv": [HEADER, GOOD_LINE],
                "2/ft_posting_f.csv": [HEADER, BAD_LINE],
            },
            "faulty",
        ),
        ({"ft_posting_f.csv": [HEADER, GOOD_LINE], "ft_posting_f-2.csv": []}, "faulty"),
        (
            {"ft_posting_f.csv": [HEADER, GOOD_LINE], "ft_posting_f-2.xlsx": [HEADER]},
            "faulty",
        ),
    ],
)
def test_failed_feed_load_leaves_table_unchanged_and_reports_reason(
    spark, ledger, tmp_path, files, reason
):
    for name, lines in files.items():
        write_file(tmp_path / "inbox" / name, *lines)
    run = load_named_feed(spark, POSTINGS.name, tmp_path / "inbox", ledger.location)
    assert (run.status, run.reason, run.rows_loaded) == ("error", reason, 0)
    assert_rows(ledger.read(POSTINGS), example.TABLES[POSTINGS])
    assert_rows(read_run_log(ledger), [("error", 0, True)])
