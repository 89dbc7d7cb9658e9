"""Tests for loading feed files from disk. All file contents, including invalid records, are synthetic."""

from __future__ import annotations

import gzip

import pytest

from tallyhouse.plans.loads import INBOX, get_failed_steps, load_feed, load_folder
from tallyhouse.plans.quarantine import (
    QUARANTINED_POSTINGS,
    STAGED_POSTINGS,
    stage_postings,
)
from tallyhouse.schemas import ACCOUNTS, CHART, CURRENCIES, POSTINGS, RATES, SNAPSHOTS
from tallyhouse.settings import overridden
from tallyhouse.sources import feeds
from tallyhouse.sources.deliveries import Deliveries
from tallyhouse.sources.tables import Table
from tests import example
from tests.building import with_runtime_error, write_file
from tests.comparing import assert_rows

BALANCE_HEADER = "ON_DATE;ACCOUNT_RK;CURRENCY_RK;BALANCE_OUT"
POSTING_HEADER = ";".join(POSTINGS.columns)


@pytest.fixture
def inbox(tmp_path):
    return tmp_path / "delivered files"


def load_and_read_table(warehouse, inbox, feed):
    load_feed(warehouse, Deliveries.in_folder(warehouse.spark, inbox, [feed]), feed)
    return warehouse.read(feed.table)


def test_all_six_feed_dialects_load_idempotently(spark, warehouse, inbox):
    example.write_feeds(inbox)
    first_run, second_run = (
        load_folder(spark, inbox, warehouse.location) for _ in range(2)
    )
    assert first_run == second_run
    assert {
        step.table_name: (step.status, step.rows_loaded, step.table_rows)
        for step in first_run
    } == {
        spec.full_name: ("success", len(rows), len(rows))
        for spec, rows in example.TABLES.items()
    }
    for spec, rows in example.TABLES.items():
        assert_rows(warehouse.read(spec), rows)


def test_rejected_feed_skips_rest_of_delivery_without_blocking_next_delivery(
    spark, warehouse, inbox
):
    example.write_feeds(inbox / "2")
    invalid_line = f"2018-01-01;2018-01-31;8;{'1' * 21};А;1;643"
    write_file(
        inbox / "2" / "md_account_d_more.csv", ";".join(ACCOUNTS.columns), invalid_line
    )
    write_file(inbox / "10" / "ft_balance_f.csv", BALANCE_HEADER, "31.12.2017;1;1;111")
    steps = load_folder(spark, inbox, warehouse.location)

    assert [step.status for step in steps[:6]] == [
        "success",
        "success",
        "error",
        "skipped",
        "skipped",
        "skipped",
    ]
    assert [step.status for step in steps[6:9]] == ["success", "error", "skipped"]
    too_long_error, no_file_error = (
        step.error_message for step in get_failed_steps(steps)
    )
    assert too_long_error.endswith(
        "md_account_d_more.csv, line 2: too_long account_number"
    )
    assert no_file_error == "delivery 10 has no file for ft_posting_f"
    assert warehouse.read(ACCOUNTS).isEmpty() and warehouse.read(RATES).isEmpty()
    assert_rows(warehouse.read(POSTINGS), example.TABLES[POSTINGS])
    assert_rows(
        warehouse.read(SNAPSHOTS).filter("account_rk = 1"), [("2017-12-31", 1, 1, 111)]
    )
    assert_rows(
        warehouse.log.read().selectExpr(
            "delivery",
            "status",
            "rows_loaded",
            "error_message IS NOT NULL AS explained",
        ),
        [
            (2, "success", 7, False),
            (2, "success", 6, False),
            (2, "error", 0, True),
            (10, "success", 1, False),
            (10, "error", 0, True),
        ],
    )


def test_feeds_after_a_failed_write_are_not_committed(
    spark, warehouse, inbox, monkeypatch
):
    original_draft = Table.draft

    def fail_on_postings(table, rows, partitions=None):
        return original_draft(
            table,
            with_runtime_error(rows) if table.spec is POSTINGS else rows,
            partitions,
        )

    monkeypatch.setattr(Table, "draft", fail_on_postings)
    with pytest.raises(Exception, match="task lost"):
        load_folder(spark, example.write_feeds(inbox), warehouse.location)
    assert [spec for spec in example.TABLES if not warehouse.read(spec).isEmpty()] == [
        SNAPSHOTS
    ]
    assert_rows(
        warehouse.log.read().select("status"), [("success",)] + [("error",)] * 5
    )


def test_line_order_and_numbers_are_preserved_across_file_splits(
    spark, warehouse, inbox
):
    lines = [f"1.1.2018;{i % 3};;{i}" for i in range(3000)]
    write_file(
        inbox / "1" / "ft_balance_f.csv", "", BALANCE_HEADER, *lines, line_end="\r\n"
    )
    write_file(
        inbox / "2" / "ft_balance_f.csv",
        "",
        BALANCE_HEADER,
        *lines[:2500],
        "",
        "31.02.2018;1;;1",
        *lines,
    )
    with overridden(spark, {"spark.sql.files.maxPartitionBytes": "4096"}):
        deliveries = Deliveries.in_folder(spark, inbox, [feeds.BALANCE_FEED])
    load_feed(warehouse, deliveries, feeds.BALANCE_FEED)

    assert_rows(
        warehouse.read(SNAPSHOTS),
        [("2018-01-01", i % 3, None, i) for i in (2997, 2998, 2999)],
    )
    assert_rows(
        deliveries.violations().select("line_no", "rule", "field_text"),
        [(2504, "bad_date", "31.02.2018")],
    )
    assert_rows(
        warehouse.log.read().select("status", "rows_loaded"),
        [("success", 3000), ("error", 0)],
    )


def test_upsert_does_not_rewrite_other_date_partitions(warehouse, inbox):
    write_file(
        inbox / "a" / "ft_balance_f.csv",
        BALANCE_HEADER,
        "1.1.2018;1;1;1",
        "2.1.2018;1;1;2",
    )
    reordered_header = "Balance_Out;note;account_rk;currency_rk;on_date"
    write_file(
        inbox / "b" / "ft_balance_f.csv", reordered_header, ';"a;b";1;;02.01.2018'
    )
    before, after = (
        load_and_read_table(warehouse, inbox / name, feeds.BALANCE_FEED)
        for name in "ab"
    )
    assert_rows(after, [("2018-01-01", 1, 1, 1), ("2018-01-02", 1, None, None)])
    assert [
        "on_date=2018-01-01" in file
        for file in set(before.inputFiles()) & set(after.inputFiles())
    ] == [True]


def test_currency_codes_are_decoded_as_latin_1_and_truncated_to_three_characters(
    warehouse, inbox
):
    lines = ("7;2018-01-01;;0360;£éxy", "8;2018-01-01;; 1 ;")
    write_file(
        inbox / "md_currency_d.csv",
        ";".join(CURRENCIES.columns),
        *lines,
        encoding="latin-1",
    )
    expected = [
        (7, "2018-01-01", None, "036", "£éx"),
        (8, "2018-01-01", None, " 1 ", None),
    ]
    assert_rows(load_and_read_table(warehouse, inbox, feeds.CURRENCY_FEED), expected)


def test_invalid_utf_8_is_reported_as_malformed(spark, inbox):
    write_file(
        inbox / "md_exchange_rate_d.csv",
        ";".join(RATES.columns),
        "2018-01-01;;2;1;é",
        encoding="latin-1",
    )
    violations = Deliveries.in_folder(spark, inbox, [feeds.RATE_FEED]).violations()
    assert_rows(
        violations.select("line_no", "column_name", "rule"), [(2, "", "malformed")]
    )


def test_chart_upsert_updates_only_chapter_name_and_end_date(ledger, inbox):
    header = "ledger_account;start_date;end_date;chapter;section_number"
    write_file(
        inbox / f"{CHART.name}.csv",
        header,
        "10101;2010-01-01;2020-01-01;Б;9",
        encoding="utf-8-sig",
    )
    updated_df = load_and_read_table(ledger, inbox, feeds.CHART_FEED).filter(
        "ledger_account = 10101"
    )
    assert_rows(updated_df.select("chapter", "end_date"), [("Б", "2020-01-01")])
    assert_rows(updated_df.select("section_number", "ledger1_account"), [(1, 101)])


def test_header_only_posting_file_truncates_table(ledger, inbox):
    write_file(inbox / "ft_posting_f.csv", POSTING_HEADER)
    assert load_and_read_table(ledger, inbox, feeds.POSTING_FEED).isEmpty()


def test_missing_folder_raises_error(spark, warehouse, inbox):
    with pytest.raises(FileNotFoundError):
        load_folder(spark, inbox, warehouse.location)


def test_quarantine_keeps_raw_lines_with_reasons_and_is_idempotent(
    spark, warehouse, inbox
):
    write_file(
        inbox / "1" / "ft_posting_f.csv",
        POSTING_HEADER,
        "1-1-2018;1;2;3;4",
        "1.1.2018;;2;3;4",
        "1-1-2018;1",
    )
    write_file(
        inbox / "2" / "ft_posting_f.csv",
        POSTING_HEADER.removesuffix(";debet_amount"),
        "1-1-2018;1;2;3",
    )
    write_file(inbox / "3" / "ft_posting_f.csv", POSTING_HEADER)
    deliveries = Deliveries.in_folder(spark, inbox, [feeds.POSTING_FEED])
    stage_postings(warehouse, deliveries)
    totals = stage_postings(warehouse, deliveries)

    assert_rows(
        totals.select(totals.columns[:5]),
        [(1, 3, 1, 2, 3), (2, 1, 0, 1, 0), (3, 0, 0, 0, 0)],
    )
    assert_rows(
        warehouse.read(STAGED_POSTINGS).select(POSTINGS.columns),
        [("2018-01-01", 1, 2, 3, 4)],
    )
    assert {
        row.line: (row.line_no, row.reasons)
        for row in warehouse.read(QUARANTINED_POSTINGS).collect()
    } == {
        "1.1.2018;;2;3;4": (3, ["bad_date oper_date", "required credit_account_rk"]),
        "1-1-2018;1": (4, ["malformed"]),
        "1-1-2018;1;2;3": (2, ["missing_column debet_amount"]),
    }


def test_single_feed_loads_regardless_of_filename_case_or_compression(
    spark, warehouse, inbox
):
    for i, name in enumerate(
        ["ft_posting_f.csv", "FT_POSTING_F-2.CSV", "ft_posting_f-3.csv.gz"]
    ):
        file = write_file(inbox / name, POSTING_HEADER, f"1-1-2018;1;2;3;{i}")
    file.write_bytes(gzip.compress(file.read_bytes()))
    write_file(inbox / "_done" / "ft_posting_f.csv", "hidden")
    [step] = load_folder(spark, inbox, warehouse.location, [feeds.POSTING_FEED])
    assert (step.status, step.rows_loaded) == ("success", 3)
    assert_rows(warehouse.read(POSTINGS).select("debet_amount"), [(0,), (1,), (2,)])


@pytest.mark.parametrize(
    "stray",
    [
        "2-retry/ft_posting_f.csv",
        "1/old/ft_posting_f.csv",
        "ft_posting_f.csv.zip",
        "ft_posting_f/0.csv",
        "feed_lines.parquet",
    ],
)
def test_folder_is_rejected_if_a_file_would_be_skipped(spark, ledger, inbox, stray):
    write_file(inbox / "ft_posting_f.csv", POSTING_HEADER)
    write_file(inbox / stray, POSTING_HEADER)
    with pytest.raises(feeds.RejectedDelivery):
        load_folder(spark, inbox, ledger.location, [feeds.POSTING_FEED])
    assert_rows(ledger.read(POSTINGS), example.TABLES[POSTINGS])
    assert_rows(ledger.log.read().select("table_name", "status"), [(INBOX, "error")])


def test_empty_inbox_raises_and_logs_error(spark, warehouse, inbox):
    inbox.mkdir()
    with pytest.raises(feeds.RejectedDelivery, match="has no file for ft_balance_f"):
        load_folder(spark, inbox, warehouse.location)
    assert_rows(warehouse.log.read().select("table_name", "status"), [(INBOX, "error")])


def test_incremental_load_reads_only_new_deliveries_unless_an_earlier_one_changed(
    spark, warehouse, inbox
):
    def write_and_load_delivery(delivery, balance):
        write_file(
            inbox / str(delivery) / "ft_balance_f.csv",
            BALANCE_HEADER,
            f"1.1.2018;1;1;{balance}",
        )
        return load_folder(
            spark, inbox, warehouse.location, [feeds.BALANCE_FEED], only_new=True
        )

    first_run = write_and_load_delivery(1, 10)
    assert write_and_load_delivery(2, 20)[:1] == first_run
    write_and_load_delivery(1, 1000)
    assert [
        row.delivery for row in warehouse.log.read().orderBy("log_id").collect()
    ] == [1, 2, 1, 2]
    assert_rows(warehouse.read(SNAPSHOTS).select("balance_out"), [(20,)])


def test_parsed_lines_are_staged_unsorted_and_can_be_filtered_by_delivery(frame):
    feed = feeds.BALANCE_FEED
    line_keys = [(delivery, line_no) for line_no in (1, 2, 3) for delivery in (2, 1)]
    lines = [
        (
            feed.name,
            delivery,
            delivery,
            line_no,
            f"31.12.2017;{line_no};1;{delivery}" if line_no > 1 else BALANCE_HEADER,
        )
        for delivery, line_no in line_keys
    ]
    schema = "feed string, delivery int, file_id bigint, line_no bigint, line string"
    deliveries = Deliveries(frame(schema, lines).coalesce(1), [feed])
    assert deliveries.staged(feed).select("delivery", "line_no").collect() == line_keys
    assert_rows(
        deliveries.rows(feed, [2]).select("account_rk", "balance_out"), [(2, 2), (3, 2)]
    )
