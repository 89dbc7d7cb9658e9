"""Tests for the main drivers of job cost on a large cluster: scans, sorts, shuffles, writes and scratch data."""

from __future__ import annotations

import re
from collections import Counter
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, xxhash64

from tallyhouse.analytics.anomalies import score_postings
from tallyhouse.analytics.estimates import (
    estimate_amount_quantiles,
    find_heavy_hitter_accounts,
)
from tallyhouse.analytics.statements import build_statements
from tallyhouse.controls.sampling import monetary_unit_sample
from tallyhouse.defaults import QUARTER
from tallyhouse.functions.accounts import ACTIVE
from tallyhouse.marts.accounts import with_leg_accounts
from tallyhouse.marts.balances import build_balance_intervals
from tallyhouse.marts.books import Ledger
from tallyhouse.operators.graph import earliest_arrivals
from tallyhouse.operators.lookup import KeySample, estimated_bytes, compute_salt_factors
from tallyhouse.operators.merge import upsert
from tallyhouse.plans.loads import load_folder
from tallyhouse.schemas import ACCOUNTS, RATES, SNAPSHOTS, STAMPED_POSTINGS
from tallyhouse.scratch import materialize, new_scratch_folder
from tallyhouse.settings import TASK_BYTES, overridden
from tallyhouse.sources.feeds import BALANCE_FEED, POSTING_FEED
from tallyhouse.sources.lines import read_feed_folder
from tallyhouse.sources.parsing import read_headers
from tallyhouse.sources.warehouse import Extract
from tallyhouse.streaming.feeds import READY_MARKER, FeedStream
from tallyhouse.streaming.marts import BalanceStream, TurnoverStream
from tests import example
from tests.building import write_file

MAX_SCANS = {
    "account lookup": (
        2,
        lambda postings, ledger: with_leg_accounts(
            postings, ledger.accounts, ["char_type"]
        ),
    ),
    "heavy accounts": (
        2,
        lambda postings, ledger: find_heavy_hitter_accounts(postings),
    ),
    "quantiles": (
        3,
        lambda postings, ledger: estimate_amount_quantiles(postings, ledger.accounts),
    ),
    "anomaly scores": (
        4,
        lambda postings, ledger: score_postings(postings, ledger.accounts),
    ),
    "audit sample": (
        4,
        lambda postings, ledger: monetary_unit_sample(
            postings, ledger.accounts, ledger.rates
        ),
    ),
    "statements": (
        4,
        lambda postings, ledger: build_statements(
            postings, ledger.snapshots, ledger.accounts, QUARTER
        ),
    ),
}


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", MAX_SCANS)
def test_posting_scan_count_is_bounded_without_broadcast(
    spark, sample_dir, shuffled, name
):
    ledger = Ledger.of_extract(spark, sample_dir)
    rows_scanned = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_scanned.add(len(batch))
            yield batch

    max_scans, query = MAX_SCANS[name]
    query(
        ledger.stamped_postings.mapInArrow(count_rows, STAMPED_POSTINGS.ddl), ledger
    ).toArrow()
    assert 0 < rows_scanned.value <= max_scans * ledger.postings.count()


def test_salt_factor_scales_with_hot_key_row_count(spark, shuffled):
    key_expr = (
        "CASE WHEN id < 30000 THEN id DIV 20 WHEN id < 35000 THEN -1 ELSE id END AS key"
    )
    facts = spark.range(40_000).selectExpr(key_expr)
    salt_factors = compute_salt_factors(KeySample.of(facts), col("key"))
    assert dict(salt_factors.collect()) == dict.fromkeys(range(1500), 2) | {-1: 500}


def test_balance_parallelism_scales_with_input_size(spark, frame):
    ids = spark.range(2000).toDF("account_rk")
    validity_exprs = (
        f"DATE'{QUARTER.first}' AS data_actual_date",
        f"DATE'{QUARTER.last}' AS data_actual_end_date",
    )
    accounts = materialize(
        ids.selectExpr("*", *validity_exprs, f"'{ACTIVE}' AS char_type")
    )
    turnover_exprs = (
        f"DATE'{QUARTER.first}' AS on_date",
        "account_rk AS debet_amount",
        "0 AS credit_amount",
    )
    turnover = materialize(ids.selectExpr("*", *turnover_exprs))
    num_tasks = max(40, 2 * spark.sparkContext.defaultParallelism)
    with overridden(
        spark,
        {
            TASK_BYTES.name: str(
                (estimated_bytes(turnover) + estimated_bytes(accounts)) // num_tasks
            )
        },
    ):
        intervals = build_balance_intervals(
            turnover, frame(SNAPSHOTS, []), accounts, QUARTER
        )
    rows = intervals.selectExpr(
        "account_rk", "balance_out", "spark_partition_id() AS task"
    ).collect()
    assert sorted(row[:2] for row in rows) == [
        (account, account) for account in range(2000)
    ]
    assert max(Counter(row.task for row in rows).values()) <= 100


def test_read_headers_does_not_sort(spark, sample_dir):
    assert "Sort" not in get_executed_plan(
        read_headers(
            read_feed_folder(spark, sample_dir, [POSTING_FEED]), [POSTING_FEED]
        )
    )


def test_small_batch_upsert_does_not_shuffle_existing_rows(spark, sample_dir):
    existing = Extract(spark, sample_dir).read(ACCOUNTS)
    plan = get_executed_plan(
        upsert(
            existing,
            materialize(existing.limit(3).withColumn("at", lit(1))),
            ACCOUNTS.key,
            ["at"],
        )
    )
    plan_above_scan, _ = plan.split(f"{ACCOUNTS.name}.parquet")
    assert not re.search("Exchange|Sort", plan_above_scan)


def test_long_chain_traversal_runs_about_two_jobs_per_hop(spark, frame):
    edges = frame(
        "src bigint, dst bigint, day int", [(node, node + 1, 0) for node in range(40)]
    )
    spark.sparkContext.setJobGroup("chain", "trace a chain")
    try:
        assert earliest_arrivals(edges, frame("node bigint", [(0,)])).count() == 40
    finally:
        spark.sparkContext.setJobGroup("other", "other tests")
    assert len(spark.sparkContext.statusTracker().getJobIdsForGroup("chain")) <= 90


def test_loads_and_feed_streams_clean_up_scratch_tables(
    spark, warehouse, tmp_path, tmp_path_factory, monkeypatch
):
    # Use an isolated directory because other applications may be writing to the session's checkpoint directory.
    isolated_dir = str(tmp_path_factory.mktemp("scratch"))
    monkeypatch.setattr("tallyhouse.scratch._shared_folder", lambda _: isolated_dir)
    write_file(example.write_feeds(tmp_path / "inbox" / "1") / READY_MARKER, "ready")
    scratch_dir = Path(new_scratch_folder(spark, "probe")).parent
    existing_paths = set(scratch_dir.iterdir())
    FeedStream(Extract(spark, tmp_path).working_copy(), BALANCE_FEED).catch_up(
        tmp_path / "inbox"
    )
    load_folder(spark, tmp_path / "inbox", warehouse.location, [BALANCE_FEED])
    assert [
        path.name.partition("-")[0]
        for path in set(scratch_dir.iterdir()) - existing_paths
    ] == ["warehouse"]


@pytest.mark.parametrize(
    "make_job", [TurnoverStream, lambda warehouse: BalanceStream(warehouse, QUARTER)]
)
def test_small_batch_write_amplification_is_bounded(spark, sample_dir, make_job):
    extract = Extract(spark, sample_dir)
    warehouse = extract.working_copy(ACCOUNTS, RATES, SNAPSHOTS)
    postings = extract.read(STAMPED_POSTINGS)
    job = make_job(warehouse)
    job.process(postings, 0)
    existing_files = set(Path(warehouse.location).rglob("*.parquet"))
    job.process(materialize(postings.orderBy(xxhash64("arrived_at")).limit(20)), 1)
    new_files = set(Path(warehouse.location).rglob("*.parquet")) - existing_files
    assert 0 < sum(pq.read_metadata(file).num_rows for file in new_files) <= 4 * 20
