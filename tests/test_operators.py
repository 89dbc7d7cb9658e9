"""Check the generic operators against brute-force Python implementations."""

from __future__ import annotations

from collections import Counter
from datetime import date, timedelta
from itertools import accumulate
from random import Random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import least, lit, spark_partition_id

from tallyhouse.operators.lookup import fits_broadcast, lookup
from tallyhouse.operators.merge import replace_groups, upsert
from tallyhouse.operators.running import (
    RunningTotal,
    assign_range_blocks,
    running_totals,
)
from tallyhouse.operators.versions import build_effective_spans
from tallyhouse.periods import Period
from tallyhouse.schemas import History
from tallyhouse.scratch import materialize
from tallyhouse.settings import BROADCAST_BYTES, overridden
from tests.comparing import assert_rows, collect_row_counts


@pytest.mark.parametrize("within", [None, Period(date(2018, 1, 10), date(2018, 1, 20))])
def test_effective_spans_resolve_overlapping_versions_by_latest_start_date(
    frame, within
):
    rng = Random(1)
    days = Period(date(2018, 1, 1), date(2018, 3, 15)).days()
    versions = [
        (
            record_id,
            start,
            rng.choice(
                [None] + [start + timedelta(rng.randrange(-3, 25)) for _ in range(9)]
            ),
        )
        for record_id in range(200)
        for start in rng.sample(days[:35], rng.randrange(1, 10))
    ]
    history = History("id", "first", "last")
    spans = build_effective_spans(
        frame("id int, first date, last date", versions), history, ["first"], within
    )

    expected = {}
    days_to_check = within.days() if within else days
    for record_id, start, end in sorted(versions, key=lambda version: version[1]):
        expected |= {
            (record_id, day): start
            for day in days_to_check
            if start <= day <= (end or day)
        }
    clipped_spans = spans.withColumn(
        "valid_to", least("valid_to", lit(days[-1]))
    ).collect()
    actual = [
        ((span.id, day), span.first)
        for span in clipped_spans
        for day in Period(span.valid_from, span.valid_to).days()
    ]
    assert Counter(actual) == Counter(expected.items())


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_salted_lookup_matches_unsalted_join(spark, frame, shuffled, how):
    skewed_key_expr = "CASE id % 3 WHEN 0 THEN 1 WHEN 1 THEN id END"
    facts = spark.range(0, 900, 1, 8).selectExpr(
        f"{skewed_key_expr} AS key", "id % 5 AS size"
    )
    dimension = frame(
        "key int, low int", [(1, 0), (1, 3), (4, 2), (None, 0), (5000, 0)]
    )
    expected = facts.join(
        dimension, (facts.key == dimension.key) & (facts.size >= dimension.low), how
    ).drop(dimension.key)
    assert collect_row_counts(
        lookup(facts, dimension, ["key"], "size >= low", how=how)
    ) == collect_row_counts(expected)


def test_salted_lookup_distributes_identical_rows_across_partitions(
    spark, frame, shuffled
):
    facts = spark.range(0, 8000, 1, 8).selectExpr("id DIV 10000 AS key")
    with overridden(spark, {"spark.sql.adaptive.enabled": "false"}):
        joined = lookup(
            facts, frame("key bigint, name string", [(0, "hot"), (1, "cold")]), ["key"]
        )
        partition_sizes = [
            row["count"]
            for row in joined.groupBy(spark_partition_id()).count().collect()
        ]
    assert sum(partition_sizes) == 8000
    assert max(partition_sizes) <= 3000


def test_broadcast_requires_known_size_within_threshold(spark):
    materialized_df = materialize(spark.range(1000))
    assert fits_broadcast(materialized_df)
    assert not fits_broadcast(
        spark.createDataFrame(spark.sparkContext.emptyRDD(), "id int")
    )
    with overridden(spark, {BROADCAST_BYTES.name: "100"}):
        assert not fits_broadcast(materialized_df)


def test_lookup_rejects_join_types_incompatible_with_salting(spark):
    with pytest.raises(ValueError, match="full"):
        lookup(spark.range(1), spark.range(1), ["id"], how="full")


@pytest.mark.parametrize("copies", [0, 1000])
def test_running_totals_are_exact_when_groups_span_multiple_blocks(frame, copies):
    rng = Random(2)
    rows = [
        (rng.choice([None, 1, 1, rng.randrange(50)]), step, rng.choice([None, -4, 9]))
        for step in range(2000)
    ]
    rows += [(1, 700_000, 2)] * copies
    order = ["account", "step"]
    blocks = assign_range_blocks(
        frame("account int, step int, amount int", rows), order, block_rows=40
    )
    result = running_totals(
        blocks,
        order,
        RunningTotal("line", "1L", ["account"]),
        RunningTotal("total", "amount", ["account"]),
    )

    expected = []
    for account in {row[0] for row in rows}:
        account_rows = [row for row in rows if row[0] == account]
        totals = accumulate(amount or 0 for _, _, amount in account_rows)
        expected += [
            (*row, line, total)
            for line, (row, total) in enumerate(zip(account_rows, totals), start=1)
        ]
    assert collect_row_counts(result) == Counter(expected)
    assert blocks.groupBy("block").count().agg(F.max("count")).first()[0] < 400


@pytest.mark.parametrize(
    ("updatable", "expected"),
    [
        (None, [(1, None, "z"), (2, "kept", "kept"), (3, "last", "last")]),
        (["a"], [(1, None, None), (2, "kept", "kept"), (3, "last", "first")]),
    ],
)
def test_upsert_applies_rows_in_order_including_nulls(frame, updatable, expected):
    target_df = frame(
        "id int, a string, b string", [(1, "old", None), (2, "kept", "kept")]
    )
    source_rows = [
        (1, None, "z", 9),
        (1, "x", "y", 2),
        (3, "last", "last", 5),
        (3, "first", "first", -1),
    ]
    merged_df = upsert(
        target_df,
        frame("id int, a string, b string, at int", source_rows),
        ["id"],
        ["at"],
        updatable,
    )
    assert_rows(merged_df, expected)


def test_replace_groups_uses_null_safe_key_matching(frame):
    target_df = frame(
        "a int, b int, text string",
        [(1, None, "old"), (1, 2, "old"), (None, None, "old")],
    )
    source_df = frame("a int, b int, text string", [(1, None, "new"), (1, None, "new")])
    expected = [(1, 2, "old"), (None, None, "old"), (1, None, "new"), (1, None, "new")]
    assert_rows(replace_groups(target_df, source_df, ["a", "b"]), expected)
