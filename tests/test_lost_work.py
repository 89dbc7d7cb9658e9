"""Check that results stay correct when Spark recomputes lost shuffle output, e.g. after an executor failure."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql.functions import asc, desc, spark_partition_id

from tallyhouse.operators.lookup import lookup
from tallyhouse.settings import overridden
from tests.catalog import QUERIES
from tests.comparing import collect_row_counts


@pytest.fixture(autouse=True)
def many_tasks(spark, shuffled):
    with overridden(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        yield


@pytest.mark.parametrize(
    "name",
    ["scd2_lookup", "account_statement", "posting_audit_sample", "account_clusters"],
)
def test_results_are_consistent_after_shuffle_output_loss(spark, awkward_dir, name):
    result = QUERIES[name](spark, awkward_dir)
    expected = collect_row_counts(result)
    spark_env = spark.sparkContext._jsc.sc().env()
    actual = Counter()
    # The iterator computes one partition at a time, so later partitions read recomputed shuffle output.
    for i, row in enumerate(result.toLocalIterator()):
        actual[tuple(row)] += 1
        if i % (expected.total() // 2) == 0:
            spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    assert actual == expected


def test_salted_partition_assignment_is_independent_of_row_order(spark, frame):
    facts = spark.range(0, 900, 1, 4).selectExpr("id", "id DIV 800 AS key")
    dimension = frame("key bigint", [(0,), (1,)])
    ascending_df, descending_df = (
        lookup(facts.sortWithinPartitions(order), dimension, ["key"]).withColumn(
            "task", spark_partition_id()
        )
        for order in (asc("id"), desc("id"))
    )
    assert collect_row_counts(ascending_df) == collect_row_counts(descending_df)
