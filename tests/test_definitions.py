"""Check every exact (non-approximate) query against its reference SQL definition."""

from __future__ import annotations

import re

import pytest

from tallyhouse.settings import overridden
from tests.catalog import DEFINITIONS, QUERIES
from tests.comparing import assert_matches_sql

DEFINED_QUERIES = [name for name in QUERIES if name in DEFINITIONS]
UNSCALABLE_PLAN_PATTERN = re.compile(
    r"Cartesian|NestedLoopJoin|EvalPython|Window .*\n(.*Sort .*\n)?.*Exchange SinglePartition"
)


@pytest.mark.parametrize("name", DEFINED_QUERIES)
def test_query_matches_reference_sql_on_sample_data(spark, sample_dir, name):
    assert_matches_sql(
        QUERIES[name](spark, sample_dir), sample_dir, DEFINITIONS.sql(name)
    )


@pytest.mark.parametrize("name", DEFINED_QUERIES)
def test_query_matches_reference_sql_on_edge_cases_with_salted_joins(
    spark, awkward_dir, shuffled, capsys, name
):
    with overridden(spark, {"spark.sql.session.timeZone": "America/New_York"}):
        result = QUERIES[name](spark, awkward_dir)
        assert_matches_sql(result, awkward_dir, DEFINITIONS.sql(name))
    assert not result.isEmpty()
    result.explain()
    assert not UNSCALABLE_PLAN_PATTERN.search(capsys.readouterr().out)


def test_plan_check_detects_cross_join_and_unpartitioned_window(spark, capsys):
    for df in (
        spark.range(9).crossJoin(spark.range(9)),
        spark.range(9).selectExpr("sum(id) OVER (ORDER BY -id)"),
    ):
        df.explain()
        assert UNSCALABLE_PLAN_PATTERN.search(capsys.readouterr().out)
