"""Data quality checks for the versioned dimensions, to run before building marts on them."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, explode, expr, when

from tallyhouse.functions.accounts import (
    ACCOUNT_NUMBER_DIGITS,
    balance_sign,
    chart_key,
    is_digits,
    is_rouble,
    ledger_account,
)
from tallyhouse.operators.lookup import lookup
from tallyhouse.operators.versions import END_OF_TIME, latest_versions
from tallyhouse.schemas import CHART_HISTORY, CURRENCY_HISTORY, History


def find_interval_issues(
    dimensions: Mapping[str, tuple[DataFrame, History]],
) -> DataFrame:
    """Find dimension versions whose validity intervals are ``inverted``, ``overlap`` earlier ones or follow a ``gap``.

    ``from_date`` and ``to_date`` give the affected date range; a null ``to_date`` means it is open-ended.
    """
    version_dfs = (
        df.selectExpr(
            f"'{name}' AS dimension",
            f"{history.record} AS record_key",
            f"{history.start} AS version_start",
            f"coalesce({history.end}, {END_OF_TIME}) AS ends",
        )
        for name, (df, history) in dimensions.items()
    )
    max_previous_end_sql = """max(IF(ends < version_start, NULL, ends)) OVER (
        PARTITION BY dimension, record_key ORDER BY version_start ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"""
    issue_sql = """CASE WHEN ends < version_start THEN 'inverted'
                    WHEN version_start <= reach THEN 'overlap'
                    WHEN version_start > reach + 1 THEN 'gap' END"""
    return (
        reduce(DataFrame.union, version_dfs)
        .selectExpr("*", f"{max_previous_end_sql} AS reach")
        .selectExpr("*", f"{issue_sql} AS issue")
        .filter("issue IS NOT NULL")
        .selectExpr(
            "dimension",
            "record_key",
            "version_start",
            "issue",
            "IF(issue = 'gap', reach + 1, version_start) AS from_date",
            f"""CASE issue WHEN 'inverted' THEN ends
                           WHEN 'gap' THEN version_start - 1
                           ELSE nullif(least(ends, reach), {END_OF_TIME}) END AS to_date""",
        )
    )


def find_account_issues(
    accounts: DataFrame, chart: DataFrame, currencies: DataFrame
) -> DataFrame:
    """Validate account formats and consistency with the latest chart of accounts and currency rows.

    Returns one row per account version and ``issue``.
    """
    latest_chart = latest_versions(chart, CHART_HISTORY, ["characteristic"]).selectExpr(
        "ledger_account AS chart_key", "characteristic", "true AS in_chart"
    )
    latest_currencies = latest_versions(
        currencies, CURRENCY_HISTORY, ["currency_code"]
    ).selectExpr("currency_rk", "currency_code AS known_code", "true AS in_dictionary")
    with_chart = lookup(
        accounts.withColumn("chart_key", chart_key(ledger_account())),
        latest_chart,
        ["chart_key"],
    )
    issue_conditions = {
        "bad_number": ~is_digits(col("account_number"), ACCOUNT_NUMBER_DIGITS),
        "bad_type": balance_sign() == 0,
        "no_chart_row": expr("in_chart IS NULL"),
        "no_currency_row": expr("in_dictionary IS NULL"),
        "type_mismatch": (balance_sign() != 0) & expr("char_type <> characteristic"),
        "code_mismatch": expr("currency_code <> known_code")
        & ~(is_rouble() & is_rouble("known_code")),
    }
    issue_column = explode(
        array(*(when(condition, name) for name, condition in issue_conditions.items()))
    )
    return (
        lookup(with_chart, latest_currencies, ["currency_rk"], keys_from=accounts)
        .select("account_rk", "data_actual_date", issue_column.alias("issue"))
        .filter("issue IS NOT NULL")
    )
