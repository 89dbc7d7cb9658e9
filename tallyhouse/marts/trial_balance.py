"""The trial balance (Form 101): opening balance, turnover and closing balance per ledger account.

Functions that accept multiple periods compute them all in a single pass over the marts.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date
from enum import Enum

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, expr, max_by, substring

from tallyhouse.functions.accounts import (
    FIRST_ORDER_DIGITS,
    chart_key,
    currency_class,
    ledger_account,
)
from tallyhouse.functions.money import total
from tallyhouse.operators.lookup import lookup
from tallyhouse.operators.versions import versions_valid_during
from tallyhouse.periods import Period
from tallyhouse.schemas import (
    ACCOUNT_HISTORY,
    AMOUNT,
    REPORT,
    REPORT_FIGURES,
    REPORT_LINE,
    REPORT_PERIOD,
)

_ACCOUNT_IN_PERIOD = [*REPORT_PERIOD, "account_rk"]


class Versions(Enum):
    """Which of an account's versions in a period are included in the report.

    The report uses ``ALL``, where each version contributes the account's full figures, so an account
    with two versions in the period is counted twice. ``LATEST`` counts every account once.
    """

    ALL = "all"
    LATEST = "latest"


def required_balance_dates(periods: Sequence[Period]) -> list[date]:
    """Return the opening and closing balance dates required to report on the given periods."""
    return sorted({day for period in periods for day in (period.eve, period.last)})


def in_periods(periods: Sequence[Period]) -> Column:
    """Build a predicate matching report rows in any of the periods. Rows with a null date never match."""
    predicates = (
        f"from_date <=> DATE'{period.first}' AND to_date <=> DATE'{period.last}'"
        for period in periods
    )
    return expr(" OR ".join(predicates))


def classify_account_versions(
    accounts: DataFrame,
    periods: Sequence[Period],
    version_policy: Versions = Versions.ALL,
) -> DataFrame:
    """Return each period's account versions with ``ledger_account``, ``characteristic`` and ``currency_class``."""
    period_versions = _cross_join_periods(
        versions_valid_during(accounts, ACCOUNT_HISTORY, Period.spanning(periods)),
        periods,
    ).filter("data_actual_date <= to_date AND data_actual_end_date >= from_date")
    if version_policy is Versions.LATEST:
        recency_expr = f"row_number() OVER (PARTITION BY {', '.join(_ACCOUNT_IN_PERIOD)} ORDER BY data_actual_date DESC)"
        period_versions = period_versions.selectExpr(
            "*", f"{recency_expr} AS recency"
        ).filter("recency = 1")
    return period_versions.select(
        *_ACCOUNT_IN_PERIOD,
        "data_actual_date",
        ledger_account().alias("ledger_account"),
        col("char_type").alias("characteristic"),
        currency_class().alias("currency_class"),
    )


def with_chart(
    df: DataFrame,
    chart: DataFrame,
    periods: Sequence[Period],
    attributes: Sequence[str],
) -> DataFrame:
    """Add chart of accounts attributes for each row's ``ledger_account`` as of its ``from_date``."""
    effective_chart = (
        _cross_join_periods(chart, periods)
        .filter(
            "start_date <= from_date AND (end_date IS NULL OR end_date >= from_date)"
        )
        .groupBy("from_date", col("ledger_account").alias("chart_key"))
        .agg(*(max_by(name, "start_date").alias(name) for name in attributes))
    )
    keyed = df.withColumn("chart_key", chart_key(col("ledger_account")))
    return lookup(keyed, effective_chart, ["from_date", "chart_key"]).drop("chart_key")


def account_figures(
    turnover: DataFrame, balances: DataFrame, periods: Sequence[Period]
) -> DataFrame:
    """Compute opening and closing balances and debit and credit turnover in roubles, per period and account.

    A figure is null if the marts have no value for it.
    """
    turnover_figures = (
        _cross_join_periods(
            turnover.filter(Period.spanning(periods).contains("on_date")), periods
        )
        .filter("on_date BETWEEN from_date AND to_date")
        .selectExpr(
            *_ACCOUNT_IN_PERIOD,
            "debet_amount_rub AS turn_deb",
            "credit_amount_rub AS turn_cre",
        )
    )
    balance_figures = (
        _cross_join_periods(
            balances.filter(col("on_date").isin(required_balance_dates(periods))),
            periods,
        )
        .filter("on_date IN (from_date - 1, to_date)")
        .selectExpr(
            *_ACCOUNT_IN_PERIOD,
            "IF(on_date < from_date, balance_out_rub, NULL) AS balance_in",
            "IF(on_date = to_date, balance_out_rub, NULL) AS balance_out",
        )
    )
    return (
        turnover_figures.unionByName(balance_figures, allowMissingColumns=True)
        .groupBy(*_ACCOUNT_IN_PERIOD)
        .agg(
            *(
                expr(f"CAST(sum({figure}) AS {AMOUNT}) AS {figure}")
                for figure in REPORT_FIGURES
            )
        )
    )


def trial_balance(
    turnover: DataFrame,
    balances: DataFrame,
    accounts: DataFrame,
    chart: DataFrame,
    periods: Sequence[Period],
    version_policy: Versions = Versions.ALL,
) -> DataFrame:
    """Build the report table, with one row per period, ledger account and account type.

    A ``_rub`` or ``_val`` column is null when all of the row's accounts are in that currency class and none
    has a value. ``_total`` columns are never null.
    """
    aggregations = []
    for figure in REPORT_FIGURES:
        for class_code in ("rub", "val"):
            amount_expr = f"IF(currency_class = '{class_code}', {figure}, 0)"
            aggregations.append(
                expr(f"CAST(sum({amount_expr}) AS {AMOUNT}) AS {figure}_{class_code}")
            )
        aggregations.append(total(figure, AMOUNT).alias(f"{figure}_total"))
    report_lines = (
        classify_account_versions(accounts, periods, version_policy)
        .join(account_figures(turnover, balances, periods), _ACCOUNT_IN_PERIOD, "left")
        .groupBy(*REPORT_LINE)
        .agg(*aggregations)
    )
    return with_chart(report_lines, chart, periods, ["chapter"]).selectExpr(
        *REPORT.columns
    )


def drilldown(
    turnover: DataFrame,
    balances: DataFrame,
    accounts: DataFrame,
    chart: DataFrame,
    period: Period,
) -> DataFrame:
    """Return a report's account versions, each with its figures and the account's version count (``versions``)."""
    classified_versions = with_chart(
        classify_account_versions(accounts, [period]), chart, [period], ["chapter"]
    )
    return classified_versions.join(
        account_figures(turnover, balances, [period]), _ACCOUNT_IN_PERIOD, "left"
    ).selectExpr(
        "account_rk",
        "data_actual_date",
        "chapter",
        "ledger_account",
        "characteristic",
        "currency_class",
        *REPORT_FIGURES,
        f"count(*) OVER (PARTITION BY {', '.join(_ACCOUNT_IN_PERIOD)}) AS versions",
    )


def hierarchy_rollup(report: DataFrame, chart: DataFrame, period: Period) -> DataFrame:
    """Roll up a period's totals by account type at each ``level``: first-order account, section, chapter and total."""
    report_with_hierarchy = with_chart(
        report, chart, [period], ["section_number"]
    ).withColumn("first_order", substring("ledger_account", 1, FIRST_ORDER_DIGITS))
    group_columns = ["characteristic", "chapter", "section_number", "first_order"]
    level_expr = """CASE WHEN grouping(chapter) = 1 THEN 'total'
                    WHEN grouping(section_number) = 1 THEN 'chapter'
                    WHEN grouping(first_order) = 1 THEN 'section'
                    ELSE 'first_order' END"""
    return (
        report_with_hierarchy.groupingSets(
            [group_columns[:depth] for depth in range(1, len(group_columns) + 1)],
            *group_columns,
        )
        .agg(
            expr(level_expr).alias("level"),
            count("*").alias("report_rows"),
            *(
                total(f"{figure}_total").alias(f"{figure}_total")
                for figure in REPORT_FIGURES
            ),
        )
        .selectExpr("level", "* EXCEPT (level)")
    )


def _cross_join_periods(df: DataFrame, periods: Sequence[Period]) -> DataFrame:
    """Replicate each row once per distinct period, adding the period's ``from_date`` and ``to_date``."""
    period_structs = (
        f"struct(DATE'{period.first}' AS from_date, DATE'{period.last}' AS to_date)"
        for period in sorted(set(periods))
    )
    return df.selectExpr("*", f"inline(array({', '.join(period_structs)}))")
