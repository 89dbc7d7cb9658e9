"""Forecast daily posting leg counts per ledger account to help detect incomplete feeds.

A forecast is the ledger account's recent level times a bank-wide seasonal factor for the day type. The
factors are fitted on one total per training day; the levels take one more aggregation of the daily counts.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Mapping
from datetime import date, timedelta
from statistics import median

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, datediff, get, lit

from tallyhouse.marts.accounts import with_ledger_account
from tallyhouse.marts.turnover import explode_legs
from tallyhouse.operators.lookup import lookup
from tallyhouse.operators.versions import latest_versions
from tallyhouse.periods import ONE_DAY, Period
from tallyhouse.schemas import ACCOUNT_HISTORY
from tallyhouse.scratch import materialize

HALF_LIFE_DAYS = 14
# A day whose bank-wide total differs from its day type's median by more than this factor is an outlier
# (a holiday, missing feed or one-off event) and is excluded from level estimation.
ABNORMAL_RATIO = 3

_FRIDAY = 4
_MONTH_END_DAY_TYPE = 7


def forecast_activity(
    postings: DataFrame, accounts: DataFrame, training: Period, horizon_days: int = 14
) -> DataFrame:
    """Return forecast, flat baseline and actual leg counts per ledger account and day after ``training``."""
    horizon = Period(
        training.last + ONE_DAY, training.last + timedelta(days=horizon_days)
    )
    ledger_accounts = latest_versions(
        with_ledger_account(accounts), ACCOUNT_HISTORY, ["ledger_account"]
    )
    period_postings = postings.filter(
        Period.spanning([training, horizon]).contains("oper_date")
    )
    # Pre-aggregate to one row per account and day so the join has no hot keys.
    account_counts = (
        explode_legs(period_postings).groupBy("account_rk", "oper_date").count()
    )
    ledger_counts = materialize(
        lookup(
            account_counts, ledger_accounts, ["account_rk"], how="inner", skewed=False
        )
        .groupBy("ledger_account", "oper_date")
        .agg(F.sum("count").alias("legs"))
    )

    daily_totals = dict(
        ledger_counts.filter(training.contains("oper_date"))
        .groupBy("oper_date")
        .sum("legs")
        .collect()
    )
    median_totals = _median_totals_by_day_type(daily_totals, training)
    weights = _compute_day_weights(daily_totals, median_totals, training)
    exposure = (
        sum(
            weight * median_totals[_get_day_type(day)]
            for day, weight in weights.items()
        )
        or 1.0
    )

    day_weight = get(
        lit(list(weights.values())), datediff("oper_date", lit(training.first))
    )
    levels = (
        ledger_counts.filter(training.contains("oper_date"))
        .groupBy("ledger_account")
        .agg(
            (F.sum("legs") / len(training)).alias("baseline_legs"),
            (F.sum(col("legs") * day_weight) / exposure).alias("share"),
        )
    )
    stack_args = ", ".join(
        f"DATE'{day}', {float(median_totals[_get_day_type(day)])}D"
        for day in horizon.days()
    )
    return (
        levels.selectExpr(
            "*", f"stack({len(horizon)}, {stack_args}) AS (oper_date, usual_total)"
        )
        .join(ledger_counts, ["ledger_account", "oper_date"], "left")
        .selectExpr(
            "ledger_account",
            "oper_date AS on_date",
            "coalesce(legs, 0) AS actual_legs",
            "baseline_legs",
            "share * usual_total AS forecast_legs",
        )
    )


def _get_day_type(day: date) -> int:
    """Return the weekday index, or ``_MONTH_END_DAY_TYPE`` for the last working day of the month."""
    next_working_day = day + timedelta(days=3 if day.weekday() == _FRIDAY else 1)
    return (
        _MONTH_END_DAY_TYPE
        if day.weekday() <= _FRIDAY and next_working_day.month != day.month
        else day.weekday()
    )


def _median_totals_by_day_type(
    daily_totals: Mapping[date, int], training: Period
) -> Mapping[int, float]:
    """Return the median bank-wide total per day type. Unseen day types fall back to the overall median."""
    totals_by_type = defaultdict(list)
    for day in training.days():
        totals_by_type[_get_day_type(day)].append(daily_totals.get(day, 0))
    overall_median = median(daily_totals.get(day, 0) for day in training.days())
    return defaultdict(
        lambda: overall_median,
        {day_type: median(values) for day_type, values in totals_by_type.items()},
    )


def _compute_day_weights(
    daily_totals: Mapping[date, int],
    median_totals: Mapping[int, float],
    training: Period,
) -> dict[date, float]:
    weights = {}
    for day in training.days():
        expected = median_totals[_get_day_type(day)]
        is_normal = (
            expected / ABNORMAL_RATIO
            <= daily_totals.get(day, 0)
            <= expected * ABNORMAL_RATIO
        )
        weights[day] = (
            0.5 ** ((training.last - day).days / HALF_LIFE_DAYS) if is_normal else 0.0
        )
    return weights
