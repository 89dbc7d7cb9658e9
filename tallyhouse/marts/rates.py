"""Rouble exchange rate lookups by currency and date."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date
from enum import Enum

from pyspark.sql import DataFrame
from pyspark.sql.functions import explode, lit, max_by

from tallyhouse.operators.lookup import KeySample, lookup
from tallyhouse.operators.versions import build_effective_spans, join_point_in_time
from tallyhouse.schemas import RATE, RATE_HISTORY


class RateMatch(Enum):
    """Whether a rate applies only on its start date (as in the marts) or throughout its validity interval."""

    START_DATE = "start-date"
    INTERVAL = "interval"


def with_rate(
    df: DataFrame,
    rates: DataFrame,
    match: RateMatch = RateMatch.START_DATE,
    currency: str = "currency_rk",
    day: str = "on_date",
    keys_from: KeySample | None = None,
) -> DataFrame:
    """Add the ``rate`` for each row's currency and date, defaulting to 1 where ``rate_found`` is false."""
    if match is RateMatch.INTERVAL:
        spans = build_effective_spans(rates, RATE_HISTORY, ["reduced_cource"])
        joined = join_point_in_time(df, spans, currency, day, keys_from=keys_from)
    else:
        rate_lookup = rates.selectExpr(
            f"currency_rk AS {currency}", f"data_actual_date AS {day}", "reduced_cource"
        )
        joined = lookup(df, rate_lookup, [currency, day], keys_from=keys_from)
    return joined.selectExpr(
        "* EXCEPT (reduced_cource)",
        f"coalesce(reduced_cource, CAST(1 AS {RATE})) AS rate",
        "reduced_cource IS NOT NULL AS rate_found",
    )


def last_quoted_rates(rates: DataFrame, days: Sequence[date]) -> DataFrame:
    """Return the latest ``rate`` per ``currency_rk`` as of each ``on_date`` in ``days``, even if it has expired."""
    return (
        rates.filter("reduced_cource IS NOT NULL")
        .withColumn("on_date", explode(lit(list(days)).cast("array<date>")))
        .filter("data_actual_date <= on_date")
        .groupBy("on_date", "currency_rk")
        .agg(max_by("reduced_cource", "data_actual_date").alias("rate"))
    )
