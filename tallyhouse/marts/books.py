"""The marts as non-materialized views over the detail tables, for ad hoc queries without a warehouse run."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.defaults import OPENING_DAY
from tallyhouse.marts.balances import (
    build_balance_intervals,
    balances_on_dates,
    opening_balances,
)
from tallyhouse.marts.trial_balance import (
    Versions,
    required_balance_dates,
    trial_balance,
)
from tallyhouse.marts.turnover import daily_sums, daily_turnover
from tallyhouse.periods import ONE_DAY, Period
from tallyhouse.schemas import (
    ACCOUNTS,
    BALANCES,
    CHART,
    CURRENCIES,
    POSTINGS,
    RATES,
    SNAPSHOTS,
    STAMPED_POSTINGS,
)
from tallyhouse.sources.warehouse import Extract, Warehouse


class Ledger:
    """A read-only ledger whose balances start from the ``opening_day`` snapshot."""

    def __init__(
        self, tables: Extract | Warehouse, opening_day: date = OPENING_DAY
    ) -> None:
        self.tables = tables
        self.opening_day = opening_day

    @classmethod
    def of_extract(
        cls, spark: SparkSession, data_dir: str, opening_day: date = OPENING_DAY
    ) -> Ledger:
        return cls(Extract(spark, data_dir), opening_day)

    @cached_property
    def postings(self) -> DataFrame:
        return self.tables.read(POSTINGS)

    @cached_property
    def stamped_postings(self) -> DataFrame:
        return self.tables.read(STAMPED_POSTINGS)

    @cached_property
    def snapshots(self) -> DataFrame:
        return self.tables.read(SNAPSHOTS)

    @cached_property
    def accounts(self) -> DataFrame:
        return self.tables.read(ACCOUNTS)

    @cached_property
    def currencies(self) -> DataFrame:
        return self.tables.read(CURRENCIES)

    @cached_property
    def rates(self) -> DataFrame:
        return self.tables.read(RATES)

    @cached_property
    def chart(self) -> DataFrame:
        return self.tables.read(CHART)

    @cached_property
    def opening(self) -> DataFrame:
        return opening_balances(
            self.snapshots, self.accounts, self.rates, self.opening_day
        )

    def through(self, last_day: date) -> Period:
        """Return the period from the day after the opening day to ``last_day``, inclusive."""
        return Period(self.opening_day + ONE_DAY, last_day)

    def turnover(self, period: Period | None = None) -> DataFrame:
        return daily_turnover(self.postings, self.accounts, self.rates, period)

    def steps(self, last_day: date, attributes: Sequence[str] = ()) -> DataFrame:
        """Return balance intervals in account currency and in roubles."""
        period = self.through(last_day)
        return build_balance_intervals(
            self.turnover(period), self.opening, self.accounts, period, attributes
        )

    def own_currency_steps(
        self, last_day: date, attributes: Sequence[str] = ()
    ) -> DataFrame:
        """Return balance intervals in account currency only, which avoids the exchange rate lookup."""
        daily_totals = daily_sums(self.postings)
        return build_balance_intervals(
            daily_totals,
            self.snapshots,
            self.accounts,
            self.through(last_day),
            attributes,
        )

    def own_currency_balances(self, day: date) -> DataFrame:
        """Return end-of-day balances in account currency for a date on or after the opening day."""
        if day == self.opening_day:
            return self.snapshots.filter(Period.day(day).contains("on_date"))
        return balances_on_dates(self.own_currency_steps(day), [day])

    def report_inputs(self, periods: Sequence[Period]) -> tuple[DataFrame, DataFrame]:
        """Return the turnover and balances required to report on the given periods."""
        if min(periods).eve < self.opening_day:
            raise ValueError(
                f"there are no balances of {min(periods).eve}: the ledger opens on {self.opening_day}"
            )
        full_period = self.through(Period.spanning(periods).last)
        # Filter explicitly: Spark would infer this for only one of the two consumers, preventing scan reuse.
        turnover = self.turnover(full_period).filter("account_rk IS NOT NULL")
        intervals = build_balance_intervals(
            turnover, self.opening, self.accounts, full_period
        )
        return turnover, balances_on_dates(
            intervals, required_balance_dates(periods)
        ).select(*BALANCES.columns).union(self.opening)

    def report(
        self, report_dates: Sequence[date], version_policy: Versions = Versions.ALL
    ) -> DataFrame:
        periods = [Period.reported_on(day) for day in report_dates]
        return trial_balance(
            *self.report_inputs(periods),
            self.accounts,
            self.chart,
            periods,
            version_policy,
        )
