"""Business date ranges."""

from __future__ import annotations

import calendar
from collections.abc import Iterable
from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import expr

ONE_DAY = timedelta(days=1)


@dataclass(frozen=True, order=True)
class Period:
    """An inclusive date range from ``first`` to ``last``."""

    first: date
    last: date

    def __post_init__(self) -> None:
        if self.last < self.first:
            raise ValueError(
                f"period ends on {self.last}, before it starts on {self.first}"
            )

    @classmethod
    def day(cls, day: date) -> Period:
        return cls(day, day)

    @classmethod
    def month(cls, year: int, month: int) -> Period:
        return cls(
            date(year, month, 1), date(year, month, calendar.monthrange(year, month)[1])
        )

    @classmethod
    def reported_on(cls, report_date: date) -> Period:
        """Return the trial balance period, from the start of the previous month to the day before ``report_date``.

        The first of a month gives the whole previous month. A later day gives a longer, interim period.
        """
        return cls(
            (report_date.replace(day=1) - ONE_DAY).replace(day=1), report_date - ONE_DAY
        )

    @classmethod
    def spanning(cls, periods: Iterable[Period]) -> Period:
        periods = list(periods)
        return cls(
            min(period.first for period in periods),
            max(period.last for period in periods),
        )

    @property
    def eve(self) -> date:
        """The day before the period starts, whose closing balances are the period's opening balances."""
        return self.first - ONE_DAY

    def __len__(self) -> int:
        return (self.last - self.first).days + 1

    def days(self) -> list[date]:
        return [self.first + timedelta(days=offset) for offset in range(len(self))]

    def month_ends(self) -> list[date]:
        return [day for day in self.days() if (day + ONE_DAY).day == 1]

    def split(self, max_days: int) -> list[Period]:
        """Split this period into consecutive periods of at most ``max_days`` days."""
        max_offset = timedelta(days=max_days - 1)
        return [
            Period(first, min(first + max_offset, self.last))
            for first in self.days()[::max_days]
        ]

    def contains(self, date_col: str) -> Column:
        return expr(f"{date_col} BETWEEN DATE'{self.first}' AND DATE'{self.last}'")
