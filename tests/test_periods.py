from __future__ import annotations

from datetime import date

import pytest

from tallyhouse.periods import Period


@pytest.mark.parametrize(
    ("report_date", "first", "last"),
    [
        ("2018-02-01", "2018-01-01", "2018-01-31"),
        ("2018-01-01", "2017-12-01", "2017-12-31"),
        ("2020-03-01", "2020-02-01", "2020-02-29"),
        ("2018-02-15", "2018-01-01", "2018-02-14"),
    ],
)
def test_reporting_period_spans_previous_month_start_to_day_before_report_date(
    report_date, first, last
):
    assert Period.reported_on(date.fromisoformat(report_date)) == Period(
        *map(date.fromisoformat, (first, last))
    )


@pytest.mark.parametrize("max_days", [1, 10, 31, 100])
def test_split_covers_each_day_exactly_once(max_days):
    month = Period.month(2018, 1)
    parts = month.split(max_days)
    assert [day for part in parts for day in part.days()] == month.days()
    assert max(map(len, parts)) <= max_days


def test_period_rejects_end_before_start():
    with pytest.raises(ValueError, match="before it starts"):
        Period(date(2018, 1, 2), date(2018, 1, 1))
