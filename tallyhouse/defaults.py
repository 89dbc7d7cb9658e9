"""Default dates for the predefined queries."""

from datetime import date

from tallyhouse.periods import Period

MONTH = Period.month(2018, 1)
MID_MONTH = date(2018, 1, 15)
QUARTER = Period(date(2018, 1, 1), date(2018, 3, 31))

# Dates of the ledger's opening balance snapshot and of the first trial balance.
OPENING_DAY = date(2017, 12, 31)
REPORT_DATE = date(2018, 2, 1)

MONTHLY_REPORT_DATES = (date(2018, 2, 1), date(2018, 3, 1), date(2018, 4, 1))
INTERIM_REPORT_DATE = date(2018, 2, 15)

# Training period for the activity forecast. The last two weeks of the quarter are held out for evaluation.
FORECAST_TRAINING = Period(date(2018, 1, 1), date(2018, 3, 17))
