"""Default dates for the built-in jobs. Each job also accepts its dates as arguments."""

from datetime import UTC, date, datetime

from adtally.days import DayRange

# The campaign period being reported. The account roster is checked against this range.
REPORTING_PERIOD = DayRange(date(2024, 2, 1), date(2024, 3, 31))

# Cutoff time of the first accounting close, and the days that were reopened afterwards.
FIRST_CLOSE = datetime(2024, 3, 25, tzinfo=UTC)
REOPENED_DAYS = DayRange(date(2024, 3, 14), date(2024, 3, 31))

# The last month of the reporting period, whose retention subtotals are repaired on request.
CLOSING_MONTH = DayRange(date(2024, 3, 1), date(2024, 3, 31))

# The time at which the event reports were first written.
FIRST_EVENT_REPORTS = datetime(2024, 3, 4, tzinfo=UTC)

# Deliveries in this [start, end) interval arrived late, after all the others.
DELAYED_WEEK = (datetime(2024, 3, 18, tzinfo=UTC), FIRST_CLOSE)
