"""Default dates for jobs: history through 2014, forecasts from 2015 onwards."""

from datetime import date

# Default chart period: the first 150 days of 2014. The end is exclusive.
SEASON_START = date(2014, 1, 1)
SEASON_END = date(2014, 5, 31)

# Exclusive end of the delivery history.
HISTORY_END = date(2015, 1, 1)

# The first forecast origin with a full year of history, and the last with a fully observed 150-day horizon.
FIRST_ORIGIN = date(2012, 1, 1)
LAST_COMPLETE_ORIGIN = date(2014, 8, 1)

# Start dates of the validation periods used to compare models.
VALIDATION_ORIGINS = (date(2014, 1, 1), date(2014, 7, 1))
