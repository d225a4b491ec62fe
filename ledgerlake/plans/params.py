"""Default parameters of the jobs when run against a stored ledger folder."""

import datetime as dt

DEFAULT_START = dt.datetime(2026, 10, 5, 14, 0, 0)
DEFAULT_END = dt.datetime(2026, 10, 20, 14, 0, 0)
DEFAULT_TODAY = dt.date(2026, 11, 10)
DEFAULT_YEAR_END = dt.date(2027, 1, 1)
DEFAULT_USER = 1
DEFAULT_TOP_K = 100
KEEP_DAYS = 14
SPARE_DAYS = 3
