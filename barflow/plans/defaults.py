"""Default reporting dates for the built-in queries."""

import datetime as dt

AS_OF = dt.date(2025, 1, 1)

# The reporting year and its train/test split date.
REVIEW_YEAR = 2024
YEAR_START = dt.date(REVIEW_YEAR, 1, 1)
MID_YEAR = dt.date(REVIEW_YEAR, 7, 1)

# Incremental jobs run an initial load of data received before this date, then process the rest.
FIRST_LOAD_END = dt.date(REVIEW_YEAR, 12, 1)
BACKFILL_START = dt.date(REVIEW_YEAR, 11, 1)

# The model lifecycle starts in the last quarter, which leaves enough time for several trials.
LIFECYCLE_START = dt.date(REVIEW_YEAR, 10, 1)
