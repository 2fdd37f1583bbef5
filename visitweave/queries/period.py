"""Date range of the dataset and the cutoff dates used by queries."""

from datetime import date, datetime

FIRST_DAY = date(2021, 1, 1)
LAST_DAY = date(2024, 12, 31)

# Models train on data before the last year or quarter, then score that holdout period.
LAST_YEAR_START = date(2024, 1, 1)
LAST_QUARTER_START = date(2024, 10, 1)
LAST_MONTH_START = date(2024, 12, 1)

# Timestamp of the last publication, when corrections were still arriving.
LAST_PUBLICATION = datetime(2025, 2, 15)
