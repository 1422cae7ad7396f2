"""Default as-of dates for the predefined queries. Jobs never read the system clock."""

from datetime import date, datetime, timezone

# The last day in the loaded extract, and the last day in the change feeds that follow it.
EXTRACT_DAY = date(2026, 5, 15)
NEXT_EXTRACT_DAY = date(2026, 5, 22)

# The nightly run after the extract. In São Paulo time, this is still the evening of EXTRACT_DAY.
NIGHTLY_RUN = datetime(2026, 5, 16, 1, tzinfo=timezone.utc)
