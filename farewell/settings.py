"""Default job dates and schedules. Every job accepts these as arguments; all timestamps are UTC."""

from datetime import date, datetime

# The stored profile covers activity up to this time; an incremental batch covers activity after it.
SINCE = datetime(2024, 11, 18, 18, 30)
# Cancellations count only for bookings created after this time.
CANCELLATIONS_SINCE = datetime(2024, 12, 1, 18, 30)
# Reference time for tenure, retention and survival metrics.
AS_OF = datetime(2025, 2, 24, 18, 30)
# Riders are scored if they registered or searched after this time.
ACTIVE_SINCE = datetime(2024, 11, 18, 6, 55)
# Training features use data before this time; labels use data after it.
LABEL_CUTOFF = datetime(2025, 1, 22, 18, 30)
# The source tables contain the full history of riders who registered at or after this time.
HISTORY_START = datetime(2024, 10, 19, 18, 30)

# Run times of the scheduled reports: one in the afternoon IST, one just after midnight IST.
DAY_CLOCK = datetime(2024, 12, 4, 10, 15)
NIGHT_CLOCK = datetime(2024, 12, 4, 19, 0)

# Local date bounds for the backfills and the date-range report.
BACKFILL_FIRST_DATE = date(2024, 11, 19)
PROFILE_BACKFILL_LAST_DATE = date(2024, 11, 25)
SEARCH_BACKFILL_LAST_DATE = date(2025, 2, 21)
REPORT_FIRST_DATE = date(2024, 12, 1)
REPORT_LAST_DATE = date(2024, 12, 3)

# Runs that refresh the stored profile up to AS_OF: a backfill, one day's scheduled runs, and a long catch-up.
REFRESH_SCHEDULE = (
    {
        "mode": "date_range",
        "first_date": BACKFILL_FIRST_DATE,
        "last_date": date(2024, 12, 1),
    },
    {"mode": "yesterday", "clock": DAY_CLOCK},
    {"mode": "hour", "clock": DAY_CLOCK},
    {"mode": "hour", "zone": "CDT", "clock": DAY_CLOCK},
    {"mode": "daily_backfill", "clock": DAY_CLOCK},
    {"mode": "daily_backfill", "clock": datetime(2025, 2, 24, 19, 0)},
)
