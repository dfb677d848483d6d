"""Default reporting parameters of the jobs.

The history window covers the stored price history; ``AS_OF`` stands in for
"today" in the forecast and daily-load jobs, since no job reads the clock.
"""

from datetime import date

HISTORY_START = date(2022, 1, 1)
HISTORY_END = date(2026, 1, 1)
AS_OF = date(2025, 12, 31)
BACKFILL_START = date(2025, 12, 18)
BACKFILL_END = date(2025, 12, 31)
