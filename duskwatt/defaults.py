"""Default reporting dates for queries over a data folder.

A data folder is a snapshot, so these are fixed to keep its reports reproducible. Warehouse jobs use the
current time instead.
"""

from datetime import datetime, timezone

RUN_AT = datetime(2025, 3, 1, 6, 0, tzinfo=timezone.utc)
NEXT_RUN_AT = datetime(2025, 4, 1, 6, 0, tzinfo=timezone.utc)
AS_OF = RUN_AT.date()
REPORT_MONTH = RUN_AT.month
LAST_FULL_YEAR = RUN_AT.year - 1
