"""Default dates for jobs.

These are fixed rather than read from the system clock so that results are reproducible.
The CLI passes today's date instead.
"""

from datetime import date

AS_OF = date(2025, 12, 31)
RETENTION_YEARS = 3

# Customer forecast cutoff: one quarter before AS_OF, so forecasts can be compared with actuals.
FORECAST_AS_OF = date(2025, 9, 30)
