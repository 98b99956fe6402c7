"""The default reporting period for jobs.

Jobs never read the system clock to decide what to report, so reports are reproducible. The CLI overrides the
default with the current time, unless it is given an explicit one.
"""

from datetime import datetime

AS_OF = datetime(2026, 4, 13)
FIRST_MONTH = "202401"
LAST_MONTH = f"{AS_OF:%Y%m}"
WEATHER_YEARS = (2024, 2025, 2026)
