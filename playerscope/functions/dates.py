"""Day counts relative to the analysis date."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# The season is analysed as of this day.
AS_OF = dt.date(2022, 8, 30)
# The last day of the season that follows.
FALL_AS_OF = dt.date(2022, 11, 30)
# Seniority counts a year as 360 days; revenue annualises with 365.
TENURE_YEAR_DAYS = 360
REVENUE_YEAR_DAYS = 365


def days_until(as_of: dt.date, col: Column | str) -> Column:
    """Whole days from a date column to ``as_of`` (negative when later)."""
    c = F.col(col) if isinstance(col, str) else col
    return F.datediff(F.lit(as_of), c.cast("date")).cast("int")


def recency_days(last_date: Column | str, as_of: dt.date = AS_OF) -> Column:
    return days_until(as_of, last_date)


def tenure_days(registered: Column | str, as_of: dt.date = AS_OF) -> Column:
    return days_until(as_of, registered)


def tenure_years(days: Column | str, year_days: int = TENURE_YEAR_DAYS) -> Column:
    c = F.col(days) if isinstance(days, str) else days
    return c.cast("double") / F.lit(float(year_days))
