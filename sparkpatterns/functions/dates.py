"""Calendar helpers that keep date filters on the raw column, so they reach the Parquet scan."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def month_label(day: Column) -> Column:
    """``yyyy-MM`` label of a date column."""
    return F.date_format(day, "yyyy-MM")


def year_bounds(year: int) -> tuple[dt.date, dt.date]:
    """First and last day of a calendar year."""
    return dt.date(year, 1, 1), dt.date(year, 12, 31)


def in_year(day: Column, year: int) -> Column:
    """``day`` lies in calendar ``year``, written as a range so that it is pushed down."""
    start, end = year_bounds(year)
    return (day >= F.lit(start)) & (day <= F.lit(end))


def as_date(value: str | dt.date) -> dt.date:
    """Accept ISO strings or dates for date parameters."""
    return value if isinstance(value, dt.date) else dt.date.fromisoformat(value)
