"""Calendar helpers over DateType columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def parse_trending_date(text: str | Column) -> Column:
    """Parse two-digit-year ``yy.dd.MM`` text; malformed text fails the job."""
    c = F.col(text) if isinstance(text, str) else text
    return F.to_date(c, "yy.dd.MM")


def weekday_sunday0(date: Column) -> Column:
    """Weekday number, Sunday 0 to Saturday 6."""
    return F.dayofweek(date) - 1


def iso_week_start(date: Column) -> Column:
    """Monday that starts the ISO week of ``date``."""
    return F.to_date(F.date_trunc("week", date))


def iso_year(date: Column) -> Column:
    """ISO 8601 week-numbering year: the year of the week's Thursday."""
    return F.year(F.date_add(iso_week_start(date), 3))


def iso_week(date: Column) -> Column:
    return F.weekofyear(date)
