"""Calendar helpers over ``DateType`` columns."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def month_start(day: Column) -> Column:
    """First day of the month, still a date (``date_trunc`` would give a timestamp)."""
    return F.trunc(day, "month")


def month_label(day: Column) -> Column:
    """``YYYY-MM`` label of the month (``MM`` is the month, ``mm`` would be minutes)."""
    return F.date_format(day, "yyyy-MM")


def as_date_column(as_of: dt.date | str | Column | None) -> Column:
    """The reporting day as a column; ``None`` means today, evaluated per query."""
    if as_of is None:
        return F.current_date()
    if isinstance(as_of, Column):
        return as_of
    if isinstance(as_of, str):
        as_of = dt.date.fromisoformat(as_of)
    return F.lit(as_of)


def days_between(end: Column, start: Column) -> Column:
    """Signed whole days from ``start`` to ``end``; null in, null out."""
    return F.datediff(end, start)
