"""Date parsing for the two text formats the data arrives in."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Workbook dates: year/month/day with one- or two-digit month and day.
SHIPMENT_DATE_FORMAT = "yyyy/M/d"
# Stored history and rate dates: strict ISO calendar dates.
ISO_DATE_FORMAT = "yyyy-MM-dd"


def parse_shipment_date(col: Column | str) -> Column:
    """Parse workbook date text such as ``2024/7/3``; null stays null."""
    c = F.col(col) if isinstance(col, str) else col
    return F.try_to_date(c.cast("string"), SHIPMENT_DATE_FORMAT)


def is_unreadable_date(col: Column | str) -> Column:
    """True for workbook text that is there but names no calendar date."""
    c = F.col(col) if isinstance(col, str) else col
    return c.isNotNull() & parse_shipment_date(c).isNull()


def parse_iso_date(col: Column | str) -> Column:
    """Parse ISO date text; values that are no calendar date (``2025-02-30``, ``n/a``) give null.

    Columns that are already dates pass through unchanged.
    """
    c = F.col(col) if isinstance(col, str) else col
    return F.try_to_date(c.cast("string"), ISO_DATE_FORMAT)


def months_before(date: Column, months: int) -> Column:
    """``date`` minus ``months`` calendar months, the day clamped to the month's end."""
    return F.add_months(date, -months)
