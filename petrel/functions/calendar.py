"""Integer calendar days written as YYYYMMDD."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def yyyymmdd_to_date(day: Column) -> Column:
    """The DATE an integer ``YYYYMMDD`` names, or NULL when it is no real day."""
    text = day.cast("string")
    return F.when(day.between(10000101, 99991231),
                  F.try_to_date(text, "yyyyMMdd"))


def is_calendar_day(day: Column) -> Column:
    """True when an integer ``YYYYMMDD`` is a real calendar day."""
    return yyyymmdd_to_date(day).isNotNull()


def file_day(file_name: Column) -> Column:
    """The DATE in a daily file name such as ``events_20260302.csv.gz``."""
    digits = F.regexp_extract(file_name, r"(?:^|/)events_([0-9]{8})\.csv(?:\.gz)?$", 1)
    return F.when(digits != "", F.try_to_date(digits, "yyyyMMdd"))


def date_to_yyyymmdd(day: Column) -> Column:
    return F.date_format(day, "yyyyMMdd").cast("int")
