"""Column functions for text fields: slicing, lenient casts, timestamps, trimming."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

# A plain decimal number: optional sign, digits, optional fraction.
DECIMAL_NUMBER = r"^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)$"

# Leading "d/M/yyyy H:m:s" of a fixed-width timestamp field, after optional spaces.
DAY_FIRST_TIMESTAMP = r"^ *([0-9]+/[0-9]+/[0-9]+ [0-9]+:[0-9]+:[0-9]+)"

INTEGER_TYPES = {"byte", "short", "integer", "int", "long", "bigint", "tinyint", "smallint"}
FRACTIONAL_TYPES = {"float", "double"}


def fixed_slice(line: Column, start: int, width: int) -> Column:
    """Characters ``start``..``start+width-1`` (1-based); empty past the end of the line."""
    return F.substring(line, start, width)


def is_decimal_number(text: Column) -> Column:
    return text.rlike(DECIMAL_NUMBER)


def lenient_cast(text: Column, type_name: str) -> Column:
    """Cast text to ``type_name``; malformed input becomes NULL instead of failing.

    Numbers must be plain decimals after trimming spaces; integer types drop
    a fraction (``'12.7'`` gives 12 and ``'.5'`` gives 0) as a non-strict cast would.
    """
    t = type_name.strip().lower()
    trimmed = F.trim(text)
    if t in INTEGER_TYPES:
        whole = F.regexp_replace(F.regexp_replace(trimmed, r"[.][0-9]*$", ""), r"^([+-]?)$", "$10")
        return F.when(is_decimal_number(trimmed), whole.try_cast(t))
    if t in FRACTIONAL_TYPES or t.startswith("decimal"):
        return F.when(is_decimal_number(trimmed), trimmed.try_cast(t))
    return text.try_cast(t)


def parse_day_first_timestamp(text: Column) -> Column:
    """Parse a padded ``dd/MM/yyyy HH:mm:ss`` field in the session time zone.

    One-digit parts are accepted and anything after the seconds (such as
    milliseconds or padding) is ignored; impossible dates give NULL.
    """
    head = F.regexp_extract(text, DAY_FIRST_TIMESTAMP, 1)
    return F.when(head != "", F.try_to_timestamp(head, F.lit("d/M/yyyy H:m:s")))


def parse_date(text: Column, pattern: str) -> Column:
    """Parse a date with ``pattern``; text that does not fit gives NULL."""
    return F.try_to_date(text, pattern)


def trim_strings(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Strip spaces (not tabs) from every string column, or from ``columns``; blanks become ''."""
    chosen = set(df.columns if columns is None else columns)
    return df.select(*[F.trim(F.col(f.name)).alias(f.name)
                       if isinstance(f.dataType, StringType) and f.name in chosen
                       else F.col(f.name) for f in df.schema.fields])
