"""Strict parsing of sale dates written month first.

A sale date is only accepted when the whole string is two-digit month, hyphen,
two-digit day, hyphen, four-digit year and names a real calendar day.  Nothing
is trimmed.  Anything else (null, empty, ISO form, slashes, missing zero
padding, surrounding spaces, trailing time, 02-30, month 13, ...) gives null.

The shape test is a regular expression and the calendar test is
``try_to_date``; both are native expressions, so the parse stays inside
whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Shape of a month-first date: MM-dd-yyyy, digits only, nothing around it.
# The calendar has no year 0000.
US_DATE_SHAPE = r"^[0-9]{2}-[0-9]{2}-(?!0000)[0-9]{4}$"
US_DATE_FORMAT = "MM-dd-yyyy"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_strict_date(c, fmt: str = US_DATE_FORMAT, shape: str = US_DATE_SHAPE) -> Column:
    """DATE parsed from ``c`` under ``fmt``; null unless the string has exactly ``shape``."""
    c = _col(c)
    return F.when(c.rlike(shape), F.try_to_date(c, fmt))


def strict_date_sql(column: str = "date", fmt: str = US_DATE_FORMAT, shape: str = US_DATE_SHAPE) -> str:
    """SQL text of the strict parse, for rules written as SQL strings."""
    pattern = shape.replace("\\", "\\\\")
    return f"CASE WHEN {column} RLIKE '{pattern}' THEN try_to_date({column}, '{fmt}') END"


def date_problem(c, fmt: str = US_DATE_FORMAT, shape: str = US_DATE_SHAPE) -> Column:
    """Why a date string does not parse: 'missing' (null or empty),
    'malformed' (anything else that fails), or null when it parses."""
    c = _col(c)
    return (
        F.when(c.isNull() | (c == F.lit("")), F.lit("missing"))
        .when(parse_strict_date(c, fmt, shape).isNull(), F.lit("malformed"))
    )
