"""Column expressions shared by the jobs; all but ``ascii_email`` evaluate inside the JVM."""

from tiercast.functions.dates import date_problem, parse_strict_date, strict_date_sql
from tiercast.functions.emails import EMAIL_PATTERN, ascii_email, email_is_valid, register_ascii_email, register_email_check
from tiercast.functions.measures import MARKUP_RATE, marked_up

__all__ = [
    "parse_strict_date",
    "strict_date_sql",
    "date_problem",
    "EMAIL_PATTERN",
    "ascii_email",
    "email_is_valid",
    "register_ascii_email",
    "register_email_check",
    "MARKUP_RATE",
    "marked_up",
]
