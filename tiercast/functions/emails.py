"""E-mail format rule.

An address is valid when the whole string is: one or more ASCII letters,
digits or ``._%+-``; one ``@``; one or more ASCII letters, digits, dots or
hyphens; a dot; two or more ASCII letters.  A single final line feed is
tolerated (the behaviour of a ``$`` anchor in Python's ``re.match``), nothing
else is trimmed, and null is invalid.

The check is a native ``rlike`` so it runs inside the JVM with no Python
round trip per row.  ``register_email_check`` also exposes it as a SQL
function so quality rules written as SQL strings can call it.

Domains with characters beyond ASCII have an ASCII form (``xn--...``, RFC 3490),
which Spark has no function for.  ``ascii_email`` is an Arrow function for that:
it converts each distinct domain of a batch once.
"""

from __future__ import annotations

from encodings import idna

import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

# The address pattern: local part, '@', domain, '.', top level of 2+ letters,
# then at most one final line feed and the true end of input (Java's \z).
EMAIL_PATTERN = r"^[a-zA-Z0-9._%+-]+@[a-zA-Z0-9.-]+\.[a-zA-Z]{2,}\n?\z"

EMAIL_CHECK_NAME = "is_valid_email"


def email_is_valid(c="email") -> Column:
    """True exactly when ``c`` is a well-formed address; null gives false."""
    c = F.col(c) if isinstance(c, str) else c
    return F.coalesce(c.rlike(EMAIL_PATTERN), F.lit(False))


def register_email_check(spark: SparkSession, name: str = EMAIL_CHECK_NAME) -> str:
    """Register ``name(email)`` as a temporary SQL function and return its name.

    It is a SQL-bodied function, so Catalyst inlines it like any other
    expression; rule strings such as ``"is_valid_email(email)"`` then work.
    """
    pattern = EMAIL_PATTERN.replace("\\", "\\\\").replace("\n", "\\n").replace("'", "\\'")
    spark.sql(
        f"CREATE OR REPLACE TEMPORARY FUNCTION {name}(email STRING) RETURNS BOOLEAN "
        f"RETURN coalesce(email RLIKE '{pattern}', false)"
    )
    return name


ASCII_EMAIL_NAME = "ascii_email"


def ascii_domain(domain: str) -> str | None:
    """``domain`` as mail servers know it, in lower case; None where a label is
    empty, longer than 63 characters or can't be converted."""
    try:
        return ".".join(idna.ToASCII(label).decode("ascii") for label in domain.split(".")).lower()
    except UnicodeError:
        return None


@F.arrow_udf(StringType())
def ascii_email(emails: pa.Array) -> pa.Array:
    """Addresses with their domain, what follows the last ``@``, in ASCII form;
    null where there is no such form, and for null and texts without ``@``."""
    parts = [None if e is None else e.rpartition("@") for e in emails.to_pylist()]
    domains = {p[2]: ascii_domain(p[2]) for p in parts if p and p[1]}
    return pa.array([f"{p[0]}@{domains[p[2]]}" if p and p[1] and domains[p[2]] is not None else None for p in parts], pa.string())


def register_ascii_email(spark: SparkSession, name: str = ASCII_EMAIL_NAME) -> str:
    """Make ``name(email)`` usable in rules and other SQL, and return its name."""
    spark.udf.register(name, ascii_email)
    return name
