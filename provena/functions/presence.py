"""Presence tests for self-reported fields, as Spark SQL expression text.

Helpers return SQL expression strings over column names so a whole
projection is sent to the JVM as one ``selectExpr`` call and parsed there;
Catalyst sees exactly the same expressions as with ``pyspark.sql.functions``.

Two policies decide whether a field counts as *filled*:

* ``filled`` -- the scoring rule of the desk: a number is filled when it is
  not NULL (0 is filled), a list when it holds an element, an email when it is
  not NULL and not exactly '', 'null' or 'None'.
* ``truthy`` -- the stricter variant of the design document: 0, empty text
  and empty lists are unfilled, while the text 'null' counts as filled.

All tests are non-NULL booleans so they can be summed and compared.
"""

from __future__ import annotations

PLACEHOLDER_EMAILS = ("", "null", "None")  # texts the intake form stores for "no email"


def not_null(c: str) -> str:
    return f"({c} IS NOT NULL)"


def has_text(c: str) -> str:
    """Text that is not NULL and not the empty string (white space counts as text)."""
    return f"({c} IS NOT NULL AND {c} <> '')"


def has_elements(c: str) -> str:
    """A list that is not NULL and holds at least one element ('' elements count)."""
    return f"({c} IS NOT NULL AND size({c}) > 0)"


def email_filled(c: str) -> str:
    """Email present and not one of the placeholder texts (compared case-sensitively)."""
    placeholders = ", ".join(f"'{p}'" for p in PLACEHOLDER_EMAILS)
    return f"({c} IS NOT NULL AND {c} NOT IN ({placeholders}))"


def nonzero(c: str) -> str:
    """A number that is not NULL and not 0."""
    return f"({c} IS NOT NULL AND {c} <> 0)"


def positive(c: str) -> str:
    return f"coalesce({c} > 0, false)"


def flag(c: str) -> str:
    """Boolean to 0/1 integer."""
    return f"CAST({c} AS INT)"


def strip(c: str) -> str:
    """Remove surrounding white space (spaces, tabs, line breaks), not only spaces."""
    return rf"regexp_replace({c}, '^\\s+|\\s+$', '')"


def is_whitespace_only(c: str) -> str:
    """True for NULL, '' and texts made only of white space."""
    return rf"({c} IS NULL OR {c} RLIKE '^\\s*$')"
