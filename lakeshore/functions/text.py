"""String expressions for customer hygiene: email normalisation and patterns.

Patterns follow Python's regular-expression semantics, which the order rule
suite was written in: ``\\s`` is any Unicode white space and ``$`` also matches
just before one final newline.  Java's regex engine (used by ``rlike``) treats
``\\s`` as ASCII only and ``$`` before any line terminator, so the patterns
below spell the white-space class and the end anchor out explicitly.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters Python's str.isspace() treats as white space, as a regex class body.
UNICODE_WS = (
    "\\t\\n\\x0b\\f\\r\\x1c-\\x1f \\x85\\xa0\\u1680\\u2000-\\u200a"
    "\\u2028\\u2029\\u202f\\u205f\\u3000"
)

# End of text, or just before one final newline (Python's `$`).
END = "(?=\\n?\\z)"

#: Strict email of the quality suite: ^[^@\s]+@[^@\s]+\.[^@\s]+$
STRICT_EMAIL = f"^[^@{UNICODE_WS}]+@[^@{UNICODE_WS}]+\\.[^@{UNICODE_WS}]+{END}"

#: Leading or trailing white space: ^\s|\s$
OUTER_WHITESPACE = f"^[{UNICODE_WS}]|[{UNICODE_WS}]{END}"

#: Loose email the cleaner keeps: an @, some non-@, a dot, some non-@.
LOOSE_EMAIL = "@[^@]+\\.[^@]+"

#: Characters an email may keep after normalisation.
EMAIL_DISALLOWED = "[^a-z0-9@._-]"


def strip_spaces(col: Column) -> Column:
    """Remove leading and trailing U+0020 spaces only; tabs and no-break spaces stay."""
    return F.btrim(col, F.lit(" "))


def normalize_email(col: Column) -> Column:
    """Trim spaces, lower-case, delete disallowed characters, collapse runs of @.

    Deleting everything outside ``a-z 0-9 @ . _ -`` also deletes white space,
    ``+`` and accented letters (they are not transliterated).
    """
    cleaned = F.regexp_replace(F.lower(strip_spaces(col)), EMAIL_DISALLOWED, "")
    return F.regexp_replace(cleaned, "@+", "@")


def null_unless_matches(col: Column, pattern: str) -> Column:
    """``col`` where it contains a match of ``pattern``, else NULL."""
    return F.when(col.rlike(pattern), col)


def clean_email(col: Column) -> Column:
    """Normalised email, or NULL when it fails the loose email pattern."""
    return null_unless_matches(normalize_email(col), LOOSE_EMAIL)
