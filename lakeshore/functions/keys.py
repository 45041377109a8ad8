"""Hashed surrogate keys of the dimensional model.

Keys are the SHA-256 digest, as 64 lower-case hex characters, of the UTF-8
text of the natural key.  Hashing needs no lookup, so a fact row gets its
foreign keys without joining its dimensions.  Keys carry no table prefix:
equal ids of different tables share a key.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

KEY_SEPARATOR = "|"


def surrogate_key(col: Column) -> Column:
    """SHA-256 hex of the value's text; NULL gives NULL."""
    return F.sha2(col.cast("string"), 256)


def composite_key(*cols: Column, sep: str = KEY_SEPARATOR) -> Column:
    """SHA-256 hex of the non-NULL parts joined by ``sep``.

    A NULL part is left out with its separator, so all-NULL parts hash the
    empty string.  Parts containing the separator can collide; the formula is
    kept as is so keys stay stable.
    """
    return F.sha2(F.concat_ws(sep, *[c.cast("string") for c in cols]), 256)


def date_key(col: Column) -> Column:
    """SHA-256 hex of the calendar date (yyyy-MM-dd), dropping the time of day."""
    return F.sha2(F.date_format(col.cast("date"), "yyyy-MM-dd"), 256)
