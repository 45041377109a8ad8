"""Column expressions: hashed keys, deterministic draws and email hygiene."""

from lakeshore.functions.draws import (
    row_fingerprint,
    uniform,
    uniform_choice,
    uniform_int,
    weighted_choice,
)
from lakeshore.functions.keys import composite_key, date_key, surrogate_key
from lakeshore.functions.text import (
    LOOSE_EMAIL,
    OUTER_WHITESPACE,
    STRICT_EMAIL,
    clean_email,
    normalize_email,
    null_unless_matches,
    strip_spaces,
)

__all__ = [
    "LOOSE_EMAIL",
    "OUTER_WHITESPACE",
    "STRICT_EMAIL",
    "clean_email",
    "composite_key",
    "date_key",
    "normalize_email",
    "null_unless_matches",
    "row_fingerprint",
    "strip_spaces",
    "surrogate_key",
    "uniform",
    "uniform_choice",
    "uniform_int",
    "weighted_choice",
]
