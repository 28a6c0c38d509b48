"""Scalar column functions: null reading, email cleaning, value mapping, dates."""

from classbook.functions.text import (
    EMAIL_FOLD_FROM,
    EMAIL_FOLD_TO,
    MONTH_SHORT,
    NA_TOKENS,
    ROLE_CODES,
    WHITESPACE,
    char_length_rtrimmed,
    composite_key,
    map_values,
    normalize_email,
    null_read,
    parse_iso_date,
)

__all__ = [
    "EMAIL_FOLD_FROM",
    "EMAIL_FOLD_TO",
    "MONTH_SHORT",
    "NA_TOKENS",
    "ROLE_CODES",
    "WHITESPACE",
    "char_length_rtrimmed",
    "composite_key",
    "map_values",
    "normalize_email",
    "null_read",
    "parse_iso_date",
]
