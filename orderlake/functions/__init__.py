"""Column-level functions: field rules of the load schemas and text normalisation."""

from orderlake.functions.fields import (
    empty_to_null,
    is_bad_double,
    parse_date_of,
    parse_double,
    parse_int,
    parse_timestamp,
)
from orderlake.functions.text import normalize_text

__all__ = [
    "empty_to_null",
    "is_bad_double",
    "normalize_text",
    "parse_date_of",
    "parse_double",
    "parse_int",
    "parse_timestamp",
]
