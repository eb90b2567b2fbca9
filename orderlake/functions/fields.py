"""Field rules that turn delivered CSV text into the declared load types.

The rules are stricter than Spark's own CSV number parsing, which also accepts
exponents, ``NaN``, ``Infinity`` and surrounding blanks. Every rule is a
built-in expression, so parsing stays inside whole-stage code generation.

* INT: an optional sign and ASCII digits within the 32-bit range (``01001`` is
  1001; ``1.0`` is NULL).
* DOUBLE: an optional minus, digits, and optionally a dot and digits.
* TIMESTAMP: exactly ``yyyy-MM-dd HH:mm:ss`` naming a real time, read as UTC.
* STRING: the exact text; an empty field is NULL.

Anything else, the empty string included, becomes NULL and the row is kept.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

INT_PATTERN = r"^[+-]?[0-9]+\z"
DOUBLE_PATTERN = r"^-?[0-9]+(\.[0-9]+)?\z"
TIMESTAMP_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"
TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def empty_to_null(c: str | Column) -> Column:
    """STRING rule: keep the text, but an empty field is NULL."""
    c = _col(c)
    return F.when(c != "", c)


def parse_int(c: str | Column) -> Column:
    """INT rule: optional sign and ASCII digits within the 32-bit range."""
    c = _col(c)
    return F.when(c.rlike(INT_PATTERN), c.try_cast("int"))


def parse_double(c: str | Column) -> Column:
    """DOUBLE rule: optional minus, digits, optionally a dot and digits."""
    c = _col(c)
    return F.when(c.rlike(DOUBLE_PATTERN), c.try_cast("double"))


def parse_timestamp(c: str | Column) -> Column:
    """Exact ``yyyy-MM-dd HH:mm:ss`` text of a real instant; the session runs in UTC."""
    c = _col(c)
    return F.when(
        c.rlike(TIMESTAMP_PATTERN), F.try_to_timestamp(c, F.lit(TIMESTAMP_FORMAT))
    )


def parse_date_of(ts: str | Column) -> Column:
    """Calendar date of a timestamp in the (UTC) session time zone."""
    return F.to_date(_col(ts))


def is_bad_double(c: str | Column) -> Column:
    """Non-empty text that the DOUBLE rule rejects."""
    c = _col(c)
    return c.isNotNull() & (c != "") & ~c.rlike(DOUBLE_PATTERN)


PARSERS = {
    "string": empty_to_null,
    "int": parse_int,
    "double": parse_double,
    "timestamp": parse_timestamp,
}
