"""Text normalisation for dimension attributes."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def normalize_text(c: str | Column) -> Column:
    """Trim U+0020 spaces at both ends, then upper-case by Unicode case mapping.

    Tabs and no-break spaces are not trimmed; NULL stays NULL.
    """
    c = F.col(c) if isinstance(c, str) else c
    return F.upper(F.trim(c))
