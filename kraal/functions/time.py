"""Time helpers for source values."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def zero_date_to_null(column: str | Column) -> Column:
    """A source date or timestamp written as text; zero dates such as ``0000-00-00`` read as NULL."""
    c = F.col(column) if isinstance(column, str) else column
    return F.try_to_timestamp(c.cast("string"))


def default_if_null(column: str | Column, default) -> Column:
    """The value, or ``default`` where it is NULL."""
    c = F.col(column) if isinstance(column, str) else column
    return F.coalesce(c, F.lit(default))
