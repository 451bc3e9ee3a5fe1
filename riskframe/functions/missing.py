"""Missing values: a survey answer is missing when it is NULL or NaN."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DoubleType, FloatType


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_missing(c: str | Column, data_type: DataType | None = None) -> Column:
    """True when the value is NULL, or NaN for floating-point columns.

    ``isnan`` is only applied when the type is floating point (or unknown), so the
    test stays valid for strings, timestamps and booleans.
    """
    c = col(c)
    if data_type is None or isinstance(data_type, (DoubleType, FloatType)):
        return c.isNull() | F.isnan(c)
    return c.isNull()


def any_missing(cols) -> Column:
    """True when any of the columns is NULL or NaN."""
    return reduce(lambda a, b: a | b, [is_missing(c) for c in cols])


def null_if_missing(value: Column, *inputs) -> Column:
    """``value`` unless one of ``inputs`` is missing, then NULL."""
    return F.when(~any_missing(inputs), value)
