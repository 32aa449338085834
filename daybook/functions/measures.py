"""Missing-value handling for measures stored as floating point.

Spark orders NaN above every number and treats ``NaN >= 20`` as true; these helpers make NaN
behave like NULL, which is what the stored data means by it.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def real(c: Column) -> Column:
    """The value, or NULL when it is NULL or NaN."""
    return F.when(~F.isnan(c), c)


def at_least(c: Column, threshold: float) -> Column:
    """``c >= threshold`` that is never true for NaN; NULL for NULL input.

    Written as a comparison plus a NaN test, so the comparison is pushed into a Parquet scan.
    """
    return (c >= F.lit(threshold)) & ~F.isnan(c)


def is_any_of(c: Column, values) -> Column:
    """``c IN values``; NULL never matches."""
    return c.isin(list(values))
