"""Date expressions: calendar parts, trailing windows, local days from epoch seconds, labels."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Russian month names in the genitive case, January to December, as used in "3 сентября 2024".
RU_MONTHS_GENITIVE = [
    "января",
    "февраля",
    "марта",
    "апреля",
    "мая",
    "июня",
    "июля",
    "августа",
    "сентября",
    "октября",
    "ноября",
    "декабря",
]

SECONDS_PER_DAY = 86400


def format_date_label(date: Column, month_names: list[str] = RU_MONTHS_GENITIVE) -> Column:
    """Unpadded day, month name, four-digit year: ``3 сентября 2024``. NULL stays NULL."""
    names = F.array(*[F.lit(n) for n in month_names])
    return F.concat(
        F.dayofmonth(date).cast("string"),
        F.lit(" "),
        F.element_at(names, F.month(date)),
        F.lit(" "),
        F.lpad(F.year(date).cast("string"), 4, "0"),
    )


def months_before(as_of: dt.date, months: int) -> Column:
    """``as_of`` minus whole calendar months, clamped to the month's last day (04-30 - 2 = 02-29).

    Built on literals, so the optimizer folds it to a constant that reaches the Parquet scan.
    """
    return F.add_months(F.lit(as_of), -months)


def iso_date(date: Column) -> Column:
    """The date as ``yyyy-MM-dd`` text, the form a weather request carries its range in."""
    return F.date_format(date, "yyyy-MM-dd")


def within_trailing_months(date: Column, as_of: dt.date, months: int) -> Column:
    """True for dates from ``as_of`` minus ``months`` calendar months to ``as_of``, both included."""
    return date.between(months_before(as_of, months), F.lit(as_of))


def local_day(epoch_seconds: Column, utc_offset_seconds: Column) -> Column:
    """Calendar day of an instant in a zone with a fixed UTC offset.

    floor((epoch + offset) / 86400) days after 1970-01-01, done in integer arithmetic.
    """
    shifted = epoch_seconds.cast("long") + utc_offset_seconds.cast("long")
    days = F.floor(shifted / F.lit(SECONDS_PER_DAY))
    return F.date_from_unix_date(days.cast("int"))
