"""Date helpers built from Spark's native expressions (no Python per row)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Weekday names as the case analysis prints them, Monday first, spelt as given.
WEEKDAY_NAMES = ["Segunda", "Terca", "Querta", "Quinta", "Sexta", "Sabado", "Domingo"]


def iso_date_prefix(text: Column) -> Column:
    """The first ten characters read as yyyy-MM-dd; NULL unless a real calendar date."""
    return F.try_to_date(F.substring(text, 1, 10), "yyyy-MM-dd")


def date_from_yyyymmdd(number: Column) -> Column:
    """An integer such as 19860102 as a date; NULL unless a real calendar date."""
    return F.try_to_date(F.lpad(number.cast("string"), 8, "0"), "yyyyMMdd")


def date_from_ddmmyyyy(text: Column) -> Column:
    """Spreadsheet text such as 27/10/2014 as a date; NULL unless a real calendar date."""
    return F.try_to_date(text, "dd/MM/yyyy")


def iso_year(d: Column) -> Column:
    """ISO 8601 week-numbering year (2021-01-01 belongs to 2020)."""
    return F.extract(F.lit("YEAROFWEEK"), d).cast("int")


def iso_week(d: Column) -> Column:
    """ISO 8601 week number, 1 to 53."""
    return F.weekofyear(d).cast("int")


def weekday(d: Column) -> Column:
    """0 for Monday to 6 for Sunday."""
    return F.weekday(d).cast("int")


def iso_weekday(d: Column) -> Column:
    """1 for Monday to 7 for Sunday."""
    return (F.weekday(d) + 1).cast("int")


def weekday_name(day: Column, names: list[str] = WEEKDAY_NAMES) -> Column:
    """Look a weekday number (Monday = 0) up in a list of names."""
    return F.get(F.array(*[F.lit(n) for n in names]), day)


def from_epoch_ms(ms: Column) -> Column:
    """Epoch milliseconds as a timestamp."""
    return F.timestamp_millis(ms)
