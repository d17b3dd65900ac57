"""Validity of date and date-time text.

A value is a valid date when its U+0020-trimmed rendering is exactly
``yyyy-MM-dd`` and a valid date-time when it is exactly ``yyyy-MM-dd HH:mm:ss``.
All fields are zero-padded ASCII digits, hours run 00-23, minutes and seconds
00-59, year 0000 is rejected and the day must exist in the proleptic Gregorian
calendar. Nothing may follow: no ``T`` separator, fractional seconds or final
newline.

The test is a shape regex plus ``try_cast(... AS DATE)`` of the first ten
characters. It never changes the session's parser policy and never raises
under ANSI mode, where ``to_date`` would throw on the very rows a validator has
to count.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablecheck.functions.text import as_column, trimmed

# Java regexes for the two accepted shapes.
DATE_SHAPE = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
DATETIME_SHAPE = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2} ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]\z"

CATEGORY_NULL = "null"
CATEGORY_BLANK = "blank"
CATEGORY_DATE = "date"
CATEGORY_DATETIME = "datetime"
CATEGORY_INVALID = "invalid"


def _calendar_day_exists(t: Column) -> Column:
    head = F.substring(t, 1, 10)
    return (F.substring(t, 1, 4) != F.lit("0000")) & head.try_cast(T.DateType()).isNotNull()


def is_valid_date(c: Column | str) -> Column:
    """Trimmed text is an existing ``yyyy-MM-dd`` date. Never null."""
    t = trimmed(c)
    return F.coalesce(t.rlike(DATE_SHAPE) & _calendar_day_exists(t), F.lit(False))


def is_valid_datetime(c: Column | str) -> Column:
    """Trimmed text is a valid ``yyyy-MM-dd HH:mm:ss``. Never null."""
    t = trimmed(c)
    return F.coalesce(t.rlike(DATETIME_SHAPE) & _calendar_day_exists(t), F.lit(False))


def is_valid_date_text(c: Column | str) -> Column:
    """Valid date or date-time text; a column may mix both. Never null."""
    return is_valid_date(c) | is_valid_datetime(c)


def date_text_category(c: Column | str) -> Column:
    """One of null, blank, date, datetime or invalid."""
    col = as_column(c)
    t = trimmed(col)
    return (
        F.when(col.isNull(), F.lit(CATEGORY_NULL))
        .when(t == F.lit(""), F.lit(CATEGORY_BLANK))
        .when(is_valid_date(col), F.lit(CATEGORY_DATE))
        .when(is_valid_datetime(col), F.lit(CATEGORY_DATETIME))
        .otherwise(F.lit(CATEGORY_INVALID))
    )


def utc_day(ts: Column | str) -> Column:
    """UTC calendar date of a timestamp, whatever the session time zone."""
    micros = F.unix_micros(as_column(ts))
    return F.date_from_unix_date(F.floor(micros / F.lit(86_400_000_000)).cast(T.IntegerType()))
