"""Column expressions over the text rendering of a value.

Every check that looks at text works on ``cast(c AS STRING)``, so numbers,
dates and decimals are checked through their string rendering (``12``,
``2024-01-05``, ``1.50``). Trimming removes leading and trailing U+0020 only:
a tab, newline or no-break space is kept and counts as content. Lengths count
Unicode code points. All helpers return built-in Spark expressions, so they
stay inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Java regexes, anchored with \A and \z so that a final newline never matches.
PLAIN_NUMBER_PATTERN = r"\A-?[0-9]+(\.[0-9]+)?\z"
BASE10_INTEGER_PATTERN = r"\A[+-]?[0-9]+\z"
# A whole decimal number, exponent and U+0020 padding allowed; not anchored, so
# that Java's and Python's regular expressions can both use it.
DECIMAL_NUMBER_PATTERN = r"\x20*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\x20*"

# Shape classes for value profiling: ASCII digits, upper- and lower-case letters.
_DIGITS = "0123456789"
_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_LOWER = "abcdefghijklmnopqrstuvwxyz"


def as_column(c: Column | str) -> Column:
    """A Column for a column name, or the Column itself."""
    return F.col(c) if isinstance(c, str) else c


def rendered(c: Column | str) -> Column:
    """The value's string rendering (identity for strings)."""
    return as_column(c).cast(T.StringType())


def trimmed(c: Column | str) -> Column:
    """String rendering with leading and trailing U+0020 removed."""
    return F.trim(rendered(c))


def trimmed_length(c: Column | str) -> Column:
    """Code-point length of the trimmed rendering; null for a null value."""
    return F.length(trimmed(c))


def is_blank(c: Column | str) -> Column:
    """Non-null value whose trimmed rendering is empty. Never null."""
    col = as_column(c)
    return col.isNotNull() & (trimmed(col) == F.lit(""))


def is_missing(c: Column | str) -> Column:
    """Null, or empty after trimming U+0020. Never null."""
    col = as_column(c)
    return col.isNull() | (F.coalesce(trimmed(col) == F.lit(""), F.lit(False)))


def is_plain_number(c: Column | str) -> Column:
    """Whole untrimmed text is ``-?digits(.digits)?``. Never null."""
    return F.coalesce(rendered(c).rlike(PLAIN_NUMBER_PATTERN), F.lit(False))


def boolean_reading(c: Column | str) -> Column:
    """The Boolean a text reads as under Spark's cast, or null.

    True for t/true/y/yes/1, false for f/false/n/no/0, after trimming
    whitespace and ignoring case; null for anything else. Never raises.
    """
    return as_column(c).try_cast(T.BooleanType())


def value_shape(c: Column | str) -> Column:
    """Replace ASCII digits by 9, upper-case letters by A, lower-case by a."""
    return F.translate(
        rendered(c), _DIGITS + _UPPER + _LOWER, "9" * 10 + "A" * 26 + "a" * 26
    )
