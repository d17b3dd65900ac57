"""Repair of texts whose meaning is plain although their form fails a check.

Each repair is a column expression: the rewritten text, or null where the text has
none of the known forms. White space of any script around a text is ignored.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablecheck.functions.dates import is_valid_date_text
from tablecheck.functions.text import rendered
from tablecheck.functions.unicode import WHITE_SPACE
from tablecheck.operators.checks import Check
from tablecheck.operators.slices import failed_checks_column

_CLOCK = r"(?:[T ]([0-9]{2}:[0-9]{2}:[0-9]{2})(?:\.[0-9]+)?)?"


def _part(c: str, form: str, group: int) -> Column:
    """A group of the form that the whole text has, without white space around it; empty if it has another one."""
    return F.regexp_extract(rendered(c), rf"\A[{WHITE_SPACE}]*{form}[{WHITE_SPACE}]*\z", group)


def plain_date(c: str) -> Column:
    """``yyyy-MM-dd``, with `` HH:mm:ss`` if there is a time, from year-month-day or day/month/year."""
    found = None
    for form, (year, month, day) in ((rf"([0-9]{{4}})-([0-9]{{1,2}})-([0-9]{{1,2}}){_CLOCK}", (1, 2, 3)),
                                     (rf"([0-9]{{1,2}})/([0-9]{{1,2}})/([0-9]{{4}}){_CLOCK}", (3, 2, 1))):
        date = F.concat_ws("-", _part(c, form, year), F.lpad(_part(c, form, month), 2, "0"), F.lpad(_part(c, form, day), 2, "0"))
        text = F.rtrim(F.concat_ws(" ", date, _part(c, form, 4)))
        text = F.when(is_valid_date_text(text), text)
        found = text if found is None else F.coalesce(found, text)
    return found


def clock_without_seconds(c: str) -> Column:
    """``H:MM`` or ``HH:MM`` from a time with seconds."""
    return F.nullif(_part(c, "([0-9]{1,2}:[0-9]{2}):[0-9]{2}", 1), F.lit(""))


def five_digit_code(c: str) -> Column:
    """A postal code of five digits from one that lost its leading zero or has four more digits."""
    short, long = _part(c, "([0-9]{4})", 1), _part(c, "([0-9]{5})-[0-9]{4}", 1)
    return F.when(short != "", F.concat(F.lit("0"), short)).when(long != "", long)


def repair_rows(df: DataFrame, checks: Sequence[Check], repairs: Mapping[str, Callable[[str], Column]]) -> DataFrame:
    """The rows that break a check, repaired where possible and checked again.

    Only texts that fail a check themselves are rewritten. Added are ``repaired``, the names of
    the rewritten columns, ``stored_text``, a map of their texts as they were, and
    ``failed_checks``, what still fails.
    """
    broken = df.where(F.size(failed_checks_column(checks)) > 0)
    fixes = {}
    for name, repair in repairs.items():
        failing = F.lit(False)
        for check in checks:
            if check.column == name:
                failing = failing | check.predicate
        fixes[name] = F.when(failing, repair(name))
    tried = broken.withColumn("_fixes", F.struct(*[fix.alias(name) for name, fix in fixes.items()]))
    repaired = F.array_compact(F.array(*[F.when(F.col(f"_fixes.{name}").isNotNull(), F.lit(name)) for name in fixes]))
    texts = F.map_from_arrays(F.array(*map(F.lit, fixes)), F.array(*map(rendered, fixes)))
    tried = tried.withColumn("repaired", repaired)
    tried = tried.withColumn("stored_text", F.map_filter(texts, lambda name, _: F.array_contains("repaired", name)))
    rewritten = tried.withColumns({name: F.coalesce(F.col(f"_fixes.{name}"), F.col(name)) for name in fixes}).drop("_fixes")
    return rewritten.withColumn("failed_checks", failed_checks_column(checks))
