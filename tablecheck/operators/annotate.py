"""Row annotation: keep every row and add one flag column per constraint.

Flag kinds:

* name flags (DATATYPE, NOTNULL, BOOLEAN, UNIQUE) hold the column's name on a
  pass and null on a fail;
* LENGTH and RANGE flags are Booleans that are never null: a null value fails.

DATATYPE and UNIQUE are column-level verdicts repeated on every row. All
UNIQUE flags of one annotation share one scalar subquery, a single global
aggregate of ``count(*)`` and one exact ``count(DISTINCT struct(c))`` per
column; Spark runs it once and inlines the one-row answer into the projection,
so the table is not joined to anything and no row moves between tasks. All
flags are added in one ``withColumns`` projection, in constraint order.

Malformed constraints raise ``ValueError`` before anything is scanned.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablecheck.functions.text import boolean_reading, is_plain_number, trimmed_length
from tablecheck.functions.types import is_floating, jvm_type_name
from tablecheck.operators.resolve import resolve_all
from tablecheck.rules import PROBLEM_NAME_CLASH, Constraint, parse_bound



def _null_name() -> Column:
    return F.lit(None).cast(T.StringType())

_COMPARE = {
    "=": lambda n, v: n == v,
    "!=": lambda n, v: n != v,
    ">": lambda n, v: n > v,
    "<": lambda n, v: n < v,
    ">=": lambda n, v: n >= v,
    "<=": lambda n, v: n <= v,
}


class ConstraintError(ValueError):
    """Raised for malformed or clashing constraints."""


def flag_datatype(df: DataFrame, column: str, expected: str, name: str | None = None) -> Column:
    """Name flag: the stored type's name equals ``expected`` lower-cased."""
    actual = jvm_type_name(df.schema[column].dataType)
    label = name or column
    return F.lit(label) if actual == expected.lower() else _null_name()


def flag_not_null(column: str, name: str | None = None) -> Column:
    """Name flag: the value is not null (blank values pass)."""
    return F.when(F.col(column).isNotNull(), F.lit(name or column)).otherwise(_null_name())


def flag_boolean(df: DataFrame, column: str, name: str | None = None) -> Column:
    """Name flag: the value reads as true or false under a Boolean cast.

    Text passes for t/true/y/yes/1 and f/false/n/no/0 (case and surrounding
    whitespace ignored); numbers and Booleans pass when not null. A value
    that cannot be read gives a fail, never an error.
    """
    data_type = df.schema[column].dataType
    if not isinstance(data_type, (T.StringType, T.NumericType, T.BooleanType)):
        raise ConstraintError(
            f"BOOLEAN flag needs a text, numeric or Boolean column; {column} is "
            f"{jvm_type_name(data_type)}")
    return F.when(boolean_reading(F.col(column)).isNotNull(), F.lit(name or column)).otherwise(_null_name())


def unique_verdict_struct(df: DataFrame, columns: Sequence[str]) -> tuple[Column, dict[str, str]]:
    """One scalar subquery of whole-column uniqueness verdicts.

    Returns the subquery (a struct with one Boolean field per column) and the
    field name of each column.
    """
    distinct_cols = list(dict.fromkeys(columns))
    rows = F.count(F.lit(1))
    fields = [
        (rows == F.count_distinct(F.struct(F.col(c)))).alias(f"u{i}")
        for i, c in enumerate(distinct_cols)
    ]
    verdict = df.agg(F.struct(*fields).alias("v")).scalar()
    return verdict, {c: f"u{i}" for i, c in enumerate(distinct_cols)}


def unique_verdicts(df: DataFrame, columns: Sequence[str]) -> dict[str, Column]:
    """Whole-column uniqueness verdicts, as fields of one scalar subquery."""
    if not columns:
        return {}
    verdict, fields = unique_verdict_struct(df, columns)
    return {c: verdict.getField(f) for c, f in fields.items()}


def flag_length(column: str, operator: str, value: int) -> Column:
    """Trimmed code-point length compared with ``value``; null fails."""
    if operator not in _COMPARE:
        raise ConstraintError(f"unknown LENGTH operator {operator!r}")
    cond = _COMPARE[operator](trimmed_length(F.col(column)), F.lit(int(value)))
    return F.coalesce(cond, F.lit(False))


def flag_numeric_range(df: DataFrame, column: str, low: float | None, high: float | None) -> Column:
    """The value lies in ``[low, high]``; an omitted bound is open; null fails.

    Text must be a plain decimal (``-?digits(.digits)?``, untrimmed) and is
    compared as a double. Numeric columns are compared directly; NaN and
    infinities fail.
    """
    data_type = df.schema[column].dataType
    col = F.col(column)
    if isinstance(data_type, T.StringType):
        value = F.when(is_plain_number(col), col.try_cast(T.DoubleType()))
        valid = value.isNotNull()
    elif isinstance(data_type, T.NumericType):
        value = col
        valid = col.isNotNull()
        if is_floating(data_type):
            valid = valid & ~F.isnan(col) & (F.abs(col) != F.lit(float("inf")))
    else:
        raise ConstraintError(
            f"RANGE flag needs a text or numeric column; {column} is {jvm_type_name(data_type)}")
    cond = valid
    if low is not None:
        cond = cond & (value >= F.lit(float(low)))
    if high is not None:
        cond = cond & (value <= F.lit(float(high)))
    return F.coalesce(cond, F.lit(False))


def check_constraints(df: DataFrame, constraints: Sequence[Constraint]) -> dict[str, str]:
    """Validate constraints against the table; return resolved column names.

    Raises ``ConstraintError`` listing every malformed constraint, clashing
    flag name and unresolved column.
    """
    problems: list[str] = []
    for c in constraints:
        for p in c.problems():
            problems.append(f"{c.flag_name}: {p}")
    exact = df.sparkSession.conf.get("spark.sql.caseSensitive") == "true"
    seen: dict[str, list[str]] = {}
    for c in constraints:
        seen.setdefault(c.flag_name if exact else c.flag_name.lower(), []).append(c.flag_name)
    problems += [f"{names[0]}: {PROBLEM_NAME_CLASH}" for names in seen.values() if len(names) > 1]
    existing = {name if exact else name.lower() for name in df.columns}
    problems += [f"{c.flag_name}: flag would replace an input column" for c in constraints
                 if (c.flag_name if exact else c.flag_name.lower()) in existing]
    try:
        resolved = resolve_all(df, [c.column for c in constraints])
    except ValueError as err:
        problems.append(str(err))
        resolved = {}
    if problems:
        raise ConstraintError("; ".join(problems))
    return resolved


def annotate_constraints(df: DataFrame, constraints: Sequence[Constraint]) -> DataFrame:
    """Every input row, unchanged, plus one flag column per constraint."""
    resolved = check_constraints(df, constraints)
    unique_cols = [resolved[c.column] for c in constraints if c.kind == "UNIQUE"]
    source = df
    uniques: dict[str, Column] = {}
    if unique_cols:
        # Project the subquery once so every UNIQUE flag reads the same value.
        verdict, fields = unique_verdict_struct(df, unique_cols)
        holder = "__unique_verdicts"
        source = df.withColumn(holder, verdict)
        uniques = {c: F.col(holder).getField(f) for c, f in fields.items()}
    flags: dict[str, Column] = {}
    for c in constraints:
        col = resolved[c.column]
        if c.kind == "DATATYPE":
            flag = flag_datatype(df, col, c.data_type or "", name=c.column)
        elif c.kind == "NOTNULL":
            flag = flag_not_null(col, name=c.column)
        elif c.kind == "BOOLEAN":
            flag = flag_boolean(df, col, name=c.column)
        elif c.kind == "UNIQUE":
            flag = F.when(uniques[col], F.lit(c.column)).otherwise(_null_name())
        elif c.kind == "LENGTH":
            flag = flag_length(col, c.operator, int(c.value))
        else:
            flag = flag_numeric_range(df, col, parse_bound(c.min_value), parse_bound(c.max_value))
        flags[c.flag_name] = flag
    out = source.withColumns(flags)
    return out.drop("__unique_verdicts") if unique_cols else out


def flag_passed(df: DataFrame, name: str) -> Column:
    """Pass test for flag column ``name`` of an annotated table."""
    col = F.col(name)
    if isinstance(df.schema[name].dataType, T.BooleanType):
        return F.coalesce(col, F.lit(False))
    return col.isNotNull()
