"""Compile column rules into checks: one row predicate or schema verdict each.

Each enabled switch of a rule becomes a ``Check``. A check is one of:

* ``schema``: answered from the table schema alone (type, and the Boolean
  check of a non-Boolean column); reads no rows, ``matched_rows`` is null.
* ``rows``: counts the rows matching a violation predicate. Predicates are
  never null, so ``count_if`` and ``where`` agree on every row.
* ``distinct``: uniqueness, ``rows - count(DISTINCT struct(c))``; wrapping the
  value in a struct makes null one value, so two nulls are a duplicate.

Nulls violate the length, date, Boolean and range checks whether or not the
null check is on, and text checks look at the U+0020-trimmed string rendering.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablecheck.functions.dates import is_valid_date_text
from tablecheck.functions.formats import detected_format, format_reason
from tablecheck.functions.text import is_missing, trimmed_length
from tablecheck.functions.types import jvm_type_name
from tablecheck.operators.resolve import resolve_all
from tablecheck.rules import (
    CHECK_BOOLEAN,
    CHECK_DATE,
    CHECK_FILE_FORMAT,
    CHECK_LENGTH,
    CHECK_NULL,
    CHECK_RANGE,
    CHECK_TYPE,
    CHECK_UNIQUE,
    MISSING_FORBID,
    MISSING_REQUIRE,
    ColumnRule,
)

KIND_SCHEMA = "schema"
KIND_ROWS = "rows"
KIND_DISTINCT = "distinct"

# Finding texts, exactly as intake reports have always carried them (spelling included).
REASON_TYPE = "Type mismatch: expected '{expected}', found '{actual}'"
REASON_MISSING_REQUIRE = "Doesn't Contains null or empty values"
REASON_MISSING_FORBID = "Contains null or empty values"
REASON_UNIQUE = "Column contains duplicate values"
REASON_LENGTH = "Length mismatch: expected '{length}' characters"
REASON_DATE = "Invalid date or datetime format"
REASON_BOOLEAN_NULL = "Invalid boolean value (should be true or false)"
REASON_BOOLEAN_TYPE = "Expected boolean type, found '{actual}'"
REASON_RANGE = "Length out of range: expected between {low} and {high}"


@dataclass(frozen=True)
class Check:
    """One enabled check of one rule, ready to plan."""

    rule_id: int | None
    rule_order: int
    column_name: str
    column: str
    check_index: int
    check_name: str
    kind: str
    reason: str
    predicate: Column | None = None
    predicate_key: tuple | None = None
    schema_passed: bool | None = None
    fail_without_match: bool = False

    @property
    def row_level(self) -> bool:
        """True when the check judges each row on its own."""
        return self.kind == KIND_ROWS


def missing_predicate(c: str) -> Column:
    """Row predicate: null, or empty after trimming U+0020."""
    return is_missing(F.col(c))


def length_mismatch_predicate(c: str, length: int) -> Column:
    """Row predicate: null, or trimmed length differs from ``length``."""
    col = F.col(c)
    return col.isNull() | (trimmed_length(col) != F.lit(length))


def invalid_date_predicate(c: str) -> Column:
    """Row predicate: null, or not valid date or date-time text."""
    col = F.col(c)
    return col.isNull() | ~is_valid_date_text(col)


def boolean_null_predicate(c: str) -> Column:
    """Row predicate of a Boolean column: the value is null."""
    return F.col(c).isNull()


def length_out_of_range_predicate(c: str, low: int, high: int) -> Column:
    """Row predicate: null, or trimmed length outside ``[low, high]``."""
    col = F.col(c)
    n = trimmed_length(col)
    return col.isNull() | (n < F.lit(low)) | (n > F.lit(high))


def wrong_format_predicate(c: str, expected: str) -> Column:
    """Row predicate: the blob's detected format is not ``expected``."""
    return detected_format(F.col(c)) != F.lit(expected)


def compile_checks(
    df: DataFrame,
    rules: Sequence[ColumnRule],
    *,
    missing: str = MISSING_REQUIRE,
    file_format: str | None = None,
    table: str | None = None,
) -> list[Check]:
    """Checks of every enabled switch, in rule order then check order.

    Resolves every rule column first and raises ``UnresolvedColumnsError``
    naming all unresolved columns of rules with an enabled check. The
    file-format switch is honoured only when ``file_format`` names the
    expected format (e.g. ``"pdf"``).
    """
    if missing not in (MISSING_REQUIRE, MISSING_FORBID):
        raise ValueError(f"missing must be {MISSING_REQUIRE!r} or {MISSING_FORBID!r}")
    active = [(i, r) for i, r in enumerate(rules) if _active_checks(r, file_format)]
    resolved = resolve_all(df, [r.column for _, r in active], table=table)
    fields = {f.name: f for f in df.schema.fields}

    checks: list[Check] = []
    for position, rule in active:
        c = resolved[rule.column]
        data_type = fields[c].dataType
        actual = jvm_type_name(data_type)
        order = rule.rule_order if rule.rule_order is not None else position
        base = dict(rule_id=rule.rule_id, rule_order=order, column_name=rule.column, column=c)
        for index, name in _active_checks(rule, file_format):
            if (index, name) == CHECK_TYPE:
                checks.append(Check(**base, check_index=index, check_name=name, kind=KIND_SCHEMA,
                                    schema_passed=actual == rule.data_type,
                                    reason=REASON_TYPE.format(expected=rule.data_type, actual=actual)))
            elif (index, name) == CHECK_NULL:
                require = missing == MISSING_REQUIRE
                checks.append(Check(**base, check_index=index, check_name=name, kind=KIND_ROWS,
                                    predicate=missing_predicate(c), predicate_key=("missing", c),
                                    fail_without_match=require,
                                    reason=REASON_MISSING_REQUIRE if require else REASON_MISSING_FORBID))
            elif (index, name) == CHECK_UNIQUE:
                checks.append(Check(**base, check_index=index, check_name=name, kind=KIND_DISTINCT,
                                    predicate_key=("distinct", c), reason=REASON_UNIQUE))
            elif (index, name) == CHECK_LENGTH:
                n = _required(rule.data_length, "data_length", rule)
                checks.append(Check(**base, check_index=index, check_name=name, kind=KIND_ROWS,
                                    predicate=length_mismatch_predicate(c, n),
                                    predicate_key=("length", c, n),
                                    reason=REASON_LENGTH.format(length=n)))
            elif (index, name) == CHECK_DATE:
                checks.append(Check(**base, check_index=index, check_name=name, kind=KIND_ROWS,
                                    predicate=invalid_date_predicate(c), predicate_key=("date", c),
                                    reason=REASON_DATE))
            elif (index, name) == CHECK_BOOLEAN:
                if isinstance(data_type, T.BooleanType):
                    checks.append(Check(**base, check_index=index, check_name=name, kind=KIND_ROWS,
                                        predicate=boolean_null_predicate(c),
                                        predicate_key=("boolean_null", c),
                                        reason=REASON_BOOLEAN_NULL))
                else:
                    checks.append(Check(**base, check_index=index, check_name=name, kind=KIND_SCHEMA,
                                        schema_passed=False,
                                        reason=REASON_BOOLEAN_TYPE.format(actual=actual)))
            elif (index, name) == CHECK_RANGE:
                low = _required(rule.min_length, "min_length", rule)
                high = _required(rule.max_length, "max_length", rule)
                checks.append(Check(**base, check_index=index, check_name=name, kind=KIND_ROWS,
                                    predicate=length_out_of_range_predicate(c, low, high),
                                    predicate_key=("length_range", c, low, high),
                                    reason=REASON_RANGE.format(low=low, high=high)))
            elif (index, name) == CHECK_FILE_FORMAT:
                checks.append(Check(**base, check_index=index, check_name=name, kind=KIND_ROWS,
                                    predicate=wrong_format_predicate(c, file_format),
                                    predicate_key=("format", c, file_format),
                                    reason=format_reason(file_format)))
    return checks


def _active_checks(rule: ColumnRule, file_format: str | None) -> list[tuple[int, str]]:
    return [
        check for check in rule.enabled_checks()
        if check != CHECK_FILE_FORMAT or file_format is not None
    ]


def _required(value, name: str, rule: ColumnRule):
    if value is None:
        raise ValueError(f"rule on {rule.column!r} needs {name}")
    return int(value)


def row_level_checks(checks: Sequence[Check], *, include_null: bool = True) -> list[Check]:
    """Checks that judge rows one by one (optionally without the null check)."""
    return [
        c for c in checks
        if c.row_level and (include_null or c.check_index != CHECK_NULL[0])
    ]
