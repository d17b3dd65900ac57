"""Rule model: column rules for validation and constraints for row annotation.

A ``ColumnRule`` switches on any of eight checks for one column. Rule sets are
kept in a rule table (one row per rule, the layout of ``COLUMN_RULE_SCHEMA``)
and loaded in ``rule_order``; a rule set is configuration, a few rows per
validated column, so it is read to the driver once to compile the plan.

A ``Constraint`` asks for one flag column on every row (see
``tablecheck.operators.annotate``). Constraint tables follow
``CONSTRAINT_SCHEMA``.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablecheck.functions.text import DECIMAL_NUMBER_PATTERN

# Check numbering and names, in the order a rule's checks run.
CHECK_TYPE = (1, "type")
CHECK_NULL = (2, "null")
CHECK_UNIQUE = (3, "unique")
CHECK_LENGTH = (4, "length")
CHECK_DATE = (5, "date")
CHECK_BOOLEAN = (6, "boolean")
CHECK_RANGE = (7, "range")
CHECK_FILE_FORMAT = (8, "file_format")

CHECK_NAMES = dict(
    [CHECK_TYPE, CHECK_NULL, CHECK_UNIQUE, CHECK_LENGTH, CHECK_DATE, CHECK_BOOLEAN,
     CHECK_RANGE, CHECK_FILE_FORMAT]
)

# Null-check polarity. "require" fails a column that has no missing value, the
# long-standing reading of the null switch in the rule tables; "forbid" fails a
# column that has any.
MISSING_REQUIRE = "require"
MISSING_FORBID = "forbid"

COLUMN_RULE_SCHEMA = (
    "rule_id BIGINT, rule_set STRING, target_table STRING, rule_order INT, "
    "column_name STRING, column_uuid STRING, table_uuid STRING, data_type STRING, "
    "data_length BIGINT, max_length BIGINT, min_length BIGINT, null_check BOOLEAN, "
    "type_check BOOLEAN, length_check BOOLEAN, date_check BOOLEAN, boolean_check BOOLEAN, "
    "file_format_check BOOLEAN, range_check BOOLEAN, unique_check BOOLEAN"
)

CONSTRAINT_SCHEMA = (
    "constraint_id BIGINT, rule_set STRING, target_table STRING, position INT, "
    "column_name STRING, data_type STRING, validation_type STRING, operator STRING, "
    "value STRING, min_value STRING, max_value STRING, enabled BOOLEAN"
)


@dataclass(frozen=True, kw_only=True)
class ColumnRule:
    """Checks to run on one column. Unset switches are off.

    ``column`` is matched against the table ignoring ASCII case; findings
    report it as written here.
    """

    column: str
    rule_id: int | None = None
    rule_order: int | None = None
    data_type: str | None = None
    data_length: int | None = None
    min_length: int | None = None
    max_length: int | None = None
    null_check: bool = False
    type_check: bool = False
    length_check: bool = False
    date_check: bool = False
    boolean_check: bool = False
    file_format_check: bool = False
    range_check: bool = False
    unique_check: bool = False

    def enabled_checks(self) -> list[tuple[int, str]]:
        switches = [
            (self.type_check, CHECK_TYPE),
            (self.null_check, CHECK_NULL),
            (self.unique_check, CHECK_UNIQUE),
            (self.length_check, CHECK_LENGTH),
            (self.date_check, CHECK_DATE),
            (self.boolean_check, CHECK_BOOLEAN),
            (self.range_check, CHECK_RANGE),
            (self.file_format_check, CHECK_FILE_FORMAT),
        ]
        return [check for on, check in switches if on]


def _rule_from_row(row) -> ColumnRule:
    d = row.asDict()
    return ColumnRule(
        column=d["column_name"],
        rule_id=d.get("rule_id"),
        rule_order=d.get("rule_order"),
        data_type=d.get("data_type"),
        data_length=d.get("data_length"),
        min_length=d.get("min_length"),
        max_length=d.get("max_length"),
        null_check=bool(d.get("null_check")),
        type_check=bool(d.get("type_check")),
        length_check=bool(d.get("length_check")),
        date_check=bool(d.get("date_check")),
        boolean_check=bool(d.get("boolean_check")),
        file_format_check=bool(d.get("file_format_check")),
        range_check=bool(d.get("range_check")),
        unique_check=bool(d.get("unique_check")),
    )


def load_rule_set(rule_table: DataFrame, rule_set: str) -> list[ColumnRule]:
    """The rules of ``rule_set``, in rule_order."""
    rows = (
        rule_table.where(F.col("rule_set") == F.lit(rule_set))
        .orderBy("rule_order", "rule_id")
        .collect()
    )
    return [_rule_from_row(r) for r in rows]


@dataclass(frozen=True)
class RuleSet:
    """One rule set of a rule table: its name, target tables and rules in order."""

    name: str
    targets: tuple[str, ...]
    rules: tuple[ColumnRule, ...]

    @property
    def target_table(self) -> str:
        if len(self.targets) != 1:
            raise ValueError(f"rule set {self.name!r} must name exactly one target table, "
                             f"got {list(self.targets)}")
        return self.targets[0]


def load_rule_sets(rule_table: DataFrame) -> dict[str, RuleSet]:
    """Every rule set of a rule table, read in one pass, by name (sorted)."""
    # A rule table holds a few rows per validated column; sort them here
    # rather than in a Spark stage of its own.
    rows = sorted(rule_table.collect(), key=lambda r: (r["rule_set"], r["rule_order"], r["rule_id"]))
    grouped: dict[str, list] = {}
    for r in rows:
        grouped.setdefault(r["rule_set"], []).append(r)
    out = {}
    for name, members in grouped.items():
        targets = tuple(sorted({r["target_table"] for r in members if r["target_table"] is not None}))
        out[name] = RuleSet(name, targets, tuple(_rule_from_row(r) for r in members))
    return out


# Annotation constraint kinds and LENGTH comparison operators.
CONSTRAINT_KINDS = ("DATATYPE", "NOTNULL", "BOOLEAN", "UNIQUE", "LENGTH", "RANGE")
LENGTH_OPERATORS = ("=", "!=", ">", "<", ">=", "<=")

PROBLEM_UNKNOWN_KIND = "unknown_kind"
PROBLEM_BAD_OPERATOR = "bad_operator"
PROBLEM_BAD_VALUE = "bad_value"
PROBLEM_BAD_BOUND = "bad_bound"
PROBLEM_EMPTY_RANGE = "empty_range"
PROBLEM_MISSING_COLUMN = "missing_column"
PROBLEM_NAME_CLASH = "name_clash"


def parse_bound(text: str | None) -> float | None:
    """A RANGE bound as a number; None when omitted. Raises on all but decimal numbers."""
    if text is None:
        return None
    if not re.fullmatch(DECIMAL_NUMBER_PATTERN, text):
        raise ValueError(f"not a decimal number: {text!r}")
    return float(text)


def _is_base10_integer(text: str | None) -> bool:
    return text is not None and re.fullmatch(r"[+-]?[0-9]+", text) is not None


@dataclass(frozen=True, kw_only=True)
class Constraint:
    """One annotation flag on ``column``.

    ``kind`` is DATATYPE, NOTNULL, BOOLEAN, UNIQUE, LENGTH or RANGE. LENGTH
    needs ``operator`` and an integer ``value``; RANGE takes optional
    ``min_value`` and ``max_value`` bounds. The flag column is named
    ``<column>_<kind>`` unless ``alias`` is given.
    """

    column: str
    kind: str
    data_type: str | None = None
    operator: str | None = None
    value: str | None = None
    min_value: str | None = None
    max_value: str | None = None
    alias: str | None = None
    constraint_id: int | None = None
    position: int | None = None

    @property
    def flag_name(self) -> str:
        return self.alias or f"{self.column}_{self.kind}"

    def problems(self) -> list[str]:
        """Configuration problems of this constraint on its own."""
        found: list[str] = []
        if self.kind not in CONSTRAINT_KINDS:
            found.append(PROBLEM_UNKNOWN_KIND)
        if self.kind == "LENGTH":
            if self.operator not in LENGTH_OPERATORS:
                found.append(PROBLEM_BAD_OPERATOR)
            if not _is_base10_integer(self.value):
                found.append(PROBLEM_BAD_VALUE)
        if self.kind == "RANGE":
            bounds = []
            for text in (self.min_value, self.max_value):
                try:
                    bounds.append(parse_bound(text))
                except ValueError:
                    found.append(PROBLEM_BAD_BOUND)
                    bounds.append(None)
            lo, hi = bounds
            if PROBLEM_BAD_BOUND not in found and lo is not None and hi is not None and lo > hi:
                found.append(PROBLEM_EMPTY_RANGE)
        return sorted(set(found), key=found.index)


def _constraint_from_row(row) -> Constraint:
    d = row.asDict()
    return Constraint(
        column=d["column_name"],
        kind=d["validation_type"],
        data_type=d.get("data_type"),
        operator=d.get("operator"),
        value=d.get("value"),
        min_value=d.get("min_value"),
        max_value=d.get("max_value"),
        constraint_id=d.get("constraint_id"),
        position=d.get("position"),
    )


def load_constraints(constraint_table: DataFrame, rule_set: str) -> list[Constraint]:
    """Enabled constraints of ``rule_set``, in position order."""
    rows = (
        constraint_table.where((F.col("rule_set") == F.lit(rule_set)) & F.col("enabled"))
        .orderBy("position", "constraint_id")
        .collect()
    )
    return [_constraint_from_row(r) for r in rows]
