"""Rule-driven data validation for large tables on Spark.

Declare what each column should look like with ``ColumnRule`` (type, missing
values, uniqueness, exact length, date format, Boolean values, length range,
file format of binary content) and validate a DataFrame with
``validate_table``; all checks share one scan. ``annotate_constraints`` keeps
every row and adds one flag column per ``Constraint`` instead.
"""

from tablecheck.operators.annotate import annotate_constraints
from tablecheck.operators.validate import (
    check_results,
    has_violation,
    validate_table,
    validation_report,
)
from tablecheck.rules import ColumnRule, Constraint, load_constraints, load_rule_set, load_rule_sets

__all__ = [
    "ColumnRule",
    "Constraint",
    "annotate_constraints",
    "check_results",
    "has_violation",
    "load_constraints",
    "load_rule_set",
    "load_rule_sets",
    "validate_table",
    "validation_report",
]
