"""Resolve rule column names against a table schema, before any scan.

A name resolves to the column spelled exactly the same, else to the single
column equal to it ignoring ASCII case. Names are looked up in the top-level
schema only, so a dot never means nesting. All unresolved names of a rule set
are reported together in one ``UnresolvedColumnsError``.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame

_ASCII_LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


class UnresolvedColumnsError(ValueError):
    """Raised when rule columns name no column of the table."""

    def __init__(self, names: Sequence[str], table: str | None = None):
        self.names = list(names)
        self.table = table
        where = f" of table {table}" if table else ""
        super().__init__(f"columns not found{where}: {', '.join(self.names)}")


def ascii_lower(name: str) -> str:
    """``name`` with ASCII upper-case letters lowered, other characters kept."""
    return name.translate(_ASCII_LOWER)


def resolve_name(columns: Sequence[str], name: str) -> str | None:
    """The table column ``name`` refers to, or None."""
    if name in columns:
        return name
    matches = [c for c in columns if ascii_lower(c) == ascii_lower(name)]
    return matches[0] if len(matches) == 1 else None


def resolve_all(df: DataFrame, names: Iterable[str], table: str | None = None) -> dict[str, str]:
    """Map every name to its column; raise naming all unresolved ones."""
    columns = df.columns
    resolved: dict[str, str] = {}
    missing: list[str] = []
    for name in names:
        hit = resolve_name(columns, name)
        if hit is None:
            if name not in missing:
                missing.append(name)
        else:
            resolved[name] = hit
    if missing:
        raise UnresolvedColumnsError(missing, table)
    return resolved
