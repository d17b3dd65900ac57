"""SQL literals for expressions built as text.

Wide unpivots (one struct per check or per column) are written as one SQL
expression and parsed once by Spark, instead of thousands of small Column
calls; these helpers quote the literal values safely.
"""

from __future__ import annotations


def sql_string(value: str | None) -> str:
    """A Spark SQL string literal (or NULL) for ``value``."""
    if value is None:
        return "CAST(NULL AS STRING)"
    escaped = value.replace("\\", "\\\\").replace("'", "\\'")
    return f"'{escaped}'"


def sql_long(value: int | None) -> str:
    """A Spark SQL BIGINT literal (or NULL)."""
    return "CAST(NULL AS BIGINT)" if value is None else f"CAST({int(value)} AS BIGINT)"


def sql_int(value: int | None) -> str:
    """A Spark SQL INT literal (or NULL)."""
    return "CAST(NULL AS INT)" if value is None else f"CAST({int(value)} AS INT)"


def sql_identifier(name: str) -> str:
    """A back-quoted column reference."""
    return "`" + name.replace("`", "``") + "`"
