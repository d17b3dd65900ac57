"""File-format detection from the leading bytes of a binary column.

Only the first four bytes decide, and a blob shorter than four bytes is
``unknown`` even when its bytes begin a known signature (a bare ``FF D8 FF``).
The expression is a ``CASE`` over ``hex(substring(blob, 1, 4))``: no UDF, so it
runs inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tablecheck.functions.text import as_column

UNKNOWN = "unknown"

# Leading-byte signatures, as upper-case hex prefixes of the first four bytes,
# and the format each one names. The jpeg signature fixes three bytes only.
SIGNATURES = (
    ("25504446", "pdf"),
    ("FFD8FF", "jpeg"),
    ("89504E47", "png"),
    ("504B0304", "zip"),
)

KNOWN_FORMATS = tuple(fmt for _, fmt in SIGNATURES)


def detected_format(c: Column | str) -> Column:
    """Format label of each blob: pdf, jpeg, png, zip or unknown. Never null."""
    blob = as_column(c)
    head = F.hex(F.substring(blob, 1, 4))
    label = None
    for prefix, fmt in SIGNATURES:
        cond = head.startswith(prefix)
        label = F.when(cond, F.lit(fmt)) if label is None else label.when(cond, F.lit(fmt))
    label = label.otherwise(F.lit(UNKNOWN))
    return F.when(blob.isNotNull() & (F.length(blob) >= 4), label).otherwise(F.lit(UNKNOWN))


def format_reason(expected: str) -> str:
    """Finding text when a blob is not of the expected format."""
    return f"Invalid format: not a {expected.upper()}"
