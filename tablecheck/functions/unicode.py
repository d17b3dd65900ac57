"""One form for texts that look alike: spacing, letter case and encoding of accents.

Spark has no built-in for canonical decomposition or full case folding, so this
is a vectorised Python function. Apply it to distinct values, not to every row.
"""

from __future__ import annotations

import re
import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

# The characters with the Unicode property White_Space.
WHITE_SPACE = r"\t\n\v\f\r \u0085\u00a0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
_SPACES = re.compile(f"[{WHITE_SPACE}]+")


def compared_text(value: str) -> str:
    """White space as single spaces, none at the ends; decomposed, case-folded and decomposed again."""
    spaced = _SPACES.sub(" ", value).strip(" ")
    return unicodedata.normalize("NFD", unicodedata.normalize("NFD", spaced).casefold())


def compared(c: Column) -> Column:
    """``compared_text`` of a text column; null for null."""

    @F.pandas_udf("string")
    def each(values: pd.Series) -> pd.Series:
        return values.map(compared_text, na_action="ignore")

    return each(c)
