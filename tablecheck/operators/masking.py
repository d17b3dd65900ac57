"""Masking of numbers and remarks so that a copy keeps its form, its keys and its faults.

The digits of a value are replaced by others through a permutation that depends on a
secret: equal digits always become equal ones and different digits different ones, so
joins, duplicates and lengths stay as they are. No list of replaced numbers exists.
"""

from __future__ import annotations

import hashlib
import re

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

ROUNDS = 10
#: Longer runs of digits are replaced block by block.
BLOCK = 1000
_DIGITS = re.compile("[0-9]")


def permuted_digits(digits: str, key: bytes) -> str:
    """Another string of as many digits: a Feistel network of ``ROUNDS`` rounds on its two halves.

    Each round adds a keyed hash of one half to the other, modulo its number of values, which
    can be undone; so no two strings of one length become the same.
    """
    half = len(digits) // 2
    parts, sizes = [digits[:half], digits[half:]], [half, len(digits) - half]
    for turn in range(ROUNDS):
        to = turn % 2
        if sizes[to]:
            seed = hashlib.blake2b(f"{turn}:{len(digits)}:{parts[1 - to]}".encode(), key=key).digest()
            added = int.from_bytes(hashlib.shake_256(seed).digest(sizes[to] // 2 + 16))
            parts[to] = str((int(parts[to]) + added) % 10 ** sizes[to]).zfill(sizes[to])
    return "".join(parts)


def masked_number(value: str, key: bytes) -> str:
    """The value with its ASCII digits, read as one string, replaced; all else stays."""
    digits = "".join(_DIGITS.findall(value))
    new = iter("".join(permuted_digits(digits[at : at + BLOCK], key) for at in range(0, len(digits), BLOCK)))
    return _DIGITS.sub(lambda _: next(new), value)


def masked_digits(c: str, secret: str | bytes, purpose: str) -> Column:
    """A text column with masked numbers; columns with the same ``purpose`` are replaced alike, null stays null."""
    secret = secret.encode() if isinstance(secret, str) else secret
    key = hashlib.blake2b(purpose.encode(), key=hashlib.blake2b(secret).digest()).digest()

    @F.pandas_udf("string")
    def each(values: pd.Series) -> pd.Series:
        known = {value: masked_number(value, key) for value in values.dropna().unique()}
        return values.map(known, na_action="ignore").astype(object)

    return each(F.col(c))


def masked_remark(c: str) -> Column:
    """A text with every letter and number of any script replaced by ``x``; its length stays."""
    return F.regexp_replace(c, r"[\p{L}\p{N}]", "x")
