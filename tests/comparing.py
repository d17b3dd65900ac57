"""The test-data folders, and results of two engines in one comparable form.

TEST_DATA_DIR names the folder holding sf0.001, sf0.01 and sf0.1.
"""

from __future__ import annotations

import datetime
import decimal
import math
import os

DATA_DIR = os.environ["TEST_DATA_DIR"]
SF_SMALL = os.path.join(DATA_DIR, "sf0.001")
SF_TEST = os.path.join(DATA_DIR, "sf0.01")


def normalise(value):
    """A comparable, hashable form of one result value."""
    if isinstance(value, datetime.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(datetime.timezone.utc).replace(tzinfo=None)
        return ("ts", value.isoformat())
    if isinstance(value, decimal.Decimal):
        return ("num", round(float(value), 6))
    if isinstance(value, float):
        return ("num", None if math.isnan(value) else round(value, 6))
    if isinstance(value, bool):
        return ("bool", value)
    if isinstance(value, int):
        return ("num", float(value))
    if isinstance(value, (list, tuple)):
        return ("list", tuple(normalise(v) for v in value))
    if isinstance(value, (bytes, bytearray, memoryview)):
        return ("bytes", bytes(value))
    return ("v", value)


def row_multiset(rows) -> list:
    return sorted((tuple(normalise(v) for v in r) for r in rows), key=repr)
