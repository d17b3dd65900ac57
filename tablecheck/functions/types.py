"""Type names as rules spell them.

Rules name the expected type of a column the way Spark's JVM side names it
(``DataType.typeName`` in Scala): ``long`` rather than ``bigint``, ``integer``
rather than ``int`` and ``decimal(12,2)`` with precision and scale. PySpark's
``typeName()`` drops the parameters of decimals and intervals, so those use
``simpleString()`` instead.
"""

from __future__ import annotations


from pyspark.sql import types as T

_PARAMETRISED = (
    T.DecimalType,
    T.DayTimeIntervalType,
    T.YearMonthIntervalType,
    T.CharType,
    T.VarcharType,
)

# Every scalar type name a rule may expect, written exactly as the JVM writes it;
# decimal(p,s) is matched by pattern.
SCALAR_TYPE_NAMES = (
    "string",
    "byte",
    "short",
    "integer",
    "long",
    "float",
    "double",
    "boolean",
    "binary",
    "date",
    "timestamp",
    "timestamp_ntz",
)

# Java regex for an exactly written decimal type name.
DECIMAL_TYPE_PATTERN = r"\Adecimal\(([0-9]+),([0-9]+)\)\z"


def jvm_type_name(data_type: T.DataType) -> str:
    """Name of ``data_type`` as the JVM's ``DataType.typeName`` gives it."""
    if isinstance(data_type, _PARAMETRISED):
        return data_type.simpleString()
    return data_type.typeName()


def is_numeric(data_type: T.DataType) -> bool:
    """True for Spark's numeric types."""
    return isinstance(data_type, T.NumericType)


def is_floating(data_type: T.DataType) -> bool:
    """True for float and double."""
    return isinstance(data_type, (T.FloatType, T.DoubleType))
