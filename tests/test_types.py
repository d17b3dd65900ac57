"""Type names as rules spell them."""

from __future__ import annotations

import pytest
from pyspark.sql import types as T

from tablecheck.functions.types import jvm_type_name


@pytest.mark.parametrize("data_type, name", [
    (T.StringType(), "string"),
    (T.LongType(), "long"),
    (T.IntegerType(), "integer"),
    (T.ShortType(), "short"),
    (T.ByteType(), "byte"),
    (T.DoubleType(), "double"),
    (T.FloatType(), "float"),
    (T.BooleanType(), "boolean"),
    (T.BinaryType(), "binary"),
    (T.DateType(), "date"),
    (T.TimestampType(), "timestamp"),
    (T.TimestampNTZType(), "timestamp_ntz"),
    (T.DecimalType(12, 2), "decimal(12,2)"),
    (T.DayTimeIntervalType(T.DayTimeIntervalType.DAY, T.DayTimeIntervalType.DAY), "interval day"),
    (T.ArrayType(T.StringType()), "array"),
    (T.MapType(T.StringType(), T.LongType()), "map"),
    (T.StructType([T.StructField("a", T.LongType())]), "struct"),
])
def test_jvm_type_names(data_type, name):
    assert jvm_type_name(data_type) == name
