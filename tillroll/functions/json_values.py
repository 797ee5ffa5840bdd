"""Strictly typed extraction of JSON values from variant columns.

Unlike a typed JSON reader, a variant distinguishes a missing field (SQL null) from an explicit
``null``, and ``2`` from ``"2"``. Each function returns null on a type mismatch.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import regexp_extract, schema_of_variant, when

from tillroll.schema import INT, MONEY, TEXT, TIME

_TIME_PATTERN = r"\A(?!0000)\d{4}-\d\d-\d\d \d\d:\d\d:\d\d\z"


def json_string(value: Column) -> Column:
    """Extract and unescape a JSON string."""
    return when(schema_of_variant(value) == "STRING", value.try_cast(TEXT))


def json_int(value: Column) -> Column:
    """Extract a JSON integer literal, or null if it doesn't fit in 32 bits."""
    return when(schema_of_variant(value) == "BIGINT", value.try_cast(INT))


def json_money(value: Column) -> Column:
    """Extract a JSON number rounded to the nearest cent, or null if it overflows ``MONEY``."""
    return when(
        ~schema_of_variant(value).isin("STRING", "BOOLEAN"), value.try_cast(MONEY)
    )


def json_time(value: Column) -> Column:
    """A real time written like ``"2023-05-06 18:30:00"``."""
    return regexp_extract(json_string(value), _TIME_PATTERN, 0).try_cast(TIME)
