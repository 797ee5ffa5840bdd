"""Large array literals and binary search over sorted range boundaries."""

from __future__ import annotations

import json
from collections.abc import Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql.functions import aggregate, from_json, get, lit, when

from tillroll.functions import ColumnOrName, as_column


def array_literal(values: Iterable[int], element_type: str = "bigint") -> Column:
    """Build an array literal that stays a single query plan node even with thousands of elements."""
    return from_json(lit(json.dumps(list(values))), f"array<{element_type}>")


def range_index(value: ColumnOrName, starts: Sequence[int]) -> Column:
    """Binary search ascending ``starts`` for the index of the last one <= ``value``; 0 if none."""
    boundaries, value = array_literal(starts), as_column(value)
    steps = array_literal(
        (2**power for power in reversed(range(len(starts).bit_length()))), "int"
    )

    def advance(index: Column, step: Column) -> Column:
        return when(get(boundaries, index + step) <= value, index + step).otherwise(
            index
        )

    return aggregate(steps, lit(0), advance)


def range_start(value: ColumnOrName, starts: Sequence[int]) -> Column:
    """Return the last of the ascending ``starts`` that is <= ``value``, or the first if none is."""
    if len(starts) == 1:
        return lit(starts[0]).cast("bigint")
    return array_literal(starts)[range_index(value, starts)]
