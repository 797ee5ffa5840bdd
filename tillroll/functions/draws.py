"""Deterministic random values derived only from a seed, a salt and a row key.

``rand(seed)`` depends on partitioning and can change when a task is retried. Hashing the key
produces the same rows on any cluster, and different salts produce independent values.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from datetime import datetime, timedelta
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_contains,
    cos,
    get,
    greatest,
    lit,
    log1p,
    pmod,
    rint,
    sequence,
    shiftrightunsigned,
    split,
    sqrt,
    when,
    xxhash64,
)

from tillroll.functions import ColumnOrName, as_column
from tillroll.functions.clock import interval_literal, timestamp_ntz_literal
from tillroll.functions.money import CENT, from_cents
from tillroll.schema import BIGINT, INT

_SECOND = timedelta(seconds=1)


def random_bits(seed: int, salt: str, *keys: ColumnOrName) -> Column:
    """Hash the integer ``keys`` to 64 pseudorandom bits. Use each result for only one sample."""
    return xxhash64(
        lit(f"{seed}/{salt}"), *(as_column(key).cast(BIGINT) for key in keys)
    )


def random_fraction(bits: Column) -> Column:
    """Sample a double uniformly from ``[0, 1)``."""
    return shiftrightunsigned(bits, 11) * 2.0**-53


def random_int(bits: Column, low: Column | int, high: Column | int) -> Column:
    """Sample an integer uniformly from ``[low, high]``."""
    return pmod(bits, lit(high - low + 1)) + low


def random_decimal(bits: Column, low: Decimal, high: Decimal) -> Column:
    """Sample a value with two decimal places uniformly from ``[low, high]``."""
    return from_cents(random_int(bits, int(low / CENT), int(high / CENT)))


def random_choice(bits: Column, choices: Sequence[str]) -> Column:
    """Sample a string uniformly from a short list of ``choices``."""
    return word_at(choices, random_int(bits, 0, len(choices) - 1))


def random_normal_count(bits: Column, mean: float, min_value: int = 1) -> Column:
    """Sample N(``mean``, 1) with Box-Muller, round to an integer and clip at ``min_value``."""
    radius = sqrt(-2 * log1p(-random_fraction(bits)))
    angle = math.tau * random_fraction(xxhash64(bits))
    return greatest(rint(mean + radius * cos(angle)).cast(INT), lit(min_value))


def random_timestamp(bits: Column, start: datetime, end: datetime) -> Column:
    """Sample a timestamp uniformly from ``[start, end)`` in one-second steps."""
    seconds = max(math.ceil((end - start) / _SECOND), 1)
    return timestamp_ntz_literal(start) + interval_literal(_SECOND) * random_int(
        bits, 0, seconds - 1
    )


def random_distinct_ints(bits: Column, count: Column, population: int) -> Column:
    """Sample an array of ``count`` integers from ``[1, population]`` without replacement.

    Floyd's algorithm (Bentley and Floyd, "A Sample of Brilliance", CACM 30(9), 1987) takes
    ``count`` steps regardless of population size. ``count`` must be between 1 and ``population``.
    """

    def append_sample(samples: Column, upper_bound: Column) -> Column:
        candidate = random_int(xxhash64(bits, upper_bound), 1, upper_bound)
        is_duplicate = array_contains(samples, candidate)
        return array_append(
            samples, when(is_duplicate, upper_bound).otherwise(candidate)
        )

    high = lit(population).cast(BIGINT)
    return aggregate(
        sequence(high - count + 1, high), array().cast("array<bigint>"), append_sample
    )


def word_at(words: Sequence[str], index: Column) -> Column:
    """Return the word at the zero-based ``index``. Words must not contain newlines."""
    return get(split(lit("\n".join(words)), "\n"), index.cast(INT))
