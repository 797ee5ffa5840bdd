"""Exact decimal arithmetic for money. No floats are used, and half cents round away from zero."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, try_divide
from pyspark.sql.types import DecimalType

from tillroll.functions import ColumnOrName, as_column
from tillroll.schema import BIGINT, MONEY

CENT = Decimal("0.01")
# TOTAL_TYPE holds a sum of order totals or one line amount; GRAND_TOTAL_TYPE a sum of line amounts.
TOTAL_TYPE = DecimalType(20, 2)
GRAND_TOTAL_TYPE = DecimalType(30, 2)


def to_money(amount: ColumnOrName) -> Column:
    """Cast ``amount`` to ``MONEY``, rounding to the nearest cent. Return null on overflow."""
    return as_column(amount).try_cast(MONEY)


def to_cents(amount: ColumnOrName) -> Column:
    """Convert a money column to integer cents."""
    return (as_column(amount) * 100).cast(BIGINT)


def from_cents(cents: ColumnOrName) -> Column:
    """Convert integer cents to a money column."""
    return (as_column(cents) * lit(CENT)).cast(MONEY)


def placeholder_total() -> Column:
    """Return the zero placeholder for an order total that has not been computed yet."""
    return lit(0).cast(MONEY)


def line_amount(quantity: ColumnOrName = "quantity") -> Column:
    """Multiply ``quantity`` by ``unit_price``. The result cannot overflow for 32-bit quantities."""
    return (as_column(quantity) * col("unit_price")).cast(TOTAL_TYPE)


def sum_money(amount: ColumnOrName = "total_amount") -> Column:
    """Return an aggregate expression that sums a money column."""
    return F.sum(amount).cast(TOTAL_TYPE)


def sum_line_amounts(quantity: ColumnOrName = "quantity") -> Column:
    """Return an aggregate expression that sums ``quantity * unit_price`` for 32-bit quantities."""
    return F.sum(line_amount(quantity)).cast(GRAND_TOTAL_TYPE)


def mean_money(total: ColumnOrName, count: ColumnOrName) -> Column:
    """Return the mean rounded to the nearest cent, or null if ``count`` is zero.

    Spark's decimal ``avg`` keeps six decimal places, so double rounding can turn 0.0049998 into
    0.01. This division keeps twenty, which is enough for any count.
    """
    return try_divide(total, count).cast(MONEY)
