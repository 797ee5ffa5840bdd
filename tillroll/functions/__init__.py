"""Column expressions that use only built-in Spark functions and run entirely in the JVM."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import col

ColumnOrName = Column | str


def as_column(column: ColumnOrName) -> Column:
    """Convert a column name to a ``Column`` if needed, as built-in Spark functions do."""
    return col(column) if isinstance(column, str) else column
