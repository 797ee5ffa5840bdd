"""Column expressions and DataFrame helpers shared by the corpus operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    make_valid_utf8,
    row_number,
    struct,
)

WORD = r"[^\x20\x09-\x0D]+"


def sanitize_text(column: Column | str) -> Column:
    """Replace null with an empty string and invalid UTF-8 bytes with U+FFFD."""
    return coalesce(make_valid_utf8(column), lit(""))


def null_safe_key(*columns: Column | str) -> Column:
    """Build a null-safe composite join key from ``columns``."""
    exprs = (col(column) if isinstance(column, str) else column for column in columns)
    return struct(*(expr.alias(f"part_{i}") for i, expr in enumerate(exprs)))


def unique_column_name(df: DataFrame, name: str) -> str:
    """Append underscores to ``name`` until it no longer collides with a column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def pack_columns(df: DataFrame, **columns: Column) -> DataFrame:
    """Nest the input columns in a ``row`` struct to avoid collisions with the added ``columns``."""
    aliased_columns = (column.alias(name) for name, column in columns.items())
    return df.select(struct("*").alias("row"), *aliased_columns)


def unpack_columns(packed_df: DataFrame, *added_columns: str) -> DataFrame:
    """Undo ``pack_columns``, keeping ``added_columns`` in place of any with the same name."""
    retained_columns = [
        name
        for name in packed_df.schema["row"].dataType.names
        if name.lower() not in added_columns
    ]
    return packed_df.select(
        *(col("row")[name].alias(name) for name in retained_columns), *added_columns
    )


def join_rows_by_key(df: DataFrame, key: Column, keys_df: DataFrame) -> DataFrame:
    """Inner-join ``keys_df`` on its ``key`` column to one row of ``df``, packed as ``row``.

    Rows of ``df`` with the same ``key`` are deduplicated before the shuffle.
    """
    key_window = Window.partitionBy("key").orderBy("key")
    # Identical key types let the join reuse the window's shuffle.
    packed_df = pack_columns(df, key=key.cast(keys_df.schema["key"].dataType))
    numbered_df = packed_df.withColumn("copy_no", row_number().over(key_window))
    return numbered_df.filter("copy_no = 1").select("key", "row").join(keys_df, "key")
