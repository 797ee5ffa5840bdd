"""Read declared tables from a Parquet folder or a table provider."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from os import PathLike, fspath
from typing import Protocol

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillroll.errors import SchemaMismatchError
from tillroll.schema import TABLES, Table


class TableProvider(Protocol):
    """Any object that maps tables to DataFrames, such as a ``Database`` or a plain dictionary."""

    def __getitem__(self, table: Table, /) -> DataFrame: ...


# A folder containing NAME.parquet for each table, or a table provider.
Source = str | PathLike | TableProvider


def read(spark: SparkSession, source: Source, table: Table) -> DataFrame:
    """Read ``table`` from ``source``. Files use the declared schema, never an inferred one."""
    if isinstance(source, str | PathLike):
        return spark.read.schema(table.schema).parquet(_path(source, table))
    return source[table]


def read_all_tables(spark: SparkSession, source: Source) -> dict[Table, DataFrame]:
    """Read all seven database tables from ``source``."""
    return {table: read(spark, source, table) for table in TABLES}


def require_declared_schema(spark: SparkSession, source: Source, table: Table) -> None:
    """Fail unless ``table`` in ``source`` has exactly the declared columns and types."""
    is_path = isinstance(source, str | PathLike)
    df = spark.read.parquet(_path(source, table)) if is_path else source[table]
    actual = df.schema.simpleString().lower()
    expected = table.schema.simpleString()
    if actual != expected:
        raise SchemaMismatchError(
            f"{table.name} is declared as {expected} but given as {actual}"
        )


def create_summary_df(
    spark: SparkSession, rows: Iterable[Sequence], schema_ddl: str
) -> DataFrame:
    """Create a small DataFrame, such as one row per table, without starting a Python worker."""
    schema = StructType.fromDDL(schema_ddl)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def _path(folder: str | PathLike, table: Table) -> str:
    return f"{fspath(folder).rstrip('/')}/{table.file_name}.parquet"
