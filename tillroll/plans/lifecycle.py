"""Deploy, describe and truncate the database tables."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from tillroll.analytics.business import table_row_counts
from tillroll.schema import CUSTOMERS, TABLES, Table
from tillroll.session import run_for_each
from tillroll.sources.database import Database, ScratchDatabase, WorkingCopy
from tillroll.sources.tables import Source, require_declared_schema, create_summary_df


def describe_database(database: Database) -> DataFrame:
    """Return catalog metadata for each column of the seven tables, with its table's row count."""
    existing_tables = database.table_names()
    columns = []
    for table in TABLES:
        if table.name not in existing_tables:
            raise LookupError(
                f"{database.name} has no table {table.name}; deploy the schema first"
            )
        required_cols = {field.name for field in table.fields if field.required}
        for position, (name, data_type) in enumerate(database[table].dtypes, 1):
            columns.append(
                (table.name, name, position, data_type, name in required_cols)
            )
    columns_df = create_summary_df(
        database.spark,
        columns,
        "table_name string, column_name string, column_no int, data_type string, required boolean",
    )
    counts = table_row_counts(database.spark, database).withColumnRenamed(
        "count", "row_count"
    )
    return columns_df.join(counts, "table_name")


def truncate_tables(database: Database, tables: Iterable[Table]) -> DataFrame:
    """Truncate ``tables`` and their dependents, and return a summary of all seven tables.

    ``next_id`` is the id that would be assigned to a table's next row.
    """
    spark = database.spark
    rows_before = run_for_each(spark, lambda table: database[table].count(), TABLES)
    database.truncate(tables)

    def summarize_table(table: Table) -> tuple:
        df = database[table]
        next_id = database.next_id(table)
        return table.name, rows_before[table], df.count(), len(df.columns), next_id

    return create_summary_df(
        spark,
        run_for_each(spark, summarize_table, TABLES).values(),
        "table_name string, rows_before bigint, rows_after bigint, column_count int,"
        " next_id bigint",
    )


def reset(database: Database) -> DataFrame:
    """Truncate all seven tables and reset their id sequences for a new load."""
    return truncate_tables(database, TABLES)


def deploy_schema(
    spark: SparkSession, source: Source, target: Database | None = None
) -> DataFrame:
    """Validate ``source`` against the declared schema, then create and describe empty tables."""
    run_for_each(
        spark, lambda table: require_declared_schema(spark, source, table), TABLES
    )
    database = target or ScratchDatabase(spark)
    database.create_tables()
    return describe_database(database)


def reset_database(spark: SparkSession, source: Source) -> DataFrame:
    """Dry-run ``reset`` on a working copy and return a before/after summary of each table."""
    return reset(WorkingCopy(spark, source, TABLES))


def truncate_with_dependents(
    spark: SparkSession, source: Source, table: Table = CUSTOMERS
) -> DataFrame:
    """Dry-run a cascading truncate of ``table`` on a working copy; return before/after counts."""
    return truncate_tables(WorkingCopy(spark, source, TABLES), [table]).drop(
        "column_count"
    )
