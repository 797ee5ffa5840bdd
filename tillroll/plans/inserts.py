"""Append a feed of insert batches to any of the seven tables."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_contains, col, when

from tillroll.functions.clock import DEFAULT_LOAD_TIME
from tillroll.operators import integrity, union_tables
from tillroll.operators.ordering import assign_keys
from tillroll.operators.updates import get_column_default
from tillroll.operators.versions import deduplicate_feed
from tillroll.plans.appending import recover_pending_append
from tillroll.schema import INSERT_ROWS, TABLES, Table
from tillroll.session import run_for_each, run_concurrently
from tillroll.sources.database import Database, WorkingCopy
from tillroll.sources.scratch import materialize
from tillroll.sources.tables import Source, read


@dataclass(frozen=True)
class InsertResult:
    """Appended rows (with ``row_id``) and rejected rows (with ``reasons``) for one table."""

    appended: DataFrame
    refused: DataFrame


def append_batches(
    database: Database, feed: DataFrame, load_time: datetime
) -> dict[Table, InsertResult]:
    """Append each batch in ``feed`` to its target table. One invalid row rejects its whole batch.

    Columns listed in ``omitted_columns`` get their defaults; other nulls are preserved. All batches
    are validated against the tables as they were before the call. On a unique key conflict, the
    existing row takes precedence, then the lowest ``row_id``. New ids are assigned in ``row_id``
    order. Rejected batches are written to ``refused_inserts_into_<table>``; rows for unknown tables
    are ignored.
    """
    spark = database.spark
    recover_pending_append(database)
    feed = materialize(deduplicate_feed(feed).sortWithinPartitions("table_name"))

    def prepare_inserts(table: Table) -> InsertResult:
        accepted_df, rejected_df = integrity.split_batches(
            _validate_feed_rows(database, table, feed, load_time)
        )
        value_cols = (col(field.name).cast(field.type) for field in table.sent_fields)
        accepted_df = accepted_df.select("row_id", *value_cols)

        def assign_ids() -> DataFrame:
            if table.id is None:
                return accepted_df
            return assign_keys(
                accepted_df, table.id, ["row_id"], database.next_id(table)
            )

        report_name = f"refused_inserts_into_{table.name}"
        write_rejected = partial(database.file_report, table, report_name, rejected_df)
        return InsertResult(*run_concurrently(spark, assign_ids, write_rejected))

    results = run_for_each(spark, prepare_inserts, TABLES)
    database.insert({table: result.appended for table, result in results.items()})
    return results


def bulk_append(spark: SparkSession, source: Source) -> DataFrame:
    """Dry-run appending the pending insert batches, with generated ids and column defaults.

    Runs ``append_batches`` on a working copy, and returns each appended row as stored, with its
    ``row_id`` and ``table_name``. Columns that don't exist in the row's table are null.
    """
    database = WorkingCopy(spark, source, TABLES)
    results = append_batches(
        database, read(spark, source, INSERT_ROWS), DEFAULT_LOAD_TIME
    )
    appended_by_table = {
        table: result.appended.select("row_id", *table.key).join(
            database[table], list(table.key)
        )
        for table, result in results.items()
    }
    id_cols = [table.id for table in TABLES if table.id]
    value_cols = INSERT_ROWS.columns[INSERT_ROWS.columns.index("address") :]
    return union_tables(appended_by_table).select(
        "row_id", "table_name", *id_cols, *value_cols
    )


def _validate_feed_rows(
    database: Database, table: Table, feed: DataFrame, load_time: datetime
) -> DataFrame:
    """Apply defaults to the feed rows for ``table`` and record validation errors in ``reasons``."""
    value_cols = [
        when(
            array_contains("omitted_columns", field.name),
            get_column_default(field, load_time),
        )
        .otherwise(col(field.name))
        .alias(field.name)
        for field in table.sent_fields
    ]
    df = feed.filter(col("table_name") == table.name).select(
        "row_id", "batch_id", *value_cols
    )
    unique_keys = (
        [[column] for column in table.unique_columns] if table.id else [table.key]
    )
    flagged_df, fk_rules = integrity.foreign_key_rules(df, table.foreign_keys, database)
    flagged_df, unique_rules = integrity.uniqueness_rules(
        flagged_df, df, unique_keys, database[table]
    )
    rules = [*integrity.row_rules(df, table), *fk_rules, *unique_rules]
    return materialize(
        integrity.with_reasons(flagged_df, rules).select(*df.columns, "reasons")
    )
