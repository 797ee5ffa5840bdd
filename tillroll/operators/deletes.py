"""Implement the schema's ON DELETE actions (RESTRICT, CASCADE and SET NULL) as joins."""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, lit, when

from tillroll.operators import union_all
from tillroll.operators.skew import flag_matches, skew_join, prefilter_by_batch
from tillroll.schema import (
    BIGINT,
    TABLES,
    ForeignKey,
    OnDelete,
    Table,
    get_child_tables,
)
from tillroll.sources.database import TableChange
from tillroll.sources.tables import TableProvider


def find_restricted_ids(tables: TableProvider, parent: Table) -> DataFrame | None:
    """Return the ``parent`` ids referenced by RESTRICT foreign keys, with ``child_rows`` counts.

    Return None if no RESTRICT foreign key references the table.
    """
    reference_dfs = [
        tables[child].select(fk.column)
        for child, fk in get_child_tables(parent)
        if fk.on_delete is OnDelete.RESTRICT
    ]
    if not reference_dfs:
        return None
    return (
        union_all(reference_dfs).groupBy(parent.id).agg(count("*").alias("child_rows"))
    )


def check_delete_requests(
    tables: TableProvider, table: Table, requests_df: DataFrame
) -> DataFrame:
    """Check delete requests (a ``request_id`` plus keys of ``table``) against RESTRICT constraints.

    Return one row per request and existing key, with the number of blocking ``child_rows``. As in
    a SQL statement, one blocked key fails the entire request, which is flagged as ``refused``.
    """
    requested_df = requests_df.select("request_id", *table.key).dropna().distinct()
    existing_df = prefilter_by_batch(
        tables[table].select(*table.key), requests_df, *table.key
    )
    requested_df = skew_join(requested_df, existing_df, table.key, "semi")
    restricted_df = find_restricted_ids(tables, table)
    if restricted_df is None:
        return requested_df.withColumns(
            {"child_rows": lit(0).cast(BIGINT), "refused": lit(False)}
        )
    counts_df = skew_join(requested_df, restricted_df, table.key, "left").fillna(
        0, "child_rows"
    )
    rejected_df = counts_df.filter("child_rows > 0").select("request_id").distinct()
    return flag_matches(counts_df, rejected_df, "request_id", "refused")


def plan_deletes(keys: Mapping[Table, DataFrame]) -> dict[Table, TableChange]:
    """Plan the change to each table affected by deleting the rows identified by ``keys``.

    The keys must exist and must have passed ``check_delete_requests``. Rows that were already
    orphaned are left unchanged.
    """
    deleted_keys = {
        table: df.select(*table.key).distinct() for table, df in keys.items()
    }

    def get_propagating_fks(table: Table) -> list[ForeignKey]:
        affected_fks = (fk for fk in table.foreign_keys if fk.parent in deleted_keys)
        return [fk for fk in affected_fks if fk.on_delete is not OnDelete.RESTRICT]

    def apply_deletes(table: Table, stored_df: DataFrame) -> DataFrame:
        df = stored_df
        for fk in get_propagating_fks(table):
            if fk.on_delete is OnDelete.CASCADE:
                df = skew_join(
                    df, deleted_keys[fk.parent], fk.column, "anti", base=stored_df
                )
            else:
                df = _nullify_foreign_key(df, deleted_keys[fk.parent], fk.column)
        return (
            df.join(deleted_keys[table], list(table.key), "anti")
            if table in deleted_keys
            else df
        )

    changes = {}
    for table in TABLES:
        sources = [table, *(fk.parent for fk in get_propagating_fks(table))]
        if key_dfs := [
            deleted_keys[source] for source in sources if source in deleted_keys
        ]:
            changes[table] = TableChange(key_dfs, partial(apply_deletes, table))
    return changes


def nullify_orphan_keys(
    df: DataFrame, table: Table, parents: TableProvider
) -> DataFrame:
    """Apply the SET NULL actions of ``table`` to rows whose parent no longer exists."""
    for fk in table.foreign_keys:
        if fk.on_delete is OnDelete.SET_NULL:
            flagged_df = flag_matches(df, parents[fk.parent], fk.column, "_known")
            df = flagged_df.withColumn(fk.column, when(col("_known"), col(fk.column)))
    return df.drop("_known")


def _nullify_foreign_key(
    df: DataFrame, parent_ids_df: DataFrame, column: str
) -> DataFrame:
    flagged_df = flag_matches(df, parent_ids_df, column, "_detached")
    return flagged_df.withColumn(column, when(~col("_detached"), col(column))).drop(
        "_detached"
    )
