"""The order database, stored as Parquet tables in the Spark catalog.

Parquet has no ``UPDATE`` or ``DELETE``, so each table is partitioned by id range, and a change
overwrites only the partitions that contain affected rows. Spark replaces a partition once its new
files are complete, so a failed job leaves the old rows intact, and a successful one leaves no stale
rows.

Auxiliary data about a table, such as rejected rows, is stored in side tables named after it, which
are dropped when it is truncated or dropped. Only one job may write to a database at a time.
"""

from __future__ import annotations

import atexit
import math
import re
from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass
from datetime import datetime, timezone
from functools import partial
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnotnull, percentile_approx
from pyspark.sql.types import StructType

from tillroll.errors import NotPublishedError, TargetInUseError
from tillroll.functions.ranges import range_start
from tillroll.operators import union_all
from tillroll.operators.ordering import next_id
from tillroll.operators.skew import estimate_size_bytes, skew_join
from tillroll.schema import TABLES, Table, group_by_load_order, with_dependents
from tillroll.session import run_for_each, run_concurrently
from tillroll.sources.scratch import materialize, scratch_path
from tillroll.sources.tables import Source, read

# Target row count per id-range partition, the smallest unit that a change rewrites.
RANGE_ROWS_CONF = "spark.tillroll.table.rangeRows"
_DEFAULT_RANGE_ROWS = 200_000_000
# The partition column holds the start of a row's id range. It is hidden from ``Database`` readers.
_RANGE_COLUMN = "id_range"
_FIRST_RANGE = -(2**63)
_PROPERTY_PREFIX = "tillroll."


@dataclass(frozen=True)
class TableChange:
    """An update or delete, where ``apply`` transforms a subset of a table's rows.

    ``apply`` may only modify or drop rows that match one of the ``keys`` DataFrames on all of that
    DataFrame's columns. It must not modify any row's ``Table.range_key``.
    """

    keys: Sequence[DataFrame]
    apply: Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class _PartitionRewrite:
    """Replacement rows for a set of partitions.

    Dynamic partition overwrite skips partitions that receive no rows, so ``emptied`` lists them.
    """

    rows: DataFrame
    starts: list[int]
    emptied: list[int]


class Database:
    """A catalog database. ``database[ORDERS]`` reads a table.

    These methods write rows as given. The jobs in ``tillroll.plans`` enforce schema constraints.
    """

    def __init__(self, spark: SparkSession, name: str) -> None:
        if not re.fullmatch(r"\w+", name, re.ASCII):
            raise ValueError(f"not a database name: {name!r}")
        self.spark = spark
        self.name = name

    def create(self, location: str | None = None) -> Database:
        """Create the database if it doesn't exist, in Spark's warehouse directory by default."""
        clause = f" LOCATION {_quote_sql_string(location)}" if location else ""
        self.spark.sql(f"CREATE DATABASE IF NOT EXISTS `{self.name}`{clause}")
        return self

    def qualified(self, table_name: str) -> str:
        """Return the quoted, database-qualified table name for use in SQL."""
        return f"`{self.name}`.`{table_name}`"

    def __getitem__(self, table: Table) -> DataFrame:
        return self._with_ranges(table).drop(_RANGE_COLUMN)

    def refresh(self, table: Table) -> None:
        """Refresh the table so that the next read sees changes made by other applications."""
        self.spark.catalog.refreshTable(self.qualified(table.name))

    def table_names(self) -> list[str]:
        """Return the sorted table names in this database, excluding temporary views."""
        entries = self.spark.sql(f"SHOW TABLES IN `{self.name}`").collect()
        return sorted(entry.tableName for entry in entries if not entry.isTemporary)

    def create_tables(self, tables: Iterable[Table] = TABLES) -> None:
        """Create empty typed tables, parents first. Fail without changes if any already exists."""
        tables = _sort_parents_first(tables)
        if existing := sorted(
            {table.name for table in tables} & set(self.table_names())
        ):
            raise TargetInUseError(f"{self.name} already has {', '.join(existing)}")
        for table in tables:
            self._create(table.name, table.schema, f"{_RANGE_COLUMN} bigint")

    def prepare_empty(self, tables: Iterable[Table] = TABLES) -> None:
        """Create any missing ``tables``. Fail if an existing one is not empty."""
        tables, existing_names = list(tables), self.table_names()
        existing = [table for table in tables if table.name in existing_names]
        if nonempty := [table.name for table in existing if not self[table].isEmpty()]:
            raise TargetInUseError(
                f"{self.name} has rows in {', '.join(nonempty)}; reset it first"
            )
        self.create_tables(table for table in tables if table not in existing)

    def next_id(self, table: Table) -> int | None:
        """Return the id for the next appended row: the highest stored or deleted id plus one."""
        if table.id is None:
            return None
        df = self._with_ranges(table)
        if table.range_key == table.id and len(starts := self._ranges(table)) > 1:
            df = df.filter(col(_RANGE_COLUMN) == starts[-1])
        candidate_id = next_id(df, table.id)
        return max(candidate_id, int(self.notes(table).get("next_id", candidate_id)))

    def insert(self, dfs: Mapping[Table, DataFrame]) -> None:
        """Append rows to tables, parents first."""

        def append(table: Table) -> None:
            new_df = dfs[table].to(table.schema)
            self._write(table, new_df, self._ranges_for(table, new_df), "INTO")

        for load_group in group_by_load_order(dfs):
            run_for_each(self.spark, append, load_group)

    def update(self, changes: Mapping[Table, TableChange]) -> None:
        """Rewrite the partitions affected by ``changes``, leaving all others untouched.

        No partition is overwritten until all new rows have been computed. Child tables are
        overwritten first, so that readers never see orphaned rows.
        """
        self._swap(self._prepare(changes))

    def delete(self, changes: Mapping[Table, TableChange]) -> None:
        """Like ``update``, but for changes that delete rows. Deleted ids are never reused.

        Otherwise a replayed request could delete a new row with the same id.
        """

        def save_next_id(table: Table) -> None:
            self.set_note(table, "next_id", str(self.next_id(table)))

        save_tasks = (partial(save_next_id, table) for table in changes if table.id)
        rewrites, *_ = run_concurrently(
            self.spark, partial(self._prepare, changes), *save_tasks
        )
        self._swap(rewrites)

    def truncate(self, tables: Iterable[Table] = TABLES) -> list[Table]:
        """Truncate ``tables`` and their dependents, children first, and return those tables.

        Schemas are preserved and ids restart at 1. Job-set table properties and side tables are
        removed. Delete rules don't apply.
        """
        truncated = with_dependents(tables)
        for table in reversed(truncated):
            self._drop_ranges(table, self._ranges(table))
            for key in self.notes(table):
                self.set_note(table, key, None)
        self._drop_side_tables(truncated)
        return truncated

    def drop_tables(self) -> None:
        """Drop the seven tables if they exist, children first, along with their side tables."""
        self._drop_side_tables(TABLES)
        for table in reversed(TABLES):
            self._drop(table.name)

    def notes(self, table: Table) -> dict[str, str]:
        """Return the table properties that jobs use to persist state between runs."""
        props = self.spark.sql(
            f"SHOW TBLPROPERTIES {self.qualified(table.name)}"
        ).collect()
        return {
            key.removeprefix(_PROPERTY_PREFIX): value
            for key, value in props
            if key.startswith(_PROPERTY_PREFIX)
        }

    def set_note(self, table: Table, key: str, value: str | None) -> None:
        """Set a table property that persists until truncation, or unset it if ``value`` is None."""
        name = _quote_sql_string(_PROPERTY_PREFIX + key)
        if value is None:
            self._alter(table, f"UNSET TBLPROPERTIES IF EXISTS ({name})")
        else:
            self._alter(
                table, f"SET TBLPROPERTIES ({name} = {_quote_sql_string(value)})"
            )

    def write_beside(
        self, table: Table, name: str, run_id: str, df: DataFrame
    ) -> DataFrame:
        """Overwrite a side table's ``run_id`` partition with ``df`` and return the written rows."""
        side_name = _side_table_name(table, name)
        self._create(side_name, df.schema, "run string")
        self._insert("OVERWRITE", side_name, f"run = {_quote_sql_string(run_id)}", df)
        return (
            self.spark.table(self.qualified(side_name))
            .filter(col("run") == run_id)
            .drop("run")
        )

    def read_beside(self, table: Table, name: str) -> DataFrame | None:
        """Read all partitions of a side table of ``table``, or return None if it doesn't exist."""
        side_name = self.qualified(_side_table_name(table, name))
        if not self.spark.catalog.tableExists(side_name):
            return None
        return _with_size_statistics(self.spark.table(side_name), "run")

    def drop_beside(self, table: Table, name: str) -> None:
        """Drop a side table of ``table`` if it exists."""
        self._drop(_side_table_name(table, name))

    def file_report(self, table: Table, name: str, df: DataFrame) -> DataFrame:
        """Save one run's report on ``table``, such as rejected rows, and return the saved rows."""
        run_id = f"{datetime.now(timezone.utc):%Y%m%dT%H%M%S%f}-{uuid4().hex[:8]}"
        return self.write_beside(table, name, run_id, df)

    def reports(self, name: str) -> DataFrame:
        """Read the report ``name`` across all runs. The ``run`` column sorts chronologically."""
        existing_names = self.table_names()
        for table in TABLES:
            if _side_table_name(table, name) in existing_names:
                return self.read_beside(table, name)
        raise NotPublishedError(
            f"no job has filed a report named {name} in {self.name}"
        )

    def _with_ranges(self, table: Table) -> DataFrame:
        df = self.spark.table(self.qualified(table.name))
        return (
            _with_size_statistics(df, _RANGE_COLUMN)
            if _RANGE_COLUMN in df.columns
            else df
        )

    def _ranges(self, table: Table) -> list[int]:
        partitions = self.spark.sql(
            f"SHOW PARTITIONS {self.qualified(table.name)}"
        ).collect()
        return sorted(int(name.partition("=")[2]) for (name,) in partitions)

    def _ranges_for(self, table: Table, new_df: DataFrame) -> list[int]:
        """Return the range starts, adding new ones if ``new_df`` would overflow the last partition.

        New boundaries follow the id quantiles, so partitions are balanced despite gaps in the ids.
        Order lines inherit their orders' boundaries, which saves two scans of the largest table.
        """
        starts = sorted({_FIRST_RANGE, *self._ranges(table)})
        key = col(table.range_key)
        max_rows = int(self.spark.conf.get(RANGE_ROWS_CONF, str(_DEFAULT_RANGE_ROWS)))
        last_partition_df = self._with_ranges(table).filter(
            col(_RANGE_COLUMN) == starts[-1]
        )
        # The size in bytes is an upper bound on the row count, so small inputs need no count.
        if (
            estimate_size_bytes(last_partition_df) + estimate_size_bytes(new_df)
            <= max_rows
        ):
            return starts
        stored_count, max_id = last_partition_df.agg(count("*"), F.max(key)).first()
        max_id = starts[-1] if max_id is None else max_id
        for parent in (
            fk.parent for fk in table.foreign_keys if fk.column == table.stored_by
        ):
            if len(parent_starts := self._ranges(parent)) > 1:
                return starts + [start for start in parent_starts if start > max_id]
        above_max_df = new_df.filter(key > max_id)
        new_count = above_max_df.count()
        capacity = max(max_rows - stored_count, 0)
        if percentiles := [
            offset / new_count for offset in range(capacity, new_count, max_rows)
        ]:
            accuracy = 100 * math.ceil(new_count / max_rows)
            # Quantiles are computed as doubles, which can round a huge id below the stored ids.
            boundaries = above_max_df.agg(
                percentile_approx(key, percentiles, accuracy)
            ).first()[0]
            starts += [max(boundary, max_id + 1) for boundary in boundaries]
        return sorted(set(starts))

    def _reached(self, table: Table, change: TableChange) -> list[int]:
        """Return the partitions ``change`` may affect. Range key lookups need no table scan."""
        if len(starts := self._ranges(table)) < 2:
            return starts

        def find_partitions(keys_df: DataFrame) -> DataFrame:
            if table.range_key in keys_df.columns:
                return keys_df.select(
                    range_start(table.range_key, starts).alias(_RANGE_COLUMN)
                )
            stored_df = self._with_ranges(table).select(*keys_df.columns, _RANGE_COLUMN)
            return skew_join(stored_df, keys_df, keys_df.columns, "semi").select(
                _RANGE_COLUMN
            )

        affected_df = union_all(map(find_partitions, change.keys)).distinct()
        return sorted(start for (start,) in affected_df.collect())

    def _prepare(
        self, changes: Mapping[Table, TableChange]
    ) -> dict[Table, _PartitionRewrite]:
        """Compute and stage the new rows. Only the first table overwritten can skip staging."""
        load_groups = group_by_load_order(changes)

        def prepare_rewrite(table: Table) -> _PartitionRewrite | None:
            if not (starts := self._reached(table, changes[table])):
                return None
            affected_df = (
                self._with_ranges(table)
                .filter(col(_RANGE_COLUMN).isin(starts))
                .drop(_RANGE_COLUMN)
            )
            df = changes[table].apply(affected_df).to(table.schema)
            df = df if load_groups[-1] == [table] else materialize(df)
            if len(starts) == 1:
                return _PartitionRewrite(
                    df, starts, emptied=starts if df.isEmpty() else []
                )
            nonempty = (
                df.select(range_start(table.range_key, starts)).distinct().collect()
            )
            return _PartitionRewrite(
                df, starts, sorted(set(starts) - {start for (start,) in nonempty})
            )

        rewrites = run_for_each(self.spark, prepare_rewrite, changes)
        return {table: rewrite for table, rewrite in rewrites.items() if rewrite}

    def _swap(self, rewrites: Mapping[Table, _PartitionRewrite]) -> None:
        def overwrite(table: Table) -> None:
            self._write(
                table, rewrites[table].rows, rewrites[table].starts, "OVERWRITE"
            )
            self._drop_ranges(table, rewrites[table].emptied)

        for load_group in reversed(group_by_load_order(rewrites)):
            run_for_each(self.spark, overwrite, load_group)

    def _write(
        self, table: Table, df: DataFrame, starts: Sequence[int], mode: str
    ) -> None:
        output_df = df.withColumn(_RANGE_COLUMN, range_start(table.range_key, starts))
        if len(starts) > 1:
            # Without a rebalance, every task might write a file to every partition.
            self._insert(
                mode,
                table.name,
                _RANGE_COLUMN,
                output_df.hint("rebalance", _RANGE_COLUMN),
            )
        elif mode == "OVERWRITE":
            # A static partition overwrite would clear the partition before writing its new rows.
            self._insert(mode, table.name, _RANGE_COLUMN, output_df)
        else:
            self._insert(mode, table.name, f"{_RANGE_COLUMN} = {starts[0]}", df)

    def _create(self, name: str, schema: StructType, partition_column: str) -> None:
        schema_ddl = ", ".join(
            f"`{field.name}` {field.dataType.simpleString()}" for field in schema
        )
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self.qualified(name)} ({schema_ddl}) USING parquet"
            f" PARTITIONED BY ({partition_column}) OPTIONS (partitionOverwriteMode 'dynamic')"
        )

    def _insert(self, mode: str, name: str, partition_spec: str, df: DataFrame) -> None:
        target = f"{self.qualified(name)} PARTITION ({partition_spec})"
        self.spark.sql(
            f"INSERT {mode} {target} BY NAME SELECT * FROM {{rows}}", rows=df
        )

    def _drop_ranges(self, table: Table, starts: Sequence[int]) -> None:
        if starts:
            self._alter(
                table,
                "DROP "
                + ", ".join(
                    f"PARTITION ({_RANGE_COLUMN} = {start})" for start in starts
                ),
            )

    def _drop_side_tables(self, tables: Iterable[Table]) -> None:
        prefixes = tuple(_side_table_name(table, "") for table in tables)
        for name in self.table_names():
            if name.startswith(prefixes):
                self._drop(name)

    def _drop(self, name: str) -> None:
        self.spark.sql(f"DROP TABLE IF EXISTS {self.qualified(name)}")

    def _alter(self, table: Table, clause: str) -> None:
        self.spark.sql(f"ALTER TABLE {self.qualified(table.name)} {clause}")


class ScratchDatabase(Database):
    """A new, empty database in scratch space, for dry runs."""

    def __init__(self, spark: SparkSession) -> None:
        super().__init__(spark, f"tillroll_trial_{uuid4().hex}")
        self.create(scratch_path(spark, "database"))
        if spark.conf.get("spark.sql.catalogImplementation") != "in-memory":
            atexit.register(self._leave_catalog)

    def _leave_catalog(self) -> None:
        """Drop the database so that its metastore entry doesn't outlive its files."""
        if SparkSession.getActiveSession() is not None:
            self.spark.sql(f"DROP DATABASE IF EXISTS `{self.name}` CASCADE")


class WorkingCopy(ScratchDatabase):
    """A scratch database with its own copy of ``tables``. Other tables are read from ``source``."""

    def __init__(
        self, spark: SparkSession, source: Source, tables: Iterable[Table]
    ) -> None:
        super().__init__(spark)
        self._source = source
        self._own: set[Table] = set()
        source_dfs = {table: read(spark, source, table) for table in tables}
        self.create_tables(source_dfs)
        # The copy has no readers yet, so parent and child tables can be loaded concurrently.
        run_for_each(
            spark, lambda table: self.insert({table: source_dfs[table]}), source_dfs
        )

    def create_tables(self, tables: Iterable[Table] = TABLES) -> None:
        tables = list(tables)
        super().create_tables(tables)
        self._own.update(tables)

    def __getitem__(self, table: Table) -> DataFrame:
        if table in self._own:
            return super().__getitem__(table)
        return read(self.spark, self._source, table)


def _with_size_statistics(df: DataFrame, partition_column: str) -> DataFrame:
    """Add a partition filter so that Spark lists the partitions and estimates the table's size.

    Without one, Spark assumes that a partitioned table is arbitrarily large.
    """
    return df.filter(isnotnull(partition_column))


def _sort_parents_first(tables: Iterable[Table]) -> list[Table]:
    return sorted(tables, key=lambda table: table.depth)


def _side_table_name(table: Table, name: str) -> str:
    return f"tillroll_{table.name}__{name}"


def _quote_sql_string(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
