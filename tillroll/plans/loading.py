"""Load an export or synthetic data into an empty database."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit

from tillroll.analytics.audits import audit_table, table_checksum
from tillroll.errors import TargetInUseError, TillrollError
from tillroll.functions.clock import DEFAULT_LOAD_TIME
from tillroll.functions.money import placeholder_total
from tillroll.operators.deletes import nullify_orphan_keys
from tillroll.operators.integrity import (
    ValidationResult,
    bad_rows,
    get_valid_rows,
    validate_and_count,
)
from tillroll.operators.updates import compute_line_totals
from tillroll.plans.corrections import backfill_totals
from tillroll.schema import (
    CUSTOMERS,
    ORDER_ITEMS,
    ORDERS,
    TABLES,
    Table,
    group_by_load_order,
)
from tillroll.session import run_for_each
from tillroll.sources.database import Database, ScratchDatabase
from tillroll.sources.scratch import materialize
from tillroll.sources.tables import (
    Source,
    TableProvider,
    read,
    read_all_tables,
    create_summary_df,
)
from tillroll.synthetic.tables import DEFAULT_SEED, Sizes, synthesize_dataset


@dataclass(frozen=True)
class LoadResult:
    """Per-table counts of rows read and rows that failed validation."""

    rows_read: dict[Table, int]
    bad_rows: dict[Table, int]

    @property
    def faulty_tables(self) -> list[Table]:
        return [table for table, count in self.bad_rows.items() if count]


def load(source: Source, database: Database) -> LoadResult:
    """Validate all seven tables in ``source``, then load them with their original ids.

    Totals are recomputed for orders that have lines. Any invalid row aborts the load before
    anything is inserted, and the invalid rows are written to ``rejected_<table>``.
    """
    database.prepare_empty()
    spark = database.spark
    validated, result = _validate_tables(read_all_tables(spark, source))
    if invalid_tables := result.faulty_tables:
        run_for_each(
            spark,
            lambda table: _write_rejected_rows(database, table, validated[table]),
            invalid_tables,
        )
    else:
        database.insert(validated)
    return result


def load_dataset(
    spark: SparkSession, source: Source, target: Database | None = None
) -> DataFrame:
    """Validate a full export of the seven tables, and load it only if every row is valid.

    Runs ``load`` against ``target`` or a scratch database, and returns the load summary.
    """
    database = target or ScratchDatabase(spark)
    return describe_load(database, load(source, database))


def salvage(source: Source, database: Database) -> LoadResult:
    """Load the valid rows of an export that ``load`` rejects, such as one copied table by table.

    Invalid rows and their dependents are written to ``rejected_<table>``. The exception is an order
    whose customer is missing, which is kept with a null ``customer_id``. Totals are not recomputed,
    since some of an order's lines may be missing.
    """
    spark = database.spark
    database.prepare_empty()
    result = LoadResult({}, {})

    def load_table(table: Table) -> None:
        df = read(spark, source, table)
        if table is ORDERS:
            df = materialize(nullify_orphan_keys(df, table, database))
        validation = validate_and_count(df, table, database)
        result.rows_read[table], result.bad_rows[table] = (
            validation.row_count,
            validation.bad_count,
        )
        if validation.bad_count:
            _write_rejected_rows(database, table, validation.checked)
        database.insert({table: get_valid_rows(validation.checked)})

    for table_group in group_by_load_order(TABLES):
        run_for_each(spark, load_table, table_group)
    return result


def salvage_dataset(
    spark: SparkSession, source: Source, target: Database | None = None
) -> DataFrame:
    """Load the valid rows from an export of the seven tables, and quarantine the rest.

    Runs ``salvage`` against ``target`` or a scratch database, and returns the load summary.
    """
    database = target or ScratchDatabase(spark)
    return describe_load(database, salvage(source, database))


def describe_load(database: Database, result: LoadResult) -> DataFrame:
    """Return each table's read, rejected and loaded row counts, and the order amount loaded."""

    def summarize_table(table: Table) -> tuple:
        amount_expr = "coalesce(sum(total_amount), 0)" if table is ORDERS else "NULL"
        loaded_stats = database[table].selectExpr("count(*)", amount_expr).first()
        return (
            table.name,
            result.rows_read[table],
            result.bad_rows[table],
            *loaded_stats,
        )

    return create_summary_df(
        database.spark,
        run_for_each(database.spark, summarize_table, TABLES).values(),
        "table_name string, rows_read bigint, bad_rows bigint, rows_loaded bigint,"
        " amount_loaded decimal(20,2)",
    )


def populate(
    database: Database, sizes: Sizes, seed: int, load_time: datetime
) -> DataFrame:
    """Generate, validate and load synthetic data, then count the loaded and invalid rows.

    A stored table whose checksum matches the validated input has no invalid rows. Tables with a
    checksum mismatch are revalidated.
    """
    spark = database.spark
    database.prepare_empty()
    validated, result = _validate_tables(
        synthesize_dataset(spark, sizes, seed, load_time)
    )
    if invalid_tables := result.faulty_tables:
        raise TillrollError(
            f"invented rows break the rules of {invalid_tables[0].name}"
        )
    database.insert(validated)

    def verify_table(table: Table) -> tuple:
        stored_df = database[table]
        max_id_expr = F.max(table.id or lit(None))
        row_count, max_id, checksum = stored_df.agg(
            F.count("*"), max_id_expr, table_checksum(stored_df)
        ).first()
        expected_df = validated[table].to(table.schema)
        checksum_matches = (
            checksum == expected_df.agg(table_checksum(expected_df)).first()[0]
        )
        bad_count = (
            0 if checksum_matches else bad_rows(audit_table(database, table)).count()
        )
        return table.name, row_count, max_id, bad_count

    return create_summary_df(
        spark,
        run_for_each(spark, verify_table, TABLES).values(),
        "table_name string, row_count bigint, max_id bigint, bad_rows bigint",
    )


def populate_database(spark: SparkSession, source: Source) -> DataFrame:
    """Populate a scratch database with as many synthetic customers and orders as ``source`` has."""
    num_customers, num_orders = (
        read(spark, source, table).count() for table in (CUSTOMERS, ORDERS)
    )
    sizes = Sizes(customers=num_customers, orders=num_orders)
    return populate(ScratchDatabase(spark), sizes, DEFAULT_SEED, DEFAULT_LOAD_TIME)


def load_orders_in_stages(source: Source, database: Database) -> None:
    """Load the orders with placeholder totals, load their lines, then backfill the totals.

    The load state is tracked in the catalog. After a failure at any stage, a rerun inserts only the
    missing rows and produces the same tables as an uninterrupted run.
    """
    spark = database.spark
    table_exists = ORDERS.name in database.table_names()
    state = database.notes(ORDERS).get("staged_load") if table_exists else None
    if state == "finished":
        raise TargetInUseError(f"{database.name} is already loaded; reset it first")
    if state is None:
        database.prepare_empty([ORDERS, ORDER_ITEMS])
        database.set_note(ORDERS, "staged_load", "begun")

    source_dfs = {
        ORDERS: read(spark, source, ORDERS).withColumn(
            "total_amount", placeholder_total()
        ),
        ORDER_ITEMS: read(spark, source, ORDER_ITEMS),
    }
    for table, df in source_dfs.items():
        if state is None:
            database.insert({table: df})
        elif database[table].count() < df.count():
            database.insert({table: df.join(database[table], table.id, "anti")})
    backfill_totals(database)
    database.set_note(ORDERS, "staged_load", "finished")


def _validate_tables(
    tables: TableProvider,
) -> tuple[dict[Table, DataFrame], LoadResult]:
    """Recompute order totals and validate all seven tables, adding a ``reasons`` column.

    The order lines are scanned three times.
    """
    totals = materialize(compute_line_totals(tables[ORDER_ITEMS]))

    def validate_table(table: Table) -> ValidationResult:
        df = tables[table]
        if table is ORDERS:
            # Keep the wider decimal type so that validation catches sums that overflow the column.
            total = coalesce("line_total", "total_amount")
            with_totals_df = df.join(totals, "order_id", "left").withColumn(
                "total_amount", total
            )
            df = materialize(with_totals_df.select(df.columns))
        return validate_and_count(df, table, tables, named={"order_id": totals})

    results = run_for_each(totals.sparkSession, validate_table, TABLES)
    rows_read = {table: results[table].row_count for table in TABLES}
    bad_counts = {table: results[table].bad_count for table in TABLES}
    return {table: results[table].checked for table in TABLES}, LoadResult(
        rows_read, bad_counts
    )


def _write_rejected_rows(
    database: Database, table: Table, validated_df: DataFrame
) -> None:
    database.file_report(table, f"rejected_{table.name}", bad_rows(validated_df))
