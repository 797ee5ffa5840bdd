"""Command-line interface. Each command is a function whose parameter names match its arguments."""

from __future__ import annotations

import argparse
import inspect
import logging
import sys
from collections.abc import Callable, Sequence
from dataclasses import fields
from datetime import datetime

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from tillroll.analytics.audits import find_mismatched_tables
from tillroll.errors import ConfigurationError, IntegrityError, TillrollError
from tillroll.functions.clock import current_load_time
from tillroll.plans import (
    appending,
    corrections,
    erasure,
    exports,
    inserts,
    intake,
    layout,
    lifecycle,
    loading,
    migration,
    transfer,
)
from tillroll.queries import STREAMING_JOBS, MODELS, PUBLICATIONS, QUERIES
from tillroll.schema import INSERT_ROWS, ORDER_DOCUMENTS, TABLES
from tillroll.session import start_session
from tillroll.sources.database import Database
from tillroll.sources.files import Location
from tillroll.sources.jdbc import URL_VARIABLE, SqlDatabase
from tillroll.sources.outbox import publish
from tillroll.sources.tables import Source, read, create_summary_df
from tillroll.streaming.job import read_feed_stream
from tillroll.synthetic.tables import DEFAULT_SEED, Sizes

DATABASE_PREFIX = "db:"
SQL_SOURCE = "jdbc"
_MAX_DISPLAY_ROWS = 50
_TABLES = {table.name: table for table in TABLES}


def deploy(spark: SparkSession, database: str, location: str | None) -> DataFrame:
    """Create a database with the seven empty tables."""
    target = Database(spark, database).create(location)
    target.create_tables()
    return lifecycle.describe_database(target)


def populate(
    spark: SparkSession,
    database: str,
    seed: int,
    load_time: datetime | None,
    **sizes: int,
) -> DataFrame:
    """Populate an empty database with synthetic data."""
    target = Database(spark, database).create()
    return loading.populate(
        target, Sizes(**sizes), seed, load_time or current_load_time(spark)
    )


def load(spark: SparkSession, database: str, source: str, salvage: bool) -> DataFrame:
    """Validate the seven source tables and load them into an empty database."""
    target = Database(spark, database).create()
    job = loading.salvage if salvage else loading.load
    result = job(_open(spark, source), target)
    if result.faulty_tables and not salvage:
        reports = ", ".join(f"rejected_{table.name}" for table in result.faulty_tables)
        raise TillrollError(
            f"nothing was loaded; the bad rows are in the reports {reports}"
        )
    return loading.describe_load(target, result)


def sample(
    spark: SparkSession, database: str, source: str, share: float, seed: int
) -> None:
    """Load a sample of customers, with all their orders and order lines, into an empty database."""
    exports.write_sample(
        _open(spark, source), Database(spark, database).create(), share, seed
    )


def cluster(spark: SparkSession, database: str, source: str) -> None:
    """Copy orders and order lines into a new database, clustered for analytical queries."""
    layout.write_clustered(_open(spark, source), Database(spark, database).create())


def index(spark: SparkSession, database: str, source: str) -> None:
    """Add copies of customers, orders and order lines to a database, sorted for lookups."""
    layout.write_lookups(_open(spark, source), Database(spark, database).create())


def find(spark: SparkSession, database: str, column: str, value: str) -> DataFrame:
    """Look up an account, a customer's orders or an item's order lines in the lookup tables."""
    lookup_df = layout.read_lookup(Database(spark, database), column)
    return lookup_df.filter(lookup_df[column] == value)


def insert(
    spark: SparkSession,
    database: str,
    table: str,
    batch: str,
    load_time: datetime | None,
) -> DataFrame:
    """Append a batch to a table with generated IDs and defaults, failing if any row is invalid."""
    batch_df = spark.read.parquet(batch)
    load_time = load_time or current_load_time(spark)
    try:
        return appending.append_rows(
            Database(spark, database), _TABLES[table], batch_df, load_time
        )
    except IntegrityError as error:
        error.bad_rows.show(_MAX_DISPLAY_ROWS, truncate=False)
        raise


def insert_batches(
    spark: SparkSession, database: str, feeds: str, load_time: datetime | None
) -> DataFrame:
    """Append pending insert batches to their target tables and quarantine invalid batches."""
    feed = read(spark, feeds, INSERT_ROWS)
    load_time = load_time or current_load_time(spark)
    results = inserts.append_batches(Database(spark, database), feed, load_time).items()
    counts = [
        (table.name, result.appended.count(), result.refused.count())
        for table, result in results
    ]
    return create_summary_df(
        spark, counts, "table_name string, appended bigint, refused bigint"
    )


def take_in(
    spark: SparkSession, database: str, feeds: str, load_time: datetime | None
) -> DataFrame:
    """Ingest pending sign-ups, tickets and change requests."""
    load_time = load_time or current_load_time(spark)
    result = intake.ingest_feeds(Database(spark, database), feeds, load_time)
    result.steps.show()
    return result.row_counts


def erase(spark: SparkSession, database: str, source: str) -> None:
    """Write copies of the raw sign-ups and documents, excluding accounts marked for deletion."""
    erasure.erase_deleted_customers(
        _open(spark, source), Database(spark, database).create()
    )


def migrate(
    spark: SparkSession, database: str, feeds: str, load_time: datetime | None
) -> DataFrame:
    """Migrate legacy JSON order documents and count the quarantined ones by status and reasons."""
    documents = read(spark, feeds, ORDER_DOCUMENTS)
    load_time = load_time or current_load_time(spark)
    result = migration.migrate_orders(Database(spark, database), documents, load_time)
    return result.quarantined.groupBy("status", "reasons").count()


def backfill(spark: SparkSession, database: str) -> DataFrame:
    """Set each order's total to the sum of its lines, and show the totals that changed."""
    return corrections.backfill_totals(Database(spark, database)).applied


def reset(spark: SparkSession, database: str, tables: Sequence[str]) -> DataFrame:
    """Truncate tables, cascading to dependent tables, and reset their ID sequences."""
    return lifecycle.truncate_tables(
        Database(spark, database), [_TABLES[name] for name in tables]
    )


def drop(spark: SparkSession, database: str) -> None:
    """Drop the seven tables and their data."""
    Database(spark, database).drop_tables()


def findings(spark: SparkSession, database: str, report: str) -> DataFrame:
    """Show the rows that jobs have written to the named report, latest run first."""
    return Database(spark, database).reports(report).orderBy("run", ascending=False)


def run(spark: SparkSession, query: str, source: str, output: str | None) -> DataFrame:
    """Show a query's result, or publish it and list the output paths."""
    query_fn = QUERIES[query]
    tables = _open(spark, source)
    if output is None:
        return query_fn(spark, tables)
    if query_fn in PUBLICATIONS:
        query_fn(spark, tables, output)
    else:
        df = (
            query_fn(spark, tables, output)
            if query_fn in MODELS
            else query_fn(spark, tables)
        )
        with publish(spark, output) as outbox:
            outbox.write(query, df)
    names = sorted(
        name for name in Location(spark, output).names() if not name.startswith("_")
    )
    published = [(name, f"{output.rstrip('/')}/{name}") for name in names]
    return create_summary_df(spark, published, "dataset string, folder string")


def follow(
    spark: SparkSession, job: str, source: str, landing: str, state: str, once: bool
) -> DataFrame:
    """Run a streaming job that updates its result as feed files arrive."""
    streaming_job = STREAMING_JOBS[job](spark, _open(spark, source), state)
    streams = [
        read_feed_stream(spark, feed, f"{landing}/{feed.name}")
        for feed in streaming_job.feeds
    ]
    trigger = {"availableNow": True} if once else {}
    streaming_job.start(*streams, **trigger).awaitTermination()
    return streaming_job.result()


def export(spark: SparkSession, source: str, append: bool, rules: bool) -> None:
    """Export the seven tables to the SQL database configured in the environment."""
    tables = _open(spark, source)
    transfer.export_tables(
        spark, tables, _get_sql_database(), create=not append, rules=rules
    )


def compare(spark: SparkSession, source: str, copy: str) -> None:
    """Compare two copies of the seven tables and fail if their rows differ."""
    if mismatched := find_mismatched_tables(
        spark, _open(spark, source), _open(spark, copy)
    ):
        raise TillrollError(f"the copies differ in {', '.join(mismatched)}")


def queries() -> None:
    """List the queries that can be run by name."""
    for name, query in QUERIES.items():
        print(f"{name:32}{_get_doc_summary(query)}")


_COMMANDS = (
    deploy,
    populate,
    load,
    sample,
    cluster,
    index,
    find,
    insert,
    insert_batches,
    take_in,
    erase,
    migrate,
    backfill,
    reset,
    drop,
    findings,
    run,
    follow,
    export,
    compare,
    queries,
)

_SOURCE_HELP = f"a folder of NAME.parquet files, {DATABASE_PREFIX}NAME or {SQL_SOURCE}"
_ARGUMENTS = {
    "database": {"help": "a database in Spark's catalog"},
    "source": {"help": _SOURCE_HELP},
    "copy": {"help": _SOURCE_HELP},
    "feeds": {"help": "a folder with the feeds as NAME.parquet"},
    "table": {"choices": _TABLES},
    "column": {"choices": layout.LOOKUPS},
    "value": {"help": "compared exactly"},
    "batch": {"help": "Parquet rows with some or all of the table's columns"},
    "report": {"help": "such as rejected_signups"},
    "query": {
        "choices": QUERIES,
        "metavar": "query",
        "help": "see the command 'queries'",
    },
    "job": {"choices": STREAMING_JOBS},
    "landing": {
        "help": "Parquet files arrive in its subfolder for each feed, such as new_orders"
    },
    "state": {"help": "the folder for the job's tables and checkpoint"},
    "--location": {"help": "the database's folder; by default in Spark's warehouse"},
    "--seed": {"type": int, "default": DEFAULT_SEED},
    "--share": {"type": float, "default": 0.1},
    "--load-time": {
        "type": datetime.fromisoformat,
        "help": "wall-clock time; now by default",
    },
    "--salvage": {
        "action": "store_true",
        "help": "set bad rows aside and load the others",
    },
    "--tables": {"nargs": "+", "choices": _TABLES, "default": list(_TABLES)},
    "--output": {"help": "the folder to publish in"},
    "--once": {
        "action": "store_true",
        "help": "stop after the files that are already there",
    },
    "--append": {"action": "store_true", "help": "insert into tables that exist"},
    "--rules": {
        "action": "store_true",
        "help": "create the tables with all rules and indexes",
    },
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return its exit code: 0 on success, 1 on a job or analysis error."""
    options = vars(_build_parser().parse_args(argv))
    command = options.pop("command")
    spark_conf = dict(options.pop("conf"))
    logging.basicConfig(format="%(message)s")
    logging.getLogger("tillroll").setLevel(logging.INFO)
    if "spark" in inspect.signature(command).parameters:
        # Use Hive because Spark's default in-memory catalog doesn't persist between commands.
        options["spark"] = start_session(
            {"spark.sql.catalogImplementation": "hive"} | spark_conf
        )
    try:
        result = command(**options)
    except (TillrollError, AnalysisException) as error:
        print(f"tillroll: {error}", file=sys.stderr)
        return 1
    if result is not None:
        result.show(_MAX_DISPLAY_ROWS, truncate=False)
    return 0


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "tillroll", description="Order data of a restaurant chain."
    )
    parser.add_argument(
        "--conf",
        action="append",
        default=[],
        type=lambda setting: setting.partition("=")[::2],
        metavar="KEY=VALUE",
        help="a Spark setting",
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for command in _COMMANDS:
        name = command.__name__.replace("_", "-")
        summary = _get_doc_summary(command)
        subparser = subparsers.add_parser(name, help=summary, description=summary)
        subparser.set_defaults(command=command)
        for parameter in inspect.signature(command).parameters:
            _add_argument(subparser, parameter)
    return parser


def _add_argument(parser: argparse.ArgumentParser, parameter: str) -> None:
    if parameter == "sizes":
        for size in fields(Sizes):
            parser.add_argument(
                _to_flag(size.name), type=int, default=size.default, metavar="N"
            )
    elif parameter != "spark":
        name = parameter if parameter in _ARGUMENTS else _to_flag(parameter)
        parser.add_argument(name, **_ARGUMENTS[name])


def _to_flag(parameter: str) -> str:
    return "--" + parameter.replace("_", "-")


def _get_doc_summary(function: Callable) -> str:
    return inspect.getdoc(function).splitlines()[0].replace("``", "")


def _open(spark: SparkSession, source: str) -> Source:
    if source == SQL_SOURCE:
        return transfer.import_tables(spark, _get_sql_database())
    if source.startswith(DATABASE_PREFIX):
        return Database(spark, source.removeprefix(DATABASE_PREFIX))
    return source


def _get_sql_database() -> SqlDatabase:
    if (database := SqlDatabase.from_environment()) is None:
        raise ConfigurationError(f"set {URL_VARIABLE} to the SQL database's address")
    return database
