"""Load sign-ups into the customers table, by batch append or by upsert on email."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, isnull, struct, when

from tillroll.functions.clock import DEFAULT_LOAD_TIME
from tillroll.functions.text import truncate_phone
from tillroll.operators.integrity import (
    ValidationRule,
    bad_rows,
    uniqueness_rules,
    get_valid_rows,
    row_rules,
    split_batches,
    with_reasons,
)
from tillroll.operators.skew import skew_join, prefilter_by_batch
from tillroll.operators.updates import update_by_key
from tillroll.operators.versions import deduplicate_feed, get_latest_versions
from tillroll.plans.appending import assign_ids_and_defaults
from tillroll.schema import CUSTOMERS, NEW_CUSTOMERS
from tillroll.session import run_concurrently
from tillroll.sources.database import TableChange, Database, WorkingCopy
from tillroll.sources.scratch import materialize
from tillroll.sources.tables import Source, read

_DETAIL_COLUMNS = ("first_name", "last_name", "phone_number")


@dataclass(frozen=True)
class SignupResult:
    """Inserted sign-ups with their new ids, and rejected sign-ups with their rejection reasons."""

    inserted: DataFrame
    rejected: DataFrame


def append_signups(
    database: Database, signups: DataFrame, load_time: datetime
) -> SignupResult:
    """Append batches of sign-ups, rejecting an entire batch if any of its rows is invalid.

    Phone numbers are truncated first. An email or phone number is a duplicate if it belongs to an
    existing customer or to any sign-up with a lower ``row_id``. Rejected batches are written to
    the ``rejected_signups`` report.
    """
    df = materialize(deduplicate_feed(_with_truncated_phone(signups)))
    flagged, unique_rules = uniqueness_rules(
        df, df, [["email"], ["phone_number"]], database[CUSTOMERS]
    )
    validated = with_reasons(flagged, [*row_rules(df, NEW_CUSTOMERS), *unique_rules])
    accepted, rejected = split_batches(
        materialize(validated.select(*df.columns, "reasons"))
    )
    inserted, rejected = run_concurrently(
        database.spark,
        lambda: assign_ids_and_defaults(
            database, CUSTOMERS, accepted, ["row_id"], load_time
        ),
        lambda: database.file_report(CUSTOMERS, "rejected_signups", rejected),
    )
    database.insert({CUSTOMERS: inserted})
    return SignupResult(inserted, rejected)


def upsert_signups(
    database: Database, signups: DataFrame, load_time: datetime
) -> SignupResult:
    """Upsert sign-ups by email: update matching customers and insert the rest.

    Only the latest valid sign-up per email is kept. It is rejected if its phone number belongs to
    a customer with a different email or to another kept sign-up with a lower ``row_id``. Invalid
    and conflicting sign-ups are written to the ``rejected_signups`` report.
    """
    customers = database[CUSTOMERS]
    df = _with_truncated_phone(signups)
    validated = with_reasons(df, row_rules(df, NEW_CUSTOMERS))
    latest = materialize(get_latest_versions(get_valid_rows(validated), ["email"]))

    phone_owners = prefilter_by_batch(
        customers.selectExpr("phone_number", "email AS owner"), latest, "phone_number"
    )
    phone_usage = (
        latest.select("phone_number", "row_id")
        .unionByName(phone_owners, allowMissingColumns=True)
        .groupBy("phone_number")
        .agg(
            F.min("row_id").alias("_first_row"),
            F.min("owner").alias("_first_owner"),
            F.max("owner").alias("_last_owner"),
        )
    )
    has_conflict = expr(
        "_first_row < row_id OR _first_owner != email OR _last_owner != email"
    )
    joined = skew_join(latest, phone_usage, "phone_number")
    phone_validated = materialize(
        with_reasons(joined, [ValidationRule("phone_number", "taken", has_conflict)])
    )

    accepted = get_valid_rows(phone_validated)
    existing_emails = prefilter_by_batch(
        customers.select("email"), accepted, "email"
    ).distinct()
    new_customers = accepted.join(existing_emails, "email", "anti")
    rejected = deduplicate_feed(bad_rows(validated)).unionByName(
        bad_rows(phone_validated)
    )
    inserted, rejected = run_concurrently(
        database.spark,
        lambda: assign_ids_and_defaults(
            database, CUSTOMERS, new_customers, ["row_id"], load_time
        ),
        lambda: database.file_report(CUSTOMERS, "rejected_signups", rejected),
    )
    if not accepted.isEmpty():
        update = partial(
            update_by_key,
            updates=accepted.select("email", *_DETAIL_COLUMNS),
            key="email",
        )
        database.update({CUSTOMERS: TableChange([accepted.select("email")], update)})
        database.insert({CUSTOMERS: inserted})
    return SignupResult(inserted, rejected)


def append_customer_batches(spark: SparkSession, source: Source) -> DataFrame:
    """Dry-run appending the pending sign-up batches. A batch with any invalid row is rejected.

    Runs ``append_signups`` on a working copy, and returns each new customer with its ``row_id``.
    """
    database = WorkingCopy(spark, source, [CUSTOMERS])
    result = append_signups(
        database, read(spark, source, NEW_CUSTOMERS), DEFAULT_LOAD_TIME
    )
    new_ids = result.inserted.select("row_id", "customer_id")
    return new_ids.join(database[CUSTOMERS], "customer_id").select(
        "row_id", *CUSTOMERS.columns
    )


def upsert_customers(spark: SparkSession, source: Source) -> DataFrame:
    """Dry-run upserting the pending sign-ups by email.

    Runs ``upsert_signups`` on a working copy, and returns every customer with its ``outcome``.
    """
    database = WorkingCopy(spark, source, [CUSTOMERS])
    upsert_signups(database, read(spark, source, NEW_CUSTOMERS), DEFAULT_LOAD_TIME)
    details = struct(*_DETAIL_COLUMNS)
    before = read(spark, source, CUSTOMERS).select(
        "customer_id", details.alias("before")
    )
    outcome = when(isnull("before"), "inserted").when(
        col("before") == details, "unchanged"
    )
    joined = database[CUSTOMERS].join(before, "customer_id", "left")
    return joined.select(
        *CUSTOMERS.columns, outcome.otherwise("updated").alias("outcome")
    )


def _with_truncated_phone(signups: DataFrame) -> DataFrame:
    return signups.withColumn("phone_number", truncate_phone("phone_number"))
