"""Redact PII of customers who requested deletion from the raw feeds, which delete rules skip."""

from __future__ import annotations

import json
import re
from uuid import uuid4

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col, concat, lit, sha2, when

from tillroll.functions.clock import DEFAULT_LOAD_TIME
from tillroll.operators import union_tables
from tillroll.operators.skew import flag_matches, skew_join
from tillroll.plans.deletes import split_requests_by_table
from tillroll.schema import (
    CHANGE_REQUESTS,
    CUSTOMERS,
    NEW_CUSTOMERS,
    ORDER_DOCUMENTS,
    Table,
)
from tillroll.session import run_for_each
from tillroll.sources.database import Database, ScratchDatabase
from tillroll.sources.documents import CUSTOMER_FIELDS, parse_documents
from tillroll.sources.scratch import materialize
from tillroll.sources.tables import Source, read

_FEEDS = (NEW_CUSTOMERS, ORDER_DOCUMENTS)


def erase_deleted_customers(source: Source, database: Database) -> None:
    """Write copies of the sign-ups and legacy order documents, redacting customers to be deleted.

    Records are matched by the emails of the accounts in ``delete_customer`` requests, so run this
    before the deletes. Each record gets an ``outcome``. An ``erased`` sign-up has its names, email
    and phone nulled, and an ``erased`` document only its customer. A body that isn't a JSON object
    can't be checked, so it is marked ``unreadable`` and nulled. Other records are ``kept`` as is.

    The output goes to the ``new_customers`` and ``order_documents`` tables of ``database`` and is
    overwritten on a rerun. Erased values are never written, not even to scratch space.
    """
    spark = database.spark
    requests = split_requests_by_table(
        read(spark, source, CHANGE_REQUESTS), [CUSTOMERS]
    )[CUSTOMERS]
    accounts = read(spark, source, CUSTOMERS).select("customer_id", "email")
    to_erase = skew_join(
        accounts, requests.select("customer_id").distinct(), "customer_id", "semi"
    )
    # Materialize salted email hashes so Spark has their size statistics. The salt is not stored.
    digest = sha2(concat(lit(uuid4().hex), "email"), 256)
    digests = materialize(to_erase.select(digest.alias("digest")).distinct())

    def write_redacted_feed(feed: Table) -> None:
        df = read(spark, source, feed)
        redact = _redact_signups
        if feed is ORDER_DOCUMENTS:
            df = parse_documents(df, DEFAULT_LOAD_TIME)
            redact = _redact_documents
        flagged = flag_matches(
            df.withColumn("digest", digest), digests, "digest", "erased"
        )
        redacted = redact(flagged).select(*feed.columns, "outcome")
        redacted.write.saveAsTable(
            database.qualified(feed.name), "parquet", "overwrite"
        )

    run_for_each(spark, write_redacted_feed, _FEEDS)


def erase_customer_data(
    spark: SparkSession, source: Source, target: Database | None = None
) -> DataFrame:
    """Redact deleted accounts from raw sign-ups and legacy order documents, keeping their orders.

    Runs ``erase_deleted_customers`` against ``target`` or a scratch database, and returns the
    distinct output records with their ``outcome``.
    """
    database = target or ScratchDatabase(spark)
    erase_deleted_customers(source, database)
    records = {
        feed: database[feed].withColumnRenamed(feed.id, "record_id") for feed in _FEEDS
    }
    columns = ["table_name", "record_id", "outcome", *CUSTOMER_FIELDS, "body"]
    return union_tables(records).select(columns).distinct()


def _redact_signups(signups: DataFrame) -> DataFrame:
    erased = col("erased")
    redacted = {name: when(~erased, col(name)) for name in CUSTOMER_FIELDS}
    return signups.withColumns(
        redacted | {"outcome": when(erased, "erased").otherwise("kept")}
    )


def _redact_documents(documents: DataFrame) -> DataFrame:
    erased = col("erased")
    readable = col("is_object")
    body = col("body")
    return documents.withColumns(
        {
            "body": when(erased, _nullify_customer(when(erased, body))).when(
                readable, body
            ),
            "outcome": when(erased, "erased")
            .when(readable, "kept")
            .otherwise("unreadable"),
        }
    )


def _nullify_customer(body: Column) -> Column:
    """Set a JSON object's ``customer`` to null, preserving all other text and numbers verbatim."""

    # Nested so that it is pickled by value and executors don't need this package installed.
    def redact_batch(bodies: pa.Array) -> pa.Array:
        decoder = json.JSONDecoder(parse_int=str)
        separator_re = re.compile(r"[\s:,]*")

        def redact(text: str) -> str:
            pos = separator_re.match(text, text.index("{") + 1).end()
            while text[pos] != "}":
                key, pos = decoder.raw_decode(text, pos)
                start = separator_re.match(text, pos).end()
                _, pos = decoder.raw_decode(text, start)
                if key == "customer":
                    text = f"{text[:start]}null{text[pos:]}"
                    pos = start + len("null")
                pos = separator_re.match(text, pos).end()
            return text

        return pa.array(
            [text and redact(text) for text in bodies.to_pylist()], bodies.type
        )

    return arrow_udf(redact_batch, "string")(body)
