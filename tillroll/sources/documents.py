"""Parse legacy JSON orders, one document per row, tolerating malformed input."""

from __future__ import annotations

import json
from datetime import datetime
from decimal import ROUND_DOWN, Context
from uuid import uuid4

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    arrow_udf,
    col,
    concat,
    explode_outer,
    get,
    isnotnull,
    isnull,
    lit,
    make_valid_utf8,
    posexplode_outer,
    struct,
    transform,
    try_parse_json,
    when,
)

from tillroll.functions.clock import timestamp_ntz_literal
from tillroll.functions.json_values import json_int, json_money, json_string, json_time
from tillroll.operators.skew import repartition_for_parallelism

# Leaf fields are variants, so that a type mismatch invalidates only that field.
DOCUMENT_FIELDS = """
    order_timestamp: variant,
    store: struct<phone_number: variant>,
    customer: struct<
        first_name: variant, last_name: variant, email: variant, phone_number: variant>,
    items: array<struct<name: variant, unit_price: variant, quantity: variant>>
"""
CUSTOMER_FIELDS = ("first_name", "last_name", "email", "phone_number")

# Spark's parsers ignore anything after the first value, so each body is wrapped in an array with a
# random sentinel after it. The body is a single complete value only if the sentinel comes second.
_END_MARKER = uuid4().hex
_WRAPPER = ('{"bodies":[', ',{"mark":"' + _END_MARKER + '"}]}')
_WRAPPED_SCHEMA = f"struct<bodies: array<struct<{DOCUMENT_FIELDS}, mark: string>>>"
# Spark parses some numbers as doubles, which only guarantee this many significant digits.
_EXACT_DIGITS = 15
_INEXACT_NUMBER_PATTERN = f"[0-9][0-9.]{{{_EXACT_DIGITS}}}"


def parse_documents(documents_df: DataFrame, load_time: datetime) -> DataFrame:
    """Add typed columns parsed from each ``body``. Missing or wrongly typed values become null.

    ``is_object`` flags whether the body is a JSON object. The other columns are
    ``order_timestamp``, ``store_phone``, the ``CUSTOMER_FIELDS`` and ``items``, whose non-object
    elements become null. A missing timestamp defaults to ``load_time`` and a missing quantity to 1;
    an explicit null stays null.
    """
    # Spark's parser rejects duplicate keys. Only the rare bodies that fail to parse or may lose
    # numeric precision go through the Python fallback.
    needs_fallback = isnull("wrapper") | col("body").rlike(_INEXACT_NUMBER_PATTERN)
    reparsed = when(isnull("plain"), col("wrapper")).otherwise(
        _parse_body(col("plain"))
    )
    is_well_formed = get("wrapper.bodies", 1)["mark"] == _END_MARKER
    document = col("document")
    timestamp = document["order_timestamp"]
    return (
        repartition_for_parallelism(documents_df)
        # The generator blocks predicate pushdown, so downstream filters don't reparse the body.
        .withColumn("wrapper", explode_outer(array(_parse_body(col("body")))))
        .withColumn(
            "plain", _normalize_json(when(needs_fallback, make_valid_utf8("body")))
        )
        .withColumn("wrapper", explode_outer(array(reparsed)))
        .withColumn("document", when(is_well_formed, get("wrapper.bodies", 0)))
        .select(
            *documents_df.columns,
            document.isNotNull().alias("is_object"),
            when(timestamp.isNull(), timestamp_ntz_literal(load_time))
            .otherwise(json_time(timestamp))
            .alias("order_timestamp"),
            json_string(document["store"]["phone_number"]).alias("store_phone"),
            *(
                json_string(document["customer"][name]).alias(name)
                for name in CUSTOMER_FIELDS
            ),
            transform(document["items"], _cast_item).alias("items"),
        )
    )


def explode_document_lines(parsed_df: DataFrame, *columns: str) -> DataFrame:
    """Return one row per object in ``items``, with ``line_no`` and the document's ``columns``."""
    exploded_items = posexplode_outer("items").alias("at", "item")
    items_df = parsed_df.select("document_id", *columns, exploded_items)
    return items_df.filter(isnotnull("item")).select(
        "document_id", (col("at") + 1).alias("line_no"), "item.*", *columns
    )


def _parse_body(body: Column) -> Column:
    wrapped = concat(lit(_WRAPPER[0]), body, lit(_WRAPPER[1]))
    return try_parse_json(wrapped).try_cast(_WRAPPED_SCHEMA)


def _normalize_json(body: Column) -> Column:
    """Deduplicate JSON keys, keeping the last value, and truncate numbers to double precision.

    Unlike rounding, truncation never moves a price across a half-cent boundary. Invalid JSON
    yields null.
    """

    # Nested so that it is serialized with the task and executors don't need this package installed.
    def normalize_batch(bodies: pa.Array) -> pa.Array:
        decimal_context = Context(
            prec=_EXACT_DIGITS, rounding=ROUND_DOWN, Emax=300, traps=[]
        )

        def truncate(number: str) -> float:
            return float(decimal_context.create_decimal(number))

        def parse_int(number: str) -> int | float:
            return int(number) if len(number) <= _EXACT_DIGITS else truncate(number)

        def normalize(text: str) -> str | None:
            try:
                document = json.loads(text, parse_float=truncate, parse_int=parse_int)
                return json.dumps(document, allow_nan=False)
            except (ValueError, RecursionError):
                return None

        return pa.array(
            [text and normalize(text) for text in bodies.to_pylist()], bodies.type
        )

    return arrow_udf(normalize_batch, "string")(body)


def _cast_item(item: Column) -> Column:
    quantity_missing = item["quantity"].isNull()
    typed_item = struct(
        json_string(item["name"]).alias("item_name"),
        when(quantity_missing, 1)
        .otherwise(json_int(item["quantity"]))
        .alias("quantity"),
        quantity_missing.alias("quantity_defaulted"),
        json_money(item["unit_price"]).alias("unit_price"),
    )
    return when(item.isNotNull(), typed_item)
