"""Lossless CSV and JSON exports.

With Spark's defaults, CSV trims surrounding whitespace, conflates empty strings with null and
misreads embedded newlines, and both formats truncate timestamps to milliseconds.
"""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import DataFrame

from tillroll.sources.outbox import Outbox

_TIMESTAMP_OPTIONS = {"timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS"}
# RFC 4180 quoting. A null is an empty field and an empty string is "". If unset,
# charToEscapeQuoteEscaping defaults to the NUL character, which the reader then drops.
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "lineSep": "\n",
}
# Multiline CSV files are not splittable, so each file is read by a single task.
_CSV_ROWS_PER_FILE = 1_000_000


def write_csv(outbox: Outbox, name: str, rows: DataFrame) -> None:
    """Write ``rows`` as CSV files that each have a header."""
    outbox.write(
        name,
        rows,
        "csv",
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
        maxRecordsPerFile=_CSV_ROWS_PER_FILE,
        **_CSV_OPTIONS,
        **_TIMESTAMP_OPTIONS,
    )


def read_csv(outbox: Outbox, name: str, schema: str) -> DataFrame:
    """Read a dataset written by ``write_csv``."""
    # The reader substitutes nullValue for unquoted empty fields. A random sentinel that matches no
    # real value keeps quoted empty strings from being read as null.
    reader = outbox.spark.read.options(
        multiLine=True, nullValue=uuid4().hex, **_CSV_OPTIONS
    )
    return reader.csv(outbox.path(name), schema, mode="FAILFAST")


def write_json(outbox: Outbox, name: str, rows: DataFrame) -> None:
    """Write ``rows`` as JSON Lines, including null fields."""
    outbox.write(name, rows, "json", ignoreNullFields=False, **_TIMESTAMP_OPTIONS)


def read_json(outbox: Outbox, name: str, schema: str) -> DataFrame:
    """Read a dataset written by ``write_json``."""
    return outbox.spark.read.json(outbox.path(name), schema, mode="FAILFAST")
