"""Tests for erasing deleted customers' PII from the raw feeds. All data is synthetic."""

from __future__ import annotations

import json
from contextlib import suppress

import pyarrow.parquet as pq
import pytest

from tests.compare import collect_sorted_rows
from tests.datasets import CLEAN_DATA, load_rows, write
from tillroll.plans.erasure import erase_customer_data
from tillroll.schema import CHANGE_REQUESTS, CUSTOMERS, NEW_CUSTOMERS, ORDER_DOCUMENTS
from tillroll.sources.database import Database
from tillroll.sources.documents import CUSTOMER_FIELDS


@pytest.mark.parametrize("data", ["small", "awkward", "empty", "skewed"], indirect=True)
def test_erases_exactly_the_deleted_customers(session, data):
    requests = load_rows(data, CHANGE_REQUESTS)
    deleted_ids = {
        row["customer_id"]
        for row in requests
        if row["request_type"] == "delete_customer"
    }
    deleted_emails = [
        row["email"]
        for row in load_rows(data, CUSTOMERS)
        if row["customer_id"] in deleted_ids
    ]
    expected = {}
    for row in load_rows(data, NEW_CUSTOMERS):
        unchanged_row = ("kept", *(row[name] for name in CUSTOMER_FIELDS), None)
        expected_row = (
            ("erased", *[None] * 5) if row["email"] in deleted_emails else unchanged_row
        )
        expected["new_customers", row["row_id"]] = expected_row
    for row in load_rows(data, ORDER_DOCUMENTS):
        outcome, body, document = "unreadable", None, None
        with suppress(ValueError):
            document = json.loads(row["body"] or "")
        match document:
            case {"customer": {"email": email}} if email in deleted_emails:
                outcome = "erased"
                body = document | {"customer": None}
            case dict():
                outcome, body = "kept", row["body"]
        expected["order_documents", row["document_id"]] = (outcome, *[None] * 4, body)

    actual = erase_customer_data(session, data).collect()
    assert len(actual) == len(expected)
    for table, key, outcome, *pii_values, body in actual:
        body = json.loads(body) if body and outcome == "erased" else body
        assert (outcome, *pii_values, body) == expected[table, key]


def test_erasure_preserves_other_json_verbatim_and_rerun_purges_pii(spark, tmp_path):
    template = r'{"a": 1.00499999999999999999e0, "customer": ?, "b": {"customer": "}"}, "c": 1e400}'
    feeds = {
        CUSTOMERS: CLEAN_DATA[CUSTOMERS],
        NEW_CUSTOMERS: [(1, 1, "Kai", "Roy", "c@example.com", "555-0103")],
        ORDER_DOCUMENTS: [
            (1, template.replace("?", '{"last_name": "Roy", "email": "c@example.com"}'))
        ],
    }
    database = Database(spark, "cleaned_feeds").create(str(tmp_path / "cleaned"))
    erase_customer_data(spark, write(tmp_path / "before", feeds), database)
    feeds[CHANGE_REQUESTS] = [(1, 1, "delete_customer", None, 3)]
    redacted_df = erase_customer_data(spark, write(tmp_path / "after", feeds), database)

    redacted_body = template.replace("?", "null")
    assert collect_sorted_rows(redacted_df, "outcome", "body") == [
        ("erased", None),
        ("erased", redacted_body),
    ]
    files = list((tmp_path / "cleaned").rglob("*.parquet"))
    assert files and not any(
        "Roy" in str(pq.read_table(file).to_pylist()) for file in files
    )
