"""Tests for parsing legacy order documents. Bodies are synthetic, many deliberately malformed."""

from __future__ import annotations

from datetime import datetime
from decimal import Decimal

from tests.compare import collect_sorted_rows
from tests.datasets import create_df
from tillroll.functions.clock import DEFAULT_LOAD_TIME
from tillroll.schema import ORDER_DOCUMENTS
from tillroll.sources.documents import explode_document_lines, parse_documents


def parse_bodies(spark, bodies):
    return parse_documents(
        create_df(spark, ORDER_DOCUMENTS, list(enumerate(bodies))), DEFAULT_LOAD_TIME
    )


def assert_parsed_as(spark, template: str, column: str, cases: dict) -> None:
    """Substitute each key of ``cases`` into ``template`` and assert ``column`` has its value."""
    parsed_df = parse_bodies(spark, [template.replace("?", text) for text in cases])
    values = [
        value
        for _, value in collect_sorted_rows(parsed_df.selectExpr("document_id", column))
    ]
    assert dict(zip(cases, values, strict=True)) == cases


def test_document_must_be_a_single_strict_json_object(spark):
    valid = ["{}", ' \n{"a": 1}\t', '{"a": 1, "a": 2}', '{"store": 7, "items": "none"}']
    valid += [
        '{"note": "a", "note": "b", "store": 7, "items": [{"name": "x", "unit_price": 1}]}'
    ]
    invalid = ["", "null", "7", '"{}"', "[{}]", "{", "{}}", "{} x", "{},{}", "{'a': 1}"]
    invalid += [
        '{"a": NaN}',
        '{"a": 01}',
        '{"a": 1,}',
        '{}],"complete":true}',
        '{}],"x":[{}',
    ]
    cases = dict.fromkeys(valid, True) | dict.fromkeys(invalid, False)
    assert_parsed_as(spark, "?", "is_object", cases)


def test_quantity_must_be_a_32_bit_json_integer(spark):
    cases = {"2": 2, "-0": 0, "-2147483648": -(2**31)}
    cases |= dict.fromkeys(
        ["2147483648", "2.0", "2e0", '"2"', "true", "null", "[2]", "1" * 50]
    )
    assert_parsed_as(spark, '{"items": [{"quantity": ?}]}', "items[0].quantity", cases)


def test_price_is_rounded_to_cents_from_the_exact_json_literal(spark):
    prices = {
        "3": "3",
        "1.005": "1.01",
        "-1.005": "-1.01",
        "1.25e1": "12.5",
        "1005E-3": "1.01",
    }
    prices |= {
        "1.00499999999999999999": "1",
        "99999999.994": "99999999.99",
        "1e-400": "0",
    }
    prices |= {"1.00499999999999999999e0": "1", "100499999999999999999e-20": "1"}
    prices |= {
        "1.004" + "9" * 60: "1",
        "-1.005" + "0" * 60: "-1.01",
        '1, "unit_price": 2': "2",
    }
    cases = {text: Decimal(price) for text, price in prices.items()}
    cases |= dict.fromkeys(
        ["99999999.995", "1e30", "1e400", '"3"', "true", "null", "{}"]
    )
    assert_parsed_as(
        spark, '{"items": [{"unit_price": ?}]}', "items[0].unit_price", cases
    )


def test_timestamp_must_be_valid_and_match_the_exact_format(spark):
    invalid = [
        "2023-02-29 12:00:00",
        "2023-05-06 24:00:00",
        "2023-05-06 18:30:60",
        "2023-05-06",
    ]
    invalid += ["2023-05-06T18:30:00", "2023-05-06 18:30:00 ", "2023-05-06 18:30:00.0"]
    cases = dict.fromkeys(["null", "1683397800", *(f'"{text}"' for text in invalid)])
    cases['"2023-03-12 02:30:0\\u0030"'] = datetime(2023, 3, 12, 2, 30)
    assert_parsed_as(spark, '{"order_timestamp": ?}', "order_timestamp", cases)


def test_keys_match_exactly_after_unescaping(spark):
    cases = {r'"em\u0061il": "\u00e9"': "é", '"Email": "x"': None, '"email": 5': None}
    assert_parsed_as(spark, '{"customer": {?}}', "email", cases)


def test_explode_preserves_line_positions_and_defaults_only_missing_fields(spark):
    parsed_df = parse_bodies(
        spark, ['{"items": [null, {}, 5, [{}], {"name": "Soda", "quantity": null}]}']
    )
    assert collect_sorted_rows(
        explode_document_lines(parsed_df, "order_timestamp")
    ) == [
        (0, 2, None, 1, True, None, DEFAULT_LOAD_TIME),
        (0, 5, "Soda", None, False, None, DEFAULT_LOAD_TIME),
    ]
