"""Edge-case tests for money, timestamp and string column expressions."""

from __future__ import annotations

from datetime import date, datetime, timedelta
from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from tillroll.functions import clock, money, text
from tillroll.functions.clock import timestamp_ntz_literal

# This local time does not exist in New York because of the daylight saving transition.
DST_GAP_TIMESTAMP = datetime(2024, 3, 10, 2, 30)


@pytest.fixture
def evaluate(spark):
    return lambda *columns: tuple(
        spark.range(0, 1, numPartitions=1).select(*columns).first()
    )


def test_to_money_rounds_half_away_from_zero(evaluate):
    amounts = [
        money.to_money(lit(Decimal(amount))) for amount in ("0.005", "-0.005", "0.004")
    ]
    assert evaluate(*amounts) == (Decimal("0.01"), Decimal("-0.01"), 0)


def test_to_money_returns_null_on_overflow(evaluate):
    amounts = [money.to_money(lit(Decimal(f"99999999.99{digit}"))) for digit in (4, 5)]
    assert evaluate(*amounts) == (Decimal("99999999.99"), None)


@pytest.mark.parametrize("price", [Decimal("99999999.99"), Decimal("-1000.01")])
def test_extreme_line_amounts_and_their_sum_are_exact(spark, price):
    lines_df = spark.range(999).withColumns(
        {"quantity": lit(-(2**31)), "unit_price": lit(price)}
    )
    amounts = lines_df.agg(F.max(money.line_amount()), money.sum_line_amounts()).first()
    assert amounts == (-(2**31) * price, 999 * -(2**31) * price)


def test_timestamps_in_dst_gap_are_not_shifted(evaluate):
    gap_ts = timestamp_ntz_literal(DST_GAP_TIMESTAMP)
    earlier_ts = timestamp_ntz_literal(datetime(2024, 3, 10, 1, 30))
    assert evaluate(
        clock.truncate_to_hour(gap_ts), clock.week_of(gap_ts), clock.month_of(gap_ts)
    ) == (
        datetime(2024, 3, 10, 2),
        date(2024, 3, 4),
        date(2024, 3, 1),
    )
    limits = [timedelta(hours=1), timedelta(hours=1, microseconds=-1)]
    assert evaluate(
        *(clock.exceeds_interval(gap_ts, earlier_ts, limit) for limit in limits)
    ) == (False, True)


def test_time_slots_are_continuous_across_midnight_and_before_epoch(evaluate):
    epoch = datetime(1970, 1, 1)
    slot_duration = timedelta(minutes=15)
    timestamps = [epoch - timedelta(microseconds=1), epoch, DST_GAP_TIMESTAMP]
    slots = evaluate(
        *(clock.slot_of(timestamp_ntz_literal(ts), slot_duration) for ts in timestamps)
    )
    assert list(slots) == [(ts - epoch) // slot_duration for ts in timestamps]


def test_truncate_phone_counts_code_points(evaluate):
    assert evaluate(text.truncate_phone(lit("🍕" * 21))) == ("🍕" * 20,)


def test_display_name_omits_missing_size(evaluate):
    names = [text.display_name(lit(size), lit("Soda")) for size in ("1L", "N/A", None)]
    assert evaluate(*names) == ("1L Soda", "Soda", "Soda")


def test_email_and_phone_normalization_use_ascii_rules(evaluate):
    email = lit(" É.Ab@X.example\t ")
    phone = lit("+1 (55) ٣-7")
    assert evaluate(text.normalize_email(email), text.normalize_phone(phone)) == (
        "É.ab@x.example\t",
        "1557",
    )
