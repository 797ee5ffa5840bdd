"""Date and time arithmetic on timestamps without a time zone (``TIMESTAMP_NTZ``).

``date_trunc``, ``timestamp_diff`` and ``unix_micros`` convert these through the session time zone,
which shifts values in a daylight-saving gap. The arithmetic here is independent of that time zone.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import (
    expr,
    floor,
    hour,
    lit,
    make_dt_interval,
    minute,
    trunc,
    unix_date,
)

from tillroll.functions import ColumnOrName, as_column
from tillroll.schema import BIGINT, TIME

# Fixed load time that keeps dry runs reproducible.
DEFAULT_LOAD_TIME = datetime(2025, 4, 1)


def current_load_time(spark: SparkSession) -> datetime:
    """Return the current time in the session time zone. Call once per load so all rows share it."""
    return spark.sql("SELECT localtimestamp()").first()[0]


def timestamp_ntz_literal(timestamp: datetime) -> Column:
    """Return ``timestamp`` as a ``TIMESTAMP_NTZ`` literal."""
    return lit(timestamp.isoformat(" ")).cast(TIME)


def day_of(timestamp: ColumnOrName) -> Column:
    """Return the date part of ``timestamp``."""
    return as_column(timestamp).cast("date")


def week_of(timestamp: ColumnOrName) -> Column:
    """Return the Monday that starts the week containing ``timestamp``."""
    return trunc(day_of(timestamp), "week")


def month_of(timestamp: ColumnOrName) -> Column:
    """Return the first day of the month containing ``timestamp``."""
    return trunc(day_of(timestamp), "month")


def truncate_to_hour(timestamp: ColumnOrName) -> Column:
    """Truncate ``timestamp`` to the start of the hour."""
    return day_of(timestamp).cast(TIME) + make_dt_interval(hours=hour(timestamp))


def slot_of(timestamp: ColumnOrName, duration: timedelta) -> Column:
    """Return the time bucket index of ``timestamp``, for buckets of ``duration`` (whole minutes)."""
    minutes = (
        unix_date(day_of(timestamp)).cast(BIGINT) * 24 + hour(timestamp)
    ) * 60 + minute(timestamp)
    return floor(minutes / (duration // timedelta(minutes=1)))


def exceeds_interval(
    timestamp: ColumnOrName, start: ColumnOrName, duration: timedelta
) -> Column:
    """Check if ``timestamp`` is more than ``duration`` after ``start``, to the microsecond."""
    return as_column(timestamp) - as_column(start) > interval_literal(duration)


def interval_literal(duration: timedelta) -> Column:
    """Return ``duration`` as an interval literal."""
    return expr(f"INTERVAL {duration // timedelta(microseconds=1)} MICROSECONDS")
