"""``TIMESTAMP_NTZ`` arithmetic that is independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    current_date,
    dayofmonth,
    expr,
    floor,
    lpad,
    month,
    year,
)


def asof_stamp(time: Column | None = None) -> Column:
    """Format the date of ``time`` as ``yyyyMMdd``. Defaults to the current date."""
    date = current_date() if time is None else time.cast("date")
    return lpad(
        (year(date) * 10_000 + month(date) * 100 + dayofmonth(date)).cast("string"),
        8,
        "0",
    )


def seconds_between(start: Column, end: Column) -> Column:
    """Return the seconds from ``start`` to ``end``, rounded towards negative infinity."""
    return floor((end - start).cast("decimal(18, 6)")).cast("bigint")


def utc_now() -> Column:
    """Return the current UTC time as a ``TIMESTAMP_NTZ``."""
    return expr(
        "TIMESTAMP_NTZ '1970-01-01 00:00:00' + INTERVAL 1 MICROSECOND * unix_micros(now())"
    )
