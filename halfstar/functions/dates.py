"""UTC date arithmetic on epoch seconds, independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    col,
    date_from_unix_date,
    floor,
    lit,
    when,
)

SECONDS_PER_DAY = 86_400

# 2100-01-01T00:00:00Z. Timestamps before 1970 or from 2100 on are treated as device clock errors.
VALID_TIMESTAMP_END = 4_102_444_800


def has_valid_timestamp() -> Column:
    """Check whether ``ts`` falls in the years 1970 to 2099."""
    return col("ts").between(0, VALID_TIMESTAMP_END - 1)


def period_number(days: Column | int) -> Column:
    """Return ``floor(ts / period_seconds)`` for ``days``-day periods, exact for any 64-bit ``ts``."""
    ts = col("ts")
    period_seconds = lit(days).cast("long") * SECONDS_PER_DAY
    return call_function("div", ts, period_seconds) - (ts % period_seconds < 0).cast(
        "long"
    )


def rating_date() -> Column:
    """Return the UTC date of ``ts``, or null if the timestamp is outside the valid range."""
    epoch_day = floor(col("ts") / SECONDS_PER_DAY).try_cast("int")
    return when(has_valid_timestamp(), date_from_unix_date(epoch_day))
