"""Time expressions that do not depend on the session time zone.

Log timestamps are wall-clock text that is always read as UTC (the zone label in the line
is reported, never applied), and the stored tables hold UTC wall-clock values.  Every
helper here therefore works on epoch milliseconds or on explicit UTC, so results do not
shift with ``spark.sql.session.timeZone`` or across daylight-saving changes.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import TimestampNTZType, TimestampType

# Shape of a log timestamp: MM-dd-yy HH:mm:ss and 1 to 3 fraction digits.
LOG_TS_PATTERN = r"^\d{2}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}:\d{1,3}$"
# Parser format; the fraction is a decimal, so ':5' is 500 ms. Two-digit years mean 2000-2099.
LOG_TS_FORMAT = "MM-dd-yy HH:mm:ss:SSS VV"

MINUTE_MS = 60_000
HOUR_MS = 3_600_000
DAY_MS = 86_400_000


def parse_log_ts(ts_text: Column) -> Column:
    """The log timestamp text as a UTC instant, or null when it is not a real date and time."""
    return F.when(
        ts_text.rlike(LOG_TS_PATTERN),
        F.try_to_timestamp(F.concat(ts_text, F.lit(" UTC")), F.lit(LOG_TS_FORMAT)),
    )


def utc_instant(col: Column, data_type) -> Column:
    """A stored timestamp as an instant; ``timestamp_ntz`` values are taken as UTC wall clock."""
    if isinstance(data_type, TimestampType):
        return col
    if isinstance(data_type, TimestampNTZType):
        return F.make_timestamp(
            F.year(col),
            F.month(col),
            F.dayofmonth(col),
            F.hour(col),
            F.minute(col),
            F.extract(F.lit("SECOND"), col),
            F.lit("UTC"),
        )
    return col.cast("timestamp")


def millis_between(later: Column, earlier: Column) -> Column:
    """Whole milliseconds from ``earlier`` to ``later`` (null when either is null)."""
    return F.unix_millis(later) - F.unix_millis(earlier)


def floor_millis_between(later: Column, earlier: Column) -> Column:
    """Milliseconds from ``earlier`` to ``later``, rounded down from microseconds."""
    return F.floor((F.unix_micros(later) - F.unix_micros(earlier)) / F.lit(1000)).cast("bigint")


def longer_than(later: Column, earlier: Column, ms: int) -> Column:
    """Whether more than ``ms`` milliseconds lie between two instants, to the microsecond."""
    return F.unix_micros(later) - F.unix_micros(earlier) > F.lit(ms * 1000)


def truncate_utc(ts: Column, unit_ms: int) -> Column:
    """``ts`` truncated to a whole minute, hour or other unit counted from the epoch in UTC."""
    return F.timestamp_millis(F.floor(F.unix_millis(ts) / F.lit(unit_ms)).cast("bigint") * F.lit(unit_ms))


def utc_date(ts: Column) -> Column:
    """The UTC calendar date of an instant."""
    return F.date_from_unix_date(F.floor(F.unix_millis(ts) / F.lit(DAY_MS)).cast("int"))


def java_double_text(value: Column) -> Column:
    """A number printed as a double the way the JVM prints it: ``4000.0``, ``1.0E7``."""
    return value.cast("double").cast("string")
