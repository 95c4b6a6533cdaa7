"""Parse feed timestamps and format log timestamps independently of the session time zone."""

from datetime import UTC, datetime

from pyspark.sql import Column
from pyspark.sql.functions import (
    lit,
    pmod,
    regexp_replace,
    rlike,
    struct,
    timestamp_seconds,
    to_csv,
    unix_seconds,
    when,
)

from lurescan.functions.text import WHITESPACE

# Log timestamps are written as local time strings in this time zone and format.
LOG_TIMEZONE = "Europe/Berlin"
LOG_TIME_FORMAT = "dd/MM/yy HH:mm:ss"

_OPTIONAL_WHITESPACE = f"[{WHITESPACE}]*+"
_FEED_TIME_PATTERN = rf"^{_OPTIONAL_WHITESPACE}(\d\d?)-(\d\d?)-((?!0000)\d{{4}}) (\d\d?:\d\d?:[0-5]?\d){_OPTIONAL_WHITESPACE}(?:UTC)?{_OPTIONAL_WHITESPACE}\z"


def parse_feed_time(text: Column | str) -> Column:
    """The instant of a UTC time like '26-10-2025 00:30:00 UTC'; null for other forms and impossible dates."""
    iso_text = regexp_replace(text, _FEED_TIME_PATTERN, "$3-$2-$1T$4Z")
    return when(
        rlike(text, lit(_FEED_TIME_PATTERN)), iso_text.try_cast("timestamp_ltz")
    )


def format_log_time(timestamp: Column, timezone: str = LOG_TIMEZONE) -> Column:
    """Format a timestamp as local time in the given time zone.

    ``date_format`` always uses the session time zone, which gives wrong results during that zone's DST
    transitions. The CSV formatter accepts an explicit time zone.
    """
    formatted = to_csv(
        struct(timestamp), {"timestampFormat": LOG_TIME_FORMAT, "timeZone": timezone}
    )
    return when(timestamp.isNotNull(), formatted)


def current_log_time(now: datetime | None = None) -> Column:
    """Return the current time (or ``now``) in log format, captured at call time so retries and rereads agree."""
    return format_log_time(
        timestamp_seconds(lit(int((now or datetime.now(UTC)).timestamp())))
    )


def truncate_to_utc_hour(timestamp: Column | str) -> Column:
    """Truncate a timestamp to the start of its UTC hour."""
    seconds = unix_seconds(timestamp)
    return timestamp_seconds(seconds - pmod(seconds, lit(3600)))
