"""Time arithmetic on epoch values, so that results are independent of the session time zone."""

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)

# Messages received in the same window of this duration form an ingest batch.
BATCH_INTERVAL = timedelta(seconds=15)

# How long an aircraft stays active after it was last seen, and how often the active count is refreshed.
ACTIVE_PERIOD = 5 * MINUTE
REFRESH_INTERVAL = timedelta(seconds=30)

# Supported range, from the first second of year 1 to the last second of year 9999.
EPOCH_SECONDS_RANGE = (-62_135_596_800, 253_402_300_799)


def from_epoch(seconds: Column) -> Column:
    """Convert epoch seconds to a timestamp, returning null outside ``EPOCH_SECONDS_RANGE``."""
    return F.when(seconds.between(*EPOCH_SECONDS_RANGE), F.timestamp_seconds(seconds))


def window_start(moment: Column, duration: timedelta) -> Column:
    """Return the inclusive start of the epoch-aligned tumbling window containing ``moment``."""
    return F.timestamp_seconds(_window_start_seconds(moment, duration))


def window_end(moment: Column, duration: timedelta) -> Column:
    """Return the exclusive end of the tumbling window containing ``moment``."""
    return F.timestamp_seconds(
        _window_start_seconds(moment, duration) + int(duration.total_seconds())
    )


def event_hour(event_timestamp: Column) -> Column:
    """Convert epoch seconds to a timestamp truncated to the UTC hour."""
    return window_start(from_epoch(event_timestamp), HOUR)


def minute_label(moment: Column) -> Column:
    """The UTC minute of ``moment``, written like ``20250310_1220``."""
    minutes = F.floor(F.unix_seconds(moment) / 60)
    day = F.date_format(
        F.date_from_unix_date(F.floor(minutes / 1440).cast("int")), "yyyyMMdd"
    )
    return F.format_string(
        "%s_%02d%02d", day, F.floor(F.pmod(minutes, 1440) / 60), F.pmod(minutes, 60)
    )


def _window_start_seconds(moment: Column, duration: timedelta) -> Column:
    seconds = F.unix_seconds(moment)
    return seconds - F.pmod(seconds, int(duration.total_seconds()))
