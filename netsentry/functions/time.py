"""Time helpers on epoch values."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Values at or above this have sub-second digits: microsecond epochs are cut to
# seconds by dropping six digits.  Smaller values are taken as seconds already.
SUBSECOND_LIMIT = 10**15


def epoch_seconds(t: Column) -> Column:
    """Epoch value to whole seconds: drop the last six digits of values >= 10^15."""
    return F.when(t >= F.lit(SUBSECOND_LIMIT), int_div(t, 1_000_000)).otherwise(t)


def int_div(t: Column, divisor: int) -> Column:
    """Exact integer division (SQL ``div``); no round trip through doubles."""
    return F.call_function("div", t, F.lit(divisor))


def floor_to(t: Column, step: int) -> Column:
    """``t - (t mod step)``: the start of the step-long period holding ``t``."""
    return t - (t % F.lit(step))


def minute_start(t: Column) -> Column:
    """Start of the minute, in epoch seconds."""
    return floor_to(t, 60)


def scan_bucket(t: Column) -> Column:
    """30-second scan bucket: seconds 0-30 go to :00, 31-59 to :30."""
    second = t % F.lit(60)
    return t - second + F.when(second > F.lit(30), F.lit(30)).otherwise(F.lit(0))


def duration(start: Column, end: Column) -> Column:
    """Whole seconds between two epoch values, each cut to seconds first."""
    return epoch_seconds(end) - epoch_seconds(start)


def local_time(seconds: Column, tz: str) -> Column:
    """Wall-clock time in ``tz`` of an epoch second, whatever the session's time zone."""
    origin = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    utc = origin + F.make_dt_interval(secs=seconds.cast("decimal(18,6)"))
    return F.convert_timezone(F.lit("UTC"), F.lit(tz), utc)


def day_start(t: Column, tz: str = "UTC") -> Column:
    """Epoch second of local midnight of ``t`` in time zone ``tz``."""
    if tz.upper() in ("UTC", "Z", "GMT", "ETC/UTC", "+00:00"):
        return floor_to(t, 86400)
    midnight = local_time(t, tz).cast("date").cast("timestamp_ntz")
    utc = F.convert_timezone(F.lit(tz), F.lit("UTC"), midnight)
    return (F.unix_date(utc.cast("date")).cast("long") * 86400
            + F.hour(utc) * 3600 + F.minute(utc) * 60 + F.second(utc))


def hour_label(ts: Column, tz: str = "UTC") -> Column:
    """Local date and hour as ten digits ``yyyyMMddHH``."""
    text = local_time(F.unix_seconds(ts), tz).cast("string")
    return F.translate(F.substring(text, 1, 13), "- ", "")


def minute_label(ts: Column, tz: str = "UTC") -> Column:
    """Local minute as two digits ``mm``."""
    return F.substring(local_time(F.unix_seconds(ts), tz).cast("string"), 15, 2)
