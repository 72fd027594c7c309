"""Time parsing, binning and calendar helpers. Results do not depend on the session time zone."""

from __future__ import annotations

from pyspark.sql import Column, functions as F

# Accepted reading time text: ISO-8601 UTC, whole seconds or 1-3 fraction digits, literal 'Z'.
TIME_TEXT_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,3})?Z\z"


def is_valid_time_text(text: Column) -> Column:
    """True when the text has the exact accepted shape (case sensitive); null text gives false."""
    return F.coalesce(text.rlike(TIME_TEXT_PATTERN), F.lit(False))


def parse_time(text: Column) -> Column:
    """Parse reading time text to a timestamp instant; anything else, or an impossible date, is null.

    The shape is checked first because the cast alone accepts many more forms.
    It reads the trailing 'Z' as UTC, so the instant does not depend on
    ``spark.sql.session.timeZone``.
    """
    return F.when(is_valid_time_text(text), text.try_cast("timestamp"))


def epoch_micros(ts: Column) -> Column:
    return F.unix_micros(ts)


def floor_to_bin(ts: Column, width_ms) -> Column:
    """Floor a timestamp to a multiple of ``width_ms`` milliseconds since the epoch."""
    width_us = (width_ms if isinstance(width_ms, Column) else F.lit(int(width_ms))).cast("long") * 1000
    us = F.unix_micros(ts)
    return F.timestamp_micros(us - F.pmod(us, width_us))


def utc_date(ts: Column) -> Column:
    """UTC calendar date of an instant, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int"))


def seconds_between(later: Column, earlier: Column) -> Column:
    """Difference in seconds, exact to the microsecond."""
    return (F.unix_micros(later) - F.unix_micros(earlier)) / F.lit(1_000_000.0)
