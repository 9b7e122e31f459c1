"""Time expressions whose results do not depend on the session's time zone."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

ISO_DATE = r"[0-9]{4}-[0-9]{2}-[0-9]{2}"


def run_time(as_of: datetime | None = None) -> Column:
    """Return a timestamp literal for ``as_of`` (UTC if naive), defaulting to the current time."""
    timestamp = as_of or datetime.now(timezone.utc)
    return F.lit(timestamp.replace(tzinfo=timestamp.tzinfo or timezone.utc))


def parse_utc_seconds(text: Column | str) -> Column:
    """Parse ``yyyy-MM-dd HH:mm:ss`` as UTC, returning null for invalid input.

    Accepts a ``T`` separator and drops fractional seconds.
    """
    pattern = (
        rf"\A(?!0000)({ISO_DATE}[ T][0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}})(?:\.[0-9]+)?\z"
    )
    return F.concat(F.regexp_extract(text, pattern, 1), F.lit("Z")).try_cast(
        "timestamp"
    )


def is_calendar_date(text: Column) -> Column:
    """Check whether a string is a valid date in ``yyyy-MM-dd`` format."""
    return text.rlike(rf"\A(?!0000){ISO_DATE}\z") & text.try_cast("date").isNotNull()


def floor_minutes(column: str, minutes: int) -> Column:
    """Round a ``TIMESTAMP_NTZ`` down to a multiple of ``minutes``, which must divide 60."""
    if 60 % minutes:
        raise ValueError(f"{minutes} minutes do not divide an hour")
    offset = f"make_dt_interval(0, 0, minute({column}) % {minutes}, extract(SECOND FROM {column}))"
    return F.expr(f"{column} - {offset}")


def to_micros(column: str) -> Column:
    """Convert a ``TIMESTAMP_NTZ`` to microseconds since 0001-01-01, so it is never negative."""
    return F.expr(
        f"({column} - TIMESTAMP_NTZ '0001-01-01') div INTERVAL '0.000001' SECOND"
    )
