"""Helpers for timezone-naive timestamps, all independent of the session time zone."""

from __future__ import annotations

import re
from datetime import date, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    hour,
    lit,
    make_timestamp_ntz,
    month,
    regexp_replace,
    when,
    year,
)

TimestampLike = datetime | str

# Matches day-first timestamps such as '31/01/25 23:59:59.123456789'. The groups capture the day,
# month, two-digit year (20xx) and time of day truncated to microseconds.
DAY_FIRST_PATTERN = (
    "([0-9]{2})/([0-9]{2})/([0-9]{2}) ([0-9]{2}:[0-9]{2}:[0-5][0-9][.][0-9]{6})[0-9]{3}"
)
DAY_FIRST_AS_ISO = "20$3-$2-$1 $4"


def to_datetime(moment: TimestampLike) -> datetime:
    """Convert a datetime, day-first string or ISO string to a datetime, rejecting time zones."""
    if isinstance(moment, str):
        match = re.fullmatch(DAY_FIRST_PATTERN, moment)
        iso = match.expand(DAY_FIRST_AS_ISO.replace("$", "\\")) if match else moment
        try:
            moment = datetime.fromisoformat(iso)
        except ValueError:
            raise ValueError(f"Cannot read {moment!r} as a time.") from None
    if moment.tzinfo is not None:
        raise ValueError(f"The registry's times have no zone, but {moment} has one.")
    return moment


def time_literal(moment: TimestampLike) -> Column:
    """Build a ``timestamp_ntz`` literal. ``F.lit`` alone would shift it by the local time zone."""
    return lit(to_datetime(moment).isoformat()).cast("timestamp_ntz")


def date_literal(day: date) -> Column:
    """Build a date literal, including dates in the first centuries, which ``F.lit`` rejects."""
    return lit(day.isoformat()).cast("date")


def parse_day_first(text: Column) -> Column:
    """Parse a day-first timestamp string, returning null if its format or value is invalid."""
    iso = regexp_replace(text, DAY_FIRST_PATTERN, DAY_FIRST_AS_ISO)
    return when(text.rlike(rf"\A{DAY_FIRST_PATTERN}\z"), iso.try_cast("timestamp_ntz"))


def epoch_second(ts: Column) -> Column:
    """Convert a timestamp to whole seconds since the Unix epoch. The conversion is monotonic."""
    return (ts - time_literal("1970-01-01")).cast("bigint")


def hour_start(ts: Column) -> Column:
    """Truncate a timestamp to the hour. Avoids ``date_trunc``, which uses the session time zone."""
    zero = lit(0)
    return make_timestamp_ntz(year(ts), month(ts), F.day(ts), hour(ts), zero, zero)
