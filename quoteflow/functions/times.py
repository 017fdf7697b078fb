"""Time arithmetic, formatting and parsing.

Every expression works on epoch microseconds or on timezone-naive timestamps, so its result does
not depend on the session's time zone.
"""

import operator
from collections.abc import Collection, Iterable
from datetime import UTC, datetime, timedelta
from functools import reduce
from itertools import pairwise

from pyspark.sql import Column
from pyspark.sql import functions as F

SECOND = timedelta(seconds=1)
MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)
EPOCH = datetime(1970, 1, 1, tzinfo=UTC)

MARKET_ZONE = "America/New_York"
MARKET_OPEN_TIME = timedelta(hours=9, minutes=30)
MARKET_CLOSE_TIME = timedelta(hours=16)

# ISO 8601 patterns: a naive year, month, date or datetime, and a datetime with a UTC offset.
_YEAR = r"(?!0000)\d{4}"
_TIME_OF_DAY = r"[T ]\d\d:\d\d(?::\d\d(?:\.\d+)?)?"
_NAIVE_TIMESTAMP_PATTERN = rf"\A{_YEAR}(?:-\d\d(?:-\d\d(?:{_TIME_OF_DAY})?)?)?\z"
_ZONED_TIMESTAMP_PATTERN = (
    rf"\A{_YEAR}-\d\d-\d\d{_TIME_OF_DAY}(?:Z|[+-]\d\d(?::?\d\d)?)\z"
)
# A bar's market timestamp, such as 2025-03-14 15:59:00-04:00.
_MARKET_TIMESTAMP_PATTERN = (
    rf"\A{_YEAR}-\d\d-\d\d \d\d:\d\d:\d\d[+-](?:[01]\d|2[0-3]):[0-5]\d\z"
)

_MAX_PUSHDOWN_RANGES = 32


def to_micros(value: timedelta | datetime) -> int:
    """Convert a duration to microseconds, or a timezone-aware datetime to epoch microseconds."""
    duration = value - EPOCH if isinstance(value, datetime) else value
    return duration // timedelta(microseconds=1)


def as_of_timestamp(as_of: datetime | None) -> Column:
    """Return ``as_of`` as a timestamp (UTC if naive), defaulting to the query's start time."""
    if as_of is None:
        return F.current_timestamp()
    return F.timestamp_micros(F.lit(to_micros(as_utc(as_of))))


def as_utc(dt: datetime) -> datetime:
    """Convert ``dt`` to UTC. A naive datetime is assumed to be in UTC already."""
    return dt.astimezone(UTC) if dt.tzinfo else dt.replace(tzinfo=UTC)


def add_duration(instant: Column | str, duration: timedelta) -> Column:
    """Add an exact duration to ``instant``, regardless of daylight saving transitions."""
    return F.timestamp_micros(F.unix_micros(instant) + to_micros(duration))


def floor_div(value: Column, divisor: Column | int) -> Column:
    """Perform exact integer division, rounding towards negative infinity."""
    return F.call_function("div", value - F.pmod(value, F.lit(divisor)), F.lit(divisor))


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Return ``end - start`` in microseconds."""
    return F.unix_micros(end) - F.unix_micros(start)


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return ``end - start`` in fractional seconds."""
    return micros_between(start, end) / to_micros(SECOND)


def period_number(instant: Column | str, interval: timedelta) -> Column:
    """Return the index of the UTC-aligned period containing ``instant``, counted from the epoch."""
    return floor_div(F.unix_micros(instant), to_micros(interval))


def period_start(instant: Column | str, interval: timedelta) -> Column:
    """Truncate ``instant`` to the start of its UTC-aligned period."""
    epoch_micros = F.unix_micros(instant)
    return F.timestamp_micros(
        epoch_micros - F.pmod(epoch_micros, F.lit(to_micros(interval)))
    )


def utc_date(instant: Column | str) -> Column:
    """Return the UTC date of ``instant``."""
    return F.date_from_unix_date(period_number(instant, DAY).cast("int"))


def market_date(instant: Column | str, zone: str = MARKET_ZONE) -> Column:
    """Return the date of ``instant`` in the exchange's time zone."""
    return utc_date(F.from_utc_timestamp(instant, zone))


def in_regular_session(instant: Column | str, zone: str = MARKET_ZONE) -> Column:
    """Check whether the exchange's local time of day is within trading hours, ``[open, close)``."""
    time_of_day = F.pmod(
        F.unix_micros(F.from_utc_timestamp(instant, zone)), F.lit(to_micros(DAY))
    )
    return (time_of_day >= to_micros(MARKET_OPEN_TIME)) & (
        time_of_day < to_micros(MARKET_CLOSE_TIME)
    )


def overlaps_periods(
    min_time: Column, max_time: Column, periods: Iterable[int], interval: timedelta
) -> Column:
    """Build a pushdown predicate for whether ``[min_time, max_time]`` may overlap ``periods``.

    Many non-contiguous periods are merged into a few wider ranges, so false positives are possible.
    """
    sorted_periods = sorted(set(periods))
    if not sorted_periods:
        return F.lit(False)
    gap_indices = [
        i
        for i in range(1, len(sorted_periods))
        if sorted_periods[i] > sorted_periods[i - 1] + 1
    ]
    gap_indices.sort(
        key=lambda i: sorted_periods[i] - sorted_periods[i - 1], reverse=True
    )
    boundaries = [
        0,
        *sorted(gap_indices[: _MAX_PUSHDOWN_RANGES - 1]),
        len(sorted_periods),
    ]

    def get_start_time(period: int) -> Column:
        return F.timestamp_micros(F.lit(period * to_micros(interval)))

    range_predicates = (
        (max_time >= get_start_time(sorted_periods[start]))
        & (min_time < get_start_time(sorted_periods[stop - 1] + 1))
        for start, stop in pairwise(boundaries)
    )
    return reduce(operator.or_, range_predicates)


def in_periods(instant: str, periods: Collection[int], interval: timedelta) -> Column:
    """Check whether ``instant`` is in one of ``periods``. Pushdown skips most other data."""
    pushdown_filter = overlaps_periods(
        F.col(instant), F.col(instant), periods, interval
    )
    return pushdown_filter & period_number(instant, interval).isin(*periods)


def iso_timestamp(instant: Column | str) -> Column:
    """Format as ISO 8601 in UTC without an offset, with six fractional digits unless all zero."""
    micros = F.pmod(F.unix_micros(instant), F.lit(to_micros(SECOND)))
    fraction_digits = F.when(micros > 0, F.lpad(micros.cast("string"), 6, "0"))
    datetime_text = F.replace(_format_wall_clock(instant), F.lit(" "), F.lit("T"))
    return F.when(micros.isNotNull(), F.concat_ws(".", datetime_text, fraction_digits))


def format_market_timestamp(instant: Column | str, zone: str = MARKET_ZONE) -> Column:
    """Format as the exchange's local time in whole seconds, with the applicable UTC offset."""
    local_time = F.from_utc_timestamp(instant, zone)
    offset_minutes = floor_div(micros_between(instant, local_time), to_micros(MINUTE))
    return F.concat(
        _format_wall_clock(local_time),
        F.when(offset_minutes < 0, "-").otherwise("+"),
        F.lpad(floor_div(F.abs(offset_minutes), 60).cast("string"), 2, "0"),
        F.lit(":"),
        F.lpad(F.pmod(F.abs(offset_minutes), F.lit(60)).cast("string"), 2, "0"),
    )


def parse_timestamp(text: Column) -> Column:
    """Parse an ISO 8601 string, assuming UTC if it has no offset. Return null for other input.

    The format is validated first because Spark's cast also accepts a time without a date, which
    it resolves against the date on which the job runs.
    """
    # The cast only accepts an offset if seconds are present.
    with_seconds = F.regexp_replace(text, r"\A(.{16})(?!:)", "$1:00")
    return F.when(text.rlike(_NAIVE_TIMESTAMP_PATTERN), _parse_as_utc(text)).when(
        text.rlike(_ZONED_TIMESTAMP_PATTERN), with_seconds.try_cast("timestamp")
    )


def parse_market_label(text: Column) -> Column:
    """Parse a market timestamp, returning null unless it is a valid time in exactly that format."""
    minutes = F.substring(text, 21, 2).cast("long") * 60 + F.substring(
        text, 24, 2
    ).cast("long")
    offset_minutes = F.when(F.substring(text, 20, 1) == "-", -minutes).otherwise(
        minutes
    )
    epoch_micros = F.unix_micros(
        _parse_as_utc(F.substring(text, 1, 19))
    ) - offset_minutes * to_micros(MINUTE)
    return F.when(
        text.rlike(_MARKET_TIMESTAMP_PATTERN), F.timestamp_micros(epoch_micros)
    )


def _format_wall_clock(instant: Column | str) -> Column:
    epoch = F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")
    return F.timestamp_add("SECOND", period_number(instant, SECOND), epoch).cast(
        "string"
    )


def _parse_as_utc(text: Column) -> Column:
    omitted_fields = F.substr(F.lit("0000-01-01T00:00:00"), F.octet_length(text) + 1)
    return F.concat(text, omitted_fields, F.lit("Z")).try_cast("timestamp")
