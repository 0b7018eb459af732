"""Date and timestamp functions that operate in UTC regardless of the session time zone."""

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    current_timestamp,
    date_from_unix_date,
    floor,
    get,
    isnotnull,
    lit,
    pmod,
    regexp_replace,
    rtrim,
    split,
    struct,
    timestamp_micros,
    timestamp_seconds,
    to_csv,
    unix_date,
    unix_micros,
    unix_seconds,
    when,
)

from stallflow.functions.columns import ColumnOrName, let

ISO_MICROSECONDS = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"

# Fast path: nearly all timestamps use this format, which Spark's cast parses correctly and much faster.
_COMMON_TIMESTAMP_PATTERN = r"\A[12]\d{3}-\d\d-\d\d[T ]\d\d:\d\d:\d\d(\.\d+)?Z?\z"

_ISO_8601_PATTERN = r"""(?x) \A
    (?<year>(?!0000)\d{4}) (?<dash>-?) (?<month>\d\d) \k<dash> (?<day>\d\d)
    (?: [T\x20] (?<hour>[01]\d|2[0-3])
        (?: (?<colon>:?) (?<minute>[0-5]\d) (?: \k<colon> (?<second>[0-5]\d) (?: [.,] (?<fraction>\d{1,6}) \d* )? )? )?
        (?: Z | (?<sign>[+-]) (?<zoneHour>[01]\d|2[0-3]) (?: :? (?<zoneMinute>[0-5]\d) )? )?
    )? \z"""

# Zero padding makes omitted components default to 0.
_ISO_PARTS_TEMPLATE = "${year}-${month}-${day} 0${hour} 0${minute} 0${second}.${fraction}0 ${sign}0${zoneHour} ${sign}0${zoneMinute}"


def utc_date(ts: ColumnOrName) -> Column:
    return date_from_unix_date(floor(unix_seconds(ts) / 86_400).cast("int"))


def format_utc(ts: ColumnOrName, pattern: str = ISO_MICROSECONDS) -> Column:
    """Format a timestamp in UTC. Uses ``to_csv`` because ``date_format`` always applies the session time zone."""
    formatted = to_csv(struct(ts), {"timestampFormat": pattern, "timeZone": "UTC"})
    return when(isnotnull(ts), formatted)


def step_start(ts: ColumnOrName, seconds: int) -> Column:
    """Round ``ts`` down to the start of its epoch-aligned interval of length ``seconds``."""
    epoch_seconds = unix_seconds(ts)
    return timestamp_seconds(epoch_seconds - pmod(epoch_seconds, seconds))


def add_seconds(ts: ColumnOrName, seconds: int) -> Column:
    return timestamp_micros(unix_micros(ts) + seconds * 1_000_000)


def time_or_now(now: datetime | None) -> Column:
    return current_timestamp() if now is None else lit(now)


def parse_iso(text: ColumnOrName) -> Column:
    """Parse an ISO 8601 date or datetime, in extended or basic format, into a timestamp; null for any other text.

    The time zone defaults to UTC. A plain Spark cast would accept partial dates and reject the basic format.
    """

    def build_timestamp(parts: Column) -> Column:
        hour, minute, offset_hours, offset_minutes = (
            get(parts, index).cast("bigint") for index in (1, 2, 4, 5)
        )
        epoch_days = unix_date(get(parts, 0).try_cast("date"))
        epoch_minutes = (
            (epoch_days * 24 + hour - offset_hours) * 60 + minute - offset_minutes
        )
        return timestamp_seconds(
            epoch_minutes * 60 + get(parts, 3).cast("decimal(8,6)")
        )

    def parse(iso_text: Column) -> Column:
        from_cast = concat(rtrim(iso_text, lit("Z")), lit("Z")).try_cast("timestamp")
        from_parts = let(
            split(
                regexp_replace(iso_text, _ISO_8601_PATTERN, _ISO_PARTS_TEMPLATE), " "
            ),
            build_timestamp,
        )
        return when(iso_text.rlike(_COMMON_TIMESTAMP_PATTERN), from_cast).when(
            iso_text.rlike(_ISO_8601_PATTERN), from_parts
        )

    return let(text, parse)
