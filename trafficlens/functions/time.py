"""Event-time parsing and UTC calendar arithmetic.

Everything here works on epoch microseconds, so results do not depend on the
session time zone: a minute, hour or day always means the UTC one.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# ISO-8601 instants accepted as event times: a date, `T` or a space, hh:mm,
# optional seconds with an optional fraction, optional `Z` or +hh:mm / -hh:mm.
ISO_INSTANT_PATTERN = r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}(:\d{2}(\.\d+)?)?(Z|[+-]\d{2}:\d{2})?$"

MICROS_PER_SECOND = 1_000_000
MICROS_PER_MINUTE = 60 * MICROS_PER_SECOND
MICROS_PER_HOUR = 60 * MICROS_PER_MINUTE
MICROS_PER_DAY = 24 * MICROS_PER_HOUR

_UNITS = {"second": MICROS_PER_SECOND, "minute": MICROS_PER_MINUTE, "hour": MICROS_PER_HOUR, "day": MICROS_PER_DAY}


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def event_time(text: Column | str, strict: bool = False) -> Column:
    """The instant an ISO-8601 event-time text denotes, or NULL.

    Only the ISO shape above is accepted: day-first dates, date-only text,
    single-digit fields, impossible dates (month 13, 30 February) and junk give
    NULL. Text without an offset is read as UTC. With ``strict=True`` a non-NULL
    text that does not parse fails the job instead.
    """
    s = _col(text)
    rest = F.substring(s, 17, 1 << 30)
    has_offset = F.endswith(s, F.lit("Z")) | F.substring(s, -6, 1).isin("+", "-")
    # Once the shape is checked, fixed positions suffice: `T` at 11, seconds
    # added when position 17 is not `:`, `Z` appended when there is no offset.
    normalized = F.concat(
        F.substring(s, 1, 10),
        F.lit("T"),
        F.substring(s, 12, 5),
        F.when(F.substring(s, 17, 1) == ":", F.lit("")).otherwise(F.lit(":00")),
        rest,
        F.when(has_offset, F.lit("")).otherwise(F.lit("Z")),
    )
    parsed = F.when(s.rlike(ISO_INSTANT_PATTERN), F.try_to_timestamp(normalized))
    if strict:
        return F.when(
            s.isNotNull() & parsed.isNull(),
            F.raise_error(F.concat(F.lit("unparsable event time: "), s)),
        ).otherwise(parsed)
    return parsed


def epoch_seconds(ts: Column | str) -> Column:
    """Whole epoch seconds of an instant, fractions dropped by flooring."""
    micros = F.unix_micros(_col(ts))
    return ((micros - F.pmod(micros, F.lit(MICROS_PER_SECOND))) / F.lit(MICROS_PER_SECOND)).cast("long")


def utc_floor(ts: Column | str, unit: str) -> Column:
    """Start of the UTC second, minute, hour or day holding ``ts``."""
    size = _UNITS[unit]
    micros = F.unix_micros(_col(ts))
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(size)))


def utc_date(ts: Column | str) -> Column:
    """UTC calendar date of an instant."""
    micros = F.unix_micros(_col(ts))
    days = ((micros - F.pmod(micros, F.lit(MICROS_PER_DAY))) / F.lit(MICROS_PER_DAY)).cast("int")
    return F.date_from_unix_date(days)


def utc_stamp(ts: Column | str) -> Column:
    """``yyyyMMddHHmmssSSS`` of an instant in UTC, whatever the session zone."""
    micros = F.unix_micros(_col(ts))
    of_day = F.pmod(micros, F.lit(MICROS_PER_DAY))
    day = F.date_from_unix_date(((micros - of_day) / F.lit(MICROS_PER_DAY)).cast("int"))

    def part(unit: int, modulo: int, width: int) -> Column:
        value = F.floor(of_day / F.lit(unit)) % F.lit(modulo)
        return F.lpad(value.cast("string"), width, "0")

    return F.concat(
        F.date_format(day, "yyyyMMdd"),
        part(MICROS_PER_HOUR, 24, 2),
        part(MICROS_PER_MINUTE, 60, 2),
        part(MICROS_PER_SECOND, 60, 2),
        part(1000, 1000, 3),
    )


def processing_instant(as_of: str | _dt.datetime | None) -> Column:
    """The processing time used for latency: a pinned instant or the query's now.

    ``as_of`` may be an ISO-8601 text (read as UTC without an offset) or an
    aware ``datetime``. Pinning it makes replays reproducible.
    """
    if as_of is None:
        return F.current_timestamp()
    if isinstance(as_of, _dt.datetime):
        if as_of.tzinfo is None:
            as_of = as_of.replace(tzinfo=_dt.timezone.utc)
        micros = int(as_of.timestamp()) * MICROS_PER_SECOND + as_of.microsecond
        return F.timestamp_micros(F.lit(micros))
    return event_time(F.lit(as_of), strict=True)
