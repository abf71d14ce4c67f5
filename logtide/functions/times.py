"""Time conversions that do not depend on the session time zone.

Event times arrive as ``yyyy-MM-dd HH:mm:ss`` wall-clock text or as epoch
milliseconds.  Conversions go through ``TIMESTAMP_NTZ`` with an explicit zone
(default UTC), so the same job gives the same keys on any cluster.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

EVENT_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"
#: The exact shape of an event time: four-digit year, two digits elsewhere.
EVENT_TIME_SHAPE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"



#: Milliseconds of 400 years, after which the calendar repeats day for day.
CYCLE_MILLIS = 146_097 * 86_400_000
#: Epoch milliseconds of the years 1 to 9999, which have four digits (less a day at each end).
FOUR_DIGIT_MILLIS = (-62_135_510_400_000, 253_402_214_399_999)


def _epoch() -> Column:
    return F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_event_time(text) -> Column:
    """Wall-clock ``TIMESTAMP_NTZ`` of ``yyyy-MM-dd HH:mm:ss`` text, or null.

    Null unless the text has exactly that shape and names a real calendar
    time (no hour 25, no 30 February, no unpadded fields).
    """
    c = _col(text)
    valid = c.rlike(EVENT_TIME_SHAPE) & F.try_to_timestamp(c, F.lit(EVENT_TIME_FORMAT)).isNotNull()
    return F.when(valid, F.to_timestamp_ntz(c, F.lit(EVENT_TIME_FORMAT)))


def compact_from_text(text) -> Column:
    """``yyyyMMddHHmmss`` of already validated event-time text (digits only)."""
    return F.regexp_replace(_col(text), "[- :]", "")


def local_to_epoch_millis(wall_clock, zone: str = "UTC") -> Column:
    """Epoch milliseconds of a ``TIMESTAMP_NTZ`` wall-clock time read in ``zone``."""
    ntz = _col(wall_clock)
    utc = ntz if zone == "UTC" else F.convert_timezone(F.lit(zone), F.lit("UTC"), ntz)
    return F.timestamp_diff("MILLISECOND", _epoch(), utc)


def _cycles(ms: Column) -> Column:
    """How many cycles of the calendar a time far from the years 1 to 9999 is moved back by; 0 for all others."""
    whole = F.call_function("div", ms, F.lit(CYCLE_MILLIS)) - F.when(ms % CYCLE_MILLIS < 0, 1).otherwise(0)
    return F.when(ms.between(*FOUR_DIGIT_MILLIS), F.lit(0).cast("bigint")).otherwise(whole)


def _local(ms: Column, zone: str) -> Column:
    """Wall-clock time in ``zone``, in the cycle of the calendar that :func:`_cycles` moves it to."""
    near = F.when(ms.between(*FOUR_DIGIT_MILLIS), ms).otherwise(F.pmod(ms, F.lit(CYCLE_MILLIS)))
    utc = F.timestamp_add("MILLISECOND", near, _epoch())
    return utc if zone == "UTC" else F.convert_timezone(F.lit("UTC"), F.lit(zone), utc)


def _digits(millis, zone: str, pattern: str, *parts) -> Column:
    """The local time as digits; a year beyond 9999 or before 1 keeps all its digits and its sign."""
    ms = _col(millis)
    local = _local(ms, zone)
    far = F.format_string("%04d" + "%02d" * len(parts), F.year(local) + 400 * _cycles(ms), *[part(local) for part in parts])
    return F.when(ms.between(*FOUR_DIGIT_MILLIS), F.date_format(local, pattern)).when(ms.isNotNull(), far)


def time_to_millis(text, zone: str = "UTC") -> Column:
    """``yyyy-MM-dd HH:mm:ss`` text read in ``zone`` to epoch milliseconds; null if invalid."""
    return local_to_epoch_millis(parse_event_time(text), zone)


def time_to_compact(text) -> Column:
    """``yyyy-MM-dd HH:mm:ss`` text to ``yyyyMMddHHmmss``; null if invalid."""
    return F.date_format(parse_event_time(text), "yyyyMMddHHmmss")


def millis_to_day(millis, zone: str = "UTC") -> Column:
    """Epoch milliseconds to the ``yyyyMMdd`` day in ``zone``; every BIGINT has one."""
    return _digits(millis, zone, "yyyyMMdd", F.month, F.day)


def millis_to_second(millis, zone: str = "UTC") -> Column:
    """Epoch milliseconds to ``yyyyMMddHHmmss`` in ``zone``."""
    return _digits(millis, zone, "yyyyMMddHHmmss", F.month, F.day, F.hour, F.minute, F.second)


def epoch_day(millis) -> Column:
    """Days from 1970-01-01 to the UTC day of epoch milliseconds, as BIGINT; for counting days between two times."""
    ms = _col(millis)
    return F.call_function("div", ms, F.lit(86_400_000)) - F.when(ms % 86_400_000 < 0, 1).otherwise(0)
