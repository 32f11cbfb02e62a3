"""Event-time parsing and window labels, all in UTC."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted clock-time shapes once every " UTC" and "Z" has been removed:
# Y-M-D, a space or "T", H:M:S, up to six fraction digits and an optional
# +HH:MM / -HH:MM offset; or the compact form YYYYMMDDTHHMMSS.
DASHED_TIME = r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}[ T][0-9]{1,2}:[0-9]{1,2}:[0-9]{1,2}(?:\.[0-9]{1,6})?(?:[+-](?:[01][0-9]|2[0-3]):[0-5][0-9])?$"
COMPACT_TIME = r"^[0-9]{8}T[0-9]{6}$"
_DASHED_FORMAT = "yyyy-M-d H:m:s[.SSSSSS]"
_OFFSET = r"([+-])([0-9]{2}):([0-9]{2})$"
_COMPACT_FORMAT = "yyyyMMdd'T'HHmmss"

# Label format of window bounds, e.g. "2025-03-07 09:30:00 UTC".
BOUND_FORMAT = "yyyy-MM-dd HH:mm:ss 'UTC'"


def parse_event_time(text: Column) -> Column:
    """Mixed-format event time text as a timestamp; NULL when not accepted.

    Impossible calendar dates and times (Feb 30, hour 24, second 60) are
    rejected.  A time without an offset is UTC (the session zone of every
    job); an explicit offset of up to 23:59 is honoured.
    """
    cleaned = F.replace(F.replace(text, F.lit(" UTC"), F.lit("")), F.lit("Z"), F.lit(""))
    return (
        F.when(
            cleaned.rlike(DASHED_TIME),
            _at_offset(F.replace(cleaned, F.lit("T"), F.lit(" "))),
        )
        .when(cleaned.rlike(COMPACT_TIME), F.try_to_timestamp(cleaned, F.lit(_COMPACT_FORMAT)))
    )


def _at_offset(text: Column) -> Column:
    """Clock time minus its offset.  The offset is taken off as a number, since a zone stops at 18 hours."""
    clock = F.try_to_timestamp(F.regexp_replace(text, _OFFSET, ""), F.lit(_DASHED_FORMAT))
    hours, minutes = (F.regexp_extract(text, _OFFSET, i).cast("bigint") for i in (2, 3))
    ahead = (hours * 60 + minutes) * F.when(F.regexp_extract(text, _OFFSET, 1) == "-", -60_000_000).otherwise(60_000_000)
    return F.when(text.rlike(_OFFSET), F.timestamp_micros(F.unix_micros(clock) - ahead)).otherwise(clock)


def bound_label(ts: Column) -> Column:
    """Window bound as text ``YYYY-MM-DD HH:MM:SS UTC``."""
    return F.date_format(ts, BOUND_FORMAT)
