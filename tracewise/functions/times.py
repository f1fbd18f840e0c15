"""Time conversions that do not depend on the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ISO_MICROS = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"

# Zone-less ISO text: date 'T' time with an optional fraction of 1-6 digits.
_ISO_TEXT = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,6})?\z"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def utc_wall_clock(ts) -> Column:
    """An instant (TIMESTAMP) as its UTC wall-clock time (TIMESTAMP_NTZ)."""
    return F.timestamp_add("MICROSECOND", F.unix_micros(_col(ts)),
                           F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"))


def utc_day(ts) -> Column:
    """UTC calendar day of an instant."""
    return F.to_date(utc_wall_clock(ts))


def utc_floor(ts, seconds: int) -> Column:
    """Start of the ``seconds``-long UTC bucket holding an instant."""
    return F.timestamp_seconds(F.floor(F.unix_seconds(_col(ts)) / seconds) * seconds)


def epoch_millis(ts) -> Column:
    """Milliseconds since the epoch, sub-millisecond digits dropped (floor)."""
    return F.floor(F.unix_micros(_col(ts)) / F.lit(1000)).cast("long")


def parse_iso_ntz(text) -> Column:
    """Zone-less ISO text -> TIMESTAMP_NTZ; NULL (never an error) otherwise."""
    t = _col(text)
    return F.when(t.rlike(_ISO_TEXT), t.try_cast("timestamp_ntz"))


def iso_text(ts) -> Column:
    """TIMESTAMP_NTZ -> 'yyyy-MM-ddTHH:mm:ss.ffffff'."""
    return F.date_format(_col(ts), ISO_MICROS)


def day_text(ts) -> Column:
    """TIMESTAMP_NTZ -> 'yyyy-MM-dd'."""
    return F.date_format(_col(ts), "yyyy-MM-dd")


def ntz_micros(ts) -> Column:
    """Microseconds since 1970-01-01 00:00 of a TIMESTAMP_NTZ wall-clock time."""
    return F.timestamp_diff("MICROSECOND", F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"),
                            _col(ts))
