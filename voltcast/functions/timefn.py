"""Wall-clock time expressions.

Session times carry no zone, so every expression here works on
``TIMESTAMP_NTZ`` and gives the same answer under any session time zone
(daylight-saving gaps are ordinary times).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Layouts of the session export: day-first with or without seconds, and ISO.
# Each is rewritten to canonical ISO text, which a checked cast turns into a
# wall-clock timestamp (impossible dates such as 31.02. give null).
_LAYOUTS = {
    "dd.MM.yyyy HH:mm": (r"^(\d{2})\.(\d{2})\.(\d{4}) (\d{2}):(\d{2})$", "$3-$2-$1 $4:$5:00"),
    "dd.MM.yyyy HH:mm:ss": (r"^(\d{2})\.(\d{2})\.(\d{4}) (\d{2}):(\d{2}):(\d{2})$", "$3-$2-$1 $4:$5:$6"),
    "yyyy-MM-dd HH:mm:ss": (r"^(\d{4})-(\d{2})-(\d{2}) (\d{2}):(\d{2}):(\d{2})$", "$1-$2-$3 $4:$5:$6"),
    "ISO-8601": (r"^(\d{4})-(\d{2})-(\d{2})T(\d{2}):(\d{2}):(\d{2}(?:\.\d{1,6})?)Z?$", "$1-$2-$3 $4:$5:$6"),
}
SESSION_LAYOUTS = ("dd.MM.yyyy HH:mm", "dd.MM.yyyy HH:mm:ss", "yyyy-MM-dd HH:mm:ss")

def _canonical(text: Column, layouts) -> Column:
    expr = F.lit(None).cast("string")
    for name in reversed(layouts):
        pattern, template = _LAYOUTS[name]
        expr = F.when(text.rlike(pattern), F.regexp_replace(text, pattern, template)).otherwise(expr)
    return expr


def parse_wallclock(col: Column, layouts=SESSION_LAYOUTS) -> Column:
    """Trimmed text in one of ``layouts`` as ``TIMESTAMP_NTZ``; impossible dates and other text give null."""
    return _canonical(F.trim(col), layouts).try_cast("timestamp_ntz")


def parse_iso_wallclock(col: Column) -> Column:
    """ISO-8601 text such as ``2025-01-05T12:00:00.000Z`` as wall-clock time; the ``Z`` is dropped."""
    return _canonical(F.trim(col), ("ISO-8601",)).try_cast("timestamp_ntz")


def hour_floor(ts: Column) -> Column:
    """Timestamp truncated to the hour, kept as ``TIMESTAMP_NTZ``."""
    return F.make_timestamp_ntz(
        F.year(ts), F.month(ts), F.dayofmonth(ts), F.hour(ts), F.lit(0), F.lit(0)
    )


_MICROS_PER_DAY = 86_400_000_000
_EPOCH_DATE = "DATE'1970-01-01'"


def wallclock_micros(ts: Column) -> Column:
    """Microseconds from 1970-01-01 00:00 to ``ts``, read as a wall clock.

    Built from the date and time fields, so no time zone (and no
    daylight-saving gap of the session's zone) enters the arithmetic.
    """
    days = F.datediff(F.to_date(ts), F.expr(_EPOCH_DATE)).cast("long")
    seconds = (F.date_part(F.lit("SECOND"), ts) * F.lit(1_000_000)).cast("long")
    return (
        days * F.lit(_MICROS_PER_DAY)
        + F.hour(ts).cast("long") * F.lit(3_600_000_000)
        + F.minute(ts).cast("long") * F.lit(60_000_000)
        + seconds
    )


def from_wallclock_micros(micros: Column) -> Column:
    """Inverse of :func:`wallclock_micros`: a ``TIMESTAMP_NTZ`` from wall-clock microseconds."""
    days = F.floor(micros / F.lit(_MICROS_PER_DAY))
    rest = micros - days * F.lit(_MICROS_PER_DAY)
    date = F.date_add(F.expr(_EPOCH_DATE), days.cast("int"))
    hour = F.floor(rest / F.lit(3_600_000_000)).cast("int")
    minute = F.floor((rest % F.lit(3_600_000_000)) / F.lit(60_000_000)).cast("int")
    seconds = ((rest % F.lit(60_000_000)) / F.lit(1_000_000)).cast("decimal(8,6)")
    return F.make_timestamp_ntz(F.year(date), F.month(date), F.dayofmonth(date), hour, minute, seconds)


def elapsed_hours(start: Column, end: Column) -> Column:
    """Fractional wall-clock hours from ``start`` to ``end`` (negative when ``end`` is earlier)."""
    return (wallclock_micros(end) - wallclock_micros(start)) / F.lit(3.6e9)


# Wall-clock microseconds of the first and last moment of the years 1 to 9999, which timestamps can hold.
_FIRST_MICROS, _LAST_MICROS = -62_135_596_800_000_000, 253_402_300_799_999_999


def add_hours(ts: Column, hours: Column) -> Column:
    """``ts`` plus fractional ``hours`` on the wall clock, truncated to whole microseconds.

    Null where the sum lies outside the years 1 to 9999.
    """
    offset = hours * F.lit(3.6e9)
    ok = (wallclock_micros(ts) + offset).between(F.lit(float(_FIRST_MICROS)), F.lit(float(_LAST_MICROS) - 1e3))
    return F.when(ok, from_wallclock_micros(wallclock_micros(ts) + offset.cast("long")))


def calendar_columns(hour: Column) -> dict[str, Column]:
    """Hour of day (0-23), day of week (Monday = 0), month (1-12) and the weekend flag."""
    dow = F.weekday(hour)
    return {
        "hour_of_day": F.hour(hour),
        "day_of_week": dow,
        "month": F.month(hour),
        "is_weekend": F.when(dow >= 5, F.lit(1)).otherwise(F.lit(0)),
    }


def ntz_to_instant(ts: Column) -> Column:
    """Wall-clock time read as UTC, as a ``TIMESTAMP`` (needed by watermarks)."""
    return F.timestamp_micros(wallclock_micros(ts))


def instant_to_ntz(ts: Column) -> Column:
    """Inverse of :func:`ntz_to_instant`."""
    return from_wallclock_micros(F.unix_micros(ts))


def version_stamp(ts: Column) -> Column:
    """``yyyyMMdd_HHmm`` stamp used in model names."""
    return F.date_format(ts, "yyyyMMdd_HHmm")


def parse_version_stamp(text: Column) -> Column:
    """``yyyyMMdd_HHmm`` text as ``TIMESTAMP_NTZ`` (null when it is not a valid time)."""
    pattern = r"^(\d{4})(\d{2})(\d{2})_(\d{2})(\d{2})$"

    def part(i):
        return F.regexp_extract(text, pattern, i).cast("int")

    return F.when(
        text.rlike(pattern),
        F.try_make_timestamp_ntz(part(1), part(2), part(3), part(4), part(5), F.lit(0)),
    )
