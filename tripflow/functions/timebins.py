"""Start-time parsing, 15-minute interval floors and US/Pacific labels.

Everything here is a Column expression built from Spark's own functions, so
it stays inside whole-stage code generation and does not depend on the
session time zone: parsing works on the text's parts, and the local label is
built from zone-less timestamps only.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tripflow import LOCAL_TZ

# Valid start times, once surrounding white space is cut: date, a space or 'T',
# time, an optional fraction of 1 to 9 digits and an optional 'Z' or +HH:MM /
# -HH:MM offset. Every field then sits at a fixed position, so only the
# fraction needs a pattern to be pulled out.
_CORE_PATTERN = (
    r"^\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}(?:\.\d{1,9})?(?:Z|[+-]\d{2}:\d{2})?$"
)


def parse_start_time(text: Column) -> Column:
    """UTC timestamp_ntz of a start-time text, or NULL when it is not valid.

    Any offset in the text is ignored: the clock reading is taken as UTC.
    Fractions are cut (not rounded) to microseconds. The fields
    sit at fixed positions once the text is trimmed; Spark repeats the trimming
    for each, so it uses no pattern.
    """
    t = F.btrim(text, F.lit(" \t\n\x0b\f\r"))
    matched = t.rlike(_CORE_PATTERN)

    def part(pos: int, n: int) -> Column:
        return F.substring(t, pos, n).cast("int")
    year, month, day = part(1, 4), part(6, 2), part(9, 2)
    hour, minute, sec = part(12, 2), part(15, 2), part(18, 2)
    digits = F.when(F.substring(t, 20, 1) == ".", F.regexp_extract(t, r"^.{20}(\d+)", 1)).otherwise(F.lit(""))
    frac = F.substring(F.rpad(digits, 6, "0"), 1, 6)
    secs = F.concat(F.substring(t, 18, 2), F.lit("."), frac).cast("decimal(8,6)")
    in_range = (year >= 1) & (hour <= 23) & (minute <= 59) & (sec <= 59)
    ts = F.try_make_timestamp_ntz(year, month, day, hour, minute, secs)
    return F.when(matched & in_range, ts)


def floor_interval(ts: Column, minutes: int = 15) -> Column:
    """Start of the `minutes`-long interval holding a timestamp_ntz.

    Seconds and the fraction are cleared; minutes are floored to a multiple
    of `minutes` (which must divide 60). The value keeps its date.
    """
    if 60 % minutes:
        raise ValueError("interval length must divide an hour")
    return F.make_timestamp_ntz(
        F.year(ts), F.month(ts), F.dayofmonth(ts), F.hour(ts),
        F.minute(ts) - F.minute(ts) % minutes, F.lit(0),
    )


def epoch_seconds(ts: Column) -> Column:
    """Seconds (with microsecond fraction) since 1970-01-01 of a timestamp_ntz, session-free."""
    days = F.datediff(F.to_date(ts), F.lit("1970-01-01").cast("date")).cast("long")
    whole = days * 86400 + F.hour(ts) * 3600 + F.minute(ts) * 60
    return whole.cast("double") + F.extract(F.lit("SECOND"), ts).cast("double")


def hours_between(start: Column, end: Column) -> Column:
    """end - start in hours, for timestamp_ntz values."""
    return (epoch_seconds(end) - epoch_seconds(start)) / 3600.0


def to_local(utc: Column, tz: str = LOCAL_TZ) -> Column:
    """Wall-clock timestamp_ntz in `tz` of a UTC timestamp_ntz."""
    return F.convert_timezone(F.lit("UTC"), F.lit(tz), utc)


def utc_offset_minutes(utc: Column, tz: str = LOCAL_TZ) -> Column:
    """Offset of `tz` from UTC at that instant, in minutes (-420 or -480 for US/Pacific)."""
    return (to_local(utc, tz) - utc).cast("interval minute").cast("int")


def offset_text(minutes: Column) -> Column:
    """'+HH:MM' / '-HH:MM' text of an offset in minutes."""
    sign = F.when(minutes < 0, F.lit("-")).otherwise(F.lit("+"))
    a = F.abs(minutes)
    return F.concat(sign, F.lpad((a / 60).cast("int").cast("string"), 2, "0"), F.lit(":"),
                    F.lpad((a % 60).cast("string"), 2, "0"))


def local_label(utc: Column, tz: str = LOCAL_TZ) -> Column:
    """'YYYY-MM-DD HH:MM:SS-08:00' label of a whole-second UTC timestamp_ntz in `tz`.

    The offset keeps the two local 01:xx hours of an autumn clock change apart.
    """
    # Casting a zone-less timestamp to text never consults the session zone.
    wall = to_local(utc, tz).cast("string")
    return F.concat(wall, offset_text(utc_offset_minutes(utc, tz)))


def local_date(utc: Column, tz: str = LOCAL_TZ) -> Column:
    """'YYYY-MM-DD' calendar date in `tz` of a UTC timestamp_ntz."""
    return F.to_date(to_local(utc, tz)).cast("string")


def local_hour(utc: Column, tz: str = LOCAL_TZ) -> Column:
    """Hour of day, 0 to 23, in `tz` of a UTC timestamp_ntz."""
    return F.hour(to_local(utc, tz))
