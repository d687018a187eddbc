"""ISO-8601 text: validation and conversion to instants, JVM-side.

The service accepts what a strict ISO-8601 reader accepts: calendar dates in
extended (``2026-08-24``) or basic (``20260824``) form, ISO week dates
(``2026-W35-1``), an optional time after any single separator character
(hours, minutes, seconds, fraction with ``.`` or ``,``), and an optional zone
(``Z`` or ``±HH[:MM[:SS[.ffffff]]]``). Spark's own cast is looser in some
places (``2026``, ``2026-8-1``) and stricter in others (basic and week forms),
so the shape is checked with one pattern and the calendar with arithmetic.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Date: extended calendar | basic calendar | extended week | basic week.
_DATE = (
    r"(?:(\d{4})-(\d{2})-(\d{2})"
    r"|(\d{4})(\d{2})(\d{2})"
    r"|(\d{4})-W(\d{2})(?:-([1-7]))?"
    r"|(\d{4})W(\d{2})([1-7])?)"
)
# Time: HH, HH:MM, HHMM, HH:MM:SS, HHMMSS, then an optional fraction.
_TIME = r"(\d{2})(?::?(\d{2})(?::?(\d{2})(?:[.,](\d+))?)?)?"
# Zone: Z or a signed offset.
_ZONE = r"(Z|([+-])(\d{2})(?::?(\d{2})(?::?(\d{2})(?:\.(\d{1,6}))?)?)?)?"
ISO_PATTERN = rf"^{_DATE}(?:.{_TIME}{_ZONE})?\z"


def _group(text: Column, idx: int) -> Column:
    g = F.regexp_extract(text, ISO_PATTERN, idx)
    return F.when(g != "", g)


def _int(text: Column, idx: int) -> Column:
    return _group(text, idx).cast("int")


def _parts(text: Column) -> dict[str, Column]:
    matched = text.rlike(ISO_PATTERN)
    year = F.coalesce(_int(text, 1), _int(text, 4), _int(text, 7), _int(text, 10))
    month = F.coalesce(_int(text, 2), _int(text, 5))
    day = F.coalesce(_int(text, 3), _int(text, 6))
    week = F.coalesce(_int(text, 8), _int(text, 11))
    weekday = F.coalesce(_int(text, 9), _int(text, 12), F.lit(1))
    calendar = F.try_to_date(
        F.format_string("%04d-%02d-%02d", year, month, day), "yyyy-MM-dd"
    )
    jan4 = F.try_to_date(F.format_string("%04d-01-04", year), "yyyy-MM-dd")
    week1_monday = F.date_sub(jan4, ((F.dayofweek(jan4) + 5) % 7))
    week_date = F.date_add(week1_monday, (week - 1) * 7 + (weekday - 1))
    date = (
        F.when(month.isNotNull(), calendar)
        .when(week.isNotNull() & week.between(1, 53) & (F.weekofyear(week_date) == week), week_date)
    )
    hour = F.coalesce(_int(text, 13), F.lit(0))
    minute = F.coalesce(_int(text, 14), F.lit(0))
    second = F.coalesce(_int(text, 15), F.lit(0))
    fraction = _group(text, 16)
    micros = F.coalesce(F.rpad(F.substring(fraction, 1, 6), 6, "0").cast("int"), F.lit(0))
    has_time = _group(text, 13).isNotNull()
    zone = _group(text, 17)
    sign = F.when(_group(text, 18) == "-", F.lit(-1)).otherwise(F.lit(1))
    off_h = F.coalesce(_int(text, 19), F.lit(0))
    off_m = F.coalesce(_int(text, 20), F.lit(0))
    off_s = F.coalesce(_int(text, 21), F.lit(0))
    offset_ok = (off_h <= 23) & (off_m <= 59) & (off_s <= 59)
    offset_seconds = F.when(zone == "Z", F.lit(0)).otherwise(sign * (off_h * 3600 + off_m * 60 + off_s))
    time_ok = (hour <= 23) & (minute <= 59) & (second <= 59)
    valid = F.coalesce(matched & date.isNotNull() & time_ok & offset_ok, F.lit(False))
    return {
        "valid": valid,
        "date": date,
        "has_time": has_time,
        "has_zone": zone.isNotNull(),
        "local_seconds": F.unix_date(date).cast("bigint") * 86400 + hour * 3600 + minute * 60 + second,
        "micros": micros,
        "offset_seconds": F.coalesce(offset_seconds, F.lit(0)),
    }


# The same shapes with field ranges built in, so one match settles everything but
# the calendar (February 30th) and the length of ISO week 53.
_MONTH, _DAY, _WEEK = r"(0[1-9]|1[0-2])", r"(0[1-9]|[12]\d|3[01])", r"(0[1-9]|[1-4]\d|5[0-3])"
_HOUR, _SIXTY = r"([01]\d|2[0-3])", r"([0-5]\d)"
CHECKED_PATTERN = (
    rf"^(?:(\d{{4}})-{_MONTH}-{_DAY}|(\d{{4}}){_MONTH}{_DAY}|(\d{{4}})-W{_WEEK}(?:-([1-7]))?|(\d{{4}})W{_WEEK}([1-7])?)"
    rf"(?:.{_HOUR}(?::?{_SIXTY}(?::?{_SIXTY}(?:[.,](\d+))?)?)?"
    rf"(Z|([+-]){_HOUR}(?::?{_SIXTY}(?::?{_SIXTY}(?:\.(\d{{1,6}}))?)?)?)?)?$"
)


def is_iso_datetime(text: Column) -> Column:
    """True when the text is an ISO-8601 date or date-time a strict reader accepts.

    One pattern checks the shape and the field ranges; the calendar date is
    then checked by parsing the digits, and week 53 against its year.
    """
    shaped = text.rlike(CHECKED_PATTERN)
    ymd = F.regexp_replace(text, CHECKED_PATTERN, "$1$2$3$4$5$6")
    week_year = F.regexp_replace(text, CHECKED_PATTERN, "$7$10")
    week = F.regexp_replace(text, CHECKED_PATTERN, "$8$11")
    dec28 = F.try_to_date(F.concat(week_year, F.lit("1228")), "yyyyMMdd")
    calendar_ok = (F.length(ymd) == 8) & F.try_to_date(ymd, "yyyyMMdd").isNotNull()
    week_ok = (F.length(week) == 2) & ((week != "53") | (F.weekofyear(dec28) == 53))
    return F.coalesce(shaped & (calendar_ok | week_ok), F.lit(False))


def iso_to_instant(text: Column, require_zone: bool = False) -> Column:
    """UTC instant of ISO-8601 text; zoneless text reads as UTC unless a zone is required.

    Invalid text gives null, and so does zoneless text when ``require_zone``.
    """
    p = _parts(text)
    total = (p["local_seconds"] - p["offset_seconds"]) * 1_000_000 + p["micros"]
    ok = p["valid"]
    if require_zone:
        ok = ok & p["has_zone"]
    return F.when(ok, F.timestamp_micros(total))


def iso_date(text: Column) -> Column:
    """A date from text that is exactly an ISO calendar date, extended or basic form."""
    ext = F.when(text.rlike(r"^\d{4}-\d{2}-\d{2}$"), F.try_to_date(text, "yyyy-MM-dd"))
    basic = F.when(text.rlike(r"^\d{8}$"), F.try_to_date(text, "yyyyMMdd"))
    return F.coalesce(ext, basic)


def yyyymmdd_date(text: Column) -> Column:
    """A date from exactly eight digits forming a real calendar date, else null."""
    return F.when(text.rlike(r"^\d{8}$"), F.try_to_date(text, "yyyyMMdd"))
