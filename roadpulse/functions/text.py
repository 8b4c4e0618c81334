"""Column functions that turn the raw text of the feeds into typed values.

All of them are null-safe and never raise under ANSI mode: text that does not
match the expected shape becomes NULL. They are built from JVM-side built-ins
only, so they stay inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain decimal number: optional sign, digits with an optional fraction, or a
# bare fraction. Scientific notation, NaN and infinities are not decimals.
DECIMAL_PATTERN = r"[+-]?(?:\d+(?:\.\d*)?|\.\d+)"

# A polyline vertex: exactly two decimals separated by one comma, nothing else.
VERTEX_PATTERN = rf"^{DECIMAL_PATTERN},{DECIMAL_PATTERN}\z"

# Reading times: MM/dd/yyyy hh:mm:ss AM|PM on a 12-hour clock.
READING_TIME_PATTERN = r"^(\d{2})/(\d{2})/(\d{4}) (\d{2}):(\d{2}):([0-5]\d) (AM|PM)\z"

# Crash dates: month/day/four-digit year.
CRASH_DATE_PATTERN = r"^(\d{1,2})/(\d{1,2})/(\d{4})\z"

# Crash times: hour and minute, one or two digits each; anything after the minutes is ignored.
CRASH_TIME_PATTERN = r"^(\d{1,2}):(\d{1,2})"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip(c: Column | str) -> Column:
    """Text without surrounding white space (spaces, tabs, line breaks)."""
    return F.btrim(_col(c), F.lit(" \t\n\x0b\f\r"))


def blank_to_null(c: Column | str) -> Column:
    """Stripped text, with the empty string turned into NULL."""
    s = strip(c)
    return F.when(s != "", s)


def parse_decimal(c: Column | str, data_type: str = "double") -> Column:
    """Stripped decimal text as a number; anything else (n/a, -, NaN, empty, beyond range) is NULL."""
    s = strip(c)
    number = s.try_cast(data_type)
    return F.when(s.rlike(f"^{DECIMAL_PATTERN}$") & (F.abs(number) < float("inf")), number)


def parse_whole_number(c: Column | str) -> Column:
    """Stripped whole-number text as a bigint; non-numeric, empty or NULL text is NULL."""
    s = strip(c)
    return F.when(s.rlike(r"^[+-]?\d+$"), s.try_cast("bigint"))


def _part(c: Column, pattern: str, group: int) -> Column:
    return F.regexp_extract(c, pattern, group).try_cast("int")


def parse_reading_time(c: Column | str) -> Column:
    """Parse ``MM/dd/yyyy hh:mm:ss AM`` into a timestamp holding that wall-clock time.

    12 AM is hour 0 and 12 PM is noon. Hours outside 01-12, impossible dates
    and any other text give NULL. The feed names no time zone; the wall-clock
    time is kept as it is in the session time zone, which jobs run as UTC so
    that minute arithmetic never crosses a daylight-saving change.

    One pattern match checks the shape; the fields then sit at fixed
    positions, so they are cut out with substrings instead of further regular
    expressions. This parser runs on every reading of every job.
    """
    s = _col(c)

    def field(pos: int, length: int) -> Column:
        return F.substring(s, pos, length).try_cast("int")

    hour12 = field(12, 2)
    is_pm = F.substring(s, 21, 2) == "PM"
    hour = (hour12 % 12) + F.when(is_pm, 12).otherwise(0)
    ts = F.try_make_timestamp(field(7, 4), field(1, 2), field(4, 2), hour, field(15, 2), field(18, 2))
    return F.when(s.rlike(READING_TIME_PATTERN) & hour12.between(1, 12), ts)


def parse_crash_timestamp(date: Column | str, time: Column | str) -> Column:
    """Combine a ``M/d/yyyy`` date and an ``H:mm`` time into a wall-clock timestamp.

    Hours 0-23 and minutes 0-59 are accepted with one or two digits; text after
    the minutes (seconds, AM/PM) is ignored, so ``12:30 PM`` is 12:30 and
    ``9:7`` is 09:07. Anything else gives NULL.
    """
    d, t = _col(date), _col(time)
    dp, tp = CRASH_DATE_PATTERN, CRASH_TIME_PATTERN
    hour, minute = _part(t, tp, 1), _part(t, tp, 2)
    ts = F.try_make_timestamp(
        _part(d, dp, 3), _part(d, dp, 1), _part(d, dp, 2), hour, minute, F.lit(0)
    )
    ok = d.rlike(dp) & t.rlike(tp) & hour.between(0, 23) & minute.between(0, 59)
    return F.when(ok, ts)


def epoch_seconds(ts: Column | str) -> Column:
    """Whole seconds since the epoch of a timestamp."""
    return F.unix_timestamp(_col(ts))


def minutes_between(later: Column | str, earlier: Column | str) -> Column:
    """Signed, fractional minutes from ``earlier`` to ``later``."""
    return (epoch_seconds(later) - epoch_seconds(earlier)) / F.lit(60.0)


def lower_label(c: Column | str) -> Column:
    """Stripped, lower-cased label; NULL or empty text gives NULL."""
    return F.lower(blank_to_null(c))


def upper_label(c: Column | str) -> Column:
    """Stripped, upper-cased label; NULL or empty text gives NULL."""
    return F.upper(blank_to_null(c))
