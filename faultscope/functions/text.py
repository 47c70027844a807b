"""Parsing and naming rules for log lines, file names and history fields.

Every function returns a ``Column`` built from Spark built-ins.
"""

from __future__ import annotations

import datetime as dt
import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# Leading log time: month-day-year then hour:minute:second, one or two digits
# per field, two-digit year, the two tokens separated by one space and the
# time followed by a space or the end of the line.
LOG_TIME_PATTERN = r"^([0-9]{1,2}-[0-9]{1,2}-[0-9]{1,2} [0-9]{1,2}:[0-9]{1,2}:[0-9]{1,2})( |\z)"

# Fault cause: the first parenthesised run of ASCII letters, digits and underscores.
FAULT_TAG_PATTERN = r"\(([A-Za-z0-9_]+)\)"

# History CSV time: 'yyyy-MM-dd HH:mm:ss', also written as 'yyyy-MM-dd HH-mm-ss'.
HISTORY_DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} ([0-9]{2}:[0-9]{2}:[0-9]{2}|[0-9]{2}-[0-9]{2}-[0-9]{2})\z"

# History CSV downtime, after surrounding spaces are removed: minutes as a decimal.
HISTORY_DOWNTIME_PATTERN = r"^[0-9]+(\.[0-9]+)?\z"

MICROS_PER_MINUTE = 60_000_000.0
EPOCH = dt.datetime(1970, 1, 1)


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def checked_timestamp(year: Column, month: Column, day: Column,
                       hour: Column, minute: Column, second: Column) -> Column:
    """Timestamp from integer fields, or null when any field is out of range."""
    in_range = (hour <= 23) & (minute <= 59) & (second <= 59)
    ts = F.try_make_timestamp_ntz(year, month, day, hour, minute, second)
    return F.when(in_range, ts)


def log_time_prefix(line: str | Column = "line") -> Column:
    """The leading 'M-d-yy H:m:s' text of a log line, or null."""
    return F.nullif(F.regexp_extract(_col(line), LOG_TIME_PATTERN, 1), F.lit(""))


def time_from_prefix(prefix: str | Column) -> Column:
    """The timestamp written in a ``log_time_prefix``; null when the fields
    are not a valid calendar time.  Plain string splitting, no regex."""
    p = _col(prefix)
    date, clock = F.substring_index(p, " ", 1), F.substring_index(p, " ", -1)

    def nth(text: Column, sep: str, i: int) -> Column:
        return F.substring_index(F.substring_index(text, sep, i), sep, -1).cast("int")

    return checked_timestamp(nth(date, "-", 3) + 2000, nth(date, "-", 1), nth(date, "-", 2),
                              nth(clock, ":", 1), nth(clock, ":", 2), nth(clock, ":", 3))


def log_time(line: str | Column = "line") -> Column:
    """Event time at the start of a log line; null when it cannot be read.

    Two-digit years are read as 20yy.  Leading blanks, four-digit years and
    impossible calendar values give null.  Jobs over many lines project
    ``log_time_prefix`` first and ``time_from_prefix`` after it, so the
    regular expression runs once per line.
    """
    return time_from_prefix(log_time_prefix(line))


def fault_tag(line: str | Column = "line") -> Column:
    """The fault cause of a line, or null when it has no valid tag."""
    return F.nullif(F.regexp_extract(_col(line), FAULT_TAG_PATTERN, 1), F.lit(""))


def contains_word(text: str | Column, word: str) -> Column:
    """Case-insensitive substring test, anywhere in the text.

    The words tested are ASCII, and no other character lower-cases to an
    ASCII letter, so an ASCII case-insensitive search is exact; it avoids
    building a lower-cased copy of every line.
    """
    return _col(text).rlike("(?i)" + re.escape(word))


def is_log_file(file_name: str | Column = "file_name") -> Column:
    """A log file by name: ends with '.log', case-sensitive."""
    return _col(file_name).endswith(".log")


def _name_parts(file_name: Column) -> Column:
    return F.split(file_name, r"\.", -1)


def is_history_file(file_name: str | Column = "file_name") -> Column:
    """An incident history file by name: three or more dot-separated parts,
    the second-last exactly 'event'; the extension is not checked."""
    parts = _name_parts(_col(file_name))
    return (F.size(parts) >= 3) & (F.try_element_at(parts, F.lit(-2)) == F.lit("event"))


def history_cause(file_name: str | Column = "file_name") -> Column:
    """The cause a history file holds: its name up to the first dot, as written."""
    return F.substring_index(_col(file_name), ".", 1)


def subsystem(file_name: str | Column = "file_name") -> Column:
    """The subsystem a log file belongs to: its name up to the first dot."""
    return F.substring_index(_col(file_name), ".", 1)


def history_date(text: str | Column = "date_text") -> Column:
    """A history ``Date`` field as a timestamp, or null when unusable."""
    text = _col(text)

    def part(start: int, length: int) -> Column:
        return F.substring(text, start, length).cast("int")

    ts = checked_timestamp(part(1, 4), part(6, 2), part(9, 2), part(12, 2), part(15, 2), part(18, 2))
    return F.when(text.rlike(HISTORY_DATE_PATTERN), ts)


def history_downtime(text: str | Column = "downtime_text") -> Column:
    """A history ``downtime`` field in minutes, or null when unusable."""
    trimmed = F.trim(_col(text))
    return F.when(trimmed.rlike(HISTORY_DOWNTIME_PATTERN), trimmed.cast("double"))


def _interval_micros(interval: Column) -> Column:
    """Microseconds in a day-time interval."""
    days = F.extract(F.lit("DAY"), interval).cast("bigint")
    hours = F.extract(F.lit("HOUR"), interval).cast("bigint")
    minutes = F.extract(F.lit("MINUTE"), interval).cast("bigint")
    seconds = F.extract(F.lit("SECOND"), interval)
    return (((days * 24 + hours) * 60 + minutes) * 60_000_000 + seconds * 1_000_000).cast("bigint")


def micros_between(start: str | Column, end: str | Column) -> Column:
    """Elapsed microseconds from ``start`` to ``end`` (wall-clock timestamps
    without time zone).  Subtracting them gives an interval that no session
    time zone or daylight-saving change affects."""
    return _interval_micros(_col(end) - _col(start))


def epoch_micros(ts: str | Column) -> Column:
    """Microseconds of a wall-clock timestamp since 1970-01-01 00:00:00."""
    return micros_between(F.lit(EPOCH).cast("timestamp_ntz"), ts)


def from_epoch_micros(micros: str | Column) -> Column:
    """The wall-clock timestamp ``micros`` microseconds after 1970-01-01."""
    seconds = (_col(micros) / F.lit(1_000_000)).cast("decimal(18,6)")
    return F.lit(EPOCH).cast("timestamp_ntz") + F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), seconds)


def minutes_between(start: str | Column, end: str | Column) -> Column:
    """Elapsed minutes from ``start`` to ``end``, with microsecond precision."""
    return micros_between(start, end) / F.lit(MICROS_PER_MINUTE)


def snapshot_label(day: str | Column) -> Column:
    """A snapshot day written like '2025-Jan-06'."""
    return F.date_format(_col(day), "yyyy-MMM-dd")
