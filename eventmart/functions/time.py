"""Event-time parsing and calendar keys.

Event times arrive as zone-less ISO-8601 text: a calendar date, or a date and
a time with ``T`` or a space between them.  Both may be written with their
separators (``2026-03-01T10:15:00``) or without (``20260301T101500``), but not
mixed.  The time may stop at the hour or the minute; seconds may have a
fraction behind a point or a comma.  A trailing UTC offset is dropped and the
wall-clock time kept; fractions are cut to microseconds; a date alone means
midnight.
"""

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

_OFFSET = r"(?:Z|[+-][0-9]{2}(?::?[0-9]{2})?)?"
# The accepted shapes of event-time text.  Anything else (leading or trailing
# spaces or line breaks, other separators, an offset after a bare date) is
# unparsable, and so are impossible dates and times such as month 13.  \z
# anchors at the very end; $ would also match before a final line break.
EXTENDED_PATTERN = (
    r"^([0-9]{4})-([0-9]{2})-([0-9]{2})"
    rf"(?:[T ]([0-9]{{2}})(?::([0-9]{{2}})(?::([0-9]{{2}})(?:[.,]([0-9]+))?)?)?{_OFFSET})?\z"
)
BASIC_PATTERN = (
    r"^([0-9]{4})([0-9]{2})([0-9]{2})"
    rf"(?:[T ]([0-9]{{2}})(?:([0-9]{{2}})(?:([0-9]{{2}})(?:[.,]([0-9]+))?)?)?{_OFFSET})?\z"
)


def _spelled_out(text: Column, pattern: str) -> Column:
    """Text that matches ``pattern`` as ``yyyy-MM-dd HH:mm:ss.f``, with zeros for what it leaves out."""

    def part(group: int) -> Column:
        found = F.regexp_extract(text, pattern, group)
        return F.when(found == "", "00").otherwise(found)

    date, time = (F.concat_ws(mark, *map(part, groups)) for mark, groups in (("-", (1, 2, 3)), (":", (4, 5, 6))))
    return F.concat(date, F.lit(" "), time, F.lit("."), part(7))


def parse_event_time(text: Column) -> Column:
    """Zone-less timestamp of ISO text; null for null or unparsable text.

    For the usual text the shape check is one match per row, and Spark's cast
    reads it directly: it rejects impossible dates and times, cuts fractions
    to microseconds and drops an offset, keeping the wall-clock time.  Only
    when that fails (an impossible date, or a form that the cast doesn't
    know) is the text taken apart and spelled out; ``coalesce`` and ``when``
    evaluate those slower paths for such rows alone.
    """
    extended = F.coalesce(text.try_cast("timestamp_ntz"), _spelled_out(text, EXTENDED_PATTERN).try_cast("timestamp_ntz"))
    basic = _spelled_out(text, BASIC_PATTERN).try_cast("timestamp_ntz")
    return F.when(text.rlike(EXTENDED_PATTERN), extended).when(text.rlike(BASIC_PATTERN), basic)


def is_unparsable_time(text: Column, parsed: Column | None = None) -> Column:
    """True for non-null text that is not an accepted ISO date or date-time."""
    if parsed is None:
        parsed = parse_event_time(text)
    return text.isNotNull() & parsed.isNull()


def date_key(ts: Column) -> Column:
    """Eight-digit day key (``yyyyMMdd``) of a zone-less time."""
    return F.date_format(ts, "yyyyMMdd")


def calendar_date(ts: Column) -> Column:
    """Calendar date of a zone-less time, as wall-clock time."""
    return ts.cast("date")


def time_literal(value: dt.datetime | str | None) -> Column:
    """A zone-less time as a column; going through text keeps the driver's own time zone out of it."""
    return F.lit(None if value is None else str(value)).cast("timestamp_ntz")
