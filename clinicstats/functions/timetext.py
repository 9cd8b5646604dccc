"""Registration time text: validation, parts and classes.

The desks write ``yyyy-MM-dd HH:mm:ss`` local wall-clock time without a
zone, but the feed also carries other shapes.  A text is *valid* when, after
trimming white space, it reads ``yyyy-MM-dd HH:mm:ss`` with a space or ``T``
between date and time, optionally followed by a zone offset (``Z``,
``+08:00``, ``+0800`` or ``+08``), and names a real date and time.  The
offset is ignored: the hour and date are the ones written, and no session
time zone shifts them.

Everything here is built-in column functions, so it runs inside whole-stage
code generation and never fails on bad text, whatever the ANSI setting.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from clinicstats.functions.text import WHITE_SPACE_CLASS, trim_ws

# Date and time, and offset, of a usable time text (Java regular expressions).
_DATE_TIME = "[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}"
_OFFSET = "(Z|[+-][0-9]{2}(:?[0-9]{2})?)?"
# Shape of a usable time text after trimming.
TIME_SHAPE = f"^{_DATE_TIME}{_OFFSET}$"
# The same before trimming; the first group holds date and time.
_UNTRIMMED_SHAPE = f"^{WHITE_SPACE_CLASS}*({_DATE_TIME}){_OFFSET}{WHITE_SPACE_CLASS}*$"

# The six classes of time_text_class, in report order.
TIME_CLASSES = ("null", "empty", "valid_plain", "valid_with_offset", "impossible_date", "other_format")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _date_time(text: Column) -> Column:
    """Date and time as written in a text of the right shape; empty text for other shapes."""
    return F.regexp_extract(text, _UNTRIMMED_SHAPE, 1)


def time_valid(text: Column | str) -> Column:
    """True when the time text is valid; False for NULL or bad text."""
    return registration_timestamp(text).isNotNull()


def registration_timestamp(text: Column | str) -> Column:
    """The wall-clock timestamp written in the text, offset ignored; NULL if invalid.

    The text stands in the expression once, so it is matched once per row
    also in filters, where Spark evaluates repeated expressions again.
    """
    return _date_time(_col(text)).try_cast("timestamp_ntz")


def registration_hour(text: Column | str) -> Column:
    """Hour of day 0-23 as written; NULL for NULL or invalid text."""
    return F.hour(registration_timestamp(text)).cast("int")


def registration_month(text: Column | str) -> Column:
    """Month label yyyy-MM as written; NULL for NULL or invalid text."""
    return F.when(time_valid(text), F.substring(_date_time(_col(text)), 1, 7))


def registration_date(text: Column | str) -> Column:
    """Calendar date as written; NULL for NULL or invalid text."""
    return F.to_date(registration_timestamp(text))


def time_text_class(text: Column | str) -> Column:
    """One of TIME_CLASSES for every input, NULL included.

    The class index is summed from flags that are all evaluated
    unconditionally, so the text is parsed once per row.
    """
    c = _col(text)
    trimmed = trim_ws(c)

    def flag(b: Column) -> Column:
        return F.coalesce(b, F.lit(False)).cast("int")

    is_null = flag(c.isNull())
    empty = flag(c.isNotNull() & (trimmed == ""))
    valid = flag(time_valid(c))
    plain = flag(F.length(trimmed) == 19)
    impossible = flag(trimmed.rlike(TIME_SHAPE)) * (1 - valid)
    index = (
        is_null * 1
        + empty * 2
        + valid * plain * 3
        + valid * (1 - plain) * 4
        + impossible * 5
        + (1 - is_null) * (1 - empty) * (1 - valid) * (1 - impossible) * 6
    )
    return F.element_at(F.array(*[F.lit(x) for x in TIME_CLASSES]), index)


_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"


def wall_micros(ts: Column | str) -> Column:
    """Microseconds since 1970-01-01 of a zoneless timestamp, as wall-clock time.

    Differences of these values are wall-clock differences: no session time
    zone (and no daylight-saving change) enters.
    """
    return F.timestamp_diff("MICROSECOND", F.expr(_EPOCH), _col(ts))


def wall_hour(ts: Column | str) -> Column:
    """A zoneless timestamp truncated to its hour, staying zoneless (no session zone enters)."""
    c = _col(ts)
    return F.make_timestamp_ntz(F.year(c), F.month(c), F.dayofmonth(c), F.hour(c), F.lit(0), F.lit(0))


def wall_month(ts: Column | str) -> Column:
    """``yyyy-MM`` of a zoneless timestamp's own date (formatted from the date, not a zoned instant)."""
    return F.date_format(F.to_date(_col(ts)), "yyyy-MM")
