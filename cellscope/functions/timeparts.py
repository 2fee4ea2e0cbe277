"""Event-time parts of the raw ``eyyyy-MM-dd HH:mm:ss`` timestamps.

The raw text may carry a stray letter before the date, so Spark's timestamp
parsers do not apply.  The clock is read from the text after the first
space: split on ``:``, the first piece is the hour (ASCII digits, 0-23), the
second the minute (ASCII digits, 0-59) and the third, when it is ASCII
digits, the second.  One anchored regular expression states exactly that,
so each part is a single ``regexp_extract`` over the text.

Helpers take a column name (or ``Sql`` text), built as one SQL expression,
or a ``Column``, built node by node.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from cellscope.functions.fields import sql_literal, sql_text

SLOTS_PER_DAY = 48

# Text after the first space: hour piece, minute piece, optional rest whose
# first piece is the second.  Leading zeros are allowed as in integer parsing.
_CLOCK = r"(?s)^[^ ]* 0*([01]?[0-9]|2[0-3]):0*([0-5]?[0-9])(?::([^:]*).*)?\z"
# Date after any leading non-digits, ending at a space or the end of text.
_DATE = r"(?s)^[^0-9]*([0-9]{4}-[0-9]{2}-[0-9]{2})(?: .*)?\z"
_DIGITS = r"^([0-9]+)\z"


def _hour(t: str) -> str:
    return f"try_cast(regexp_extract({t}, {sql_literal(_CLOCK)}, 1) AS INT)"


def _minute(t: str) -> str:
    return f"try_cast(regexp_extract({t}, {sql_literal(_CLOCK)}, 2) AS INT)"


def _second(t: str) -> str:
    piece = f"regexp_extract({t}, {sql_literal(_CLOCK)}, 3)"
    return f"coalesce(try_cast(regexp_extract({piece}, {sql_literal(_DIGITS)}, 1) AS INT), 0)"


def _day(t: str) -> str:
    return f"try_to_date(regexp_extract({t}, {sql_literal(_DATE)}, 1), 'yyyy-MM-dd')"


def _slot(t: str) -> str:
    return f"CAST({_hour(t)} * 2 + {_minute(t)} DIV 30 AS INT)"


def _time(t: str) -> str:
    return (f"CAST({_day(t)} AS TIMESTAMP_NTZ) + "
            f"make_dt_interval(0, {_hour(t)}, {_minute(t)}, {_second(t)})")


def _parts(t: Column) -> dict:
    """The same parts built from ``Column`` nodes, for inputs without SQL text."""
    hour = F.regexp_extract(t, _CLOCK, 1).try_cast("int")
    minute = F.regexp_extract(t, _CLOCK, 2).try_cast("int")
    piece = F.regexp_extract(t, _CLOCK, 3)
    second = F.coalesce(F.regexp_extract(piece, _DIGITS, 1).try_cast("int"), F.lit(0))
    day = F.try_to_date(F.regexp_extract(t, _DATE, 1), "yyyy-MM-dd")
    return {_hour: hour, _minute: minute, _second: second, _day: day,
            _slot: (hour * 2 + F.floor(minute / 30)).cast("int"),
            _time: day.cast("timestamp_ntz") + F.make_dt_interval(F.lit(0), hour, minute, second)}


def _build(t: Column | str, sql) -> Column:
    ref = sql_text(t)
    if ref is not None:
        return F.expr(sql(ref))
    return _parts(t)[sql]


def clock_hour(t: Column | str) -> Column:
    """Hour 0-23 of a valid clock, else null."""
    return _build(t, _hour)


def clock_minute(t: Column | str) -> Column:
    """Minute 0-59 of a valid clock, else null."""
    return _build(t, _minute)


def clock_second(t: Column | str) -> Column:
    """The third clock piece when it is ASCII digits, else 0."""
    return _build(t, _second)


def time_slot(t: Column | str) -> Column:
    """Half hour of the day, ``hour*2 + minute div 30`` (0-47), or null."""
    return _build(t, _slot)


def event_day(t: Column | str) -> Column:
    """The ``yyyy-MM-dd`` date after any leading non-digits, up to the first space."""
    return _build(t, _day)


def event_time(t: Column | str) -> Column:
    """Event day plus hour, minute and second, as ``timestamp_ntz``.

    Seconds past 59 carry into the next minute, as a count of seconds would.
    """
    return _build(t, _time)


def epoch_seconds(t: str) -> Column:
    """Seconds from 1970-01-01 to a ``timestamp_ntz`` column, free of time zones and clock changes."""
    return F.expr(f"datediff({t}, DATE'1970-01-01') * 86400L + hour({t}) * 3600 + minute({t}) * 60 + second({t})")


def epoch_hour(t: str) -> Column:
    """Whole hours from 1970-01-01 to a ``timestamp_ntz`` column."""
    return F.expr(f"datediff({t}, DATE'1970-01-01') * 24 + hour({t})")
