"""Built-in column expressions for the football data model.

All of these stay inside Spark's JVM expressions (no Python UDFs), so they
take part in whole-stage code generation.  Time arithmetic is done on epoch
numbers and ``timestamp_ntz`` values, which makes every result independent of
the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86400

# A goal clock: minute, optionally "+" and stoppage minutes ("67", "45+2").
_CLOCK_PATTERN = r"^\s*([0-9]+)(\+([0-9]+))?\s*$"
# Text holding only ASCII digits, with surrounding white space allowed.
_DIGITS_PATTERN = r"^\s*([0-9]+)\s*$"

#: Marker in a goal's ``extra`` field for a penalty, compared after trimming
#: and ignoring case.
PENALTY_MARKER = "(PG)"
#: Marker in a goal's ``extra`` field for an own goal, compared likewise.
OWN_GOAL_MARKER = "(OG)"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_whitespace(text) -> Column:
    """Remove leading and trailing white space (spaces, tabs, line breaks)."""
    return F.regexp_replace(_col(text), r"^\s+|\s+$", "")


def match_date(date_unix) -> Column:
    """UTC calendar date of an epoch-seconds kickoff; NULL stays NULL."""
    days = F.floor(_col(date_unix) / F.lit(SECONDS_PER_DAY)).cast("int")
    return F.date_from_unix_date(days)


def kickoff_timestamp(date_unix) -> Column:
    """UTC wall-clock time of an epoch-seconds kickoff, as ``timestamp_ntz``."""
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    return F.timestamp_add("SECOND", _col(date_unix), epoch)


def calendar_parts(ko_ts) -> dict[str, Column]:
    """Calendar parts of a ``timestamp_ntz`` kickoff.

    ``week`` is the ISO-8601 week and ``year`` the calendar year, so
    2022-01-01 is week 52 of 2022; ``weekday`` runs Sunday = 1 .. Saturday = 7.
    """
    ts = _col(ko_ts)
    return {
        "hour": F.hour(ts).cast("int"),
        "day": F.dayofmonth(ts).cast("int"),
        "week": F.weekofyear(ts).cast("int"),
        "month": F.month(ts).cast("int"),
        "year": F.year(ts).cast("int"),
        "weekday": F.dayofweek(ts).cast("int"),
    }


def _clock_valid(time) -> Column:
    return _col(time).rlike(_CLOCK_PATTERN)


def goal_clock_minute(time) -> Column:
    """Minute of a goal clock: ``"90+3"`` gives 90; unparsable text gives NULL."""
    t = _col(time)
    minute = F.regexp_extract(t, _CLOCK_PATTERN, 1).try_cast("int")
    stoppage = F.regexp_extract(t, _CLOCK_PATTERN, 3)
    stoppage_ok = (stoppage == "") | stoppage.try_cast("int").isNotNull()
    return F.when(_clock_valid(t) & stoppage_ok, minute)


def goal_clock_stoppage(time) -> Column:
    """Stoppage minutes of a goal clock: ``"90+3"`` gives 3, ``"67"`` gives 0."""
    t = _col(time)
    minute = F.regexp_extract(t, _CLOCK_PATTERN, 1).try_cast("int")
    raw = F.regexp_extract(t, _CLOCK_PATTERN, 3)
    stoppage = F.when(raw == "", F.lit(0)).otherwise(raw.try_cast("int"))
    return F.when(_clock_valid(t) & minute.isNotNull(), stoppage)


def goal_kind(extra) -> Column:
    """``penalty``, ``own_goal``, ``regular`` (no marker) or ``other``."""
    marker = F.upper(strip_whitespace(extra))
    return (
        F.when(_col(extra).isNull(), F.lit("regular"))
        .when(marker == PENALTY_MARKER, F.lit("penalty"))
        .when(marker == OWN_GOAL_MARKER, F.lit("own_goal"))
        .otherwise(F.lit("other"))
    )


def is_own_goal(extra) -> Column:
    """True for an own goal; never NULL."""
    return F.coalesce(F.upper(strip_whitespace(extra)) == OWN_GOAL_MARKER, F.lit(False))


def digits_to_int(text) -> Column:
    """Text of ASCII digits as an int ("180" -> 180, "0" -> 0); else NULL."""
    t = _col(text)
    return F.when(t.rlike(_DIGITS_PATTERN), F.regexp_extract(t, _DIGITS_PATTERN, 1).try_cast("int"))


def fixture_label(home, away) -> Column:
    """``"Home vs Away"``; NULL when either name is NULL."""
    return F.concat(_col(home), F.lit(" vs "), _col(away))


def scoreline(home, home_goals, away_goals, away) -> Column:
    """``"Home 3-1 Away"``; NULL when any part is NULL."""
    return F.concat(
        _col(home), F.lit(" "), _col(home_goals).cast("string"), F.lit("-"),
        _col(away_goals).cast("string"), F.lit(" "), _col(away),
    )


def batch_date(ts) -> Column:
    """``YYYY-MM-DD`` key of the day holding a timestamp."""
    return F.date_format(_col(ts), "yyyy-MM-dd")
