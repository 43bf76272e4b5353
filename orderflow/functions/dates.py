"""Date and time expressions.

The business runs on Seoul time (UTC+9, no daylight saving).  All conversions
here are epoch arithmetic, so results do not depend on the session time zone.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from orderflow.functions.text import col_, utrim

SEOUL_OFFSET_S = 9 * 3600
LAST_SECOND = 253_402_300_800 - SEOUL_OFFSET_S
_DAY_US = 86400 * 1_000_000


def seoul_date_of_seconds(seconds: Column) -> Column:
    """Seoul calendar date of an epoch-seconds value (fractions allowed); NULL beyond the year 9999."""
    usable = F.when(F.abs(seconds) < LAST_SECOND, seconds)
    return F.date_from_unix_date(F.floor((usable + F.lit(SEOUL_OFFSET_S)) / F.lit(86400)).cast("int"))


def seoul_date(ts: Column | str) -> Column:
    """Seoul calendar date of a TIMESTAMP instant."""
    micros = F.unix_micros(col_(ts)) + F.lit(SEOUL_OFFSET_S * 1_000_000)
    return F.date_from_unix_date(F.floor(micros / F.lit(_DAY_US)).cast("int"))


def seoul_wallclock(ts: Column | str) -> Column:
    """Seoul wall-clock time of a TIMESTAMP instant, as TIMESTAMP_NTZ."""
    micros = F.unix_micros(col_(ts)) + F.lit(SEOUL_OFFSET_S * 1_000_000)
    secs = (micros / F.lit(1_000_000)).cast("decimal(18,6)")
    return F.lit("1970-01-01 00:00:00").cast("timestamp_ntz") + F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), secs)


def wallclock_seconds(ts: Column) -> Column:
    """A wall-clock time as whole seconds since 1970-01-01 00:00:00 on the same clock."""
    return F.unix_date(F.to_date(ts)).cast("bigint") * 86400 + F.hour(ts) * 3600 + F.minute(ts) * 60 + F.second(ts)


def wallclock_of_seconds(seconds: Column) -> Column:
    """The wall-clock time that :func:`wallclock_seconds` turned into ``seconds``."""
    interval = F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), seconds.cast("decimal(18,6)"))
    return F.lit("1970-01-01 00:00:00").cast("timestamp_ntz") + interval


def month_day(d: Column) -> Column:
    """A date as ``M/d`` without zero padding, such as ``8/14``."""
    return F.concat(F.month(d).cast("string"), F.lit("/"), F.dayofmonth(d).cast("string"))


def _try_date(y: Column, m: Column, d: Column) -> Column:
    text = F.concat_ws("-", y, F.lpad(m, 2, "0"), F.lpad(d, 2, "0"))
    return F.call_function("try_to_date", text, F.lit("yyyy-MM-dd"))


def _first_match(s: Column, patterns: Sequence[str], groups: int) -> Column:
    """Groups 1..n of the first pattern that matches ``s``, as an array of text."""
    picks = [
        F.when(s.rlike(p), F.array(*[F.regexp_extract(s, p, g) for g in range(1, groups + 1)]))
        for p in patterns
    ]
    return F.coalesce(*picks)


# Desired-date spellings read as calendar dates: Y-M-D, Y/M/D, Y.M.D with one
# optional space after each dot, and Y년M월D일; year 4 digits, month and day 1-2.
_DESIRED_DATE_PATTERNS = (
    r"^([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})$",
    r"^([0-9]{4})/([0-9]{1,2})/([0-9]{1,2})$",
    r"^([0-9]{4})\. ?([0-9]{1,2})\. ?([0-9]{1,2})$",
    r"^([0-9]{4})년([0-9]{1,2})월([0-9]{1,2})일$",
)


def clean_date(c: Column | str) -> Column:
    """Normalize a free-text date to ``yyyy-MM-dd`` where it parses, else the cleaned text.

    Cleaning trims Unicode white space, then removes every single and double
    quote.  Invalid calendar dates (``2024-02-30``) keep their cleaned text;
    NULL or blank gives ``''``.
    """
    cleaned = F.translate(utrim(F.coalesce(col_(c), F.lit(""))), "'\"", "")
    parts = _first_match(cleaned, _DESIRED_DATE_PATTERNS, 3)
    parsed = _try_date(parts[0], parts[1], parts[2])
    return F.coalesce(F.date_format(parsed, "yyyy-MM-dd"), cleaned)


# Order-date forms accepted as wall-clock times, each rewritten to
# 'yyyy-MM-dd HH:mm:ss' (an ISO offset is dropped and the wall clock kept):
# 'yyyy-MM-dd HH:mm:ss', 'yyyy-MM-ddTHH:mm:ss[offset]', 'yyyy/MM/dd HH:mm',
# 'yyyy-MM-dd' and 'yyyyMMdd' (midnight).
_ORDER_TIME_REWRITES = (
    (r"^([0-9]{4})-([0-9]{2})-([0-9]{2})T([0-9]{2}:[0-9]{2}:[0-9]{2})(Z|[+-][0-9]{2}:?[0-9]{2})?$", "$1-$2-$3 $4"),
    (r"^([0-9]{4})/([0-9]{2})/([0-9]{2}) ([0-9]{2}):([0-9]{2})$", "$1-$2-$3 $4:$5:00"),
    (r"^([0-9]{4})-([0-9]{2})-([0-9]{2})$", "$1-$2-$3 00:00:00"),
    (r"^([0-9]{4})([0-9]{2})([0-9]{2})$", "$1-$2-$3 00:00:00"),
)
_CANONICAL = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$"
_CANONICAL_FORMAT = "yyyy-MM-dd HH:mm:ss"


def canonical_wallclock_text(text: Column) -> Column:
    """Rewrite an accepted order-date form to 'yyyy-MM-dd HH:mm:ss'; NULL for any other text."""
    s = utrim(text)
    for pattern, replacement in _ORDER_TIME_REWRITES:
        s = F.regexp_replace(s, pattern, replacement)
    return F.when(s.rlike(_CANONICAL), s)


def parse_canonical(canon: Column) -> Column:
    """TIMESTAMP_NTZ of canonical text; NULL when it names no real date and time."""
    valid = F.call_function("try_to_timestamp", canon, F.lit(_CANONICAL_FORMAT)).isNotNull()
    return F.when(valid, F.to_timestamp_ntz(canon, F.lit(_CANONICAL_FORMAT)))


def parse_wallclock(text: Column) -> Column:
    """Parse order-date text into TIMESTAMP_NTZ using the closed pattern list; NULL if none fits."""
    return parse_canonical(canonical_wallclock_text(text))


def format_wallclock(ts: Column) -> Column:
    return F.date_format(ts, "yyyy-MM-dd HH:mm:ss")
