"""Event-time parsing and calendar parts.

Feeds deliver event times as text in several layouts. A value is accepted
only in these forms, after stripping white space:

* ``yyyy-MM-ddTHH:mm:ss`` or ``yyyy-MM-dd HH:mm:ss``, each with an optional
  fraction and an optional zone (``Z`` or ``+HH:MM`` / ``-HH:MM``);
* ``M/d/yyyy h:mm:ss AM`` or ``... PM``.

A zone shifts the time to UTC; a time without one is taken as UTC.
Impossible dates or times, years outside 1678-2261 (the nanosecond range
of pandas timestamps, which downstream consumers use) and any other text
give null. Parsing is built from patterns and ``try_cast``, so it stays
inside the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from stayflow.functions.text import as_column, strip

ISO_PATTERN = (
    r"^(\d{4})-(\d{2})-(\d{2})[T ]([01]\d|2[0-3]):([0-5]\d):([0-5]\d)"
    r"(?:\.(\d+))?(Z|[+-](?:0\d|1[0-8]):[0-5]\d)?$"
)
US_PATTERN = r"^(\d{1,2})/(\d{1,2})/(\d{4}) (0?[1-9]|1[0-2]):([0-5]\d):([0-5]\d) (AM|PM)$"

MIN_YEAR = 1678
MAX_YEAR = 2261

# Season of each calendar month: December to February is Winter, March to May
# Spring, June to August Summer, September to November Fall.
SEASON_BY_MONTH = {
    12: "Winter", 1: "Winter", 2: "Winter",
    3: "Spring", 4: "Spring", 5: "Spring",
    6: "Summer", 7: "Summer", 8: "Summer",
    9: "Fall", 10: "Fall", 11: "Fall",
}

MICROS_PER_DAY = 86_400_000_000


def parse_event_time(c: Column | str) -> Column:
    """Parse event-time text to a UTC timestamp, or null when invalid."""
    return parse_stripped_time(strip(c))


def parse_stripped_time(s: Column) -> Column:
    """Parse already-stripped event-time text to a UTC timestamp, or null.

    One pattern test per layout guards the parse. ISO text is then read by Spark's own cast; US text
    is first put in ISO order, read as a morning hour and moved by half a day where needed.
    Pass a column reference: the text is used many times.
    """
    zoned = F.substring(s, 20, 64).rlike("[Z+-]")
    iso_ts = F.when(zoned, s).otherwise(F.concat(s, F.lit("Z"))).try_cast("timestamp")

    hours = F.when(s.contains(" 12:"), -12).otherwise(0) + F.when(s.endswith("PM"), 12).otherwise(0)
    us_ts = F.regexp_replace(s, US_PATTERN, "$3-$1-$2 $4:$5:$6Z").try_cast("timestamp") + F.make_dt_interval(F.lit(0), hours)
    us_year = F.substring_index(F.substring_index(s, " ", 1), "/", -1)

    # Years have four digits, so they compare as text.
    years = (str(MIN_YEAR), str(MAX_YEAR))
    return F.when(s.rlike(ISO_PATTERN), F.when(F.substring(s, 1, 4).between(*years), iso_ts)).when(
        s.rlike(US_PATTERN), F.when(us_year.between(*years), us_ts))


def season(month: Column | str) -> Column:
    """Season name of a calendar month number; null for null."""
    m = as_column(month)
    expr = None
    for name in ("Winter", "Spring", "Summer", "Fall"):
        months = [k for k, v in SEASON_BY_MONTH.items() if v == name]
        expr = (F.when if expr is None else expr.when)(m.isin(*months), F.lit(name))
    return expr


def weekday_name(ts: Column | str) -> Column:
    """Full English weekday name, e.g. Sunday."""
    return F.date_format(as_column(ts), "EEEE")


def calendar_parts(ts: Column | str, prefix: str) -> dict[str, Column]:
    """Date, year, month, weekday and season columns of a UTC timestamp."""
    t = as_column(ts)
    return {
        f"{prefix}_date": F.to_date(t),
        f"{prefix}_year": F.year(t),
        f"{prefix}_month": F.month(t),
        f"{prefix}_dow": weekday_name(t),
        f"{prefix}_season": season(F.month(t)),
    }


def whole_days_between(start: Column | str, end: Column | str) -> Column:
    """Elapsed days from start to end, floored, in exact integer arithmetic.

    23:00 to 01:00 the next day is 0; one hour before the start is -1.
    """
    diff = F.unix_micros(as_column(end)) - F.unix_micros(as_column(start))
    day = F.lit(MICROS_PER_DAY)
    return ((diff - F.pmod(diff, day)) / day).cast("int")


def month_start(year: Column | str, month: Column | str) -> Column:
    """First day of the given year and month."""
    return F.make_date(as_column(year), as_column(month), F.lit(1))
