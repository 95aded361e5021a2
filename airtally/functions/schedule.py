"""Airport code, time and date expressions. Times are kept as strings to preserve ``2400``."""

from collections.abc import Iterable
from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

from airtally.functions.text import matches

HALF_DAYS = ("AM", "PM")
SECONDS_PER_DAY = 86_400


def is_airport_code(code: Column) -> Column:
    """Check only that the code has three characters, which excludes headers and city names."""
    return F.length(code) == 3


def is_hhmm(time: Column) -> Column:
    return matches(time, "[0-9]{4}")


def half_day(time: Column) -> Column:
    """Return ``AM`` or ``PM`` for a valid time starting with a two-digit hour. Noon is ``PM``."""
    return F.when(time < "12", "AM").otherwise("PM")


def format_clock_time(hhmm: Column) -> Column:
    """Format a time such as ``0705`` as ``07:05``."""
    return F.concat(F.substring(hhmm, 1, 2), F.lit(":"), F.substring(hhmm, 3, 2))


def utc_date(instant: Column) -> Column:
    """Return the UTC date of a timestamp, regardless of the session time zone."""
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(instant) / SECONDS_PER_DAY).cast("int")
    )


def isin_dates(column: str, dates: Iterable[date]) -> Column:
    """Build a date ``IN`` predicate as one SQL expression to avoid a JVM call per date."""
    date_literals = ", ".join(f"DATE '{day.isoformat()}'" for day in sorted(set(dates)))
    return F.expr(f"{column} IN ({date_literals})") if date_literals else F.lit(False)
