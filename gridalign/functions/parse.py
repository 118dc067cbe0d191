"""Column expressions that type raw text: decimals, timestamps, UTC days and months."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Blanks stripped from both ends before a value is typed.
_BLANKS = " \t\r\n"

# A plain decimal: optional sign, digits with an optional point, optional exponent; blanks around it.
DECIMAL_PATTERN = r"^[ \t\r\n]*[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?[ \t\r\n]*$"

# ISO date, or date and time with 'T' or a blank, optional fraction and zone.
ISO_TIMESTAMP_PATTERN = (
    r"^[0-9]{4}-[0-9]{2}-[0-9]{2}"
    r"([T ][0-9]{2}:[0-9]{2}(:[0-9]{2}([.][0-9]+)?)?)?"
    r"(Z|[+-][0-9]{2}(:?[0-9]{2})?)?$"
)
# The same with a time and a zone, which needs nothing added.
_ZONED_TIMESTAMP_PATTERN = (
    r"^[ \t\r\n]*[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}(:[0-9]{2}([.][0-9]+)?)?"
    r"(Z|[+-][0-9]{2}(:?[0-9]{2})?)[ \t\r\n]*$"
)
_ZONE_SUFFIX = r"(Z|[+-][0-9]{2}(:?[0-9]{2})?)$"


def strip_blanks(c: Column) -> Column:
    return F.trim(c, F.lit(_BLANKS))


def parse_decimal(c: Column) -> Column:
    """Double when the text is a plain decimal, blanks around it aside, else NULL.

    Spark's own cast also accepts forms such as ``1d`` or ``NaN``; the pattern keeps
    those missing, so junk never becomes a number and NaN never reaches a comparison.
    """
    text = c.cast("string")
    return F.when(text.rlike(DECIMAL_PATTERN), text.try_cast("double"))


def parse_utc_timestamp(c: Column) -> Column:
    """UTC timestamp from ISO date or date-time text; no zone means UTC; junk is NULL.

    Text without a zone gets an explicit ``Z`` before the cast, so the result does
    not depend on the session time zone.
    """
    text = c.cast("string")
    zoned = strip_blanks(text).try_cast("timestamp")
    t = strip_blanks(text)
    t = F.when(F.length(t) == 10, F.concat(t, F.lit("T00:00:00"))).otherwise(t)
    t = F.when(t.rlike(_ZONE_SUFFIX), t).otherwise(F.concat(t, F.lit("Z")))
    return F.when(text.rlike(_ZONED_TIMESTAMP_PATTERN), zoned).when(strip_blanks(text).rlike(ISO_TIMESTAMP_PATTERN), t.try_cast("timestamp"))


def utc_day(ts: Column) -> Column:
    """Calendar day of a timestamp in UTC, whatever the session zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(ts) / F.lit(86400)).cast("int"))


def month_start(day: Column) -> Column:
    """First day of the month of a date."""
    return F.trunc(day, "month")


def days_in_month(month: Column) -> Column:
    return F.dayofmonth(F.last_day(month))


def nan_to_null(c: Column) -> Column:
    """NULL for NaN and infinities, the value otherwise."""
    return F.when(~F.isnan(c) & (F.abs(c) != F.lit(float("inf"))), c)
