"""Timestamp parsing and arithmetic on zone-less timestamps."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tidewatch.functions.text import col_of, null_if_missing

# Accepted layout of a combined field. Years start at 1.
_DATETIME = r"^(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}\z"
# Layout of a date that has its time in another field: month, day, year, with 0 for any digit.
_DATE = "00/00/0000"


def _layout(s: Column) -> Column:
    return F.translate(s, "123456789", "000000000")


def parse_datetime_field(s: Column) -> Column:
    """Timestamp of a combined field; NULL for any other layout or an impossible time."""
    return F.regexp_extract(s, _DATETIME, 0).try_cast("timestamp_ntz")


def _combined(date: Column, time: Column) -> Column:
    """A date and a time in the layout of the combined field."""
    seconds = F.when(F.length(time) == 5, F.lit(":00")).otherwise(F.lit(""))
    return F.when(_layout(date) == _DATE, F.concat(
        F.substring(date, 7, 4), F.lit("-"), F.substring(date, 1, 2), F.lit("-"), F.substring(date, 4, 2),
        F.lit(" "), time, seconds))


def parse_event_time(date_time=None, date=None, time=None) -> Column:
    """Photo or reading time from a combined field, else from date + time.

    The combined field wins whenever it holds a value; an unparseable value
    there gives NULL rather than falling back to the split fields.
    """
    text = null_if_missing(date_time) if date_time is not None else F.lit(None).cast("string")
    if date is not None and time is not None:
        text = F.coalesce(text, _combined(col_of(date), col_of(time)))
    return parse_datetime_field(text)


_EPOCH = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"


def epoch_seconds(c) -> Column:
    """Seconds since 1970-01-01 of a zone-less timestamp, as a double."""
    c = col_of(c)
    return F.timestamp_diff("MICROSECOND", F.expr(_EPOCH), c) / F.lit(1e6)
