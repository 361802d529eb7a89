"""Date and timestamp expressions that are independent of the session time zone."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import (
    expr,
    floor,
    hour,
    lit,
    minute,
    month,
    sequence,
    substring,
    timestamp_add,
    to_date,
    trunc,
    unix_date,
    unix_micros,
    when,
    year,
)

from cardscope.functions.columns import ColumnOrName, as_column
from cardscope.periods import ReportWindow

_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"
_ENDS_WITH_ZONE = r":\d\d(\.\d*)?\s*([+-]\d\d(:?\d\d)?|[A-Za-z]\S*)\s*$"


def month_of(timestamp: ColumnOrName) -> Column:
    """Return the first day of the month as a date."""
    return trunc(to_date(timestamp), "month")


def month_key(timestamp: ColumnOrName) -> Column:
    """Format the month as `YYYY-MM`. On large inputs, group by `month_of` first and format afterwards."""
    return substring(to_date(timestamp).cast("string"), 1, 7)


def calendar_months_between(start_time: ColumnOrName, end_time: ColumnOrName) -> Column:
    """Count the calendar months from `start_time` to `end_time`, ignoring the day of the month."""
    start = to_date(start_time)
    end = to_date(end_time)
    return (year(end) - year(start)) * 12 + month(end) - month(start)


def time_slot(timestamp: ColumnOrName, minutes: int) -> Column:
    """Return the timestamp's bucket index, using buckets of `minutes` minutes from the Unix epoch."""
    minute_of_day = hour(timestamp) * 60 + minute(timestamp)
    return floor(
        (unix_date(to_date(timestamp)).cast("long") * 1440 + minute_of_day) / minutes
    )


def day_bucket(timestamp: ColumnOrName, days: int) -> Column:
    """Return the date's bucket index, using buckets of `days` days from the Unix epoch."""
    return floor(unix_date(to_date(timestamp)) / days)


def is_on_or_after(timestamp: ColumnOrName, start_date: date) -> Column:
    """Check whether the date is on or after `start_date`. `date.min` matches every non-null date."""
    return (
        as_column(timestamp).isNotNull()
        if start_date == date.min
        else to_date(timestamp) >= lit(start_date)
    )


def is_on_or_before(timestamp: ColumnOrName, end_date: date) -> Column:
    return to_date(timestamp) <= lit(end_date)


def is_in_window(timestamp: ColumnOrName, window: ReportWindow) -> Column:
    """Check whether the date is in the window. The predicate is pushed down as a timestamp range."""
    return is_on_or_after(timestamp, window.start) & is_on_or_before(
        timestamp, window.end
    )


def date_sequence(window: ReportWindow) -> Column:
    """Return an array of all dates in the window."""
    return sequence(lit(window.start), lit(window.end))


def month_sequence(window: ReportWindow) -> Column:
    """Return an array of the first day of each month in the window."""
    return sequence(lit(window.months[0]), lit(window.end), expr("INTERVAL 1 MONTH"))


def to_utc_timestamp_ntz(timestamp: ColumnOrName) -> Column:
    """Convert a time-zone-aware timestamp to `TIMESTAMP_NTZ` in UTC."""
    return timestamp_add("MICROSECOND", unix_micros(timestamp), expr(_EPOCH))


def parse_utc_timestamp_ntz(text: ColumnOrName) -> Column:
    """Parse a string as `TIMESTAMP_NTZ` in UTC. Strings without a time zone are assumed to be UTC."""
    text = as_column(text)
    utc_timestamp = to_utc_timestamp_ntz(text.cast("timestamp_ltz"))
    return when(text.rlike(_ENDS_WITH_ZONE), utc_timestamp).otherwise(
        text.cast("timestamp_ntz")
    )
