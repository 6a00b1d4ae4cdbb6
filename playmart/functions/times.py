"""Hit timestamp parsing and calendar arithmetic on wall-clock time.

Hit timestamps have no time zone. This module avoids ``date_trunc``, ``unix_timestamp`` and
``timestampdiff``, which convert via the session time zone and shift values that fall in a DST gap.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playmart.schemas import TIMESTAMP_NTZ

_YEAR_PATTERN = r"(?!0000)\d{4}"
_TIME_OF_DAY_PATTERN = r"\d\d:\d\d:\d\d"


def hit_time(text: Column) -> Column:
    """Parse a leading ``yyyy-MM-ddTHH:mm:ss`` timestamp, returning null if it is invalid.

    Fractional seconds and time zone are ignored. A string that ends at ``T`` parses as midnight.
    """
    is_valid_format = text.rlike(
        rf"\A{_YEAR_PATTERN}-\d\d-\d\dT(?:{_TIME_OF_DAY_PATTERN}|\z)"
    )
    return F.when(is_valid_format, F.rpad(text, 19, "00:00:00").try_cast(TIMESTAMP_NTZ))


def spaced_time(text: Column) -> Column:
    """Parse a leading ``yyyy-MM-dd HH:mm:ss`` timestamp, returning null if it is invalid."""
    return F.when(
        text.rlike(rf"\A{_YEAR_PATTERN}-\d\d-\d\d {_TIME_OF_DAY_PATTERN}"),
        text.substr(1, 19).try_cast(TIMESTAMP_NTZ),
    )


def day_first_time(text: Column) -> Column:
    """Parse a leading ``dd/MM/yyyyTHH:mm:ss`` timestamp, returning null if it is invalid."""
    iso_date = F.concat_ws("-", text.substr(7, 4), text.substr(4, 2), text.substr(1, 2))
    timestamp = F.concat(iso_date, text.substr(11, 9)).try_cast(TIMESTAMP_NTZ)
    return F.when(
        text.rlike(rf"\A\d\d/\d\d/{_YEAR_PATTERN}T{_TIME_OF_DAY_PATTERN}"), timestamp
    )


def drop_null_timestamps(df: DataFrame) -> DataFrame:
    """Drop rows where ``date_time`` is null."""
    return df.filter(F.col("date_time").isNotNull())


def extract_date(time: Column | str) -> Column:
    return F.to_date(time)


def week_of(time: Column | str) -> Column:
    """Return the first day of the week (Monday)."""
    return F.trunc(extract_date(time), "week")


def month_of(time: Column | str) -> Column:
    """Return the first day of the month."""
    return F.trunc(extract_date(time), "month")


def hour_of(time: Column | str) -> Column:
    """Truncate the timestamp to the hour."""
    return F.timestamp_add("HOUR", F.hour(time), extract_date(time).cast(TIMESTAMP_NTZ))


def iso_weekday(time: Column | str) -> Column:
    """Return the ISO weekday, from 1 (Monday) to 7 (Sunday)."""
    return F.weekday(time) + 1


def epoch_second(time: Column | str) -> Column:
    """Return wall-clock seconds since 1970-01-01 00:00:00, rounded down."""
    epoch_days = F.unix_date(extract_date(time)).cast("long")
    return (
        epoch_days * 86400 + F.hour(time) * 3600 + F.minute(time) * 60 + F.second(time)
    )
