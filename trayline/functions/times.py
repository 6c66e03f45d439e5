"""Date and timestamp helpers.

Both UTC instants and local wall-clock times are represented as ``timestamp_ntz`` values.
No expression in this module depends on the session time zone.
"""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

DEFAULT_ZONE = "America/New_York"
SECONDS = "decimal(16,3)"

_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"
_ISO_DATE = r"^\d{4}-\d\d-\d\d\z"
_ISO_TIMESTAMP = r"^\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(?:\.\d+)?(?:Z|[+-]\d\d:\d\d)?\z"
_TWELVE_HOUR_TIMESTAMP = r"^\d\d/\d\d/\d{4} (?:0[1-9]|1[0-2]):[0-5]\d:[0-5]\d [AP]M\z"
_FOLDER_HOUR = r"^(\d{4})/(\d\d)/(\d\d)/(\d\d)\z"


def parse_iso_timestamp(text: Column | str) -> Column:
    """Parse ISO 8601 text as a UTC timestamp truncated to milliseconds; null if invalid. No offset means UTC."""
    has_offset = F.endswith(text, F.lit("Z")) | F.substring(text, -6, 1).isin("+", "-")
    text_with_offset = F.concat(text, F.when(has_offset, "").otherwise("Z"))
    timestamp = F.when(F.rlike(text, F.lit(_ISO_TIMESTAMP)), text_with_offset).try_cast(
        "timestamp"
    )
    return F.timestamp_add("MILLISECOND", F.unix_millis(timestamp), F.expr(_EPOCH))


def parse_iso_date(text: Column) -> Column:
    """Parse ``yyyy-MM-dd`` text as a date; null if invalid."""
    return F.when(text.rlike(_ISO_DATE), text).try_cast("date")


def parse_twelve_hour_timestamp(text: Column) -> Column:
    """Parse ``MM/dd/yyyy hh:mm:ss AM`` text as a UTC timestamp; null if invalid."""
    validated_text = F.when(
        text.rlike(_TWELVE_HOUR_TIMESTAMP), F.concat(text, F.lit(" Z"))
    )
    timestamp = F.try_to_timestamp(validated_text, F.lit("MM/dd/yyyy hh:mm:ss a X"))
    return epoch_to_timestamp(F.unix_seconds(timestamp))


def epoch_to_timestamp(seconds: Column | str) -> Column:
    """Convert epoch seconds to a UTC timestamp."""
    return F.timestamp_add("SECOND", seconds, F.expr(_EPOCH))


def epoch_to_date(seconds: Column | str) -> Column:
    """Convert epoch seconds to a UTC date."""
    return epoch_to_timestamp(seconds).cast("date")


def extract_hour_suffix(folder_path: Column | str) -> Column:
    """Extract the trailing ``yyyy/MM/dd/HH`` from an hourly folder path."""
    return F.substring(folder_path, -13, 13)


def folder_hour(folder_path: Column | str) -> Column:
    """Parse a folder path's ``yyyy/MM/dd/HH`` suffix as a timestamp; null if it is missing or invalid."""
    suffix = extract_hour_suffix(folder_path)
    text = F.regexp_replace(suffix, _FOLDER_HOUR, "$1-$2-$3 $4:00:00")
    return F.when(suffix.rlike(_FOLDER_HOUR), text).try_cast("timestamp_ntz")


def to_local_time(utc_timestamp: Column | str, zone: Column | str = "zone") -> Column:
    """Convert a UTC timestamp to local time in ``zone``, falling back to ``DEFAULT_ZONE`` if that is null."""
    return F.convert_timezone(
        F.lit("UTC"), F.coalesce(zone, F.lit(DEFAULT_ZONE)), utc_timestamp
    )


def dateid(ts_col: str) -> Column:
    """Return the ``yyyyMMddHH`` hour key of a timestamp column; null after the year 2147 (int overflow)."""
    return F.expr(
        f"try_cast(year({ts_col}) * 1000000L + month({ts_col}) * 10000 + day({ts_col}) * 100 + hour({ts_col}) AS int)"
    )


def hour_start(ts_col: str) -> Column:
    """Truncate a timestamp column to the hour."""
    return F.expr(
        f"timestampadd(HOUR, hour({ts_col}), CAST(CAST({ts_col} AS date) AS timestamp_ntz))"
    )


def seconds_between(start_col: str, end_col: str) -> Column:
    """Return the seconds elapsed between two timestamp columns, with millisecond precision."""
    return F.expr(f"CAST({end_col} - {start_col} AS {SECONDS})")


def week_start(date: Column | str) -> Column:
    """Return the Monday on or before a date."""
    return F.date_sub(date, F.weekday(date))


def iso_week_label(date: Column | str) -> Column:
    """Format a date's ISO week as ``yyww``, using the week-based year (the year of that week's Thursday)."""
    week_year = F.year(F.date_add(week_start(date), 3))
    return F.lpad((week_year % 100 * 100 + F.weekofyear(date)).cast("string"), 4, "0")


def in_date_range(
    date_col: str, start_date: str | None, end_date: str | None
) -> Column:
    """Check whether a date or timestamp column is within inclusive ``yyyy-MM-dd`` bounds. Both are optional."""
    condition = F.lit(True)
    if start_date:
        condition &= F.col(date_col).cast("date") >= F.to_date(F.lit(start_date))
    if end_date:
        condition &= F.col(date_col).cast("date") <= F.to_date(F.lit(end_date))
    return condition


def date_parts(date: Column | str) -> dict[str, Column]:
    """Return columns for the calendar year, month and day, and the ISO week number."""
    return {
        "yyyy": F.year(date),
        "mm": F.month(date),
        "dd": F.day(date),
        "ww": F.weekofyear(date),
    }


@dataclass(frozen=True)
class Dayparts:
    """Labels for inclusive hour ranges, with ``rest`` as the default label for all other hours."""

    ranges: Mapping[str, tuple[int, int]]
    rest: str

    def of(self, hour: Column) -> Column:
        """Return the daypart label for an hour of the day; null for a null hour."""
        labels = [self.rest] * 24
        for label, (start_hour, end_hour) in self.ranges.items():
            labels[start_hour : end_hour + 1] = [label] * (end_hour + 1 - start_hour)
        return F.get(F.lit(labels), hour)
