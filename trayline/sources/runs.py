"""Audit timestamps and write metrics for a job run."""

from collections import defaultdict
from collections.abc import Callable
from datetime import UTC, datetime
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trayline.session import observe_metrics

STORED_AT = "stored_at"


def parse_utc_time(text: str | None = None) -> datetime:
    """Parse an ISO timestamp into a naive UTC datetime, assuming UTC if it has no offset. Defaults to now."""
    timestamp = datetime.fromisoformat(text) if text else datetime.now(UTC)
    return (
        timestamp.astimezone(UTC).replace(tzinfo=None)
        if timestamp.tzinfo
        else timestamp
    )


def instant(timestamp: datetime) -> Column:
    """Convert a naive UTC datetime to a ``timestamp_ntz`` literal, independent of the session time zone."""
    return F.lit(timestamp.isoformat()).cast("timestamp_ntz")


def max_watermark(df: DataFrame, mark: str) -> Column:
    """Build a max aggregate of the watermark column or expression ``mark``; null if ``df`` lacks the column."""
    has_watermark = mark in df.columns or not mark.isidentifier()
    return F.max(F.expr(mark if has_watermark else "bigint(NULL)"))


def observe_write_metrics(
    df: DataFrame, mark: str
) -> tuple[DataFrame, Callable[[], dict]]:
    """Attach an observation that collects ``row_count`` and the maximum ``mark``, if present, as ``df`` is written."""
    return observe_metrics(df, row_count=F.count("*"), mark=max_watermark(df, mark))


class WriteRecord(NamedTuple):
    """Metrics for a single write, with the table versions before and after it."""

    before: int
    after: int
    row_count: int
    mark: int | None


class Run:
    """A job run's start time and its ``writes``, keyed by table name."""

    def __init__(self, started_at: datetime | None = None):
        self.started_at = started_at or parse_utc_time()
        self.writes: dict[str, list[WriteRecord]] = defaultdict(list)

    def stamped(self, df: DataFrame) -> DataFrame:
        """Add the run's start time as ``stored_at``, unless the column already exists from an earlier write."""
        return (
            df
            if STORED_AT in df.columns
            else df.withColumn(STORED_AT, instant(self.started_at))
        )

    def note(
        self, table_name: str, previous_version: int, new_version: int, metrics: dict
    ) -> None:
        """Record a completed write with its metrics from :func:`observe_write_metrics`."""
        self.writes[table_name].append(
            WriteRecord(previous_version, new_version, **metrics)
        )
