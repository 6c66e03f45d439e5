"""Aggregate session events into milestone timestamps.

Each milestone is a min or max, so sessions of any size aggregate map-side, and partial
aggregates from different loads can be merged in any order.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trayline.functions.times import epoch_to_date, parse_iso_timestamp
from trayline.operators.merge import MergePolicy


@dataclass(frozen=True)
class Milestone:
    """The earliest (or ``latest``) event of ``event_type`` in any of ``categories``. Values must be lowercase."""

    categories: tuple[str, ...]
    event_type: str
    latest: bool = False

    @property
    def condition(self) -> str:
        """Case-insensitive SQL predicate that matches the event."""
        categories = ", ".join(f"'{category}'" for category in self.categories)
        return f"lower(eventtype) = '{self.event_type}' AND lower(eventcategory) IN ({categories})"


def aggregate_session_milestones(
    events: DataFrame, keys: Sequence[str], milestones: Mapping[str, Milestone]
) -> DataFrame:
    """Return the milestone timestamps and ``received_date`` per key, dropping keys with no valid milestone timestamp.

    ``received_date`` comes from the source system's clock, which, unlike a kiosk's, is reliable enough to partition by.
    """
    cases = " ".join(
        f"WHEN {milestone.condition} THEN {index}"
        for index, milestone in enumerate(milestones.values())
    )
    event_types = {milestone.event_type for milestone in milestones.values()}
    time_exprs = [
        F.expr(
            f"{'max' if milestone.latest else 'min'}(if(milestone = {index}, instant, NULL)) AS {name}"
        )
        for index, (name, milestone) in enumerate(milestones.items())
    ]
    return (
        events.filter(F.lower("eventtype").isin(*sorted(event_types)))
        .withColumns(
            {
                "milestone": F.expr(f"CASE {cases} END"),
                "instant": parse_iso_timestamp("eventinstant"),
            }
        )
        .groupBy(*keys)
        .agg(
            *time_exprs,
            epoch_to_date(F.min("syscosmosts")).alias("received_date"),
            F.max("syscosmosts").alias("syscosmosts"),
        )
        .filter(f"coalesce({', '.join(milestones)}) IS NOT NULL")
    )


def build_milestone_merge_policy(milestones: Mapping[str, Milestone]) -> MergePolicy:
    """Build the policy for merging two partial aggregates of the same session."""
    max_columns = [name for name, milestone in milestones.items() if milestone.latest]
    return MergePolicy(
        F.least, dict.fromkeys([*max_columns, "syscosmosts"], F.greatest)
    )
