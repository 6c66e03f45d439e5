"""The ordering funnel of each kiosk session."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trayline.facts.milestones import (
    Milestone,
    build_milestone_merge_policy,
    aggregate_session_milestones,
)
from trayline.functions.times import seconds_between
from trayline.jobs import job
from trayline.sources.accumulated import AccumulatingTable
from trayline.sources.feeds import Feeds
from trayline.sources.warehouse import TableSpec, Warehouse
from trayline.staging.events import ORDERING_APPLICATION

FUNNEL_KEY = ("locationid", "eventtoken", "deviceid")
FUNNELS = TableSpec(
    "fact_session_funnel", FUNNEL_KEY, partition_by=("received_date",), stamped=True
)

FUNNEL_MILESTONES = {
    "sessionstart": Milestone(("session",), "started"),
    "menustart": Milestone(("service",), "select"),
    "itemstart": Milestone(("item",), "selected"),
    "checkoutstart": Milestone(("checkout",), "viewed", latest=True),
    "paymentstart": Milestone(("payment",), "create"),
    "paymentend": Milestone(("order",), "paidinfull", latest=True),
    "orderend": Milestone(("session",), "closed", latest=True),
}
FUNNEL_STAGES = {
    "starttomenu": ("sessionstart", "menustart"),
    "menutoitem": ("menustart", "itemstart"),
    "itemtocheckout": ("itemstart", "checkoutstart"),
    "checkouttopayment": ("checkoutstart", "paymentstart"),
    "paytopaid": ("paymentstart", "paymentend"),
    "payendtoend": ("paymentend", "orderend"),
    "starttocheckout": ("sessionstart", "checkoutstart"),
    "checkouttoend": ("checkoutstart", "orderend"),
    "totalordertime": ("sessionstart", "orderend"),
}


def aggregate_funnel_milestones(events: DataFrame, *extra_keys: str) -> DataFrame:
    """Aggregate the seven funnel milestones per session and device, also grouping by any ``extra_keys``."""
    session_events = events.filter(
        f"application = '{ORDERING_APPLICATION}' AND eventmodule = 'kiosk' AND locationid IS NOT NULL AND token <> ''"
    )
    keyed_events = session_events.withColumnsRenamed(
        {"token": "eventtoken", "device": "deviceid"}
    )
    return aggregate_session_milestones(
        keyed_events, (*FUNNEL_KEY, *extra_keys), FUNNEL_MILESTONES
    )


def with_stage_durations(sessions: DataFrame) -> DataFrame:
    """Add each stage's duration in seconds, or 0 if either milestone is missing. Clock skew can make it negative."""
    return sessions.withColumns(
        {
            name: F.coalesce(seconds_between(*bounds), F.lit(0))
            for name, bounds in FUNNEL_STAGES.items()
        }
    )


RUNNING_FUNNELS = AccumulatingTable(
    FUNNELS, build_milestone_merge_policy(FUNNEL_MILESTONES), with_stage_durations
)


def load_funnels(warehouse: Warehouse, events: DataFrame) -> None:
    """Merge the milestones in ``events`` into the stored sessions and recompute their durations."""
    RUNNING_FUNNELS.merge(warehouse, aggregate_funnel_milestones(events))


@job
def session_funnel(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Maintain one funnel row per session and device, to measure guest drop-off and stage durations."""
    warehouse = Warehouse(spark, warehouse_dir)
    load_funnels(warehouse, Feeds(spark, source_dir).device_events)
    return RUNNING_FUNNELS.read(warehouse).selectExpr(
        *FUNNEL_KEY, *FUNNEL_MILESTONES, *FUNNEL_STAGES
    )
