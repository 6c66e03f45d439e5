"""Jobs that repair and deduplicate the full event history and rebuild the click tables from it."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trayline.facts.clicks import (
    CLICK_COLUMNS,
    CLICK_SESSION_KEY,
    CLICKS,
    ELEMENTS,
    IN_SCREEN_CATEGORY,
    VIEWS,
    get_first_order_per_session,
    parse_actions,
)
from trayline.facts.events import EVENT_KEY, with_event_dates
from trayline.facts.session_orders import SESSION_ORDERS
from trayline.functions.text import null_if_empty
from trayline.functions.times import epoch_to_date
from trayline.jobs import job
from trayline.operators.merge import left_join
from trayline.operators.numbering import number_rows
from trayline.quality.validation import require_unique, require_unique_in_buckets
from trayline.session import materialize, run_concurrently
from trayline.sources.bucketed import KEY_DIGEST, BucketedSpec, BucketedTable
from trayline.sources.feeds import Feeds
from trayline.sources.warehouse import TableSpec, Warehouse
from trayline.staging.events import EVENT_VERSION

HISTORY_KEY = ("locationid", "token", "eventcategory", "eventtype", "eventinstant")
EVENT_HISTORY = BucketedSpec("event_history", HISTORY_KEY, "received_month")
REMOVED_EVENTS = TableSpec("event_history_removals", ("locationid",))

# Kiosk events in the legacy schema (with ``eventtoken`` and ``deviceid``), and their repaired, deduplicated copy.
KIOSK_HISTORY = TableSpec("kiosk_event_history")
REBUILT_EVENTS = BucketedSpec("rebuilt_events", EVENT_KEY, "received_month")


def _write_latest_events(table: BucketedTable, history: DataFrame) -> DataFrame:
    """Overwrite the table with the latest event per key, with the number of dropped duplicates in ``removed``.

    Both come from a single aggregation, so duplicates are combined map-side before the bucketing shuffle.
    """
    received_date = epoch_to_date("syscosmosts")
    events = history.drop("removed").withColumns(
        {
            "received_date": received_date,
            "received_month": F.trunc(received_date, "month"),
        }
    )
    latest_event = F.max(
        F.struct(*dict.fromkeys([*EVENT_VERSION, *events.columns]))
    ).alias("survivor")
    deduplicated = (
        table.spec.with_digest(events)
        .groupBy(*KEY_DIGEST)
        .agg(latest_event, F.expr("count(*) - 1 AS removed"))
    )
    table.rebuild(deduplicated.select(*KEY_DIGEST, "survivor.*", "removed"))
    return table.read()


def deduplicate_history(warehouse: Warehouse, history: DataFrame) -> DataFrame:
    """Deduplicate, store and return ``history``. The existing table is replaced only once the write completes."""
    deduplicated = _write_latest_events(warehouse[EVENT_HISTORY], history)
    removal_counts = deduplicated.groupBy("locationid").agg(
        F.count("*").alias("kept"), F.sum("removed").alias("removed")
    )
    post_write_tasks = [
        partial(warehouse[REMOVED_EVENTS].replace, removal_counts),
        partial(require_unique_in_buckets, warehouse[EVENT_HISTORY]),
    ]
    run_concurrently(warehouse.spark, post_write_tasks)
    return deduplicated


@job
def dedup_event_history(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Rewrite the event history without duplicates and return the events that were duplicated."""
    deduplicated = deduplicate_history(
        Warehouse(spark, warehouse_dir), Feeds(spark, source_dir).device_events
    )
    return deduplicated.filter("removed > 0").select(
        *HISTORY_KEY,
        "id",
        "syscosmosts",
        "syscosmosticks",
        "bronze_folderpath",
        "removed"
    )


def repair_event_identifiers(history: DataFrame) -> DataFrame:
    """Fill in device ids and event tokens, and flag the changed rows as ``repaired``.

    An empty device id falls back to the kiosk name. A null or empty token then falls back to the
    device id, or to ``syscosmosticks`` if there is none.
    """
    device_id = F.expr(
        "if(deviceid = '' AND startswith(devicename, 'ksk-'), devicename, deviceid)"
    )
    token = F.coalesce(
        null_if_empty("eventtoken"),
        null_if_empty(device_id),
        F.expr("string(syscosmosticks)"),
    )
    is_unchanged = device_id.eqNullSafe(F.col("deviceid")) & token.eqNullSafe(
        F.col("eventtoken")
    )
    return history.withColumns(
        {"deviceid": device_id, "eventtoken": token, "repaired": ~is_unchanged}
    )


def _rebuild_clicks(warehouse: Warehouse, events: DataFrame) -> None:
    """Rebuild the view, element and click tables, reassigning surrogate keys deterministically."""
    actions = materialize(parse_actions(events.filter(IN_SCREEN_CATEGORY)))

    def rebuild_dimension(
        spec: TableSpec, condition: str, surrogate_key: str
    ) -> DataFrame:
        natural_keys = actions.filter(condition).select(*spec.keys).distinct()
        return warehouse[spec].replace(
            number_rows(natural_keys, spec.keys, surrogate_key)
        )

    flagged_actions = actions.withColumn("is_untimed", F.isnull("syscosmosticks"))
    tasks = [
        partial(rebuild_dimension, VIEWS, "viewname IS NOT NULL", "view_key"),
        partial(rebuild_dimension, ELEMENTS, "has_element", "element_key"),
        partial(
            number_rows,
            flagged_actions,
            ["is_untimed", "syscosmosticks", *EVENT_KEY],
            "click_id",
        ),
    ]
    views, elements, numbered_actions = run_concurrently(warehouse.spark, tasks)
    clicks = (
        with_event_dates(numbered_actions)
        .join(views, list(VIEWS.keys), "left")
        .join(
            elements.withColumn("has_element", F.lit(True)),
            [*ELEMENTS.keys, "has_element"],
            "left",
        )
    )
    if warehouse[SESSION_ORDERS].exists:
        order_types = get_first_order_per_session(
            warehouse[SESSION_ORDERS].read()
        ).select(*CLICK_SESSION_KEY, "ordertypeid")
        clicks = clicks.join(order_types, CLICK_SESSION_KEY, "left")
    else:
        clicks = clicks.withColumn("ordertypeid", F.lit(None).cast("string"))
    require_unique(
        warehouse[CLICKS].replace(clicks.select("click_id", *CLICK_COLUMNS)),
        EVENT_KEY,
        CLICKS.name,
    )


@job
def overhaul_events(
    spark: SparkSession, warehouse_dir: str, history: str = KIOSK_HISTORY.name
) -> DataFrame:
    """Repair the device ids and tokens of a stored event history, deduplicate it, and rebuild the clicks.

    The cleaned events are written to ``rebuilt_events``. The view and element dimensions and the click table are
    then rebuilt from them with consecutive surrogate keys. ``history`` is never modified, so an interrupted run
    loses no events and can be rerun. Returns each retained event with its repair flag, duplicate count and
    click surrogate keys.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    events = _write_latest_events(
        warehouse[REBUILT_EVENTS],
        repair_event_identifiers(warehouse.find(history).read()),
    )
    require_unique_in_buckets(warehouse[REBUILT_EVENTS])
    _rebuild_clicks(warehouse, events)
    click_keys = (
        warehouse[CLICKS]
        .read()
        .select(*EVENT_KEY, "click_id", "view_key", "element_key")
    )
    return left_join(
        events.select(*EVENT_KEY, "id", "deviceid", "repaired", "removed"),
        click_keys,
        EVENT_KEY,
    )
