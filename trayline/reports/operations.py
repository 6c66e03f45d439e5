"""Kiosk reliability and session conversion reports."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trayline.dimensions.organizations import with_timezone
from trayline.facts.devices import DEVICE_KEY
from trayline.facts.orders import get_experiment_assignments
from trayline.facts.timings import SESSION_KEY
from trayline.functions.numbers import money_sum, fill_nulls_with_zero
from trayline.functions.times import to_local_time
from trayline.jobs import job
from trayline.operators.reshape import union_all
from trayline.star import StarSchema

_DEVICE_DAY_KEY = [*DEVICE_KEY, "utc_date"]
_FUNNEL_STAGE_COLUMNS = {
    "reached_item": "itemstart",
    "reached_checkout": "checkoutstart",
    "reached_payment": "paymentstart",
}


def compute_session_outcomes(
    funnels: DataFrame, orders: DataFrame, abandoned_orders: DataFrame
) -> DataFrame:
    """Return one row per started session, with the funnel stages it reached on any device and its outcome."""
    source_dfs = [
        funnels.selectExpr(
            "locationid",
            "eventtoken AS ordersessionid",
            "sessionstart",
            *_FUNNEL_STAGE_COLUMNS.values(),
        ),
        orders.selectExpr(*SESSION_KEY, "ordertotal", "true AS is_order"),
        abandoned_orders.selectExpr(*SESSION_KEY, "true AS is_abandonment"),
    ]
    sessions = (
        union_all(source_dfs)
        .groupBy(*SESSION_KEY)
        .agg(
            F.min("sessionstart").alias("sessionstart"),
            *(
                F.expr(f"count({milestone}) > 0 AS {name}")
                for name, milestone in _FUNNEL_STAGE_COLUMNS.items()
            ),
            F.expr("count(is_order) > 0 AS ordered"),
            F.expr("count(is_order) = 0 AND count(is_abandonment) > 0 AS abandoned"),
            F.sum("ordertotal").alias("sales"),
        )
    )
    return sessions.filter("sessionstart IS NOT NULL")


def compute_daily_conversion(
    sessions: DataFrame, assignments: DataFrame, sites: DataFrame
) -> DataFrame:
    """Aggregate :func:`compute_session_outcomes` rows by location, local start date and experiment variant."""
    return (
        with_timezone(sessions.join(assignments, "ordersessionid", "left"), sites)
        .groupBy(
            "locationid",
            to_local_time("sessionstart").cast("date").alias("session_date"),
            "variantid",
        )
        .agg(
            F.count("*").alias("sessions"),
            *(
                F.count_if(name).alias(name)
                for name in (*_FUNNEL_STAGE_COLUMNS, "ordered", "abandoned")
            ),
            money_sum("sales").alias("sales_total"),
        )
        .withColumns(fill_nulls_with_zero("sales_total"))
        .selectExpr("*", "ordered / sessions AS conversion")
    )


def compute_daily_uptime(device_states: DataFrame) -> DataFrame:
    """Count each kiosk's status reports, 'Up' reports and outages per UTC day. An outage counts on the day it starts.

    The first window is partitioned by device and day, so that a high-volume kiosk's history is spread over
    many tasks. A second window across days corrects the double counting of outages that span midnight.
    """
    intraday_window = Window.partitionBy(*_DEVICE_DAY_KEY).orderBy("lasteventtime")
    daily_stats = (
        device_states.selectExpr("*", "device_status = 'Down' AS is_down")
        .withColumn("was_down", F.lag("is_down", default=False).over(intraday_window))
        .groupBy(*_DEVICE_DAY_KEY)
        .agg(
            F.count("*").alias("reports"),
            F.expr("count_if(device_status = 'Up') AS up_reports"),
            F.expr("count_if(is_down AND NOT was_down) AS down_spells"),
            F.min_by("is_down", "lasteventtime").alias("opens_down"),
            F.max_by("is_down", "lasteventtime").alias("closes_down"),
        )
    )
    device_window = Window.partitionBy(*DEVICE_KEY).orderBy("utc_date")
    return daily_stats.withColumn(
        "was_down", F.lag("closes_down", default=False).over(device_window)
    ).selectExpr(
        *_DEVICE_DAY_KEY,
        "reports",
        "up_reports",
        "up_reports / reports AS up_share",
        "down_spells - int(opens_down AND was_down) AS outages",
    )


def compute_daily_activity(
    telemetry: DataFrame, incidents: DataFrame, orders: DataFrame
) -> DataFrame:
    """Return each kiosk's peak CPU and memory usage, failed submission count and order count per UTC day."""
    device_orders = orders.withColumnRenamed("kioskid", "deviceid")
    source_dfs = [
        telemetry.select(*_DEVICE_DAY_KEY, "cpuvalue", "memoryvalue"),
        incidents.selectExpr(
            *DEVICE_KEY, "CAST(occurred_at AS date) AS utc_date", "true AS is_incident"
        ),
        device_orders.selectExpr(
            *DEVICE_KEY, "CAST(orderdateutc AS date) AS utc_date", "true AS is_order"
        ),
    ]
    return (
        union_all(source_dfs)
        .groupBy(*_DEVICE_DAY_KEY)
        .agg(
            F.max("cpuvalue").alias("peak_cpu"),
            F.max("memoryvalue").alias("peak_memory"),
            F.count("is_incident").alias("incidents"),
            F.count("is_order").alias("order_count"),
        )
    )


@job
def funnel_conversion(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Count sessions per funnel stage and outcome, to evaluate experiments and find underperforming locations."""
    star = StarSchema(spark, source_dir, warehouse_dir)
    sessions = compute_session_outcomes(
        star.funnels, star.orders, star.abandoned_orders
    )
    return compute_daily_conversion(
        sessions, get_experiment_assignments(star.feeds.device_events), star.sites
    )


@job
def kiosk_reliability(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Report each kiosk's daily uptime, peak resource usage, failures and orders, to prioritise repair visits."""
    star = StarSchema(spark, source_dir, warehouse_dir)
    activity = compute_daily_activity(star.telemetry, star.incidents, star.orders)
    daily_stats = compute_daily_uptime(star.device_states).join(
        activity, _DEVICE_DAY_KEY, "left"
    )
    return daily_stats.withColumns(fill_nulls_with_zero("incidents", "order_count"))
