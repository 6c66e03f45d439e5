"""Approximate distinct counts and percentiles over the full history, using fixed-size mergeable sketches."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trayline.functions.text import null_if_empty
from trayline.functions.times import parse_iso_timestamp
from trayline.jobs import job
from trayline.sources.feeds import Feeds
from trayline.staging.events import kiosk_events
from trayline.star import StarSchema

# Theta sketches of 2^14 entries are exact up to that count, with a standard error of 0.8% beyond it.
SKETCH_BITS = 14
# The relative rank error of an approximate percentile is at most 1 / PERCENTILE_ACCURACY.
PERCENTILE_ACCURACY = 1000

TIMED_PAGES = ("menupagetime", "reviewpagetime", "paymentpagetime", "totalordertime")
QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def estimate_active_sessions(events: DataFrame) -> DataFrame:
    """Count kiosk events and estimate distinct sessions and devices, cubed by location and UTC day.

    Sketches are built once per location and day, then merged for the subtotals and the grand total.
    """
    # The length prefix prevents key collisions such as ('a', 'bc') and ('ab', 'c').
    session_key = F.concat(
        F.length("locationid").cast("string"),
        F.lit(":"),
        "locationid",
        null_if_empty("token"),
    )
    daily_sketches = (
        kiosk_events(events)
        .groupBy(
            "locationid",
            parse_iso_timestamp("eventinstant").cast("date").alias("event_date"),
        )
        .agg(
            F.count("*").alias("event_rows"),
            F.theta_sketch_agg(session_key, SKETCH_BITS).alias("sessions"),
            F.theta_sketch_agg(null_if_empty("device"), SKETCH_BITS).alias("devices"),
        )
    )
    return (
        daily_sketches.filter("event_date IS NOT NULL")
        .cube("locationid", "event_date")
        .agg(
            F.expr(
                "elt(int(grouping_id()) + 1, 'location_day', 'location', 'day', 'all') AS grain"
            ),
            F.sum("event_rows").alias("event_rows"),
            F.theta_sketch_estimate(F.theta_union_agg("sessions", SKETCH_BITS)).alias(
                "sessions"
            ),
            F.theta_sketch_estimate(F.theta_union_agg("devices", SKETCH_BITS)).alias(
                "devices"
            ),
        )
        .select(
            "grain", "locationid", "event_date", "event_rows", "sessions", "devices"
        )
    )


def estimate_page_time_percentiles(timed_orders: DataFrame) -> DataFrame:
    """Estimate percentiles of each page's non-negative durations, per location and overall (null ``locationid``)."""
    durations = timed_orders.unpivot(
        "locationid", list(TIMED_PAGES), "metric", "seconds"
    ).filter("seconds >= 0")
    percentiles = F.percentile_approx(
        "seconds", list(QUANTILES.values()), PERCENTILE_ACCURACY
    )
    return durations.groupingSets(
        [["metric", "locationid"], ["metric"]], "metric", "locationid"
    ).agg(
        F.count("*").alias("order_count"),
        *(percentiles[index].alias(name) for index, name in enumerate(QUANTILES))
    )


@job
def approx_active_sessions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimate active session and device counts without shuffling the full session history."""
    return estimate_active_sessions(Feeds(spark, source_dir).device_events)


@job
def approx_order_time_percentiles(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Estimate the median and tail percentiles of each page duration, since an average would hide slow orders."""
    return estimate_page_time_percentiles(
        StarSchema(spark, source_dir, warehouse_dir).timed_orders
    )
