"""Data quality reports for duplicate keys, orphan records, amount mismatches and timing anomalies."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trayline.facts.timings import PAGE_DURATIONS, PAGE_MILESTONES
from trayline.functions.numbers import money_sum
from trayline.functions.times import parse_iso_timestamp
from trayline.jobs import job
from trayline.operators.reshape import union_labelled
from trayline.quality.validation import find_duplicate_keys, find_orphans
from trayline.staging.events import kiosk_events
from trayline.star import StarSchema


def _report_duplicates(df: DataFrame, *keys: str) -> DataFrame:
    key_aliases = [f"key{index}" for index in range(1, len(keys) + 1)]
    return find_duplicate_keys(df, keys).toDF(*key_aliases, "row_count")


def find_missing_keys(
    children: DataFrame, foreign_key: str, parent_keys: DataFrame
) -> DataFrame:
    """Return the ``foreign_key`` values missing from ``parent_keys``, with their child row counts per location.

    The key must be the last column of ``parent_keys``, preceded by ``locationid`` if it is scoped to a location.
    Child rows are aggregated before the join, so that only distinct values are looked up.
    """
    grouped = children.filter(f"{foreign_key} IS NOT NULL").groupBy(
        "locationid", F.col(foreign_key).alias("missing_key")
    )
    parents = parent_keys.withColumnRenamed(parent_keys.columns[-1], "missing_key")
    orphans = find_orphans(
        grouped.agg(F.count("*").alias("row_count")), parents, parents.columns
    )
    return orphans.select("locationid", "missing_key", "row_count")


def reconcile_order_amounts(orders: DataFrame) -> DataFrame:
    """Reconcile the amounts charged for food with the itemised order amounts, per location."""
    amounts = orders.selectExpr(
        "locationid",
        "ordertotal - ordertip - orderservicecharge - ordercharity AS charged",
        "ordersubtotal - orderdiscount - orderreward + ordertax AS itemised",
    )
    return amounts.groupBy("locationid").agg(
        F.count("*").alias("order_count"),
        money_sum("charged").alias("charged_sum"),
        money_sum("itemised").alias("itemised_sum"),
        F.expr("count_if(charged IS NULL OR itemised IS NULL) AS incomplete_orders"),
        F.expr("count_if(charged <> itemised) AS mismatched_orders"),
        F.expr("(sum(charged) = sum(itemised)) IS TRUE AS balanced"),
    )


def count_timing_anomalies(timed_orders: DataFrame) -> DataFrame:
    """Count orders with all milestones, with no milestones, and with a negative duration, per location."""
    return timed_orders.groupBy("locationid").agg(
        F.count("*").alias("order_count"),
        F.expr(f"count({', '.join(PAGE_MILESTONES)}) AS complete_orders"),
        F.count_if(F.coalesce(*PAGE_MILESTONES).isNull()).alias(
            "orders_without_milestones"
        ),
        F.count_if(F.least(*PAGE_DURATIONS) < 0).alias("negative_orders"),
        F.count_if(F.col("reviewpagetime") < 0).alias("negative_review_orders"),
    )


def count_invalid_timestamps(events: DataFrame, as_of: str) -> DataFrame:
    """Count distinct kiosk events dated after ``as_of`` and those without a parseable timestamp, per location."""
    # Null out the id of valid events, so that they deduplicate to one row per location before the shuffle.
    return (
        kiosk_events(events)
        .withColumn(
            "is_future",
            parse_iso_timestamp("eventinstant") > F.lit(as_of).cast("timestamp_ntz"),
        )
        .selectExpr("locationid", "is_future", "if(NOT is_future, NULL, id) AS id")
        .distinct()
        .groupBy("locationid")
        .agg(
            F.count_if("is_future").alias("future_events"),
            F.count_if(F.isnull("is_future")).alias("unreadable_events"),
        )
    )


@job
def duplicate_key_report(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Report redelivered documents and events, sessions with multiple orders, and accounts sharing contact details."""
    star = StarSchema(spark, source_dir, warehouse_dir)
    session_orders = star.orders.filter("ordersessionid <> ''")
    checks = {
        "order_document": _report_duplicates(star.feeds.order_docs, "locationid", "id"),
        "event": _report_duplicates(star.feeds.device_events, "locationid", "id"),
        "order_session": _report_duplicates(
            session_orders, "locationid", "kioskid", "ordersessionid"
        ),
        "customer_phone": _report_duplicates(
            star.customers.filter("phone <> ''"),
            "organizationid",
            "phone",
            "loyaltysource",
        ),
        "customer_email": _report_duplicates(
            star.customers.filter("email <> ''"), "email"
        ),
    }
    return union_labelled(checks, "check_name").select(
        "check_name", "key1", "key2", "key3", "row_count"
    )


@job
def orphan_report(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Report foreign keys that reference missing locations, kiosks, customers, items, modifiers or orders."""
    star = StarSchema(spark, source_dir, warehouse_dir)
    feeds, orders = star.feeds, star.orders
    org_unit_ids = feeds.org_feed.select("id")
    order_ids = orders.select("locationid", "transactionheaderid")
    checks = {
        "order_location": find_missing_keys(orders, "locationid", org_unit_ids),
        "order_kiosk": find_missing_keys(
            orders, "kioskid", feeds.kiosk_feed.select("locationid", "kioskid")
        ),
        "order_customer": find_missing_keys(
            orders,
            "frequentcustomerid",
            feeds.customer_feed.select("frequentcustomerid"),
        ),
        "line_item": find_missing_keys(
            star.lines, "menuitemid", feeds.menu_feed.select("menuitemid")
        ),
        "line_modifier": find_missing_keys(
            star.line_modifiers, "modifierid", feeds.modifier_feed.select("modifierid")
        ),
        "event_location": find_missing_keys(
            feeds.device_events, "locationid", org_unit_ids
        ),
        "survey_order": find_missing_keys(feeds.survey_responses, "orderid", order_ids),
    }
    return union_labelled(checks, "check_name")


@job
def reconcile_amounts(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Reconcile order totals to the cent before billing, for each location that belongs to an organisation."""
    star = StarSchema(spark, source_dir, warehouse_dir)
    owned_sites = star.sites.filter("organizationid IS NOT NULL").select(
        "locationid", "organizationid"
    )
    return owned_sites.join(reconcile_order_amounts(star.orders), "locationid")


@job
def timing_anomalies(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    as_of: str = "2026-03-17 00:00:00",
) -> DataFrame:
    """Count incomplete and negative order timings, and events dated after ``as_of`` (UTC), to detect clock skew."""
    star = StarSchema(spark, source_dir, warehouse_dir)
    anomalies = count_timing_anomalies(star.timed_orders).join(
        count_invalid_timestamps(star.feeds.device_events, as_of), "locationid", "full"
    )
    return anomalies.fillna(0)
