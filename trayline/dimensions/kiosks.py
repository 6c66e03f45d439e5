"""Kiosk dimension and install base tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trayline.dimensions.members import FeedDimension
from trayline.dimensions.organizations import UNIT_STATUSES, locations
from trayline.dimensions.settings import build_location_settings
from trayline.functions.payloads import extract_field, with_parsed_payload
from trayline.functions.text import decode
from trayline.jobs import job
from trayline.sources.feeds import Feeds
from trayline.sources.warehouse import TableSpec, Warehouse

KIOSK_KEY = ("locationid", "kioskid")
KIOSKS = FeedDimension(
    TableSpec("dim_kiosk", KIOSK_KEY),
    feed="kiosk_feed",
    attributes=(
        "kioskname",
        "appversion",
        "istestkiosk",
        "devicetype",
        "devicecreatedon",
        "devicedeletedon",
    ),
    version=("devicecreatedon",),
    surrogate="kiosk_key",
    prepare=lambda df: df.fillna({"devicetype": "kiosk"}),
)
ALL_DEVICES = TableSpec("install_base_all", KIOSK_KEY)
LIVE_DEVICES = TableSpec("install_base_live", KIOSK_KEY)

KIOSK_MODES = {1: "Live", 2: "Demo", 3: "Test"}
KIOSK_ACTIVATIONS = {1: "Auto", 2: "Manual"}


def get_live_kiosks(kiosks: DataFrame, locations_df: DataFrame) -> DataFrame:
    """Return ``locationid``, ``deviceid`` and ``devicestate`` for non-test kiosks at trading locations."""
    live_kiosks = kiosks.filter("NOT istestkiosk").join(
        locations_df.filter("is_trading"), "locationid", "left_semi"
    )
    return live_kiosks.selectExpr("locationid", "kioskid AS deviceid", "devicestate")


def get_installed_kiosks(
    settings: DataFrame, kiosks: DataFrame, locations_df: DataFrame
) -> DataFrame:
    """Return one denormalised row per registered kiosk in the location settings, excluding unknown organisations."""
    entry_schema = """struct<name string, kioskHardwareId string, kioskMode string, kioskActivation string,
        deviceDetails struct<appVersion string>>"""
    kiosk_entries = with_parsed_payload(
        settings.selectExpr("*", "explode(kiosks) AS (kioskid, json)"),
        "json",
        entry_schema,
        "entry",
    )
    known_org_ids = locations_df.selectExpr("locationid AS organizationid")
    kiosk_mode = decode(extract_field("entry.kioskMode", "int"), KIOSK_MODES)
    return (
        kiosk_entries.join(kiosks, list(KIOSK_KEY))
        .join(
            locations_df.join(known_org_ids, "organizationid", "left_semi"),
            "locationid",
        )
        .select(
            *KIOSK_KEY,
            "organizationid",
            F.col("entry.name").alias("kiosk_name"),
            F.expr(
                "regexp_replace(entry.kioskHardwareId, '^kiosk-hardware-', '') AS hardware_id"
            ),
            F.col("entry.deviceDetails.appVersion").alias("software_version"),
            kiosk_mode.alias("kiosk_mode"),
            decode(
                extract_field("entry.kioskActivation", "int"), KIOSK_ACTIVATIONS
            ).alias("kiosk_activation"),
            F.col("istestkiosk").alias("is_test_kiosk"),
            F.expr("devicedeletedon IS NOT NULL AS is_kiosk_deleted"),
            decode("unitstatus", UNIT_STATUSES).alias("location_status"),
            "pos_providers",
            "order_type_labels",
            "tips_enabled",
            "languages",
            (kiosk_mode.eqNullSafe("Live") & F.col("is_trading")).alias("is_live"),
        )
    )


@job
def dim_kiosk(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Upsert kiosk registrations in load order, assigning stable surrogate keys and marking changed rows."""
    return KIOSKS.refresh(Warehouse(spark, warehouse_dir), Feeds(spark, source_dir))


@job
def install_base(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Rebuild the fleet dashboard's all-kiosk and live-kiosk tables and return the all-kiosk table."""
    feeds = Feeds(spark, source_dir)
    warehouse = Warehouse(spark, warehouse_dir)
    settings = build_location_settings(feeds.config_feed)
    kiosks = KIOSKS.current(feeds.kiosk_feed)
    devices = warehouse[ALL_DEVICES].replace(
        get_installed_kiosks(settings, kiosks, locations(feeds.org_feed))
    )
    warehouse[LIVE_DEVICES].replace(devices.filter("is_live"))
    return devices
