"""Kiosk health and resource usage facts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trayline.dimensions.kiosks import KIOSKS, get_live_kiosks
from trayline.dimensions.organizations import locations
from trayline.functions.numbers import rounded_ratio
from trayline.functions.text import decode
from trayline.functions.times import dateid, hour_start
from trayline.jobs import job
from trayline.operators.merge import MergePolicy
from trayline.operators.ranking import latest_per_key
from trayline.sources.accumulated import AccumulatingTable
from trayline.sources.bookkeeping import (
    Deliveries,
    FolderRegistry,
    advance_watermarks,
    with_arrival_folder,
)
from trayline.sources.feeds import Feeds
from trayline.sources.runs import STORED_AT
from trayline.sources.warehouse import TableSpec, Warehouse

DEVICE_KEY = ("locationid", "deviceid")
RESOURCES = ("cpu", "memory")

# Maps health readings to device statuses; any other reading maps to 'PartialUp'.
DEVICE_STATUSES = {"Ok": "Up", "Dormant": "Caution", "Unknown": "Down"}

# Reports can arrive slightly out of order, so the watermark lags the latest report by this much.
WATERMARK_OVERLAP_SECONDS = 10


def _epoch_seconds(timestamp_sql: str) -> str:
    return f"CAST({timestamp_sql} - TIMESTAMP_NTZ '1970-01-01' AS bigint)"


DEVICE_STATES = TableSpec(
    "fact_device_state",
    (*DEVICE_KEY, "lasteventtime"),
    partition_by=("utc_month",),
    key_dates=("utc_month", "utc_date"),
    sort_by=("utc_date",),
    mark=f"{_epoch_seconds('lasteventtime')} - {WATERMARK_OVERLAP_SECONDS}",
    stamped=True,
)
TELEMETRY = TableSpec(
    "fact_device_telemetry",
    (*DEVICE_KEY, "dateid"),
    partition_by=("utc_date",),
    key_dates=("utc_date",),
    mark=_epoch_seconds("greatest(cputimestamp, memorytimestamp)"),
    stamped=True,
)
HOURLY_PEAKS = TableSpec(
    "hourly_peaks",
    (*DEVICE_KEY, "readingname", "hour_start"),
    partition_by=("utc_date",),
    key_dates=("utc_date",),
)

# A peak is a (value, time) struct, so the greater of two partial aggregates is the overall peak for the hour.
MAX_PEAK_POLICY = MergePolicy(F.greatest)
RUNNING_PEAKS = AccumulatingTable(HOURLY_PEAKS, MAX_PEAK_POLICY)


def device_states(readings: DataFrame, live_kiosks: DataFrame) -> DataFrame:
    """Return one state per health report from a live, in-service kiosk, with minutes since the last status change."""
    reports = readings.filter(
        "readingname = 'health' AND readingtime IS NOT NULL AND deviceid <> 'no-serial'"
    )
    in_service_kiosks = live_kiosks.filter("devicestate NOT IN ('New', 'Deleted')")
    duration_micros = F.expr(
        "greatest(CAST(lasteventtime - statuschangetime AS decimal(18,6)), 0) * 1000000"
    )
    return (
        latest_per_key(
            reports, ["readingtime", *DEVICE_KEY], ["statuschangetime", "readingid"]
        )
        .join(in_service_kiosks, list(DEVICE_KEY), "left_semi")
        .withColumnRenamed("readingtime", "lasteventtime")
        .select(
            *DEVICE_STATES.keys,
            F.coalesce(
                decode("readingvalue", DEVICE_STATUSES), F.lit("PartialUp")
            ).alias("device_status"),
            "statuschangetime",
            rounded_ratio(duration_micros, F.lit(60_000_000), 16, 3).alias(
                "duration_minutes"
            ),
            dateid("lasteventtime").alias("dateid"),
            "statusmessage",
            F.expr("CAST(lasteventtime AS date) AS utc_date"),
            F.expr("trunc(CAST(lasteventtime AS date), 'month') AS utc_month"),
        )
    )


def _get_resource_readings(readings: DataFrame) -> DataFrame:
    """Return valid CPU and memory readings with a (value, time) ``reading`` struct and their UTC hour and date."""
    valid_readings = readings.filter(F.col("readingname").isin(*RESOURCES)).filter(
        r"readingtime IS NOT NULL AND deviceid <> 'no-serial' AND readingvalue RLIKE r'^[0-9]{1,5}(\.[0-9]{1,5})?\z'"
    )
    return valid_readings.withColumns(
        {
            "reading": F.expr(
                "struct(CAST(readingvalue AS decimal(10,5)) AS value, readingtime AS time)"
            ),
            "hour_start": hour_start("readingtime"),
            "utc_date": F.expr("CAST(readingtime AS date)"),
        }
    )


def aggregate_hourly_peaks(readings: DataFrame, *extra_keys: str) -> DataFrame:
    """Return the ``peak`` reading per resource, device and hour, breaking ties by latest timestamp."""
    hourly_groups = _get_resource_readings(readings).groupBy(
        *HOURLY_PEAKS.keys, "utc_date", *extra_keys
    )
    return hourly_groups.agg(F.max("reading").alias("peak"))


def compute_telemetry_peaks(readings: DataFrame, live_kiosks: DataFrame) -> DataFrame:
    """Return the raw ``cpu_peak`` and ``memory_peak`` per live kiosk and hour."""
    peak_exprs = [
        F.expr(f"max(reading) FILTER (WHERE readingname = '{name}') AS {name}_peak")
        for name in RESOURCES
    ]
    hourly_groups = _get_resource_readings(readings).groupBy(
        *DEVICE_KEY, dateid("readingtime").alias("dateid"), "utc_date"
    )
    return hourly_groups.agg(*peak_exprs).join(
        live_kiosks, list(DEVICE_KEY), "left_semi"
    )


def with_fractions(peaks: DataFrame) -> DataFrame:
    """Normalize raw peaks to fractions. Values above 1 are percentages; only 'ksk-' devices report true fractions."""
    columns = {}
    for name in RESOURCES:
        raw = f"{name}_peak.value"
        scaled = f"CASE WHEN {raw} > 1 THEN round({raw} * 0.01, 5) WHEN startswith(deviceid, 'ksk-') THEN {raw} END"
        columns[f"{name}value"] = F.expr(f"CAST({scaled} AS decimal(10,5))")
        columns[f"{name}timestamp"] = F.expr(f"{name}_peak.time")
    return peaks.withColumns(columns)


def load_telemetry(
    warehouse: Warehouse, readings: DataFrame, live_kiosks: DataFrame
) -> None:
    """Upsert hourly peaks. Late-arriving readings can raise a peak or fill a null, but never lower or clear one."""
    warehouse[TELEMETRY].upsert(
        compute_telemetry_peaks(readings, live_kiosks),
        MAX_PEAK_POLICY,
        derive=with_fractions,
    )


def read_hourly_peaks(warehouse: Warehouse) -> DataFrame:
    """Read the stored hourly peaks, flattened into value and time columns."""
    peaks = RUNNING_PEAKS.read(warehouse)
    return peaks.selectExpr(
        *HOURLY_PEAKS.keys, "peak.value AS peak_value", "peak.time AS peak_time"
    )


def get_reading_deliveries(feeds: Feeds) -> Deliveries:
    """Return device readings assigned to folders by arrival hour."""
    return Deliveries(
        with_arrival_folder(feeds.device_readings, "readings", F.col("inserttime"))
    )


def get_live_kiosks_from_feeds(feeds: Feeds) -> DataFrame:
    """Return the live kiosks according to the kiosk and organization feeds."""
    return get_live_kiosks(KIOSKS.current(feeds.kiosk_feed), locations(feeds.org_feed))


@job
def device_state(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    since: str | None = None,
) -> DataFrame:
    """Append new health reports as Up, Caution, Down or PartialUp states for uptime reporting.

    ``since`` (``yyyy/MM/dd/HH``) skips earlier hours when scanning for pending folders.
    """
    feeds = Feeds(spark, source_dir, since=since)
    warehouse = Warehouse(spark, warehouse_dir)

    def load_batch(readings: DataFrame) -> None:
        warehouse[DEVICE_STATES].insert_new(
            device_states(readings, get_live_kiosks_from_feeds(feeds))
        )
        advance_watermarks(warehouse, [DEVICE_STATES])

    FolderRegistry(warehouse, DEVICE_STATES.name).load_in_one_pass(
        load_batch, get_reading_deliveries(feeds)
    )
    return warehouse[DEVICE_STATES].read().drop(*DEVICE_STATES.key_dates, STORED_AT)


@job
def hourly_peaks(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Maintain raw hourly CPU and memory peaks for every device, including those still being installed."""
    warehouse = Warehouse(spark, warehouse_dir)
    RUNNING_PEAKS.merge(
        warehouse, aggregate_hourly_peaks(Feeds(spark, source_dir).device_readings)
    )
    return read_hourly_peaks(warehouse)


@job
def device_telemetry(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Upsert each live kiosk's hourly CPU and memory peaks as fractions, to detect overloaded hardware."""
    feeds = Feeds(spark, source_dir)
    warehouse = Warehouse(spark, warehouse_dir)
    load_telemetry(warehouse, feeds.device_readings, get_live_kiosks_from_feeds(feeds))
    return (
        warehouse[TELEMETRY]
        .read()
        .drop("utc_date", "cpu_peak", "memory_peak", STORED_AT)
    )
