"""Readers for the source feeds."""

from collections import Counter
from dataclasses import dataclass, replace
from datetime import datetime
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from trayline.session import apply_session_defaults
from trayline.sources.bookkeeping import Deliveries, FolderRegistry
from trayline.sources.files import FileStore
from trayline.sources.schemas import FEED_SCHEMAS
from trayline.sources.warehouse import Warehouse

HOUR_FORMAT = "%Y/%m/%d/%H"

# Feeds that can be ingested from raw files, and the registry names of their raw and compacted ingest loads.
_RAW_FOLDERS = {"order_docs": "orders/raw", "device_events": "events/raw"}
_INGEST_LOADS = {
    "order_docs": ("order_files", "landed_orders"),
    "device_events": ("event_files", "landed_events"),
}

# Each feed's arrival-time column and a SQL template for its value at a given hour. Other feeds are always read in full.
_ARRIVAL_FORMATS = {
    "order_docs": ("bronze_folderpath", "'orders/raw/{:%Y/%m/%d/%H}'"),
    "device_events": ("bronze_folderpath", "'events/raw/{:%Y/%m/%d/%H}'"),
    "device_readings": ("inserttime", "TIMESTAMP_NTZ '{:%Y-%m-%d %H:00:00}'"),
    "survey_responses": (
        "syscosmosts",
        "unix_seconds(TIMESTAMP_LTZ '{:%Y-%m-%d %H:00:00}Z')",
    ),
    "weather_days": ("apicalldate", "DATE '{:%Y-%m-%d}'"),
}


def extract_folder_hour(folder: str) -> str:
    """Extract the ``yyyy/MM/dd/HH`` suffix from an hourly folder path."""
    return folder.rpartition("/raw/")[2]


@dataclass
class Feeds:
    """Reader for the feeds in ``folder``, optionally filtered by arrival hour (``yyyy/MM/dd/HH``).

    ``since`` is inclusive and ``before`` is exclusive. Each feed is read from ``<name>.parquet``, falling
    back to the table of the same name, which is how file ingestion passes documents to downstream loads.
    If ``intake`` is set, orders and events are read from that warehouse instead.
    """

    spark: SparkSession
    folder: str
    before: str | None = None
    since: str | None = None
    intake: Warehouse | None = None

    def __post_init__(self) -> None:
        self._files = FileStore(apply_session_defaults(self.spark), self.folder)

    def read(self, name: str) -> DataFrame:
        """Read the feed ``name``. Rows with a null arrival time are treated as the most recent."""
        df = self._whole(name)
        if name not in _ARRIVAL_FORMATS:
            return df
        arrival_column, sql_template = _ARRIVAL_FORMATS[name]
        if self.before:
            df = df.filter(
                f"{arrival_column} < {sql_template.format(datetime.strptime(self.before, HOUR_FORMAT))}"
            )
        if self.since:
            lower_bound = sql_template.format(
                datetime.strptime(self.since, HOUR_FORMAT)
            )
            df = df.filter(
                f"{arrival_column} >= {lower_bound} OR {arrival_column} IS NULL"
            )
        return df

    def _intake_of(self, name: str) -> Warehouse | None:
        if self.intake and name in _INGEST_LOADS:
            return self.intake
        is_table = not self._files.exists(f"{name}.parquet") and self._files.exists(
            name
        )
        return Warehouse(self.spark, self.folder) if is_table else None

    def _whole(self, name: str) -> DataFrame:
        source_warehouse = self._intake_of(name)
        if not source_warehouse:
            return self.spark.read.schema(FEED_SCHEMAS[name]).parquet(
                f"{self.folder}/{name}.parquet"
            )
        df = source_warehouse.find(name).read()
        if name in _INGEST_LOADS:
            # Derive the folder path from the partition column so that filters on it get partition pruning.
            hour_path = F.regexp_replace(
                F.col("folder_hour").cast("string"),
                "(.{4})(..)(..)(..)",
                "/$1/$2/$3/$4",
            )
            df = df.withColumn(
                "bronze_folderpath", F.concat(F.lit(_RAW_FOLDERS[name]), hour_path)
            )
        return df.to(StructType.fromDDL(FEED_SCHEMAS[name]))

    def deliveries(self, name: str) -> Deliveries:
        """Return the order or event feed, along with any hourly folders registered during ingestion.

        The registries are read before the data, so a concurrent ingest can only add rows beyond what they report.
        """
        source_warehouse = self._intake_of(name)
        if not source_warehouse:
            return Deliveries(self.read(name))
        file_counts = Counter()
        for load in _INGEST_LOADS[name]:
            for folder, entry in FolderRegistry(source_warehouse, load).entries.items():
                if (self.since or "") <= extract_folder_hour(folder) and not (
                    self.before and self.before <= extract_folder_hour(folder)
                ):
                    file_counts[folder] += entry.files_read
        return Deliveries(self.read(name), +file_counts)

    def arrived_since(self, hour: str | None) -> "Feeds":
        """Return the feeds filtered to arrivals from ``hour`` onward. Use for incremental reads, never for lookups."""
        return replace(self, since=hour)

    @cached_property
    def order_docs(self) -> DataFrame:
        """One row per delivery of an order or refund document."""
        return self.read("order_docs")

    @cached_property
    def device_events(self) -> DataFrame:
        """One row per delivery of a device event."""
        return self.read("device_events")

    @cached_property
    def device_readings(self) -> DataFrame:
        """Health reports and resource readings."""
        return self.read("device_readings")

    @cached_property
    def org_feed(self) -> DataFrame:
        """Change history of organisations and locations."""
        return self.read("org_feed")

    @cached_property
    def kiosk_feed(self) -> DataFrame:
        """Change history of kiosk registrations."""
        return self.read("kiosk_feed")

    @cached_property
    def config_feed(self) -> DataFrame:
        """Change history of JSON settings documents."""
        return self.read("config_feed")

    @cached_property
    def menu_feed(self) -> DataFrame:
        """Change history of menu items by category and location."""
        return self.read("menu_feed")

    @cached_property
    def modifier_feed(self) -> DataFrame:
        """Change history of modifiers by group."""
        return self.read("modifier_feed")

    @cached_property
    def customer_feed(self) -> DataFrame:
        """Change history of loyalty accounts."""
        return self.read("customer_feed")

    @cached_property
    def survey_responses(self) -> DataFrame:
        """Guest survey responses."""
        return self.read("survey_responses")

    @cached_property
    def weather_days(self) -> DataFrame:
        """One weather document per location and day."""
        return self.read("weather_days")

    @cached_property
    def holidays(self) -> DataFrame:
        """Location-specific and global holidays."""
        return self.read("holidays")
