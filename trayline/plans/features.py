"""Full and incremental refreshes of the date-partitioned feature tables."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trayline.features.modifiers import impression_rows, interaction_rows
from trayline.features.orders import transaction_rows, upsell_rows
from trayline.jobs import job
from trayline.operators.reshape import union_labelled
from trayline.session import map_concurrently
from trayline.sources.warehouse import TableSpec, Warehouse
from trayline.star import StarSchema

MODES = ("full", "incremental")


@dataclass(frozen=True)
class FeatureTable:
    """A stored feature table, partitioned by its ``date`` column."""

    name: str
    date: str
    build: Callable[[StarSchema], DataFrame]

    @property
    def spec(self) -> TableSpec:
        """The table's name and partitioning."""
        return TableSpec(self.name, partition_by=(self.date,))

    def refresh(self, star: StarSchema, mode: str, run: int) -> DataFrame:
        """Overwrite the table, or only the partitions from its latest stored date onward, and return all rows."""
        table = star.warehouse[self.spec]
        features = self.build(star).withColumn("written_in_run", F.lit(run))
        latest_date = (
            table.read().agg(F.max(self.date)).first()[0]
            if mode == "incremental" and table.exists
            else None
        )
        if latest_date is None:
            return table.replace(features)
        table.replace_where(F.col(self.date) >= latest_date, features)
        return table.read()


WEATHER = FeatureTable("hourly_weather", "weatherdate", lambda star: star.weather)
TRANSACTIONS = FeatureTable("transaction_features", "businessdate", transaction_rows)
ORDER_DETAILS = (
    FeatureTable("upsell_features", "businessdate", upsell_rows),
    FeatureTable("impression_features", "businessdate", impression_rows),
    FeatureTable("interaction_features", "businessdate", interaction_rows),
)


@job
def refresh_features(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str,
    mode: str = "incremental",
    run: int = 0,
    before: str | None = None,
) -> None:
    """Refresh the five feature tables in 'full' or 'incremental' mode, tagging written rows with the ``run`` number.

    An incremental refresh reprocesses the latest stored date, which may have been incomplete, and preserves
    earlier partitions as they were used for model training. A table with no dated rows is fully rebuilt.
    """
    if mode not in MODES:
        raise ValueError(f"The mode must be one of {MODES}, got {mode!r}")
    star = StarSchema(spark, source_dir, warehouse_dir, before)
    star.precompute("sites", "menu_items", "listings", "modifiers")
    star.weather = WEATHER.refresh(star, mode, run)
    TRANSACTIONS.refresh(star, mode, run)
    map_concurrently(spark, lambda table: table.refresh(star, mode, run), ORDER_DETAILS)


@job
def refresh_feature_tables(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    split_at: str = "2026/03/09/00",
) -> DataFrame:
    """Run a full refresh as of the hour ``split_at``, then an incremental one, and report which run wrote each date."""
    warehouse = Warehouse(spark, warehouse_dir)
    refresh_features(
        spark, source_dir, warehouse.folder, "full", run=1, before=split_at
    )
    refresh_features(spark, source_dir, warehouse.folder, "incremental", run=2)
    rows_by_table = {
        table.name: warehouse[table.spec]
        .read()
        .selectExpr(f"{table.date} AS feature_date", "written_in_run")
        for table in (WEATHER, TRANSACTIONS, *ORDER_DETAILS)
    }
    by_table_and_date = union_labelled(rows_by_table, "table_name").groupBy(
        "table_name", "feature_date"
    )
    return by_table_and_date.agg(
        F.count("*").alias("row_count"), F.max("written_in_run").alias("written_in_run")
    )
