"""Training data exports in plain Parquet for consumers outside the warehouse.

Datasets are partitioned as ``training/<dataset>/organization=/location=/week=``. An export writes only
the partitions whose rows have changed, each to a new ``revision=`` subfolder, because existing files are
never deleted. The ``training_slices/<dataset>`` table tracks the current revision of each partition.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trayline.dimensions.organizations import build_tenant_filter
from trayline.features.customers import profile_rows
from trayline.features.menu import compute_item_shares
from trayline.features.modifiers import (
    compute_modifier_affinity,
    impression_rows,
    interaction_rows,
)
from trayline.features.orders import transaction_rows, upsell_rows
from trayline.functions.times import iso_week_label
from trayline.jobs import job
from trayline.matching.master_items import find_duplicate_listings
from trayline.operators.merge import semi_join, left_join
from trayline.operators.reshape import union_labelled
from trayline.operators.skew import broadcast_if_few
from trayline.reports.locations import location_profiles
from trayline.session import map_concurrently, materialize
from trayline.sources.slices import read_partitions, write_partitions
from trayline.sources.warehouse import TableSpec, Warehouse
from trayline.star import StarSchema

# Partition column -> source column. Source columns stay in the files so each partition can be read on its own.
_PARTITION_COLUMNS = {
    "organization": "organizationid",
    "location": "locationid",
    "week": "yyww",
}


@dataclass(frozen=True)
class Dataset:
    """A training dataset, partitioned by ISO week if a ``date`` column is given."""

    name: str
    build: Callable[[StarSchema], DataFrame]
    date: str | None = None
    per_location: bool = True

    @property
    def slices(self) -> TableSpec:
        """Spec of the table that tracks the ``digest`` and current ``revision`` of each non-empty partition."""
        return TableSpec(f"training_slices/{self.name}", tuple(_PARTITION_COLUMNS))

    def folder(self, warehouse: Warehouse) -> str:
        """Return the base path of the dataset's partitions."""
        return f"{warehouse.folder}/training/{self.name}"

    def _sliced(self, star: StarSchema) -> DataFrame:
        df = self.build(star).filter("organizationid IS NOT NULL")
        if not self.per_location:
            df = df.selectExpr("*", "string(NULL) AS locationid")
        if self.date:
            df = df.filter(f"{self.date} IS NOT NULL").withColumn(
                "yyww", iso_week_label(self.date)
            )
        else:
            df = df.selectExpr("*", "string(NULL) AS yyww")
        return df.withColumns(
            {
                name: F.col(source_column)
                for name, source_column in _PARTITION_COLUMNS.items()
            }
        )

    def _revised(
        self, warehouse: Warehouse, df: DataFrame, revision: Column
    ) -> DataFrame:
        """Return partition metadata for ``df``, assigning ``revision`` only to new or changed partitions."""
        digest = F.sum(
            F.xxhash64(F.to_json(F.struct("*"))).cast("decimal(20,0)")
        ).alias("digest")
        digests = df.groupBy(*_PARTITION_COLUMNS).agg(digest)
        stored_partitions = warehouse[self.slices].read_or(
            digests.withColumn("revision", revision)
        )
        partitions = left_join(digests, stored_partitions, digests.columns)
        return materialize(
            partitions.withColumn("revision", F.coalesce("revision", revision))
        )

    def _scope(self, tenant: str | None, week: str | None) -> Column:
        tenant_filter = build_tenant_filter(
            tenant, organization="organization", location="location"
        )
        return (
            tenant_filter & (F.col("week") == week)
            if self.date and week
            else tenant_filter
        )

    def read(
        self, warehouse: Warehouse, tenant: str | None, week: str | None
    ) -> DataFrame:
        """Read the current revision of each exported partition for a tenant and week."""
        join_keys = (*_PARTITION_COLUMNS, "revision")
        partition_filter = self._scope(tenant, week)
        inferred_df = warehouse.spark.read.parquet(self.folder(warehouse))
        schema = inferred_df.withColumns(
            {name: F.col(name).cast("string") for name in join_keys}
        ).schema
        df = (
            warehouse.spark.read.schema(schema)
            .parquet(self.folder(warehouse))
            .filter(partition_filter)
        )
        return semi_join(
            df,
            broadcast_if_few(warehouse[self.slices].read().filter(partition_filter)),
            join_keys,
        ).drop(*join_keys)

    def export(
        self,
        star: StarSchema,
        tenant: str | None,
        week: str | None,
        columns: Sequence[str] = ("*",),
    ) -> DataFrame:
        """Update the partitions for a tenant and week in a single write, then read back the given ``columns``."""
        partition_filter = self._scope(tenant, week)
        df = materialize(self._sliced(star).filter(partition_filter))
        base_path = self.folder(star.warehouse)
        revision = F.lit(f"{datetime.now(UTC):%Y%m%dT%H%M%S%fZ}")
        partitions = self._revised(star.warehouse, df, revision)
        df = df.withColumn("revision", revision)
        current_revisions = broadcast_if_few(partitions)
        join_keys = (*_PARTITION_COLUMNS, "revision")

        partition_enabled = {"location": self.per_location, "week": self.date}
        partition_columns = [
            name for name in join_keys if partition_enabled.get(name, True)
        ]
        write_partitions(
            semi_join(df, current_revisions, join_keys), base_path, partition_columns
        )
        star.warehouse[self.slices].replace_where(partition_filter, partitions)
        return read_partitions(
            partitions.select(partition_columns),
            base_path,
            df.drop(*partition_columns).select(*columns).schema,
        )


DATASETS = (
    Dataset("data", transaction_rows, "businessdate"),
    Dataset("upsell-analysis", upsell_rows, "businessdate"),
    Dataset("modifier-interactions", interaction_rows, "businessdate"),
    Dataset("modifier-impressions", impression_rows, "businessdate"),
    Dataset("weather", lambda star: star.weather, "weatherdate"),
    Dataset(
        "menu-entities",
        lambda star: compute_item_shares(star, star.lines),
        "week_start",
    ),
    Dataset(
        "item-modifiergroup-modifier-mapping",
        lambda star: compute_modifier_affinity(star.line_modifiers, star.sites),
        "week_start",
    ),
    Dataset("location", location_profiles),
    Dataset(
        "master-items",
        lambda star: find_duplicate_listings(star.listings, star.lines, star.sites),
    ),
    Dataset("frequentcustomers", profile_rows, per_location=False),
)


@job
def export_training_sets(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    tenant: str | None = None,
    week: str | None = None,
) -> DataFrame:
    """Export ten datasets for per-tenant model training and return a manifest of row counts read from the files.

    ``tenant`` (organisation or location) and ``week`` (``yyww``) filter the export; other partitions are unchanged.
    """
    star = StarSchema(spark, source_dir, Warehouse(spark, warehouse_dir).folder)
    star.precompute("sites", "menu_items", "listings", "categories", "modifiers")
    star.precompute("orders", "lines", "line_modifiers", "offers", "weather")
    keys = list(_PARTITION_COLUMNS.values())
    exported_dfs = map_concurrently(
        spark, lambda dataset: dataset.export(star, tenant, week, keys), DATASETS
    )
    exports_by_name = {dataset.name: df for dataset, df in zip(DATASETS, exported_dfs)}
    return (
        union_labelled(exports_by_name, "dataset")
        .groupBy("dataset", *keys)
        .agg(F.count("*").alias("row_count"))
    )


@job
def read_training_set(
    spark: SparkSession,
    warehouse_dir: str,
    dataset: str,
    tenant: str | None = None,
    week: str | None = None,
) -> DataFrame:
    """Read an exported dataset, optionally filtered by tenant or week, excluding superseded revisions."""
    return {ds.name: ds for ds in DATASETS}[dataset].read(
        Warehouse(spark, warehouse_dir), tenant, week
    )
