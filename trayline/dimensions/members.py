"""Merge new and changed members into dimension tables."""

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trayline.operators.changes import merge_scd_type1
from trayline.operators.merge import (
    OVERWRITE,
    MergePolicy,
    latest_version_policy,
    unseen,
)
from trayline.operators.numbering import assign_keys, get_max_key, number_rows
from trayline.operators.ranking import latest_per_key
from trayline.operators.skew import as_lookup
from trayline.session import cached, materialize
from trayline.sources.bookkeeping import Deliveries, FolderRegistry
from trayline.sources.feeds import Feeds
from trayline.sources.warehouse import Table, TableSpec, Warehouse


@dataclass(frozen=True)
class FeedDimension:
    """An SCD Type 1 dimension loaded from a versioned feed.

    Each load is deduplicated by key, keeping the highest ``version``. A change in ``attributes``
    is an update; ``unstamped`` columns are overwritten without counting as one. ``surrogate``
    is the name of the optional surrogate key column.
    """

    table: TableSpec
    feed: str
    attributes: tuple[str, ...]
    version: tuple[str, ...]
    unstamped: tuple[str, ...] = ()
    surrogate: str | None = None
    prepare: Callable[[DataFrame], DataFrame] = lambda df: df

    @property
    def load_log(self) -> TableSpec:
        """Spec of the audit table holding inserted, updated and unchanged counts per load."""
        return TableSpec(f"{self.table.name}_loads", ("sysinserttime",))

    def _keyed(self, feed_df: DataFrame) -> DataFrame:
        return self.prepare(feed_df).filter(
            " AND ".join(f"{key} IS NOT NULL" for key in self.table.keys)
        )

    def current(self, feed_df: DataFrame) -> DataFrame:
        """Return the latest row for each key, keeping all feed columns."""
        keys = self.table.keys
        return as_lookup(
            latest_per_key(
                self._keyed(feed_df), keys, ("sysinserttime", *self.version)
            ),
            keys,
        )

    def merge(self, warehouse: Warehouse, feed_df: DataFrame) -> DataFrame:
        """Merge pending loads into the dimension table in chronological order and return its rows.

        All pending loads are applied in one pass and one write. Nothing is written if none are pending.
        """
        # Track each load in the folder registry, using its timestamp as the folder path.
        loads_df = feed_df.selectExpr("*", "string(sysinserttime) AS bronze_folderpath")
        FolderRegistry(warehouse, self.table.name).load_pending(
            partial(self._apply, warehouse), Deliveries(loads_df)
        )
        return warehouse[self.table].read().drop("load_version", "before_load")

    def _apply(self, warehouse: Warehouse, feed_df: DataFrame) -> None:
        """Merge the loads, logging counts first: once the dimension is written, a retry sees only part of an older load."""
        table = warehouse[self.table]
        keys = self.table.keys
        loads_df = latest_per_key(
            self._keyed(feed_df), (*keys, "sysinserttime"), self.version
        )
        metadata_exprs = (
            "sysinserttime AS loaded_at",
            f"struct({', '.join(self.version)}) AS load_version",
        )
        loads_df = loads_df.selectExpr(
            *keys, *self.attributes, *self.unstamped, *metadata_exprs
        )
        merged_df = materialize(
            merge_scd_type1(
                table.read() if table.exists else None, loads_df, keys, self.attributes
            )
        )
        changes_by_load = merged_df.select(F.inline("changes")).groupBy(
            F.col("loaded_at").alias("sysinserttime")
        )
        counts = (
            F.count_if(F.col("change") == change_type).alias(change_type)
            for change_type in ("inserted", "updated", "unchanged")
        )
        warehouse[self.load_log].upsert(
            changes_by_load.agg(*counts, F.count("*").alias("offered")),
            latest_version_policy("offered"),
        )
        members_df = merged_df.drop("changes")
        table.replace(
            assign_keys(members_df, ("inserted_at", *keys), self.surrogate)
            if self.surrogate
            else members_df
        )

    def refresh(self, warehouse: Warehouse, feeds: Feeds) -> DataFrame:
        """Run :meth:`merge` on the dimension's feed and return its keys, attributes and audit timestamps."""
        surrogate_cols = [self.surrogate] if self.surrogate else []
        output_cols = (
            *self.table.keys,
            *surrogate_cols,
            *self.attributes,
            "inserted_at",
            "updated_at",
        )
        return self.merge(warehouse, feeds.read(self.feed)).selectExpr(*output_cols)


def append_members(table: Table, found: DataFrame, surrogate: str) -> DataFrame:
    """Append new members from ``found`` with the next available surrogate keys and return the full dimension."""
    keys, max_key = table.spec.keys, 0
    if table.exists:
        found = unseen(found, table.read(), keys)
        max_key = get_max_key(table.read(), surrogate)
    table.append(number_rows(found, keys, surrogate, after=max_key))
    return table.read()


def upsert_members(
    table: Table, found: DataFrame, surrogate: str, policy: MergePolicy = OVERWRITE
) -> DataFrame:
    """Update existing members from ``found``, then insert new ones with :func:`append_members`."""
    if not table.exists:
        return append_members(table, found, surrogate)
    with cached(found):
        table.update(found, policy=policy)
        return append_members(table, found, surrogate)
