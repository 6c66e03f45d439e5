"""Merge-on-read tables of min/max aggregates that receive frequent small updates.

An upsert rewrites every date partition it touches, which is too expensive for a few keys a minute. Updates are
appended as partial aggregates instead. Min and max are order-independent and idempotent, so the partial
aggregates can be merged at read time and periodically compacted into the base table.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trayline.operators.merge import MergePolicy, upsert
from trayline.operators.probing import BatchKeys
from trayline.sources.runs import STORED_AT
from trayline.sources.warehouse import TableSpec, Transform, Warehouse

BATCHES_PER_FOLD = 32

_AGGREGATES = {F.least: F.min, F.greatest: F.max}


def aggregate_by_policy(
    df: DataFrame, keys: Sequence[str], policy: MergePolicy
) -> DataFrame:
    """Aggregate to one row per key. Every rule in ``policy`` must be ``F.least`` or ``F.greatest``."""
    column_rules = {
        name: policy.rules.get(name, policy.default)
        for name in df.columns
        if name not in keys
    }
    return df.groupBy(*keys).agg(
        *(_AGGREGATES[rule](name).alias(name) for name, rule in column_rules.items())
    )


@dataclass(frozen=True)
class AccumulatingTable:
    """A base ``table`` whose partial aggregates are merged per key by ``policy``, then transformed by ``derive``."""

    table: TableSpec
    policy: MergePolicy
    derive: Transform = lambda rows: rows

    @property
    def parts(self) -> TableSpec:
        """The table spec for partial aggregates awaiting compaction."""
        return TableSpec(f"{self.table.name}_parts", stamped=self.table.stamped)

    def merge(self, warehouse: Warehouse, rows: DataFrame) -> None:
        """Upsert one row per key directly into the base table."""
        warehouse[self.table].upsert(rows, self.policy, self.derive)

    def add(self, warehouse: Warehouse, rows: DataFrame, batch_id: int) -> None:
        """Append a micro-batch's updates and compact periodically. The first batch creates the base table."""
        if not warehouse[self.table].exists:
            self.merge(
                warehouse, aggregate_by_policy(rows, self.table.keys, self.policy)
            )
            return
        warehouse[self.parts].append(rows.hint("rebalance"))
        if batch_id % BATCHES_PER_FOLD == 0:
            self.fold(warehouse)

    def fold(self, warehouse: Warehouse) -> None:
        """Compact partial aggregates into the base table. The merge is idempotent, so retrying is safe."""
        parts_table = warehouse[self.parts]
        if parts_table.exists and parts_table.read().inputFiles():
            self.merge(
                warehouse,
                aggregate_by_policy(parts_table.read(), self.table.keys, self.policy),
            )
            parts_table.replace(parts_table.read().limit(0))

    def read(self, warehouse: Warehouse) -> DataFrame:
        """Read the base table merged with its partial aggregates. Only rows with pending updates are shuffled."""
        # Open the partial aggregates first so that a compaction between the two reads cannot lose updates.
        updates = (
            warehouse[self.parts].read().drop(STORED_AT)
            if warehouse[self.parts].exists
            else None
        )
        base = warehouse[self.table].read().drop(STORED_AT)
        keys = self.table.keys
        if updates is None or not updates.inputFiles():
            return base
        changed_keys = BatchKeys(updates, keys, self.table.key_dates)
        merged = upsert(
            changed_keys.among(base),
            aggregate_by_policy(updates, keys, self.policy),
            keys,
            self.policy,
        )
        return changed_keys.outside(base).unionByName(self.derive(merged))
