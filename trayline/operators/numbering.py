"""Consecutive row numbering without shuffling all rows to a single partition."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trayline.session import materialize

# monotonically_increasing_id stores the row position in this many low bits and the partition ID in the high bits.
_POSITION_BITS = 33


def number_rows(
    rows: DataFrame, order: Sequence[str], name: str, after: int = 0
) -> DataFrame:
    """Number the rows ``after + 1``, ``after + 2``, ... in ascending ``order``, which must be unique.

    Rows are range-partitioned and numbered within each partition; only the partition sizes are
    collected to the driver. The partitions are materialized first, because range boundaries are
    sampled and could change on a stage retry.
    """
    partitioned = rows.repartitionByRange(*order).sortWithinPartitions(*order)
    indexed = materialize(
        partitioned.withColumn("_slot", F.monotonically_increasing_id())
    )
    partition_id = F.shiftright("_slot", _POSITION_BITS).cast("int")
    sizes = dict(indexed.groupBy(partition_id).count().collect())
    offsets = accumulate(
        (sizes.get(index, 0) for index in range(max(sizes, default=0))),
        initial=after + 1,
    )
    position = F.col("_slot").bitwiseAND((1 << _POSITION_BITS) - 1)
    return indexed.withColumn(
        name, F.get(F.lit(list(offsets)), partition_id) + position
    ).drop("_slot")


def get_max_key(rows: DataFrame, name: str) -> int:
    """Return the maximum key in column ``name``, or 0 if none has been assigned."""
    return rows.agg(F.max(name)).first()[0] or 0


def assign_keys(rows: DataFrame, order: Sequence[str], name: str) -> DataFrame:
    """Assign the next surrogate keys to rows without one in column ``name``, preserving existing keys."""
    if name not in rows.columns:
        return number_rows(rows, order, name)
    new_rows = number_rows(
        rows.filter(f"{name} IS NULL"), order, name, get_max_key(rows, name)
    )
    return rows.filter(f"{name} IS NOT NULL").unionByName(new_rows)
