"""Helpers for mitigating data skew in joins."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, DataType, StringType, StructType

BROADCAST_BYTES = 64 << 20
_SMALL_SCAN_BYTES = 32 << 20
_BYTES_WORTH_A_TASK = 256 << 10

# Fixed overhead per field and per hash table entry, excluding variable-length data.
_FIELD_BYTES, _ENTRY_BYTES = 8, 32


def _estimate_value_bytes(value: Column, data_type: DataType) -> Column:
    """Estimate the size in bytes of a value in Spark's row format."""
    if isinstance(data_type, StructType):
        content_bytes = sum(
            _estimate_value_bytes(value[field.name], field.dataType)
            for field in data_type
        )
    elif isinstance(data_type, ArrayType):
        content_bytes = F.aggregate(
            value,
            F.lit(0).cast("long"),
            lambda acc, x: acc + _estimate_value_bytes(x, data_type.elementType),
        )
    elif isinstance(data_type, (StringType, BinaryType)):
        content_bytes = F.octet_length(value)
    else:
        return F.lit(_FIELD_BYTES)
    return F.coalesce(content_bytes, F.lit(0)) + _FIELD_BYTES


def estimate_broadcast_bytes(rows: DataFrame) -> Column:
    """Return an aggregate expression that estimates the in-memory broadcast size of ``rows``."""
    row_bytes = sum(
        _estimate_value_bytes(F.col(field.name), field.dataType)
        for field in rows.schema
    )
    return F.coalesce(F.sum(row_bytes + _ENTRY_BYTES), F.lit(0))


def broadcast_if_few(rows: DataFrame, limit: int = BROADCAST_BYTES) -> DataFrame:
    """Add a broadcast hint to materialized ``rows`` if their estimated size is at most ``limit`` bytes."""
    return (
        F.broadcast(rows)
        if rows.agg(estimate_broadcast_bytes(rows)).first()[0] <= limit
        else rows
    )


def repartition_if_small(rows: DataFrame, key: str) -> DataFrame:
    """Repartition a small scan before expensive per-row work, since its few row groups would leave cores idle."""
    size_bytes = rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    num_partitions = min(
        size_bytes // _BYTES_WORTH_A_TASK,
        rows.sparkSession.sparkContext.defaultParallelism,
    )
    return (
        rows.repartition(num_partitions, key)
        if num_partitions > 1 and size_bytes <= _SMALL_SCAN_BYTES
        else rows
    )


def as_lookup(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Prepare ``rows`` for a join with a table that may be skewed on ``keys``, without changing the data.

    A lookup that is too large to broadcast needs a shuffle join, and adaptive query execution (AQE)
    splits a skewed partition only if both sides come directly from a shuffle. A lookup that was just
    grouped or deduplicated by the join key is not shuffled again, so a single task would process
    every row of the hot key. Wrapping the keys in a no-op expression hides their existing
    partitioning from the planner. This adds no cost when the lookup is broadcast.
    """
    return rows.withColumns({key: F.coalesce(key, key) for key in keys})


def distinct_keys(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the distinct ``keys`` of ``rows`` as a lookup suitable for skewed joins."""
    return as_lookup(rows.select(*keys).distinct(), keys)


def salted_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], rows_per_salt: int = 256
) -> DataFrame:
    """Perform a many-to-many inner join, salting each key in proportion to its row count.

    AQE detects skew from a join's input size, so it misses keys with few input rows but high fan-out.
    Each key gets one salt per ``rows_per_salt`` left rows, and its right rows are replicated for each
    salt. This distributes hot keys across partitions without replicating rows for the other keys.
    """
    salt_counts = as_lookup(
        left.groupBy(*keys).agg(F.ceil(F.count("*") / rows_per_salt).alias("_salts")),
        keys,
    )
    salted_left = left.join(salt_counts, list(keys)).withColumn(
        "_salt", F.pmod(F.xxhash64(*left.columns), "_salts")
    )
    replicated_right = right.join(salt_counts, list(keys)).withColumn(
        "_salt", F.expr("explode(sequence(0, _salts - 1))")
    )
    return (
        salted_left.drop("_salts")
        .join(replicated_right.drop("_salts"), [*keys, "_salt"])
        .drop("_salt")
    )
