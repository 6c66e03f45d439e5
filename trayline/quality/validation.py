"""Uniqueness and referential integrity checks.

Parquet enforces no constraints, so load and repair jobs validate their own output.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trayline.operators.skew import distinct_keys
from trayline.sources.bucketed import KEY_DIGEST, BucketedTable

_MAX_EXAMPLES = 5


class IntegrityError(RuntimeError):
    """Raised when stored data violates a warehouse integrity constraint."""


def find_duplicate_keys(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return duplicate keys with their ``row_count``. Nulls in key columns compare as equal."""
    return (
        rows.groupBy(*keys).agg(F.count("*").alias("row_count")).filter("row_count > 1")
    )


def find_duplicate_hashes(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return duplicate ``key_hash`` values. This catches every duplicate key while shuffling only hashes."""
    return find_duplicate_keys(
        rows.select(F.xxhash64(*keys).alias("key_hash")), ["key_hash"]
    ).select("key_hash")


def find_orphans(
    children: DataFrame, parents: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return child rows whose ``keys`` match no parent row. Null keys never match."""
    return children.join(distinct_keys(parents, keys), list(keys), "left_anti")


def _require_no_violations(violations: DataFrame, message: str) -> None:
    examples = violations.take(_MAX_EXAMPLES)
    if examples:
        raise IntegrityError(
            f"{message}, for example {[row.asDict() for row in examples]}"
        )


def require_unique(rows: DataFrame, keys: Sequence[str], name: str) -> None:
    """Raise :class:`IntegrityError` if there are duplicate keys."""
    if not find_duplicate_hashes(rows, keys).isEmpty():
        _require_no_violations(
            find_duplicate_keys(rows, keys), f"{name} has repeated keys"
        )


def require_unique_in_buckets(table: BucketedTable) -> None:
    """Raise :class:`IntegrityError` if a bucketed table has duplicate keys. Runs per bucket, without a shuffle."""
    with table.by_bucket() as rows:
        duplicates = find_duplicate_keys(rows, KEY_DIGEST).orderBy(F.desc("row_count"))
        _require_no_violations(duplicates, f"{table.spec.name} has repeated keys")


def require_parents(
    children: DataFrame, parents: DataFrame, keys: Sequence[str], name: str
) -> None:
    """Raise :class:`IntegrityError` if a child row has no matching parent row."""
    _require_no_violations(
        find_orphans(children.select(*keys).distinct(), parents, keys),
        f"{name} has rows without a parent",
    )
