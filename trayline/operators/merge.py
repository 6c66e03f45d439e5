"""Keyed merges as pure functions from (target, source) to the new target.

All key comparisons are null-safe, so replaying a batch never duplicates a row.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MergeRule = Callable[[Column, Column], Column]

_INCOMING_PREFIX = "_incoming_"


def overwrite(stored: Column, incoming: Column) -> Column:
    """Use the incoming value, even if it is null."""
    return incoming


def keep(stored: Column, incoming: Column) -> Column:
    """Keep the stored value."""
    return stored


def fill(stored: Column, incoming: Column) -> Column:
    """Use the incoming value only if the stored value is null."""
    return F.coalesce(stored, incoming)


def patch(stored: Column, incoming: Column) -> Column:
    """Use the incoming value unless it is null."""
    return F.coalesce(incoming, stored)


@dataclass(frozen=True)
class MergePolicy:
    """Rules for merging an incoming row into the stored row with the same key.

    ``rules`` overrides ``default`` per column; ``F.least`` and ``F.greatest`` are also valid rules.
    Stored rows that match the SQL predicate ``frozen`` are not updated.
    """

    default: MergeRule = overwrite
    rules: Mapping[str, MergeRule] = field(default_factory=dict)
    frozen: str = "false"


OVERWRITE = MergePolicy()


def latest_version_policy(version_col: str) -> MergePolicy:
    """Return a policy that overwrites a stored row unless its ``version_col`` is greater than the incoming one."""
    return MergePolicy(frozen=f"{version_col} > {_INCOMING_PREFIX}{version_col}")


def _null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    renamed = right.toDF(*(_INCOMING_PREFIX + name for name in right.columns))
    return left.join(
        renamed,
        F.expr(" AND ".join(f"{key} <=> {_INCOMING_PREFIX}{key}" for key in keys)),
        how,
    )


def semi_join(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows of ``left`` whose key exists in ``right``."""
    return _null_safe_join(left, right.selectExpr(*keys), keys, "left_semi")


def unseen(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows of ``left`` whose key does not exist in ``right`` (anti join)."""
    return _null_safe_join(left, right.selectExpr(*keys), keys, "left_anti")


def left_join(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Left join on ``keys``, adding the non-key columns of ``right``."""
    right_cols = [
        f"{_INCOMING_PREFIX}{name} AS {name}"
        for name in right.columns
        if name not in keys
    ]
    return _null_safe_join(left, right, keys, "left").selectExpr(
        *left.columns, *right_cols
    )


def upsert(
    target: DataFrame,
    source: DataFrame,
    keys: Sequence[str],
    policy: MergePolicy = OVERWRITE,
) -> DataFrame:
    """Insert new keys and update matched rows according to ``policy``. ``source`` must have one row per key.

    Only columns present in ``source`` are merged, and any missing from ``target`` are added.
    """
    evolved = _add_missing_columns(target, source)
    merged = _join_with_markers(evolved, source, keys, "full").withColumns(
        _merged_columns(source, keys, policy)
    )
    return merged.selectExpr(*evolved.columns)


def update(
    target: DataFrame,
    source: DataFrame,
    keys: Sequence[str],
    policy: MergePolicy = OVERWRITE,
) -> DataFrame:
    """Update matched rows like :func:`upsert`, but ignore new keys. Multiple target rows may share a key."""
    evolved = _add_missing_columns(target, source)
    merged = _join_with_markers(evolved, source, keys, "left").withColumns(
        _merged_columns(source, keys, policy)
    )
    return merged.selectExpr(*evolved.columns)


def find_rows_to_update(
    target: DataFrame,
    source: DataFrame,
    keys: Sequence[str],
    policy: MergePolicy = OVERWRITE,
) -> DataFrame:
    """Return the target rows that :func:`update` would change."""
    merged = F.struct(
        *(
            value.alias(name)
            for name, value in _merged_columns(source, keys, policy).items()
        )
    )
    joined = _join_with_markers(
        _add_missing_columns(target, source), source, keys, "inner"
    )
    return joined.filter(merged != F.struct(*source.columns)).selectExpr(
        *target.columns
    )


def _add_missing_columns(target: DataFrame, source: DataFrame) -> DataFrame:
    return target.unionByName(source.limit(0), allowMissingColumns=True)


def _join_with_markers(
    target: DataFrame, source: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Join with a marker column on each side, since nullable keys cannot show whether a side is present."""
    return _null_safe_join(
        target.selectExpr("*", "true AS _row"),
        source.selectExpr("*", "true AS _row"),
        keys,
        how,
    )


def _merged_columns(
    source: DataFrame, keys: Sequence[str], policy: MergePolicy
) -> dict[str, Column]:
    """Build the merge expression for each source column, to apply to the output of :func:`_join_with_markers`."""
    is_new = F.expr("_row IS NULL")
    is_updatable = F.expr(f"{_INCOMING_PREFIX}_row AND ({policy.frozen}) IS NOT TRUE")
    merge_exprs = {}
    for name in source.columns:
        stored = F.expr(name)
        incoming = F.expr(_INCOMING_PREFIX + name)
        rule = keep if name in keys else policy.rules.get(name, policy.default)
        merge_exprs[name] = (
            F.when(is_new, incoming)
            .when(is_updatable, rule(stored, incoming))
            .otherwise(stored)
        )
    return merge_exprs
