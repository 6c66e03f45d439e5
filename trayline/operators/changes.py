"""Change detection across successive loads of a feed."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trayline.operators.reshape import union_all


def merge_scd_type1(
    stored: DataFrame | None,
    loads: DataFrame,
    keys: Sequence[str],
    tracked_cols: Sequence[str],
) -> DataFrame:
    """Merge loads chronologically into an SCD type 1 dimension.

    ``loads`` has one row per key and ``loaded_at``, and ``stored`` is a previous result. Each key takes
    the values of its latest load and is never deleted. ``updated_at`` advances only when one of
    ``tracked_cols`` changes. Loads at or before a key's latest stored load are ignored, so replays are
    idempotent. ``changes`` lists the outcome of each applied load: 'inserted', 'updated' or 'unchanged'.

    A load can arrive in parts if its rows have a ``load_version``. A key's latest load is then rolled back
    to the state saved in ``before_load`` and reapplied from a row with an equal or higher version.
    The merge needs one shuffle for any number of loads, and each key's window holds one row per load.
    """
    null_timestamp = "CAST(NULL AS timestamp_ntz)"
    attribute_cols = [
        name for name in loads.columns if name not in (*keys, "loaded_at")
    ]
    incoming = loads.selectExpr(
        "*", f"{null_timestamp} AS inserted_at", f"{null_timestamp} AS updated_at"
    )
    state_sql = f"struct({', '.join(tracked_cols)})"
    incoming = incoming.selectExpr(
        "*", f"if(false, struct({state_sql} AS state, updated_at), NULL) AS before_load"
    )
    history = incoming if stored is None else union_all([incoming, stored])
    passthrough_cols = [
        name for name in history.columns if name not in incoming.columns
    ]

    key_window = Window.partitionBy(*keys)
    sort_key = F.struct("loaded_at", "_is_incoming")
    ordered_window = key_window.orderBy(sort_key)
    is_versioned = "load_version" in attribute_cols
    version = (
        F.struct("loaded_at", "load_version") if is_versioned else F.col("loaded_at")
    )
    stored_version = F.max(F.when(~F.col("_is_incoming"), version)).over(key_window)
    is_rolled_back = (
        F.lead("loaded_at").over(ordered_window).eqNullSafe(F.col("loaded_at"))
    )
    change_sql = """CASE WHEN NOT _is_incoming THEN NULL WHEN _previous IS NULL THEN 'inserted'
        WHEN _previous <=> _state THEN 'unchanged' ELSE 'updated' END"""
    updated_at = F.expr(
        "if(change = 'updated', loaded_at, if(_is_undone, before_load.updated_at, updated_at))"
    )
    previous_updated_at = F.max(updated_at).over(
        ordered_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    before_load = F.struct(
        F.col("_previous").alias("state"), previous_updated_at.alias("updated_at")
    )
    return (
        history.withColumn("_is_incoming", F.isnull("inserted_at"))
        .withColumn(
            "_is_stale",
            version < stored_version if is_versioned else version <= stored_version,
        )
        .filter("NOT _is_incoming OR _is_stale IS NOT TRUE")
        .withColumn("_is_undone", is_rolled_back)
        .withColumn("_state", F.expr(f"if(_is_undone, before_load.state, {state_sql})"))
        .withColumn("_previous", F.lag("_state").over(ordered_window))
        .selectExpr("*", f"{change_sql} AS change")
        .withColumn(
            "before_load",
            F.when(F.col("_is_incoming"), before_load).otherwise(F.col("before_load")),
        )
        .groupBy(*keys)
        .agg(
            F.max_by(F.struct(*attribute_cols, "before_load"), sort_key).alias("_last"),
            F.expr("min(coalesce(inserted_at, loaded_at)) AS inserted_at"),
            F.max(updated_at).alias("updated_at"),
            F.max("loaded_at").alias("loaded_at"),
            F.expr(
                "collect_list(if(change IS NULL, NULL, struct(loaded_at, change))) AS changes"
            ),
            *(F.expr(f"max({name}) AS {name}") for name in passthrough_cols),
        )
        .selectExpr(
            *keys,
            *passthrough_cols,
            "_last.*",
            "inserted_at",
            "updated_at",
            "loaded_at",
            "changes",
        )
    )


def build_change_log(
    snapshots: DataFrame,
    snapshot_times: DataFrame,
    scope_col: str,
    keys: Sequence[str],
    tracked_cols: Sequence[str],
) -> DataFrame:
    """Return updates and deletes between successive snapshots, with the full rows as ``old`` and ``new``.

    ``snapshot_times`` lists each snapshot's (``scope_col``, ``loaded_at``), including empty snapshots.
    ``snapshots`` has one row per scope, key and snapshot. An update is a change in any of ``tracked_cols``.
    """
    next_loaded_at = F.lead("loaded_at").over(
        Window.partitionBy(scope_col).orderBy("loaded_at")
    )
    intervals = snapshot_times.withColumn("changed_at", next_loaded_at).filter(
        "changed_at IS NOT NULL"
    )
    old = snapshots.selectExpr(scope_col, *keys, "loaded_at", "struct(*) AS old").join(
        intervals, [scope_col, "loaded_at"]
    )
    new = snapshots.selectExpr(
        scope_col, *keys, "loaded_at AS changed_at", "struct(*) AS new"
    )
    is_unchanged = " AND ".join(f"old.{name} <=> new.{name}" for name in tracked_cols)
    return (
        old.join(new, [scope_col, *keys, "changed_at"], "left")
        .filter(f"new IS NULL OR NOT ({is_unchanged})")
        .selectExpr(
            scope_col,
            *keys,
            "changed_at",
            "if(new IS NULL, 'DELETE', 'UPDATE') AS operation",
            "old",
            "new",
        )
    )
