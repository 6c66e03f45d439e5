"""Compare items that share a bucket without materializing candidate pairs.

Similar items share many buckets, so comparing bucket by bucket would shuffle each item and compare each
pair many times. Instead, each item is assigned to one *cell*, identified by the minimum id in its largest
bucket. It is compared with its own cell and, as a *guest* (a replica), with each heavier cell that has
an item in one of its buckets. Two items that share a bucket are therefore compared exactly once.

A cell and its guests are split into slices of bounded weight, and each task processes a *tile* of two slices.

``items`` has columns ``id``, ``weight`` and any others the comparison needs.
"""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trayline.operators.graph import connected_components
from trayline.operators.ranking import top_k_per_key
from trayline.operators.skew import as_lookup
from trayline.session import materialize

# Given a table and a count n, compares the first n rows with the rest, or with each other if no rows remain.
Comparison = Callable[[pa.Table, int], pa.Table]

EDGE_SCHEMA = "node long, other long"

_NUM_PIVOTS = 16


class UnionFind:
    """Track connected components within one tile, each identified by its minimum id."""

    def __init__(self, ids: np.ndarray):
        self.ids = ids
        self.roots = ids.copy()

    def join(self, row_indices: np.ndarray | list[int]) -> None:
        """Merge the components containing the given rows."""
        roots = self.roots[row_indices]
        if len(other_roots := roots[roots != roots.min()]):
            self.roots[np.isin(self.roots, other_roots)] = roots.min()

    def edges(self) -> pa.Table:
        """Return one edge (node, other) from each item to its root, preserving connectivity."""
        return pa.table({"node": self.ids, "other": self.roots})


def find_shared_buckets(postings: DataFrame) -> DataFrame:
    """Return ``postings`` (key, id) with a shared key, adding the bucket size ``crowd`` and minimum id ``leader``."""
    bucket_stats = postings.groupBy("key").agg(
        F.count("*").alias("crowd"), F.min("id").alias("leader")
    )
    return materialize(
        postings.join(as_lookup(bucket_stats.filter("crowd > 1"), ["key"]), "key")
    )


def assign_cells(buckets: DataFrame, items: DataFrame) -> DataFrame:
    """Return the ``cell`` and ``weight`` of each id in ``buckets``, with ``settled`` set to false."""
    cells = buckets.groupBy("id").agg(
        F.min(F.struct(-F.col("crowd"), "leader")).leader.alias("cell")
    )
    return materialize(
        cells.join(items.select("id", "weight"), "id").withColumn(
            "settled", F.lit(False)
        )
    )


def _slices(weight: Column, slice_weight: int) -> Column:
    """Return the number of slices needed for the total weight, capped at the number of items with positive weight."""
    return F.least(F.ceil(F.sum(weight) / slice_weight), F.count_if(weight > 0)).cast(
        "int"
    )


def _slice_id(num_slices_col: str) -> Column:
    return F.pmod(F.xxhash64("id"), num_slices_col).cast("int")


def _assign_to_large_cells(
    large_cells: DataFrame, buckets: DataFrame, cells: DataFrame, slice_weight: int
) -> DataFrame:
    """Assign each item to the heaviest large cell it shares a bucket with, adding that cell's number of ``slices``."""
    postings = buckets.select("key", "id")
    members = cells.join(as_lookup(large_cells, ["cell"]), "cell")
    heaviest = (
        postings.join(members, "id")
        .groupBy("key")
        .agg(F.max(F.struct("load", "cell")).alias("host"))
    )
    assigned = (
        postings.join(as_lookup(heaviest, ["key"]), "key")
        .groupBy("id")
        .agg(F.max("host").cell.alias("cell"))
    )
    assigned = materialize(assigned.join(cells.select("id", "weight"), "id"))
    slice_counts = assigned.groupBy("cell").agg(
        _slices(F.col("weight"), slice_weight).alias("slices")
    )
    return assigned.join(as_lookup(slice_counts, ["cell"]), "cell")


def resolve_large_cells(
    buckets: DataFrame,
    items: DataFrame,
    find_edges: Callable[[pa.Table], pa.Table],
    slice_weight: int,
) -> tuple[DataFrame, DataFrame]:
    """Assign cells and find the dominant components of large cells in linear time. Return the cells and edges found.

    Items that share a bucket with a large cell are split into slices. ``find_edges`` receives each slice plus a sample
    of those items, flagged ``is_pivot``, and returns an edge (node, other) from each item to its root. Items
    connected to the same pivot form a ``settled`` cell, whose members are not compared with each other again.
    """
    cells = assign_cells(buckets, items)
    large_cells = (
        cells.groupBy("cell")
        .agg(F.sum("weight").alias("load"))
        .filter(F.col("load") > slice_weight)
    )
    if large_cells.isEmpty():
        return cells, cells.selectExpr("id AS node", "cell AS other").limit(0)
    assigned = _assign_to_large_cells(large_cells, buckets, cells, slice_weight)
    pivots = top_k_per_key(
        assigned, ["cell"], [F.xxhash64("id"), "id"], _NUM_PIVOTS, "place"
    )
    memberships = assigned.select(
        "id", "cell", _slice_id("slices").alias("slice"), F.lit(False).alias("is_pivot")
    )
    memberships = memberships.union(
        pivots.selectExpr("id", "cell", "explode(sequence(0, slices - 1))", "true")
    )
    memberships = memberships.groupBy("id", "cell", "slice").agg(
        F.bool_or("is_pivot").alias("is_pivot")
    )

    def link_to_pivots(rows: pa.Table) -> pa.Table:
        edges = find_edges(rows)
        pivot_edges = edges.filter(
            pc.is_in(edges["node"], rows["id"].filter(rows["is_pivot"]))
        )
        min_pivots = (
            pivot_edges.group_by("other")
            .aggregate([("node", "min")])
            .rename_columns({"node_min": "pivot"})
        )
        return edges.join(min_pivots, "other")

    linked = (
        memberships.join(items, "id")
        .groupBy("cell", "slice")
        .applyInArrow(link_to_pivots, f"{EDGE_SCHEMA}, pivot long")
    )
    linked = materialize(linked)
    cells = cells.join(
        linked.groupBy(F.col("node").alias("id")).agg(F.min("pivot").alias("root")),
        "id",
        "left",
    )
    cells = cells.selectExpr(
        "id", "nvl(root, cell) AS cell", "weight", "isnotnull(root) AS settled"
    )
    return materialize(cells), linked.drop("pivot")


def _build_cell_memberships(buckets: DataFrame, cells: DataFrame) -> DataFrame:
    """Return rows (id, cell, settled, visiting) for each item's own cell and each cell it is replicated to."""
    cell_key = ["cell", "settled"]
    loads = as_lookup(
        cells.groupBy(*cell_key).agg(F.sum("weight").alias("load")), cell_key
    )
    item_cells = cells.join(loads, cell_key).select(
        "id", F.struct("load", *cell_key).alias("home")
    )
    postings = buckets.select("key", "id").join(item_cells, "id")
    bucket_cells = as_lookup(
        postings.selectExpr("key", "home AS host").distinct(), ["key"]
    )
    replicas = (
        postings.join(bucket_cells, "key")
        .filter("home < host")
        .select("id", "host.cell", "host.settled")
        .distinct()
    )
    return cells.select("id", *cell_key, F.lit(False).alias("visiting")).union(
        replicas.withColumn("visiting", F.lit(True))
    )


def compare_in_tiles(
    buckets: DataFrame,
    cells: DataFrame,
    items: DataFrame,
    compare: Comparison,
    schema: str,
    slice_weight: int,
) -> DataFrame:
    """Apply ``compare`` to every tile and return the materialized results."""
    memberships = materialize(
        _build_cell_memberships(buckets, cells).join(cells.select("id", "weight"), "id")
    )
    cell_key = ["cell", "settled"]
    slice_counts = memberships.groupBy(*cell_key).agg(
        _slices(F.expr("if(visiting, 0, weight)"), slice_weight).alias("own"),
        _slices(F.expr("if(visiting, weight, 0)"), slice_weight).alias("guests"),
    )
    # A cell's own slices are numbered first and paired with all slices. Guest slices are never paired with each other.
    slice_id = F.when(F.col("visiting"), F.col("own") + _slice_id("guests")).otherwise(
        _slice_id("own")
    )
    tile_rows = (
        memberships.join(as_lookup(slice_counts, cell_key), cell_key)
        .withColumn("slice", slice_id)
        .withColumn("first", F.expr("if(settled AND NOT visiting, own, 0)"))
        .withColumn("last", F.expr("if(visiting, own, own + guests) - 1"))
        .filter("first <= last")
        .select("id", *cell_key, "slice", "first", "last")
        .join(items, "id")
        .withColumn("partner", F.explode(F.sequence("first", "last")))
        .withColumns(
            {
                "lower": F.least("slice", "partner"),
                "upper": F.greatest("slice", "partner"),
            }
        )
    )

    def compare_tile(tile: pa.Table) -> pa.Table:
        num_lower_rows = pc.sum(pc.equal(tile["slice"], tile["lower"])).as_py()
        is_upper_empty = (
            num_lower_rows == len(tile) and tile["lower"][0] != tile["upper"][0]
        )
        return compare(
            tile.sort_by([("slice", "ascending"), ("id", "ascending")]),
            0 if is_upper_empty else num_lower_rows,
        )

    return materialize(
        tile_rows.groupBy(*cell_key, "lower", "upper").applyInArrow(
            compare_tile, schema
        )
    )


def with_components(members: DataFrame, edges: DataFrame) -> DataFrame:
    """Add ``component_id``, the minimum id in the connected component of each row's ``representative``."""
    components = connected_components(edges).withColumnRenamed("node", "representative")
    joined = members.join(components, "representative", "left")
    return joined.withColumn(
        "component_id", F.coalesce("component", "representative")
    ).drop("component")
