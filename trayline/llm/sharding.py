"""Balance shards by byte size without splitting groups, using Karmarkar-Karp differencing.

Groups are hashed into blocks, and each block is balanced in its own task. Each block's result is itself a
partial partition, and these are merged level by level until one remains. Groups too large to balance within
a block are assigned first, using the same algorithm. Each block then starts with a proportional share of
the imbalance left by those heavy groups.
"""

import heapq
from collections.abc import Sequence
from itertools import accumulate, groupby
from math import ceil
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trayline.jobs import job
from trayline.llm.corpus import read_corpus
from trayline.operators.numbering import number_rows
from trayline.session import materialize

# A group is heavy if fewer than this many groups of its size would fill one shard's share of a block.
_LIGHT_GROUPS_PER_SHARD = 8

# One subset of a partial partition: (total bytes, member indices). Empty subsets are omitted.
Side = tuple[int, list[int]]


def _merge_partitions(left: list[Side], right: list[Side], shards: int) -> list[Side]:
    """Merge two partial partitions, pairing the largest subsets of one with the smallest of the other."""
    overlap = max(len(left) + len(right) - shards, 0)
    left_split = len(left) - overlap
    right_split = len(right) - overlap
    subsets = left[:left_split] + right[:right_split]
    for (size, members), (other_size, other_members) in zip(
        left[left_split:], reversed(right[right_split:])
    ):
        shorter, longer = sorted((members, other_members), key=len)
        longer.extend(shorter)
        subsets.append((size + other_size, longer))
    return sorted(subsets, key=itemgetter(0), reverse=True)


def largest_differencing(
    sizes: Sequence[int], initial_loads: Sequence[int], keys: Sequence[int] = ()
) -> list[int]:
    """Return the shard index for each size, given shards that already hold ``initial_loads`` bytes.

    Each size starts as its own partial partition, except that consecutive sizes with equal ``keys`` form the subsets
    of one. The initial loads form another. The two with the largest spread are merged until one remains.
    """
    shards, num_items = len(initial_loads), len(sizes)

    def make_heap_entry(
        subsets: list[Side], partition_id: int
    ) -> tuple[int, int, list[Side]]:
        min_load = subsets[-1][0] if len(subsets) == shards else 0
        return min_load - subsets[0][0], partition_id, subsets

    # Member indices >= ``num_items`` represent the shards themselves, so each final subset has exactly one.
    initial_subsets = sorted(
        ((size, [num_items + shard]) for shard, size in enumerate(initial_loads)),
        reverse=True,
    )
    heap = [make_heap_entry(initial_subsets, num_items)]
    for partition_id, (_, members) in enumerate(
        groupby(range(num_items), (keys or range(num_items)).__getitem__)
    ):
        heap.append(
            make_heap_entry(
                sorted(((sizes[index], [index]) for index in members), reverse=True),
                partition_id,
            )
        )
    heapq.heapify(heap)
    while len(heap) > 1:
        _, partition_id, max_spread_subsets = heapq.heappop(heap)
        heapq.heapreplace(
            heap,
            make_heap_entry(
                _merge_partitions(max_spread_subsets, heap[0][2], shards), partition_id
            ),
        )
    shard_ids = np.empty(num_items + shards, int)
    for _, members in heap[0][2]:
        shard_ids[members] = max(members) - num_items
    return shard_ids[:num_items].tolist()


def _relative_excess_loads(loads: np.ndarray, remaining_bytes: int) -> np.ndarray:
    """Return each shard's load above the minimum per remaining byte, capped at the level those bytes can fill."""
    fill_level = (
        (np.cumsum(np.sort(loads)) + remaining_bytes) / np.arange(1, len(loads) + 1)
    ).min()
    return (np.minimum(loads, fill_level) - loads.min()) / max(remaining_bytes, 1)


def _totals_per_shard(assigned: DataFrame, column: str, shards: int) -> list[int]:
    totals = dict(assigned.groupBy("shard").sum(column).collect())
    return [totals.get(shard, 0) for shard in range(shards)]


def _assign_shards_by_block(
    subsets: DataFrame, num_blocks: int, excess_loads: np.ndarray, groups_per_block: int
) -> DataFrame:
    """Add ``shard`` to the ``subsets`` (key, size) of partial partitions."""

    def assign_block(block: pa.Table) -> pa.Table:
        block = block.sort_by([(name, "ascending") for name in block.column_names])
        sizes = block["size"].to_pylist()
        initial_loads = np.rint(excess_loads * sum(sizes)).astype(int).tolist()
        shard_ids = largest_differencing(sizes, initial_loads, block["key"].to_pylist())
        return block.append_column("shard", pa.array(shard_ids, pa.int32()))

    block_id = F.pmod("key", F.lit(num_blocks))
    assigned = materialize(
        subsets.groupBy(block_id).applyInArrow(
            assign_block, f"{subsets.schema.toNullable().toDDL()}, shard int"
        )
    )
    if num_blocks == 1:
        return assigned
    assigned = assigned.withColumn(
        "place", F.struct(block_id.alias("block"), "shard")
    ).drop("shard")
    totals = assigned.groupBy("place").agg(F.sum("size").alias("size"))
    totals = totals.selectExpr("place.block AS key", "place.shard AS side", "size")
    shard_mapping = _assign_shards_by_block(
        totals,
        ceil(num_blocks * len(excess_loads) / groups_per_block),
        excess_loads,
        groups_per_block,
    )
    shard_mapping = shard_mapping.selectExpr(
        "struct(key AS block, side AS shard) AS place", "shard"
    )
    return assigned.join(shard_mapping, "place").drop("place")


def _assign_groups_to_shards(
    groups: DataFrame, shards: int, groups_per_block: int
) -> DataFrame:
    """Add ``shard`` to materialized groups (key, size, members)."""
    num_groups, total_size = groups.agg(F.count("*"), F.sum("size")).first()
    num_blocks = max(ceil(num_groups / groups_per_block), 1)
    heavy_groups = groups.limit(0).withColumn("shard", F.lit(0))
    excess_loads = np.zeros(shards)
    if num_blocks > 1:
        is_heavy = F.col("size") > total_size / (
            num_blocks * shards * _LIGHT_GROUPS_PER_SHARD
        )
        heavy_groups = _assign_groups_to_shards(
            groups.filter(is_heavy), shards, groups_per_block
        )
        groups = groups.filter(~is_heavy)
        loads = _totals_per_shard(heavy_groups, "size", shards)
        excess_loads = _relative_excess_loads(np.array(loads), total_size - sum(loads))
    return _assign_shards_by_block(
        groups, num_blocks, excess_loads, groups_per_block
    ).unionByName(heavy_groups)


def assign_shards(
    rows: DataFrame,
    shards: int,
    size: Column,
    group: Column,
    order: Column,
    groups_per_shard: int = 512,
) -> DataFrame:
    """Add each row's ``shard`` and ``slot``, a contiguous zero-based index within the shard, sorted by ``order``.

    Rows with equal ``group``, including null, share a shard. A group larger than an even share
    gets its own shard, and the rest are balanced. Each task holds about ``groups_per_shard``
    group totals per shard. A null size counts as 0. Duplicate rows and ties in ``order`` get distinct
    slots. Empty input gives empty output, and existing ``shard`` and ``slot`` columns are overwritten.
    """
    if shards < 1 or groups_per_shard < 4 * _LIGHT_GROUPS_PER_SHARD:
        raise ValueError(
            f"Sharding needs a shard and {4 * _LIGHT_GROUPS_PER_SHARD} groups per shard in a block."
        )
    keyed = rows.select(
        F.struct("*").alias("row"),
        F.xxhash64(group).alias("key"),
        F.coalesce(size.cast("long"), F.lit(0)).alias("size"),
        order.alias("position"),
    )
    groups = materialize(
        keyed.groupBy("key").agg(
            F.sum("size").alias("size"), F.count("*").alias("members")
        )
    )
    assigned_groups = _assign_groups_to_shards(
        groups, shards, shards * groups_per_shard
    )
    sharded = keyed.join(assigned_groups.select("key", "shard"), "key").select(
        "row", "shard", "position", "key"
    )
    numbered = number_rows(sharded, ["shard", "position", "key"], "number")
    shard_offsets = F.lit(
        list(
            accumulate(_totals_per_shard(assigned_groups, "members", shards), initial=1)
        )
    )
    slot = F.col("number") - F.get(shard_offsets, "shard")
    result = F.col("row").withField("shard", F.col("shard")).withField("slot", slot)
    return numbered.select(result.alias("row")).select("row.*")


def _content() -> Column:
    return F.coalesce("text", F.lit("")).cast("binary")


def _stored_size() -> Column:
    """Return the text's UTF-8 byte length, plus one for the trailing separator."""
    return F.length(_content()).cast("long") + 1


def write_shards(docs: DataFrame, output_dir: str, shards: int) -> None:
    """Write whole ``docs`` (doc_id, text) to a new ``output_dir``, partitioned by shard. Identical texts share a shard."""
    sharded = assign_shards(
        docs, shards, _stored_size(), F.xxhash64(_content()), F.col("doc_id")
    )
    sharded.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        output_dir
    )


@job
def shard_documents(spark: SparkSession, source_dir: str, shards: int = 8) -> DataFrame:
    """Return each document's shard, slot, size and checksum, balancing by bytes and co-locating identical texts.

    Null text is treated as empty. Balancing by bytes gives no guarantee about assignments when a shard is added, so
    ``grown_shard`` is null.
    """
    doc_stats = read_corpus(spark, source_dir).select(
        "doc_id",
        _stored_size().alias("size"),
        F.crc32(_content()).alias("text_crc32"),
        F.xxhash64(_content()).alias("text_hash"),
    )
    sharded = assign_shards(
        materialize(doc_stats),
        shards,
        F.col("size"),
        F.col("text_hash"),
        F.col("doc_id"),
    )
    return sharded.selectExpr(
        "doc_id",
        "size",
        "text_crc32",
        "'bytes' AS law",
        "shard",
        "slot",
        "CAST(NULL AS int) AS grown_shard",
    )
