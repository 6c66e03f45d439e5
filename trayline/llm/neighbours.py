"""Exact nearest-neighbour search by inner product, using a block matrix join on int8-quantised vectors.

Queries and candidates are hash-partitioned into blocks, and each task processes one block of each. Multiplying
two quantised tiles estimates every score within a guaranteed error bound. Pairs whose upper bound cannot reach
a query's top k are pruned, the rest are rescored in double precision, and a per-query heap merges the results
across tiles. Pruning never drops a true neighbour, so the result matches a brute-force search.
"""

import heapq
from math import ceil
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trayline.jobs import job
from trayline.llm.corpus import read_corpus
from trayline.llm.vectors import to_matrix, is_finite_nonzero, deduplicate_embeddings
from trayline.operators.ranking import top_k_per_key
from trayline.session import materialize_all

_TILE_QUERIES, _TILE_CANDIDATES = 256, 4096
_RESCORED_VALUES = 1 << 20
# Above this many block pairs, each task processes several sequentially.
_MAX_TASKS = 200_000
# Up to this many dimensions, int8 dot products are exactly representable in float32.
_MAX_EXACT_FLOAT32_DIMS = 2**24 // 127**2
_NEIGHBOURS_SCHEMA = pa.schema(
    {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()}
)


class QuantisedTile(NamedTuple):
    """Vectors and their int8 codes. Each vector is ``scale * code`` plus a residual with norm at most ``error``."""

    ids: np.ndarray
    vectors: np.ndarray
    codes: np.ndarray
    scales: np.ndarray
    norms: np.ndarray
    errors: np.ndarray


def quantise(ids: np.ndarray, vectors: np.ndarray) -> QuantisedTile:
    """Quantise to int8 with a per-vector scale. The error bounds include a margin for float64 rounding."""
    scales = np.abs(vectors).max(axis=1) / 127
    scaled = vectors / scales[:, None]
    codes = np.rint(scaled).astype(np.int8)
    norms, errors = (
        scales * np.linalg.norm(matrix, axis=1) for matrix in (scaled, scaled - codes)
    )
    return QuantisedTile(ids, vectors, codes, scales, norms, errors + 1e-9 * norms)


def score_bounds(
    queries: QuantisedTile, candidates: QuantisedTile
) -> tuple[np.ndarray, np.ndarray]:
    """Return lower and upper bounds on every inner product by applying Cauchy-Schwarz to both residuals."""
    # NumPy has no fast integer matmul, so cast the codes to a float type that keeps the result exact.
    dtype = (
        np.float32 if queries.codes.shape[1] <= _MAX_EXACT_FLOAT32_DIMS else np.float64
    )
    products = queries.codes.astype(dtype) @ candidates.codes.astype(dtype).T
    estimates = products * queries.scales[:, None] * candidates.scales
    margins = np.stack([queries.errors, queries.norms + queries.errors], axis=1) @ [
        candidates.norms,
        candidates.errors,
    ]
    return estimates - margins, estimates + margins


def _build_tiles(table: pa.Table, tile_size: int) -> list[QuantisedTile]:
    chunks = (
        table.slice(start, tile_size) for start in range(0, len(table), tile_size)
    )
    return [
        quantise(chunk["vec_id"].to_numpy(), to_matrix(chunk["embedding"]))
        for chunk in chunks
    ]


def _prune_candidates(
    queries: QuantisedTile, candidates: QuantisedTile, thresholds: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the (row, column) pairs whose upper bound can reach both the query's threshold and the tile's top ``k``."""
    lower, upper = score_bounds(queries, candidates)
    is_self = queries.ids[:, None] == candidates.ids
    lower[is_self] = -np.inf
    if len(candidates.ids) >= k:
        thresholds = np.maximum(thresholds, np.partition(lower, -k, axis=1)[:, -k])
    return np.nonzero((upper >= thresholds[:, None]) & ~is_self)


def _search(
    queries: QuantisedTile, candidate_tiles: list[QuantisedTile], k: int
) -> list[dict]:
    """Return the top ``k`` per query. Each min-heap holds (score, -id), so the worst match is evicted first."""
    heaps: list[list[tuple[float, int]]] = [[] for _ in queries.ids]
    batch_size = max(_RESCORED_VALUES // queries.vectors.shape[1], 1)
    for candidates in candidate_tiles:
        thresholds = np.array(
            [heap[0][0] if len(heap) == k else -np.inf for heap in heaps]
        )
        all_rows, all_columns = _prune_candidates(queries, candidates, thresholds, k)
        for start in range(0, len(all_rows), batch_size):
            rows = all_rows[start : start + batch_size]
            columns = all_columns[start : start + batch_size]
            # Sum left to right so that identical vectors get identical scores regardless of position.
            scores = (queries.vectors[rows] * candidates.vectors[columns]).cumsum(
                axis=1
            )[:, -1]
            ids = candidates.ids[columns]
            top_k = np.lexsort((ids, -scores, rows))[
                np.arange(len(rows)) - rows.searchsorted(rows) < k
            ]
            for row, score, vec_id in zip(
                rows[top_k].tolist(), scores[top_k].tolist(), ids[top_k].tolist()
            ):
                (heapq.heappushpop if len(heaps[row]) == k else heapq.heappush)(
                    heaps[row], (score, -vec_id)
                )
    results = zip(queries.ids.tolist(), heaps)
    return [
        {"query_id": query, "vec_id": -neg_id, "score": score}
        for query, heap in results
        for score, neg_id in heap
    ]


def _replicate_to_blocks(
    df: DataFrame, is_query: bool, num_blocks: int, num_other_blocks: int
) -> DataFrame:
    """Hash each row to a block on its own side of the join and replicate it for every block on the other side."""
    hash_expr = f"int(pmod(xxhash64(vec_id), {num_blocks}))"
    explode_expr = f"explode(sequence(0, {num_other_blocks - 1}))"
    query_block, candidate_block = (
        (hash_expr, explode_expr) if is_query else (explode_expr, hash_expr)
    )
    return df.selectExpr(
        "*",
        f"{is_query} AS is_query",
        f"{query_block} AS row",
        f"{candidate_block} AS column",
    )


def nearest_neighbours(
    queries: DataFrame, candidates: DataFrame, k: int, block_values: int = 4_000_000
) -> DataFrame:
    """Return (query_id, rank, vec_id, score) for each query's top ``k`` candidates by inner product.

    Both inputs need ``vec_id`` and ``embedding``; other columns are ignored. A query never matches its own
    id or vectors of a different dimension, and gets all remaining candidates if there are fewer than ``k``.
    Ties go to the smaller id. Rows with a null id or a null, zero or non-finite vector are dropped.
    Duplicate ids keep the vector that sorts last. Each block holds about ``block_values`` values.
    """
    sides = materialize_all(
        *(
            deduplicate_embeddings(side).filter(is_finite_nonzero("embedding"))
            for side in (queries, candidates)
        )
    )
    (_, query_values), (candidate_rows, candidate_values) = (
        side.selectExpr("count(*)", f"nvl(sum(size(embedding) + {k}), 1)").first()
        for side in sides
    )
    query_blocks = ceil(query_values / block_values)
    parallel_blocks = ceil(
        candidates.sparkSession.sparkContext.defaultParallelism / query_blocks
    )
    candidate_blocks = max(
        ceil(candidate_values / block_values),
        min(parallel_blocks, candidate_rows // _TILE_QUERIES),
    )

    def search_block(block: pa.Table) -> pa.Table:
        candidate_tiles = _build_tiles(
            block.filter(~pc.field("is_query")), _TILE_CANDIDATES
        )
        query_tiles = _build_tiles(block.filter(pc.field("is_query")), _TILE_QUERIES)
        batches = (
            pa.RecordBatch.from_pylist(
                _search(tile, candidate_tiles, k), _NEIGHBOURS_SCHEMA
            )
            for tile in query_tiles
        )
        return pa.Table.from_batches(batches, _NEIGHBOURS_SCHEMA)

    blocks = _replicate_to_blocks(sides[0], True, query_blocks, candidate_blocks).union(
        _replicate_to_blocks(sides[1], False, candidate_blocks, query_blocks)
    )
    # Blocks are compute-heavy for their size, so set the partition count to stop AQE from coalescing them.
    keys = ["row", "column", "length"]
    num_partitions = min(2 * query_blocks * candidate_blocks, _MAX_TASKS)
    partitioned = blocks.withColumn("length", F.size("embedding")).repartition(
        num_partitions, *keys
    )
    block_top_k = partitioned.groupBy(*keys).applyInArrow(
        search_block, "query_id long, vec_id long, score double"
    )
    ranked = top_k_per_key(
        block_top_k, ["query_id"], [F.desc("score"), "vec_id"], k, "rank"
    )
    return ranked.select("query_id", "rank", "vec_id", "score")


@job
def embedding_neighbours(
    spark: SparkSession, source_dir: str, every: int = 20, k: int = 20
) -> DataFrame:
    """Find the ``k`` nearest neighbours in the corpus for each embedding whose id is divisible by ``every``."""
    embeddings = read_corpus(spark, source_dir, "embeddings")
    return nearest_neighbours(
        embeddings.filter(F.col("vec_id") % every == 0), embeddings, k
    )
