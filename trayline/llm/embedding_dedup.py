"""Detect near-duplicate embeddings with cross-polytope LSH, following Andoni et al., "Practical and Optimal LSH
for Angular Distance" (2015).

Each hash rotates a vector using sign flips and fast Hadamard transforms, then returns the nearest signed axis.
A table's bucket key combines several hashes, and multi-probing adds the buckets reached by using the second-nearest
axis for the hashes with the smallest margins. Only ids are shuffled to the buckets. Vectors that share a bucket are
compared by exact cosine similarity in tiles of bounded size. The dense core of a large cluster skips pairwise
comparison: all vectors within half the threshold angle of one centre are guaranteed to link with each other.

Real embeddings often share a dominant direction, which would make unrelated vectors collide. Such labels are centred
along their mean before hashing. Centring also widens the angles of true pairs, so they use twice as many tables.
"""

from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trayline.jobs import job
from trayline.llm.batches import to_list_array, splitmix64
from trayline.llm.corpus import read_corpus
from trayline.llm.tiles import (
    EDGE_SCHEMA,
    UnionFind,
    compare_in_tiles,
    resolve_large_cells,
    find_shared_buckets,
    with_components,
)
from trayline.llm.vectors import to_matrix, is_finite_nonzero, deduplicate_embeddings
from trayline.operators.skew import as_lookup, broadcast_if_few
from trayline.session import materialize

_ROTATION_ROUNDS = 3
_MIN_WIDTH = 32
_ROUNDING_TOLERANCE = 1e-12
# Rotate this many values at a time so that each chunk fits in the CPU cache.
_CHUNK_VALUES = 1 << 16
# A mean of unit vectors with a norm up to this value causes no bucket skew, so only the excess is subtracted.
_CENTRING_THRESHOLD = 0.33
# Subtracting a centre with a norm up to this value at most doubles the angle between unit vectors.
_MAX_CENTRE_NORM = 0.5


def hadamard_transform(columns: np.ndarray) -> np.ndarray:
    """Apply the unscaled Walsh-Hadamard transform along the first axis, whose length must be a power of two."""
    for _ in range(len(columns).bit_length() - 1):
        even, odd = columns[0::2], columns[1::2]
        columns = np.concatenate([even + odd, even - odd])
    return columns


class CrossPolytopeHash(NamedTuple):
    """Multi-probe LSH with ``tables`` tables, each using ``hashes`` rotations and ``probes`` buckets per vector.

    A table has (2 x dimensions) ** ``hashes`` buckets. Increase ``hashes``, along with ``tables``, before
    the vector count of any label approaches that number.
    """

    tables: int = 8
    hashes: int = 4
    probes: int = 3
    seed: int = 0

    def keys(self, vectors: np.ndarray) -> np.ndarray:
        """Return the ``tables * probes`` bucket keys for each row."""
        width = max(1 << (vectors.shape[1] - 1).bit_length(), _MIN_WIDTH)
        rotations = self.tables * self.hashes
        signs = np.random.default_rng(self.seed).choice(
            np.float32([-1, 1]), (_ROTATION_ROUNDS, width, rotations, 1)
        )
        padded = np.zeros((width, 1, len(vectors)), np.float32)
        padded[: vectors.shape[1], 0] = _rescale(vectors).T
        chunks = np.array_split(
            padded,
            min(padded.size * rotations // _CHUNK_VALUES + 1, len(vectors)),
            axis=2,
        )
        return np.concatenate(
            [self._probe(_rotate(chunk, signs)) for chunk in chunks]
        ).view(np.int64)

    def _probe(self, rotated: np.ndarray) -> np.ndarray:
        """Return the lowest-cost bucket keys, where using a hash's second-nearest axis costs the squared margin."""
        points = np.ascontiguousarray(rotated.T).reshape(-1, len(rotated))
        indices = np.arange(len(points))
        magnitudes = np.abs(points)
        choices = []
        for _ in range(2):
            axes = magnitudes.argmax(axis=1)
            vertices = (
                (indices % (self.tables * self.hashes) << 32)
                + 2 * axes
                + (points[indices, axes] < 0)
                + 1
            )
            choices.append(
                (
                    splitmix64(vertices.astype(np.uint64)).reshape(-1, self.hashes),
                    magnitudes[indices, axes],
                )
            )
            magnitudes[indices, axes] = -1
        (best, best_magnitude), (second, second_magnitude) = choices
        swaps = (
            np.arange(1 << self.hashes, dtype=np.uint64)
            >> np.arange(self.hashes, dtype=np.uint64)[:, None]
            & 1
        )
        costs = ((best_magnitude - second_magnitude) ** 2).reshape(
            -1, self.hashes
        ) @ swaps
        keys = best @ (1 - swaps) + second @ swaps
        probe_indices = costs.argsort(axis=1, kind="stable")[:, : self.probes]
        return np.take_along_axis(keys, probe_indices, axis=1).reshape(
            -1, self.tables * self.probes
        )


def _rotate(columns: np.ndarray, signs: np.ndarray) -> np.ndarray:
    for flips in signs:
        columns = hadamard_transform(columns * flips)
    return columns


def _rescale(vectors: np.ndarray) -> np.ndarray:
    """Scale each row by a power of two, which preserves cosines and avoids overflow or underflow when squaring."""
    return np.ldexp(vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1])


def _l2_normalise(vectors: np.ndarray) -> np.ndarray:
    scaled = _rescale(vectors)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


def _compute_centres(vectors: DataFrame, size_threshold: int) -> DataFrame:
    """Compute the ``centre`` of each ``scope`` with more than ``size_threshold`` vectors and a dominant direction."""
    norm_expr = "sqrt(aggregate(embedding, 0D, (sum, value) -> sum + double(value) * value)) AS norm"
    exploded = vectors.selectExpr("scope", "embedding", norm_expr).selectExpr(
        "scope", "norm", "posexplode(embedding)"
    )
    size = F.count("*").alias("size")
    means = exploded.groupBy("scope", "pos").agg(
        F.expr("avg(nvl(try_divide(col, norm), 0)) AS mean"), size
    )
    scopes = (
        means.filter(F.col("size") > size_threshold)
        .groupBy("scope")
        .agg(
            F.expr("sort_array(collect_list(struct(pos, mean))).mean AS mean"),
            F.expr("sqrt(sum(mean * mean)) AS lean"),
        )
    )
    centre_expr = f"transform(mean, value -> value / lean * least(lean - {_CENTRING_THRESHOLD}, {_MAX_CENTRE_NORM})) AS centre"
    return materialize(
        scopes.filter(F.col("lean") > _CENTRING_THRESHOLD).selectExpr(
            "scope", centre_expr
        )
    )


def _build_postings(
    vectors: DataFrame, hasher: CrossPolytopeHash, tile_vectors: int
) -> DataFrame:
    @F.arrow_udf("array<long>")
    def bucket_keys(batch: pa.Array, centres: pa.Array) -> pa.Array:
        lengths = pc.list_value_length(batch).to_numpy()
        is_centred = np.asarray(centres.is_valid())
        counts = hasher.tables * hasher.probes * (1 + is_centred)
        keys = np.empty(counts.sum(), np.int64)
        for length, centred in set(zip(lengths, is_centred)):
            mask = (lengths == length) & (is_centred == centred)
            points = to_matrix(batch.filter(mask))
            if centred:
                points = _l2_normalise(points) - to_matrix(centres.filter(mask))
            group_keys = hasher._replace(
                tables=hasher.tables * (2 if centred else 1)
            ).keys(points)
            keys[np.repeat(mask, counts)] = group_keys.ravel()
        return to_list_array(keys, counts)

    scoped = vectors.withColumn("scope", F.xxhash64("label", F.size("embedding")))
    with_centres = scoped.join(
        broadcast_if_few(_compute_centres(scoped, tile_vectors)), "scope", "left"
    )
    hashed = materialize(
        with_centres.select(
            "id", "scope", bucket_keys("embedding", "centre").alias("keys")
        )
    )
    return hashed.selectExpr("id", "scope", "explode(keys) AS bucket").selectExpr(
        "scope ^ bucket AS key", "id"
    )


def _verify(tile: pa.Table, hosts: int, min_cosine: float) -> pa.Table:
    """Compare a tile by exact cosine and return each linked vector's edge to its local root and its link count."""
    vectors = _rescale(to_matrix(tile["embedding"]))
    copies = tile["copies"].to_numpy()
    norms = np.linalg.norm(vectors, axis=1)
    offset = 0 if hosts == len(tile) else hosts
    linked = (
        vectors[:hosts] @ vectors[offset:].T / np.outer(norms[:hosts], norms[offset:])
        >= min_cosine
    )
    if hosts == len(tile):
        linked = np.triu(linked, 1)
    link_counts = np.zeros(len(tile), np.int64)
    union_find = UnionFind(tile["id"].to_numpy())
    link_counts[:hosts] += linked @ copies[offset:]
    link_counts[offset:] += copies[:hosts] @ linked
    for row in np.flatnonzero(linked.any(axis=1)):
        union_find.join(np.append(offset + np.flatnonzero(linked[row]), row))
    return (
        union_find.edges()
        .append_column("links", pa.array(link_counts))
        .filter(link_counts > 0)
    )


def _find_core_edges(rows: pa.Table, min_cosine: float) -> pa.Table:
    """Return edges connecting all vectors within half the threshold angle of the pivots' median."""
    unit_vectors = _l2_normalise(to_matrix(rows["embedding"]))
    ids = rows["id"].to_numpy()
    centre = np.median(unit_vectors[rows["is_pivot"].to_numpy()], axis=0)
    half_angle_cosine = np.sqrt((1 + min_cosine) / 2) + _ROUNDING_TOLERANCE
    core_ids = ids[unit_vectors @ centre > half_angle_cosine * np.linalg.norm(centre)]
    return pa.table({"node": core_ids, "other": core_ids[:1].repeat(len(core_ids))})


def _compute_link_counts(
    vectors: DataFrame, min_cosine: float, hasher: CrossPolytopeHash, tile_vectors: int
) -> DataFrame:
    """Return (node, other, links) rows: edges spanning each connected component, with partial link counts per node."""
    buckets = find_shared_buckets(_build_postings(vectors, hasher, tile_vectors))
    items = vectors.drop("label")
    cells, _ = resolve_large_cells(
        buckets, items, lambda rows: _find_core_edges(rows, min_cosine), tile_vectors
    )
    verify = partial(_verify, min_cosine=min_cosine)
    verified = compare_in_tiles(
        buckets, cells, items, verify, f"{EDGE_SCHEMA}, links long", tile_vectors
    )
    cores = cells.filter("settled").join(items.select("id", "copies"), "id")
    core_sizes = as_lookup(
        cores.groupBy("cell").agg(F.sum("copies").alias("size")), ["cell"]
    )
    return verified.union(
        cores.join(core_sizes, "cell").selectExpr("id", "cell", "size - copies")
    )


def link_embeddings(
    embeddings: DataFrame,
    min_cosine: float = 0.98,
    hasher: CrossPolytopeHash = CrossPolytopeHash(),
    tile_vectors: int = 1500,
) -> DataFrame:
    """Return one row (vec_id, n_links, component_id, kept) per vector in ``embeddings`` (vec_id, embedding, label).

    Candidate pairs with the same label and dimension are linked if their cosine similarity is at least
    ``min_cosine``. Exact duplicates are always linked and are searched only once. ``component_id`` is the minimum
    id in the connected component, and that vector is marked ``kept``. Null, zero and non-finite vectors, and those
    with a null label, are never linked. Rows with a null id are dropped, duplicate ids are reduced to their
    maximum vector, and other columns are ignored.
    """
    is_valid = is_finite_nonzero("embedding") & F.isnotnull("label")
    fingerprint = F.expr(
        "struct(xxhash64(label, embedding) AS high, xxhash64(1, label, embedding) AS low)"
    )
    rows = materialize(
        deduplicate_embeddings(embeddings, "label").withColumn(
            "fingerprint", F.when(is_valid, fingerprint)
        )
    )
    representatives = rows.filter("fingerprint IS NOT NULL").groupBy("fingerprint")
    representatives = materialize(
        representatives.agg(F.min("vec_id").alias("id"), F.count("*").alias("copies"))
    )
    vectors = rows.selectExpr("vec_id AS id", "embedding", "label", "1 AS weight")
    vectors = vectors.join(representatives.select("id", "copies"), "id")

    edges = _compute_link_counts(vectors, min_cosine, hasher, tile_vectors)
    link_counts = edges.groupBy(F.col("node").alias("id")).agg(
        F.sum("links").alias("links")
    )
    link_totals = representatives.join(link_counts, "id", "left").selectExpr(
        "fingerprint", "id", "nvl(links, 0) + copies - 1 AS links"
    )
    members = rows.join(link_totals, "fingerprint", "left").withColumn(
        "representative", F.coalesce("id", "vec_id")
    )
    return with_components(members, edges).selectExpr(
        "vec_id",
        "nvl(links, 0) AS n_links",
        "component_id",
        "vec_id = component_id AS kept",
    )


@job
def embedding_duplicates(
    spark: SparkSession, source_dir: str, min_cosine: float = 0.98
) -> DataFrame:
    """Link near-duplicate embeddings with the same label, and keep the minimum id in each connected component."""
    return link_embeddings(read_corpus(spark, source_dir, "embeddings"), min_cosine)
