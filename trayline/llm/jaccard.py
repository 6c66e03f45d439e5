"""Exact Jaccard similarity self-join on word shingles, using parity sketches to generate candidates.

1. Split each sketch into more blocks than matching sets in its size band can differ in. Prune documents
   that share too few blocks with the rest of the corpus to have a match.
2. Shingle the remaining documents again and deduplicate identical sets to one representative.
3. Drop the ``spare`` most frequent blocks of each sketch, so that boilerplate rarely produces candidate
   pairs. By the pigeonhole principle, matching sets still share at least one block.
4. Compare sets that share a block in bounded tiles: filter by Hamming distance, then verify by intersection.

Shingles are compared by their 64-bit hashes. Barring hash collisions, there are no false positives or negatives.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trayline.jobs import job
from trayline.llm.batches import (
    flatten_list_array,
    to_list_array,
    with_small_arrow_batches,
)
from trayline.llm.corpus import read_corpus
from trayline.llm.parity import Sketcher, shingle_sets
from trayline.llm.tiles import (
    EDGE_SCHEMA,
    assign_cells,
    compare_in_tiles,
    resolve_large_cells,
    find_shared_buckets,
    with_components,
)
from trayline.operators.probing import concerning
from trayline.operators.ranking import latest_per_key
from trayline.operators.skew import as_lookup, broadcast_if_few
from trayline.session import materialize

TILE_SHINGLES = 500_000

_SKETCHES_TYPE = "array<struct<band: long, spare: long, keys: array<long>>>"
# Fixed overhead added to each set's shingle count, which limits the number of tiny sets per tile.
_WEIGHT_PER_SET = 200


def _find_candidate_ids(
    texts: DataFrame, sketcher: Sketcher, shingle_words: int
) -> DataFrame:
    """Return the ids of documents that share enough blocks to possibly match, plus all duplicate ids.

    Counting the keys is the only full-corpus shuffle, and each task emits a key once regardless of its
    frequency. The few shared keys are then used to filter the materialized blocks in place.
    """

    @F.arrow_udf(_SKETCHES_TYPE)
    def compute_sketches(batch: pa.Array) -> pa.Array:
        return (
            sketcher.blocks(*shingle_sets(batch, shingle_words))
            .without_repeats()
            .as_arrow()
        )

    sketches = texts.select("doc_id", F.inline(compute_sketches("text")))
    # A sketch still needs a row even if deduplication removed all of its keys.
    blocks = sketches.withColumn("key", F.explode_outer("keys")).withColumn(
        "key", F.coalesce("key", "doc_id")
    )
    blocks = materialize(blocks.drop("keys"))
    shared_keys = blocks.groupBy("key").count().filter("count > 1")
    shared_blocks = concerning(blocks, shared_keys, ["key"]).union(
        blocks.filter("spare < 0")
    )
    candidates = (
        shared_blocks.groupBy("doc_id", "band", "spare").count().filter("count > spare")
    )
    return candidates.select("doc_id").union(_find_duplicate_ids(texts)).distinct()


def _find_duplicate_ids(docs: DataFrame) -> DataFrame:
    return docs.groupBy("doc_id").count().filter("count > 1").select("doc_id")


def _shingle_texts(texts: DataFrame, shingle_words: int) -> DataFrame:
    @F.arrow_udf("array<long>")
    def hash_shingles(batch: pa.Array) -> pa.Array:
        hashes, sizes = shingle_sets(batch, shingle_words)
        return to_list_array(hashes.view(np.int64), sizes)

    return texts.select("doc_id", hash_shingles("text").alias("shingles")).selectExpr(
        "*",
        "bigint(size(shingles)) AS n_shingles",
        "struct(xxhash64(shingles) AS high, xxhash64(1, shingles) AS low) AS fingerprint",
    )


def _rarest_block_postings(sets: DataFrame, sketcher: Sketcher) -> DataFrame:
    """Return postings (key, id) for shared blocks, excluding the ``spare`` most frequent of each sketch."""

    @F.arrow_udf(_SKETCHES_TYPE)
    def compute_sketches(batch: pa.Array) -> pa.Array:
        hashes, sizes = flatten_list_array(batch)
        return sketcher.blocks(hashes.view(np.uint64), sizes).as_arrow()

    sketches = materialize(sets.select("id", F.inline(compute_sketches("shingles"))))
    blocks = sketches.selectExpr("id", "band", "spare", "explode(keys) AS key")
    key_counts = as_lookup(blocks.groupBy("key").count().filter("count > 1"), ["key"])
    frequency_rank = F.row_number().over(
        Window.partitionBy("id", "band").orderBy(F.desc("count"), "key")
    )
    ranked = blocks.join(key_counts, "key").withColumn("commonness", frequency_rank)
    return materialize(ranked.filter("commonness > spare").select("key", "id"))


def _edges(sets: DataFrame, sketcher: Sketcher, tile_shingles: int) -> DataFrame:
    """Return edges with the same connected components as the similarity graph of ``sets`` (id, weight, shingles)."""
    buckets = find_shared_buckets(_rarest_block_postings(sets, sketcher))
    cells, cell_edges = resolve_large_cells(
        buckets, sets, lambda rows: sketcher.link(rows, len(rows)), tile_shingles
    )
    return cell_edges.union(
        compare_in_tiles(
            buckets, cells, sets, sketcher.link, EDGE_SCHEMA, tile_shingles
        )
    )


def _texts(docs: DataFrame) -> DataFrame:
    return (
        with_small_arrow_batches(docs)
        .selectExpr("bigint(doc_id) AS doc_id", "text")
        .filter("doc_id IS NOT NULL")
    )


def _build_candidate_sets(
    texts: DataFrame, sketcher: Sketcher, shingle_words: int
) -> tuple[DataFrame, DataFrame]:
    """Return the candidates (doc_id, n_shingles, representative) and their distinct sets (id, weight, shingles)."""
    if not 0 < sketcher.percent <= 100:
        raise ValueError("The similarity must be from 1 to 100 percent.")
    candidate_ids = broadcast_if_few(
        materialize(_find_candidate_ids(texts, sketcher, shingle_words))
    )
    candidate_texts = latest_per_key(
        texts.join(candidate_ids, "doc_id", "left_semi"), ["doc_id"], ["text"]
    )
    sets = materialize(_shingle_texts(candidate_texts, shingle_words))

    min_ids = (
        sets.filter("n_shingles > 0")
        .groupBy("fingerprint")
        .agg(F.min("doc_id").alias("representative"))
    )
    min_ids = materialize(min_ids)
    distinct_sets = sets.join(
        broadcast_if_few(min_ids.selectExpr("representative AS doc_id")),
        "doc_id",
        "left_semi",
    )
    members = sets.join(min_ids, "fingerprint", "left").selectExpr(
        "doc_id", "n_shingles", "nvl(representative, doc_id) AS representative"
    )
    return members, distinct_sets.selectExpr(
        "doc_id AS id", f"n_shingles + {_WEIGHT_PER_SET} AS weight", "shingles"
    )


def _cluster_candidates(
    texts: DataFrame, percent: int, shingle_words: int, tile_shingles: int
) -> DataFrame:
    """Return (doc_id, n_shingles, component_id) for the candidates, a superset of the documents with a match."""
    sketcher = Sketcher(percent)
    members, sets = _build_candidate_sets(texts, sketcher, shingle_words)
    return materialize(
        with_components(members, _edges(sets, sketcher, tile_shingles)).drop(
            "representative"
        )
    )


def _singleton_components(
    texts: DataFrame, candidates: DataFrame, shingle_words: int
) -> DataFrame:
    """Return (doc_id, n_shingles, component_id) for non-candidate documents, each in its own component."""

    @F.arrow_udf("long")
    def count_shingles(batch: pa.Array) -> pa.Array:
        return pa.array(shingle_sets(batch, shingle_words)[1])

    sizes = materialize(
        texts.select("doc_id", count_shingles("text").alias("n_shingles"))
    )
    return sizes.join(candidates, "doc_id", "left_anti").withColumn(
        "component_id", F.col("doc_id")
    )


def jaccard_components(
    docs: DataFrame,
    percent: int = 80,
    shingle_words: int = 5,
    tile_shingles: int = TILE_SHINGLES,
) -> DataFrame:
    """Return one row (doc_id, n_shingles, component_id) per document in ``docs`` (doc_id, text).

    Text is split on ASCII whitespace and A-Z is lowercased. Two documents are linked when their shingle
    sets have a Jaccard similarity of at least ``percent``, and ``component_id`` is the smallest id in the
    connected component. Text shorter than a shingle counts as one shingle; null or blank text has none
    and never matches. Rows with a null id are dropped, duplicate ids keep the text that sorts last, and
    other columns are ignored. Each task holds about twice ``tile_shingles`` shingles.
    """
    clustered = _cluster_candidates(_texts(docs), percent, shingle_words, tile_shingles)
    return _singleton_components(_texts(docs), clustered, shingle_words).unionByName(
        clustered
    )


def jaccard_links(
    docs: DataFrame,
    percent: int = 80,
    shingle_words: int = 5,
    tile_shingles: int = TILE_SHINGLES,
) -> DataFrame:
    """Return the rows of :func:`jaccard_components` plus ``n_links``, each document's number of direct matches.

    Identical sets are compared only once. Unlike finding components, counting must verify every pair of
    distinct near duplicates, so the work is quadratic in cluster size, although distributed across tiles.
    """
    sketcher = Sketcher(percent)
    members, sets = _build_candidate_sets(_texts(docs), sketcher, shingle_words)
    members = materialize(members)
    copy_counts = materialize(
        members.groupBy(F.col("representative").alias("id")).agg(
            F.count("*").alias("copies")
        )
    )
    buckets = find_shared_buckets(_rarest_block_postings(sets, sketcher))
    items = sets.join(copy_counts, "id")
    cells = assign_cells(buckets, items)
    edges = compare_in_tiles(
        buckets,
        cells,
        items,
        sketcher.count_links,
        f"{EDGE_SCHEMA}, links long",
        tile_shingles,
    )
    partials = copy_counts.selectExpr(
        "id AS representative", "copies - 1 AS links"
    ).union(edges.select("node", "links"))
    counts = as_lookup(
        partials.groupBy("representative").agg(F.sum("links").alias("n_links")),
        ["representative"],
    )
    linked = materialize(
        with_components(members, edges)
        .join(counts, "representative")
        .drop("representative")
    )
    return (
        _singleton_components(_texts(docs), linked, shingle_words)
        .selectExpr("*", "0L AS n_links")
        .unionByName(linked)
    )


def drop_near_duplicates(
    docs: DataFrame, percent: int = 80, shingle_words: int = 5
) -> DataFrame:
    """Keep the row with the smallest id in each :func:`jaccard_components` cluster, preserving all columns.

    Rows with a null id are dropped. For duplicate ids, one row with the text that sorts last is kept.
    """
    clusters = _cluster_candidates(_texts(docs), percent, shingle_words, TILE_SHINGLES)
    duplicate_ids = _find_duplicate_ids(docs).selectExpr("doc_id", "true AS stays")
    keep_flags = (
        clusters.filter("doc_id <> component_id")
        .selectExpr("doc_id", "false AS stays")
        .union(duplicate_ids)
    )
    keep_flags = materialize(
        keep_flags.groupBy("doc_id").agg(F.every("stays").alias("stays"))
    )
    unique_docs = docs.filter("doc_id IS NOT NULL").join(
        broadcast_if_few(keep_flags), "doc_id", "left_anti"
    )
    duplicates = docs.join(
        broadcast_if_few(keep_flags.filter("stays")), "doc_id", "left_semi"
    )
    deduplicated = latest_per_key(
        duplicates.select("doc_id", "text", F.struct("*").alias("row")),
        ["doc_id"],
        ["text"],
    )
    return (
        docs.limit(0).unionByName(unique_docs).unionByName(deduplicated.select("row.*"))
    )


@job
def near_duplicate_groups(
    spark: SparkSession, source_dir: str, percent: int = 80, shingle_words: int = 5
) -> DataFrame:
    """Compute each document's shingle count and the smallest id in its transitive near-duplicate cluster."""
    return jaccard_components(read_corpus(spark, source_dir), percent, shingle_words)


@job
def near_duplicate_links(
    spark: SparkSession, source_dir: str, percent: int = 80, shingle_words: int = 5
) -> DataFrame:
    """Compute each document's near-duplicate cluster and number of direct matches."""
    return jaccard_links(read_corpus(spark, source_dir), percent, shingle_words)
