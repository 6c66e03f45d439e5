"""Group rare spelling variants under a more frequent word at edit distance 1.

The vocabulary's frequency-vector trie is range-partitioned into branches of nearly equal size. Each word is
shuffled only to the branches it needs to search, and each task searches one bounded-size tile of a branch.
"""

from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trayline.jobs import job
from trayline.llm.batches import to_struct_array, with_small_arrow_batches
from trayline.llm.corpus import read_corpus
from trayline.llm.frequency_trie import (
    FrequencyTrie,
    EncodedSpellings,
    branches_to_search,
)
from trayline.operators.skew import as_lookup
from trayline.session import materialize

LETTER_RUN = "[A-Za-zÀ-ÿ]+"

# Limits on indexed words and query words per tile, as multiples of the target branch size.
_MEMBERS_PER_TILE, _SEEKERS_PER_TILE = 2, 4
_SAMPLED_PER_BRANCH = 32
# Limit sampled paths to about 8 MB on the driver. A smaller sample only makes the branches less balanced.
MOST_SAMPLED_PATHS = 1 << 20


def extract_words(docs: DataFrame) -> DataFrame:
    """Return one row (doc_id, word) per run of Latin-1 letters in ``docs``, lowercasing only A-Z."""
    words = docs.select(
        "doc_id",
        F.explode(F.regexp_extract_all("text", F.lit(LETTER_RUN), 0)).alias("word"),
    )
    # ``lower`` is faster but also changes accented capitals, so use it only for ASCII words.
    lowercase_expr = """if(length(word) = octet_length(word), lower(word),
        translate(word, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'))"""
    return words.withColumn("word", F.expr(lowercase_expr))


def count_words(
    occurrences: DataFrame, min_length: int = 6, min_count: int = 5
) -> DataFrame:
    """Return counts (word, n) for words with at least ``min_length`` code points and ``min_count`` occurrences."""
    word_counts = occurrences.groupBy("word").agg(
        F.count_if(F.length("word") >= min_length).alias("n")
    )
    return word_counts.filter(F.col("n") >= max(min_count, 1))


def _assign_branches(words: DataFrame, branch_words: int) -> DataFrame:
    """Add each word's own branch (``home``) and the branches to search (``visits``), using sampled range bounds."""

    @F.arrow_udf("long")
    def encode_paths(texts: pa.Array) -> pa.Array:
        return pa.array(EncodedSpellings(texts).paths)

    sample_interval = ceil(
        max(branch_words / _SAMPLED_PER_BRANCH, words.count() / MOST_SAMPLED_PATHS)
    )
    sample = (
        words.filter(F.pmod(F.xxhash64("word"), F.lit(sample_interval)) == 0)
        .select(encode_paths("word"))
        .toArrow()
    )
    step = ceil(branch_words / sample_interval)
    bounds = np.unique(np.sort(sample.column(0).to_numpy())[step::step])

    @F.arrow_udf("home long, visits array<long>")
    def find_branches(texts: pa.Array) -> pa.Array:
        paths = EncodedSpellings(texts).paths
        return to_struct_array(
            home=np.searchsorted(bounds, paths, "right"),
            visits=branches_to_search(paths, bounds),
        )

    return materialize(
        words.withColumn("place", find_branches("word")).select("word", "n", "place.*")
    )


def _search_tile(tile: pa.Table) -> pa.Table:
    members, queries = (
        tile.filter(mask) for mask in (tile["is_member"], pc.invert(tile["is_member"]))
    )
    encoded_members = EncodedSpellings(members["word"])
    encoded_queries = EncodedSpellings(queries["word"])
    query_rows, member_rows = FrequencyTrie(encoded_members).near(encoded_queries)
    left = queries.take(query_rows)
    right = members.take(member_rows)
    pairs = pa.table(
        {
            "word": left["word"],
            "n": left["n"],
            "other": right["word"],
            "other_n": right["n"],
        }
    )
    paths_differ = pa.array(
        encoded_queries.paths[query_rows] != encoded_members.paths[member_rows]
    )
    return pairs.filter(pc.or_(paths_differ, pc.less(pairs["word"], pairs["other"])))


def find_near_word_pairs(words: DataFrame, branch_words: int = 20_000) -> DataFrame:
    """Return one row (word, n, other, other_n) per pair at edit distance 1 in materialized, distinct ``words`` (word, n).

    Branches with too many indexed words (e.g. anagrams) or too many query words are split into slices on both sides.
    """
    assigned = _assign_branches(with_small_arrow_batches(words), branch_words)
    members = assigned.selectExpr("word", "n", "true AS is_member", "home AS branch")
    branch_rows = members.union(
        assigned.selectExpr("word", "n", "false", "explode(visits)")
    )
    slice_counts = branch_rows.groupBy("branch").agg(
        F.expr(
            f"ceil(count_if(is_member) / {_MEMBERS_PER_TILE * branch_words}) AS member_slices"
        ),
        F.expr(
            f"ceil(count_if(NOT is_member) / {_SEEKERS_PER_TILE * branch_words}) AS seeker_slices"
        ),
    )
    tiled = branch_rows.join(
        as_lookup(slice_counts.filter("member_slices > 0"), ["branch"]), "branch"
    )
    for side, is_on_side in (("member", "is_member"), ("seeker", "NOT is_member")):
        slice_ids = f"if({is_on_side}, array(pmod(xxhash64(word, n), {side}_slices)), sequence(0, {side}_slices - 1))"
        tiled = tiled.withColumn(f"{side}_slice", F.explode(F.expr(slice_ids))).drop(
            f"{side}_slices"
        )
    tiles = tiled.groupBy("branch", "member_slice", "seeker_slice")
    return tiles.applyInArrow(
        _search_tile, "word string, n long, other string, other_n long"
    )


def _resolve_roots(word_forms: DataFrame) -> DataFrame:
    """Resolve each ``form`` chain to its root by pointer jumping. Chains are short, as counts grow geometrically."""
    roots = word_forms.filter("form IS NOT NULL").selectExpr("word", "form AS root")
    while True:
        next_hops = roots.join(roots.toDF("root", "further"), "root", "left")
        if next_hops.filter("further IS NOT NULL").isEmpty():
            return word_forms.join(roots, "word", "left").withColumn(
                "root", F.coalesce("root", "word")
            )
        roots = materialize(
            next_hops.selectExpr("word", "coalesce(further, root) AS root")
        )


def group_variants(
    words: DataFrame, min_ratio: int = 5, branch_words: int = 20_000
) -> DataFrame:
    """Add ``form``, ``root``, ``n_near`` and ``form_n`` to ``words`` (word, n).

    Words are neighbours if they differ by one inserted, deleted or substituted code point. A word's form is its
    most frequent neighbour (ties broken by ascending code point) if that is at least ``min_ratio`` times as
    frequent, otherwise null. Its root is the last word in the chain of forms, or the word itself if it has no form.

    Rows with a null word or no positive count are dropped, and counts of duplicate words are summed. Words
    may be empty or of any length. Empty input gives empty output, and other columns are ignored. ``branch_words``
    bounds per-task memory and does not affect the result.
    """
    if min_ratio <= 1:
        raise ValueError(
            "A form must be more common than its variants, or chains of forms would not end."
        )
    words = materialize(
        words.filter("word IS NOT NULL AND n > 0")
        .groupBy("word")
        .agg(F.sum("n").alias("n"))
    )
    symmetric_pairs = find_near_word_pairs(words, branch_words).selectExpr(
        "stack(2, word, n, other, other_n, other, other_n, word, n) AS (word, n, other, other_n)"
    )
    best_neighbour = F.expr(
        "min(struct(-other_n AS lead, other)) FILTER (WHERE other IS NOT NULL) AS best"
    )
    neighbourhoods = symmetric_pairs.unionByName(
        words, allowMissingColumns=True
    ).groupBy("word", "n")
    meets_ratio = f"-best.lead >= {min_ratio} * n"
    word_forms = neighbourhoods.agg(
        F.count("other").alias("n_near"), best_neighbour
    ).selectExpr(
        "word",
        "n",
        "n_near",
        f"if({meets_ratio}, best.other, NULL) AS form",
        f"if({meets_ratio}, -best.lead, NULL) AS form_n",
    )
    return _resolve_roots(materialize(word_forms)).select(
        "word", "form", "root", "n", "n_near", "form_n"
    )


@job
def spelling_variants(
    spark: SparkSession,
    source_dir: str,
    min_length: int = 6,
    min_count: int = 5,
    min_ratio: int = 5,
) -> DataFrame:
    """Return the corpus vocabulary, mapping each likely misspelling to its common form.

    Null and empty texts have no words. Texts are never truncated, and duplicate rows are each counted.
    """
    return group_variants(
        count_words(
            extract_words(read_corpus(spark, source_dir)), min_length, min_count
        ),
        min_ratio,
    )
