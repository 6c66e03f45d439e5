"""Licence detection using MinHash LSH, verified by exact shingle containment.

Documents are split into overlapping shingle windows, and templates into pieces short enough that every
occurrence fits in one window. During the scan, the windows' band keys are joined to the broadcast keys of
the pieces. Only the shingles and positions of matching windows are kept, and each template is verified
against the shingles that align with its own offsets, so each document is read only once.
"""

import re
from collections.abc import Sequence
from math import ceil, log
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trayline.jobs import job
from trayline.llm.corpus import read_corpus
from trayline.llm.license_templates import CATEGORIES, LICENSES, License
from trayline.operators.reshape import create_literal_df
from trayline.operators.skew import broadcast_if_few
from trayline.session import materialize

SHINGLE_WORDS = 3

_TEXT_KEY = ("doc_id", "text_hash")


class BandingConfig(NamedTuple):
    """LSH parameters: shingles per document ``window``, shingles per template ``piece`` and MinHash ``rows`` per band.

    The shortest notice is a single shingle, so its Jaccard similarity to the enclosing window is only 1/8.
    At that similarity, one row per band needs the fewest hashes. Use more rows for catalogues of long texts.
    """

    window: int = 8
    piece: int = 2
    rows: int = 1
    miss_probability: float = 1e-4

    @property
    def stride(self) -> int:
        """The step between windows that guarantees every piece fits entirely in one window."""
        return self.window - self.piece + 1

    @property
    def bands(self) -> int:
        """The number of bands needed to meet ``miss_probability`` when a window and a piece share only one shingle."""
        min_similarity = 1 / (self.window + self.piece - 1)
        return ceil(log(self.miss_probability) / log(1 - min_similarity**self.rows))


def _with_words(texts: DataFrame) -> DataFrame:
    """Replace ``text`` with ``words``, an array of lowercase alphanumeric tokens."""
    return texts.withColumn(
        "words", F.regexp_extract_all(F.lower("text"), F.lit(r"[\p{L}\p{N}]+"), 0)
    ).drop("text")


def _shingle_hash(position: Column) -> Column:
    """Hash the shingle starting at word ``position``, or return null if it extends past the end of the text."""
    words = [F.get("words", position + offset) for offset in range(SHINGLE_WORDS)]
    return F.when(position + SHINGLE_WORDS <= F.size("words"), F.xxhash64(*words))


def _window_starts(stride: int) -> Column:
    return F.sequence(
        F.lit(0), F.greatest(F.size("words") - SHINGLE_WORDS, F.lit(0)), F.lit(stride)
    )


def _explode_band_keys(
    df: DataFrame, length: int, stride: int, banding: BandingConfig
) -> DataFrame:
    """Explode ``words`` into one row per window and band, with its ``start``, ``length`` shingles and band ``key``.

    Windows and bands use exploded rows instead of higher-order array functions so that hashing stays in codegen.
    """
    shingles = {
        name: _shingle_hash(F.col("start") + offset)
        for offset, name in enumerate(_shingle_column_names(length))
    }
    windows = (
        df.withColumn("start", F.explode(_window_starts(stride)))
        .withColumns(shingles)
        .drop("words")
    )
    bands = windows.withColumn("band", F.explode(F.lit(list(range(banding.bands)))))
    seeds = (F.col("band") * banding.rows + row for row in range(banding.rows))
    # Pad a partial window at the end of a text with its first shingle, which leaves the MinHash unchanged.
    minhashes = (
        F.least(*(F.xxhash64(seed, F.coalesce(name, "shingle_0")) for name in shingles))
        for seed in seeds
    )
    return bands.withColumn("key", F.xxhash64(*minhashes)).drop("band")


def _shingle_column_names(length: int) -> list[str]:
    return [f"shingle_{offset}" for offset in range(length)]


def _build_templates(spark: SparkSession, licenses: Sequence[License]) -> DataFrame:
    """Return one row (template, license, family, category, is_fallback, words) per licence wording."""
    rows = [
        (*spec[:3], spec.is_fallback, text)
        for spec in licenses
        for text in spec.wordings
    ]
    if not rows or any(
        len(re.findall(r"[^\W_]+", row[-1])) < SHINGLE_WORDS for row in rows
    ):
        raise ValueError(
            f"There must be wordings, each of at least {SHINGLE_WORDS} words."
        )
    schema = "template int, license string, family string, category string, is_fallback boolean, text string"
    templates = create_literal_df(
        spark, schema, [(template_id, *row) for template_id, row in enumerate(rows)]
    )
    return materialize(_with_words(templates.coalesce(1)))


def _find_shared_shingles(
    texts: DataFrame, templates: DataFrame, banding: BandingConfig
) -> DataFrame:
    """Return shingles shared with candidate templates, with their text position ``at`` and template ``offset``."""
    pieces = _explode_band_keys(
        templates.select("template", "words"), banding.piece, banding.piece, banding
    )
    index = materialize(pieces.select("key", "template").distinct())
    windows = _explode_band_keys(
        _with_words(texts), banding.window, banding.stride, banding
    )
    hits = windows.join(broadcast_if_few(index), "key").drop("key").distinct()
    exploded = hits.select(
        "*",
        F.posexplode(F.array(_shingle_column_names(banding.window))).alias(
            "step", "shingle"
        ),
    )
    template_shingles = templates.withColumn(
        "offset", F.explode(_window_starts(1))
    ).withColumns(
        {
            "shingle": _shingle_hash(F.col("offset")),
            "length": F.size("words") - (SHINGLE_WORDS - 1),
        }
    )
    text_shingles = exploded.selectExpr(
        *_TEXT_KEY, "template", "shingle", "start + step AS at"
    )
    return text_shingles.join(
        broadcast_if_few(template_shingles.drop("words")), ["template", "shingle"]
    )


def match_licenses(
    docs: DataFrame,
    licenses: Sequence[License] = LICENSES,
    min_percent: int = 85,
    banding: BandingConfig = BandingConfig(),
) -> DataFrame:
    """Find licence notices in ``docs`` (doc_id, text), with their licence, ``containment`` and word span (start, end).

    A match contains at least ``min_percent`` of a template's shingles in order, ignoring case and punctuation,
    shifted by no more words than the number of shingles allowed to be missing. Among overlapping matches in
    one family, the highest containment is kept, with ties going to the longest match.
    """
    texts = docs.select(
        "doc_id", F.xxhash64("text").alias("text_hash"), "text"
    ).dropna()
    shared_shingles = _find_shared_shingles(
        texts, _build_templates(docs.sparkSession, licenses), banding
    )
    # Each shingle votes for every template start position within tolerance of the one its offset implies.
    origin_expr = f"explode(sequence(at - offset - int(length * {100 - min_percent} DIV 100), at - offset)) AS origin"
    verified = (
        shared_shingles.selectExpr("*", origin_expr)
        .groupBy(
            *_TEXT_KEY,
            "template",
            "origin",
            "license",
            "family",
            "category",
            "is_fallback",
            "length",
        )
        .agg(
            F.count_distinct("offset").alias("found"),
            F.min("at").alias("start"),
            F.max("at").alias("last"),
        )
        .filter(f"100 * found >= {min_percent} * length")
        .withColumn("merit", F.expr("struct(found / length AS containment, found)"))
    )
    family_window = Window.partitionBy(*_TEXT_KEY, "family").orderBy("start")
    prev_max_end = F.max("last").over(
        family_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    passages = verified.withColumn(
        "passage", F.count_if(F.col("start") > prev_max_end).over(family_window)
    )
    scored = passages.withColumn(
        "best", F.max("merit").over(Window.partitionBy(*_TEXT_KEY, "family", "passage"))
    )
    output_columns = (
        "doc_id",
        "license",
        "category",
        "is_fallback",
        "merit.containment",
        "start",
    )
    return (
        scored.filter("merit = best")
        .selectExpr(*output_columns, f"last + {SHINGLE_WORDS} AS end")
        .distinct()
    )


def scan_licenses(
    docs: DataFrame,
    licenses: Sequence[License] = LICENSES,
    min_percent: int = 85,
    banding: BandingConfig = BandingConfig(),
) -> DataFrame:
    """Return one row per document with its sorted ``licenses``, strictest ``category`` and highest ``containment``.

    A fallback such as "All rights reserved" determines the category only if no other licence matches.
    Documents with no match, including null, empty or very short texts, get an empty list and null values.
    Texts are scanned in full regardless of length. Rows with a null id are dropped, duplicate ids get the
    licences of all their texts, empty input gives empty output, and other columns are ignored.
    """
    strictness = F.struct(
        ~F.col("is_fallback"),
        F.array_position(F.lit(list(CATEGORIES)), F.col("category")),
    )
    matches = match_licenses(docs, licenses, min_percent, banding)
    ids_and_matches = (
        docs.select("doc_id")
        .filter("doc_id IS NOT NULL")
        .unionByName(matches, allowMissingColumns=True)
    )
    return ids_and_matches.groupBy("doc_id").agg(
        F.sort_array(F.collect_set("license")).alias("licenses"),
        F.max_by("category", strictness).alias("category"),
        F.max("containment").alias("containment"),
    )


@job
def document_licenses(
    spark: SparkSession, source_dir: str, min_percent: int = 85
) -> DataFrame:
    """Detect each document's licences and their most restrictive category."""
    return scan_licenses(read_corpus(spark, source_dir), min_percent=min_percent)
