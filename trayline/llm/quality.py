"""Document quality scoring and filtering using ordinal regression on hashed text features.

Feature hashing and scoring run map-side. Training gathers only the features of a bounded sample of
rated documents, and runs in an executor task so that the driver never holds them.
"""

import string

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trayline.jobs import job
from trayline.llm.batches import (
    flatten_list_array,
    to_list_array,
    to_struct_array,
    hash_words,
    with_small_arrow_batches,
    counts_to_row_indices,
    splitmix64,
    split_words,
)
from trayline.llm.corpus import read_corpus
from trayline.llm.ordinal import OrdinalModel, SparseRows, fit_ordinal
from trayline.operators.ranking import latest_per_key
from trayline.operators.reshape import create_literal_df
from trayline.session import materialize

JUNK, TOXIC, CLEAN = range(3)

_COLUMN_MASK = (1 << 31) - 1
_STEM_BYTES = (4, 6)
# A text has hundreds of word features but few shape features. Upweight shapes so that words do not dominate.
_SHAPE_SCALE = 8
_PUNCTUATION = string.punctuation.encode()
# Word shapes map lowercase letters and non-ASCII bytes to "a", uppercase letters to "A" and digits to "0".
_SHAPE_TABLE = bytes.maketrans(
    string.ascii_lowercase.encode()
    + bytes(range(128, 256))
    + (string.ascii_uppercase + string.digits).encode(),
    b"a" * (26 + 128) + b"A" * 26 + b"0" * 10,
)


def _count_cells(
    rows: np.ndarray, hashes: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the distinct (row, column) cells in sorted order, with their counts."""
    cells, counts = np.unique(
        rows << 32 | (hashes & _COLUMN_MASK).astype(np.int64), return_counts=True
    )
    return cells >> 32, cells & _COLUMN_MASK, counts


def hashed_features(texts: pa.Array) -> SparseRows:
    """Hash each word's normalised form, stems and suffix shape. The shape also encodes if it repeats the previous word.

    A word or stem feature starts at 1 and saturates towards 2 with repetition. It is not normalised by text length,
    since one slur makes even a long text toxic. A shape feature scales with the square root of its relative
    frequency. Shapes hash to the odd columns.
    """
    words = split_words(texts)
    row_indices = counts_to_row_indices(words.counts)
    normalised = [word.strip(_PUNCTUATION).lower() for word in words.distinct]
    prefixes = np.array(normalised, "S8").view("<u8")
    word_hashes = np.stack(
        [
            hash_words(normalised),
            *(splitmix64(prefixes % 256**size) for size in _STEM_BYTES),
        ]
    )
    shape_hashes = hash_words(
        [word[-3:].translate(_SHAPE_TABLE) for word in words.distinct]
    )
    is_repeat = (np.diff(words.codes, prepend=-1) == 0) & (
        np.diff(row_indices, prepend=-1) == 0
    )
    hashes = np.vstack(
        [
            (2 * word_hashes)[:, words.codes],
            2 * (shape_hashes[words.codes] + is_repeat) + 1,
        ]
    )
    rows, columns, counts = _count_cells(row_indices, hashes)
    values = (2 * counts / (counts + 1)).astype(np.float32)
    shape_indices = np.flatnonzero(columns & 1)
    values[shape_indices] = _SHAPE_SCALE * np.sqrt(
        counts[shape_indices] / words.counts[rows[shape_indices]]
    )
    return SparseRows(
        columns.astype(np.int32), values, np.bincount(rows, minlength=len(texts))
    )


def _select_within_budget(sizes: list[tuple[int, int]], budget: int) -> list[int]:
    """Greedily select sample keys, in order, whose sizes fit the budget. Those over 1% of it are considered last."""
    selected, remaining = [], budget
    for _, sample_key, size in sorted(
        (100 * size > budget, sample_key, size) for sample_key, size in sizes
    ):
        if size <= remaining:
            selected.append(sample_key)
            remaining -= size
    if not selected:
        raise ValueError(
            f"Every rated text has more than {budget} features. Raise sample_values."
        )
    return selected


def fit_quality_model(
    docs: DataFrame,
    ratings: DataFrame,
    n_grades: int,
    sample_rows: int = 10_000,
    sample_values: int = 6_000_000,
    n_weights: int = 2048,
    penalty: float = 0.01,
    seed: int = 0,
) -> OrdinalModel | None:
    """Fit a model to ``docs`` (doc_id, text) and ``ratings`` (doc_id, grade from 0 to ``n_grades`` - 1).

    Training uses a seeded sample of at most ``sample_rows`` rated documents, or fewer if their full texts
    have more than ``sample_values`` features in total. Very long texts never displace shorter ones: they
    are skipped if they exceed the remaining budget. Raises ``ValueError`` if no text fits.
    Null ids, null or unknown grades and texts without words are ignored. For duplicate ids, the minimum
    grade and the lexicographically greatest text are used. Returns ``None`` if there is no training data.
    """

    @F.arrow_udf("columns array<int>, values array<float>")
    def extract_features(texts: pa.Array) -> pa.Array:
        rows = hashed_features(texts)
        return to_struct_array(
            columns=to_list_array(rows.columns, rows.counts),
            values=to_list_array(rows.values, rows.counts),
        )

    def fit(training_data: pa.Table) -> pa.Table:
        table = training_data.sort_by("draw")
        rows = SparseRows(
            flatten_list_array(table["columns"])[0],
            *flatten_list_array(table["values"]),
        )
        model = fit_ordinal(
            rows, table["grade"].to_numpy(), n_grades, n_weights, penalty
        )
        return pa.table({"model": [cloudpickle.dumps(model)]})

    texts = with_small_arrow_batches(docs).select("doc_id", "text")
    sample_key = F.xxhash64(F.lit(seed), "doc_id").alias("draw")
    valid_ratings = ratings.filter(F.col("grade").isin(*range(n_grades)))
    grades = valid_ratings.groupBy("doc_id").agg(
        F.min("grade").cast("int").alias("grade")
    )
    sampled_grades = (
        grades.join(texts, "doc_id", "left_semi")
        .orderBy(sample_key, "doc_id")
        .limit(sample_rows)
    )
    rated_docs = latest_per_key(
        texts.join(F.broadcast(sampled_grades), "doc_id"), ["doc_id"], ["text"]
    )
    sample = materialize(
        rated_docs.select(
            sample_key, "grade", extract_features("text").alias("row")
        ).select("draw", "grade", "row.*")
    )
    sample = sample.filter("size(columns) > 0")

    if not (sizes := sample.select("draw", F.size("columns")).collect()):
        return None
    selected_keys = create_literal_df(
        docs.sparkSession, "draw long", zip(_select_within_budget(sizes, sample_values))
    )
    model_df = (
        sample.join(F.broadcast(selected_keys), "draw", "left_semi")
        .groupBy()
        .applyInArrow(fit, "model binary")
    )
    return cloudpickle.loads(model_df.collect()[0].model)


def score_quality(
    docs: DataFrame,
    model: OrdinalModel | None,
    min_grade: int,
    min_probability: float = 0.5,
) -> DataFrame:
    """Add the columns ``expected_grade``, ``tail_probability`` (``P(grade >= min_grade)``) and ``kept``.

    Each row is scored independently on its full ``text``, so duplicates are retained and get the same score.
    Null texts and texts without words get the lowest grade with probability 1. If ``model`` is ``None``,
    the scores are null and all rows are kept. Existing columns with these names are overwritten.
    """
    if model is None:
        null_score = F.lit(None).cast("double")
        return docs.withColumns(
            {
                "expected_grade": null_score,
                "tail_probability": null_score,
                "kept": F.lit(True),
            }
        )

    @F.arrow_udf("expected double, tail double")
    def predict(texts: pa.Array) -> pa.Array:
        rows = hashed_features(texts)
        tail_probs = model.tails(rows)
        tail_probs[rows.counts == 0, 1:] = 0
        return to_struct_array(
            expected=tail_probs[:, 1:].sum(axis=1), tail=tail_probs[:, min_grade]
        )

    score = predict("text")
    return with_small_arrow_batches(docs).withColumns(
        {
            "expected_grade": score.expected,
            "tail_probability": score.tail,
            "kept": score.tail >= min_probability,
        }
    )


def grades_from_labels(labels: DataFrame) -> DataFrame:
    """Map the ``quality`` and ``toxic`` flags to ordinal grades: junk < well-formed but toxic < clean."""
    toxicity_grade = F.when(F.col("toxic") == 1, TOXIC).when(F.col("toxic") == 0, CLEAN)
    grade = F.when(F.col("quality") == 0, JUNK).when(
        F.col("quality") == 1, toxicity_grade
    )
    return labels.select("doc_id", grade.alias("grade"))


def classify_with_labels(
    docs: DataFrame, labels: DataFrame, min_probability: float = 0.5
) -> DataFrame:
    """Train a three-grade model on ``labels`` and mark documents that are likely to be clean as ``kept``."""
    model = fit_quality_model(docs, grades_from_labels(labels), n_grades=CLEAN + 1)
    return score_quality(docs, model, CLEAN, min_probability)


@job
def grade_documents(
    spark: SparkSession, source_dir: str, min_probability: float = 0.5
) -> DataFrame:
    """Return each document's expected grade, its probability of being clean, and whether it is kept."""
    scored_docs = classify_with_labels(
        read_corpus(spark, source_dir),
        read_corpus(spark, source_dir, "labels"),
        min_probability,
    )
    return scored_docs.select("doc_id", "expected_grade", "tail_probability", "kept")
