"""Tests for ordinal regression and the quality classifier. Junk and toxic samples are synthetic."""

import math
import os
import re
import string
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from xxhash import xxh3_64_intdigest

from tests.llm.samples import documents, generate_text, with_conflicting_columns, words
from tests.support import collect_by_key, frame, rows
from trayline.llm import quality
from trayline.llm.batches import splitmix64
from trayline.llm.corpus import read_corpus
from trayline.llm.ordinal import SparseRows, fit_ordinal
from trayline.llm.quality import (
    CLEAN,
    JUNK,
    TOXIC,
    fit_quality_model,
    grade_documents,
    grades_from_labels,
    hashed_features,
    score_quality,
)

RATING_SCHEMA = "doc_id long, grade int"


def generate_graded_text(grade, seed, length=60):
    if grade == JUNK:
        return " ".join(f"{word}$$$" for word in words(length, seed))
    return generate_text(length, seed) + (" nincompoop" if grade == TOXIC else "")


@pytest.fixture(scope="module")
def rated(spark):
    docs = documents(
        spark, [generate_graded_text(doc_id % 3, doc_id) for doc_id in range(300)]
    )
    return docs, frame(
        spark, RATING_SCHEMA, [(doc_id, doc_id % 3) for doc_id in range(300)]
    )


@pytest.fixture(scope="module")
def model(rated):
    return fit_quality_model(*rated, n_grades=3)


def test_fit_recovers_true_weights_and_thresholds():
    rng = np.random.default_rng(0)
    values = rng.normal(size=(20_000, 2))
    weights = [2, -1]
    thresholds = [-2, 0, 0.5, 3]
    grades = (
        (values @ weights + rng.logistic(size=len(values)))[:, None] > thresholds
    ).sum(axis=1)
    features = SparseRows(
        np.tile([7, 9], len(values)), values.ravel(), np.full(len(values), 2)
    )
    fitted = fit_ordinal(features, grades, n_grades=5, n_weights=10, penalty=1e-3)
    assert dict(zip(fitted.columns, fitted.weights)) == pytest.approx(
        {7: 2, 9: -1}, abs=0.1
    )
    assert fitted.thresholds == pytest.approx(thresholds, abs=0.1)
    tail_probs = fitted.tails(features)
    assert (np.diff(tail_probs) <= 0).all()
    assert tail_probs[:, 1:].sum(axis=1).mean() == pytest.approx(
        grades.mean(), abs=0.02
    )


def test_fit_converges_to_same_minimum_regardless_of_row_order():
    grades = np.random.default_rng(0).choice(3, 400, p=[0.15, 0.1, 0.75])
    texts = [
        generate_graded_text(grade, i, 5 + i % 90) for i, grade in enumerate(grades)
    ]
    features = hashed_features(pa.array(texts))
    reversed_features = hashed_features(pa.array(texts[::-1]))
    fitted = fit_ordinal(features, grades, n_grades=3, n_weights=12, penalty=0.01)
    fitted_reversed = fit_ordinal(
        reversed_features, grades[::-1], n_grades=3, n_weights=12, penalty=0.01
    )
    assert fitted.thresholds == pytest.approx(fitted_reversed.thresholds, abs=0.01)
    # At the minimum, the loss has zero gradient with respect to a uniform shift of all thresholds.
    tail_probs = fitted.tails(features)
    row_indices = np.arange(len(grades))
    gradient = (
        1 - tail_probs[row_indices, grades] - tail_probs[row_indices, grades + 1]
    ).sum() + 0.01 * fitted.thresholds.sum()
    assert gradient == pytest.approx(0, abs=1e-3)


def test_thresholds_stay_ordered_with_unobserved_grades():
    features = SparseRows(np.arange(40) % 2, np.ones(40), np.ones(40, int))
    fitted = fit_ordinal(
        features, 3 * (np.arange(40) % 2), n_grades=5, n_weights=4, penalty=0.01
    )
    assert (
        np.isfinite(fitted.thresholds).all() and (np.diff(fitted.thresholds) > 0).all()
    )
    assert fitted.tails(features)[:2, 1:].sum(axis=1) == pytest.approx([0, 3], abs=0.1)


def test_ranks_holdout_documents_by_grade_and_keeps_clean_ones(spark, data_dir):
    docs = read_corpus(spark, str(data_dir / "sf0.1"))
    ratings_df = grades_from_labels(
        read_corpus(spark, str(data_dir / "sf0.1"), "labels")
    )
    fitted = fit_quality_model(docs, ratings_df.filter("doc_id % 4 > 0"), n_grades=3)
    holdout_df = score_quality(
        docs.join(ratings_df.filter("doc_id % 4 = 0"), "doc_id"), fitted, CLEAN
    )
    means_df = (
        holdout_df.selectExpr("grade", "expected_grade", "int(kept) AS kept")
        .groupBy("grade")
        .avg()
    )
    mean_scores, keep_rates = zip(
        *collect_by_key(
            means_df, "grade", "`avg(expected_grade)`", "`avg(kept)`"
        ).values()
    )
    assert mean_scores[JUNK] < 0.2 < mean_scores[TOXIC] < 1.6 < mean_scores[CLEAN]
    assert (
        keep_rates[JUNK] < 0.03
        and keep_rates[TOXIC] < 0.15
        and keep_rates[CLEAN] > 0.99
    )


def test_handles_edge_case_rows_and_scores_long_texts_without_truncation(spark, model):
    clean_text = generate_text(80, -1)
    long_text = " ".join([generate_text(80, -2)] * 2000)
    texts = [
        (1, clean_text),
        (1, clean_text),
        (None, clean_text),
        (2, None),
        (3, ""),
        (4, " \n"),
        (5, long_text),
        (6, f"{long_text} Nincompoop!"),
    ]
    scored_df = score_quality(
        with_conflicting_columns(
            documents(spark, texts), "kept", "expected_grade", "note"
        ),
        model,
        CLEAN,
    )
    assert rows(scored_df, "doc_id", "round(expected_grade)", "kept", "note") == [
        (doc_id, grade, grade == CLEAN, "clash")
        for doc_id, grade in [
            (None, 2),
            (1, 2),
            (1, 2),
            (2, 0),
            (3, 0),
            (4, 0),
            (5, 2),
            (6, 1),
        ]
    ]
    assert score_quality(documents(spark, []), model, CLEAN).isEmpty()


def test_keeps_documents_at_or_above_minimum_grade(spark, model):
    docs = documents(
        spark, [generate_graded_text(grade, -3) for grade in (JUNK, TOXIC, CLEAN)]
    )
    assert rows(score_quality(docs, model, TOXIC).filter("kept"), "doc_id") == [
        TOXIC,
        CLEAN,
    ]


@pytest.mark.parametrize(
    "bound, most_rows", [({"sample_rows": 40}, 40), ({"sample_values": 1000}, 12)]
)
def test_training_sample_respects_size_limits(rated, monkeypatch, bound, most_rows):
    monkeypatch.setattr(quality, "fit_ordinal", lambda features, *_: features)
    sample = fit_quality_model(*rated, n_grades=3, **bound)
    assert 0 < len(sample.counts) <= most_rows and len(sample.values) <= bound.get(
        "sample_values", np.inf
    )


def test_fit_succeeds_when_first_sampled_document_is_oversized(spark, rated):
    docs, ratings_df = rated
    first_id = rows(docs, "xxhash64(0, doc_id)", "doc_id")[0][1]
    oversized_df = documents(spark, [(first_id, " ".join(map(str, range(60_000))))])
    fitted = fit_quality_model(
        docs.filter(f"doc_id <> {first_id}").union(oversized_df),
        ratings_df,
        3,
        sample_values=50_000,
    )
    assert rows(score_quality(docs, fitted, CLEAN).filter("kept"), "doc_id") == list(
        range(CLEAN, 300, 3)
    )
    with pytest.raises(ValueError, match="Raise sample_values"):
        fit_quality_model(oversized_df, ratings_df, 3, sample_values=50_000)


def test_scores_match_word_by_word_reference(spark, model):
    weights = Counter(dict(zip(model.columns, model.weights)))
    expected = []
    texts = [
        f"{generate_graded_text(i % 3, -i, 5 + i)} So so so, 42" for i in range(30)
    ]
    for tokens in (text.encode().split() for text in texts):
        lexical_counts, shape_counts = Counter(), Counter()
        for previous, word in zip([None, *tokens], tokens):
            normalised = word.strip(string.punctuation.encode()).lower()
            prefix_hashes = splitmix64(
                np.uint64(
                    [int.from_bytes(normalised[:size], "little") for size in (4, 6)]
                )
            ).tolist()
            lexical_counts.update(
                2 * value % 2**31
                for value in (xxh3_64_intdigest(normalised), *prefix_hashes)
            )
            shape = re.sub(
                rb"\d",
                b"0",
                re.sub(b"[A-Z]", b"A", re.sub(rb"[a-z\x80-\xff]", b"a", word[-3:])),
            )
            shape_counts[
                (2 * (xxh3_64_intdigest(shape) + (word == previous)) + 1) % 2**31
            ] += 1
        score = sum(
            weights[column] * 2 * n / (n + 1) for column, n in lexical_counts.items()
        )
        score += sum(
            weights[column] * 8 * math.sqrt(n / len(tokens))
            for column, n in shape_counts.items()
        )
        expected.append(
            sum(1 / (1 + math.exp(threshold - score)) for threshold in model.thresholds)
        )
    actual = collect_by_key(
        score_quality(documents(spark, texts), model, CLEAN), "doc_id", "expected_grade"
    )
    assert list(actual.values()) == pytest.approx(expected, abs=1e-5)


def test_job_grades_every_document(spark, rated, tmp_path):
    docs, ratings_df = rated
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    labels_df = ratings_df.filter("doc_id < 200").selectExpr(
        "doc_id", "int(grade > 0) AS quality", "int(grade = 1) AS toxic"
    )
    labels_df.write.parquet(str(tmp_path / "labels.parquet"))
    assert collect_by_key(grade_documents(spark, str(tmp_path)), "doc_id", "kept") == {
        doc_id: doc_id % 3 == CLEAN for doc_id in range(300)
    }


def test_fit_drops_invalid_ratings_and_deduplicates_documents(spark, monkeypatch):
    docs = with_conflicting_columns(
        documents(
            spark, [(1, "a"), (1, "b"), (2, None), (3, "c"), (4, "d"), (None, "e")]
        ),
        "grade",
    )
    ratings_df = frame(
        spark,
        RATING_SCHEMA,
        [(1, 2), (1, 1), (2, 0), (3, None), (4, 7), (None, 0), (9, 0)],
    )
    monkeypatch.setattr(quality, "fit_ordinal", lambda _, grades, *__: grades.tolist())
    assert fit_quality_model(docs, ratings_df, n_grades=3) == [1]


def test_handles_empty_or_single_grade_training_data(spark):
    docs = documents(spark, ["a b", "c"])
    unscored_df = score_quality(
        docs, fit_quality_model(docs, frame(spark, RATING_SCHEMA, []), 3), CLEAN
    )
    assert rows(unscored_df, "expected_grade", "kept") == [(None, True)] * 2
    clean_only_model = fit_quality_model(
        docs, frame(spark, RATING_SCHEMA, [(0, CLEAN)]), 3
    )
    assert rows(score_quality(docs, clean_only_model, CLEAN), "kept") == [True, True]


def test_maps_labels_to_grades(spark):
    records = [(1, 0, None), (2, 1, 1), (3, 1, 0), (4, 1, None), (5, None, 1)]
    labels_df = frame(spark, "doc_id long, quality int, toxic int", records)
    assert collect_by_key(grades_from_labels(labels_df), "doc_id", "grade") == {
        1: JUNK,
        2: TOXIC,
        3: CLEAN,
        4: None,
        5: None,
    }


def test_fit_runs_outside_driver_process(rated, monkeypatch):
    monkeypatch.setattr(quality, "fit_ordinal", lambda *_: os.getpid())
    assert fit_quality_model(*rated, 3) not in (None, os.getpid())
