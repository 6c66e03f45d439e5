"""Tests for the pipeline stages, each run on the previous stage's output. Junk documents are synthetic."""

from collections import Counter

import pytest

import corpus_pipeline
from corpus_pipeline import DOCUMENT_COLUMNS, STAGES
from tests.llm.samples import generate_text, with_conflicting_columns
from tests.support import frame, rows
from trayline.session import materialize

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
CLEAN = range(100)
JUNK = range(100, 140)
COPIES = range(140, 150)


def corpus(spark, texts):
    records = [
        (doc_id, text, "en", f"src{doc_id % 3}", len(text))
        for doc_id, text in texts.items()
    ]
    return frame(spark, DOCUMENT_SCHEMA, records)


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = tmp_path_factory.mktemp("corpus")
    texts = {doc_id: generate_text(100, doc_id) for doc_id in CLEAN}
    texts |= {
        doc_id: generate_text(100, doc_id).upper().replace(" ", "!! ")
        for doc_id in JUNK
    }
    texts |= {
        doc_id: f"{texts[doc_id % 5]} {generate_text(doc_id % 2, doc_id)}"
        for doc_id in COPIES
    }
    corpus(spark, texts).write.parquet(str(path / "documents.parquet"))
    labels = [(doc_id, int(doc_id in CLEAN), 0) for doc_id in (*CLEAN[::2], *JUNK[::2])]
    frame(spark, "doc_id long, quality int, toxic int", labels).write.parquet(
        str(path / "labels.parquet")
    )
    return str(path)


def test_pipeline_applies_every_stage_end_to_end(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    ids_by_stage = {}
    for name, stage in STAGES:
        assert tuple(docs.columns) == DOCUMENT_COLUMNS
        docs = materialize(stage(spark, docs, folder))
        ids_by_stage[name] = rows(docs, "doc_id")
    assert ids_by_stage["quality"] == [*CLEAN, *COPIES]
    assert ids_by_stage["near_duplicates"] == list(CLEAN)
    assert Counter(doc_id % 3 for doc_id in ids_by_stage["mixing"]) == {
        0: 68,
        1: 27,
        2: 55,
    }
    copies = Counter(ids_by_stage["mixing"])
    assert rows(docs, "doc_id", "epoch") == [
        (doc_id, epoch) for doc_id in copies for epoch in range(copies[doc_id])
    ]
    assert set(rows(docs, "lossless AND n_tokens = size(token_ids)")) == {True}
    assert rows(corpus_pipeline.run(spark, folder)) == rows(docs)


@pytest.mark.parametrize(
    "name, expected",
    [
        ("quality", [None, 0, 0, 7]),
        ("near_duplicates", [0, 3, 5, 7]),
        ("mixing", [None, None, 0, 0, 0, 0, 3, 3, 5, 5, 7]),
        ("bpe", [None, 0, 0, 3, 5, 7]),
    ],
)
def test_each_stage_handles_edge_case_rows_and_empty_input(
    spark, folder, name, expected
):
    stage = dict(STAGES)[name]
    duplicate = (0, generate_text(100, 0), None, None, None)
    records = [
        duplicate,
        duplicate,
        (None, generate_text(100, 1), "en", None, 1),
        (3, None, None, None, None),
        (5, "", "en", None, 0),
    ]
    records.append((7, generate_text(50_000, 7), "en", "long", 0))
    docs = with_conflicting_columns(
        frame(spark, DOCUMENT_SCHEMA, records),
        "kept",
        "copies",
        "component_id",
        "token_ids",
    )
    assert rows(stage(spark, docs, folder), "doc_id") == expected
    assert stage(spark, frame(spark, DOCUMENT_SCHEMA, []), folder).isEmpty()
