"""Synthetic text and small DataFrames for the corpus tests."""

import random

from pyspark.sql import functions as F

from tests.support import frame

SYLLABLES = "ba de ki lo mu na pe ri so tu é ß th ing er".split()


def words(count, seed):
    """Generate synthetic words, deterministic for a given seed."""
    rng = random.Random(seed)
    return ["".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(count)]


def generate_text(count, seed):
    return " ".join(words(count, seed))


def documents(spark, texts):
    """Create a (doc_id, text) DataFrame from (doc_id, text) pairs or from plain texts, numbered from 0."""
    records = [
        text if isinstance(text, tuple) else (doc_id, text)
        for doc_id, text in enumerate(texts)
    ]
    return frame(spark, "doc_id long, text string", records)


def embeddings(spark, records):
    """Create a DataFrame from (vec_id, embedding, label) records. Embeddings may be NumPy arrays."""
    data = [
        (vec_id, getattr(vector, "tolist", lambda: vector)(), label)
        for vec_id, vector, label in records
    ]
    return frame(spark, "vec_id long, embedding array<float>, label int", data)


def with_conflicting_columns(df, *names):
    """Add string columns whose names collide with those an operator uses internally."""
    return df.withColumns(dict.fromkeys(names, F.lit("clash")))
