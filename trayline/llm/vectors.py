"""Shared helpers for embedding operators."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trayline.llm.batches import flatten_list_array, with_small_arrow_batches
from trayline.operators.ranking import latest_per_key


def deduplicate_embeddings(embeddings: DataFrame, *extra_cols: str) -> DataFrame:
    """Return one row (vec_id, embedding, *extra_cols) per non-null id, keeping the lexicographically greatest vector."""
    rows = with_small_arrow_batches(embeddings).selectExpr(
        "bigint(vec_id) AS vec_id", "embedding", *extra_cols
    )
    return latest_per_key(
        rows.filter("vec_id IS NOT NULL"), ["vec_id"], ["embedding", *extra_cols]
    )


def is_finite_nonzero(vector_col: str) -> Column:
    """Return whether a vector is non-null, nonzero and has only finite components."""
    is_finite = F.forall(vector_col, lambda value: F.abs(value) < float("inf"))
    return (is_finite & F.exists(vector_col, lambda value: value != 0)).eqNullSafe(True)


def to_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert equal-length vectors to a float64 matrix with one row per vector."""
    values, lengths = flatten_list_array(vectors)
    return values.astype(np.float64).reshape(len(lengths), lengths.max(initial=0))
