"""Top-k selection and deduplication by key.

A filter on ``row_number`` is planned as a window group limit on both sides of the shuffle, so each
map task emits at most ``k`` rows for a hot key. Rows are sorted by the keys in the order given, and the
sort is fastest when the first few bytes of the leading key distinguish most rows.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def desc_nulls_last(*cols: str) -> list[Column]:
    """Return descending sort expressions with nulls last."""
    return [F.desc_nulls_last(name) for name in cols]


def top_k_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    k: int,
    rank_col: str,
) -> DataFrame:
    """Return the first ``k`` rows per key by ``order``, numbered from 1 in ``rank_col``."""
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return df.withColumn(rank_col, row_number).filter(f"{rank_col} <= {k}")


def first_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column | str]
) -> DataFrame:
    """Return the first row per key by ``order``. Key comparisons are null-safe."""
    return top_k_per_key(df, keys, order, 1, "_position").drop("_position")


def latest_per_key(
    df: DataFrame, keys: Sequence[str], version_cols: Sequence[str]
) -> DataFrame:
    """Return the latest row per key according to ``version_cols``."""
    return first_per_key(df, keys, desc_nulls_last(*version_cols))
