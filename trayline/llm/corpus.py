"""Read tables from a corpus directory."""

from pyspark.sql import DataFrame, SparkSession

from trayline.session import apply_session_defaults


def read_corpus(
    spark: SparkSession, source_dir: str, table: str = "documents"
) -> DataFrame:
    """Read the Parquet dataset ``<table>.parquet`` from ``source_dir``.

    The tables are ``documents`` (doc_id, text, source), ``labels`` (doc_id, quality, toxic),
    ``embeddings`` (vec_id, embedding, label) and ``conversations`` (conv_id, turn, role, text).
    """
    return apply_session_defaults(spark).read.parquet(f"{source_dir}/{table}.parquet")
