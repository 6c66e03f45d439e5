"""Turn raw documents into training tokens: quality filtering, deduplication, source mixing and tokenization.

Each stage consumes the full output of the previous one. Its result is materialized as Parquet, so losing
an executor never recomputes an earlier stage. Every stage ignores columns outside the ``documents``
schema, processes texts of any length without truncation, and returns an empty result for empty input.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trayline.llm.bpe import load_tokenizer, encode_and_decode
from trayline.llm.corpus import read_corpus
from trayline.llm.jaccard import drop_near_duplicates
from trayline.llm.mixing import mix_sources, repeat_documents, word_count
from trayline.llm.quality import classify_with_labels
from trayline.session import materialize, apply_session_defaults

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def _documents(df: DataFrame) -> DataFrame:
    apply_session_defaults(df.sparkSession)
    return df.select(*DOCUMENT_COLUMNS)


def keep_clean(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out documents that are likely junk or toxic, or contain no words. Keep all if there are no labels.

    Duplicate rows are kept or dropped together. Very long texts are scored in full, but not trained on if too large.
    """
    return _documents(
        classify_with_labels(
            _documents(docs), read_corpus(spark, sf_dir, "labels")
        ).filter("kept")
    )


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the lowest id in each near-duplicate cluster. Blank texts are kept; null ids are dropped.

    Duplicate rows are reduced to one. Very long texts are compared on their full shingle sets.
    """
    return drop_near_duplicates(_documents(docs))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample each source, including null, to its target weight. Copies keep their id.

    Duplicate rows each count toward the weight and are sampled identically. Very long texts are never truncated.
    """
    return _documents(repeat_documents(mix_sources(_documents(docs), word_count())))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize every row without truncation and flag whether decoding is lossless. Null text is treated as empty.

    Copies of a document are encoded once and numbered from 0 in ``epoch``.
    """
    lossless = (F.col("decoded") == F.coalesce("text", F.lit(""))).alias("lossless")
    distinct_df = (
        _documents(docs).groupBy(*DOCUMENT_COLUMNS).agg(F.count("*").alias("copies"))
    )
    output_columns = (
        "doc_id",
        "lang",
        "source",
        "copies",
        "n_tokens",
        "token_ids",
        lossless,
    )
    return repeat_documents(
        encode_and_decode(distinct_df, load_tokenizer()).select(*output_columns)
    ).drop("copies")


STAGES = [
    ("quality", keep_clean),
    ("near_duplicates", keep_one_per_group),
    ("mixing", mix),
    ("bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` in ``sf_dir``."""
    docs = read_corpus(spark, sf_dir)
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
