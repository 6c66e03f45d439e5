"""Find collocations per language: phrases whose parts co-occur far more often than expected by chance."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trayline.jobs import job
from trayline.llm.corpus import read_corpus
from trayline.llm.phrase_counts import count_phrases
from trayline.operators.ranking import top_k_per_key
from trayline.operators.skew import as_lookup
from trayline.session import materialize, apply_session_defaults

# Spark applies a top-k limit before the shuffle only when k is at most this threshold (1,000 by default).
RANKING_DEFAULTS = {"spark.sql.optimizer.windowGroupLimitThreshold": "100000"}

_PHRASE_KEY = ["lang", "phrase"]
_COUNT_DECIMAL_TYPE = "decimal(19, 0)"


def _split_phrases(counts: DataFrame) -> DataFrame:
    """Split each phrase into ``head`` and ``tail`` at every word boundary ``k``, keeping its count as ``a``."""
    phrases = counts.filter("length > 1").selectExpr(
        *_PHRASE_KEY, "length", "f AS a", "explode(sequence(1, length - 1)) k"
    )
    return phrases.selectExpr(
        "*",
        "substring_index(phrase, ' ', k) AS head",
        "substring_index(phrase, ' ', k - length) AS tail",
    )


def _aggregate_extensions(splits: DataFrame) -> DataFrame:
    """Count each phrase's frequent one-word extensions on the left and right, and find their maximum frequency."""
    subphrases = splits.selectExpr(
        "lang",
        "a",
        "stack(2, tail, true, k = 1, head, false, k = length - 1) AS (phrase, to_the_left, by_one_word)",
    )
    extension_stats = (
        subphrases.filter("by_one_word")
        .groupBy(*_PHRASE_KEY)
        .agg(
            F.expr("count_if(to_the_left) AS left_extensions"),
            F.expr("count_if(NOT to_the_left) AS right_extensions"),
            F.max("a").alias("extended"),
        )
    )
    return as_lookup(extension_stats, _PHRASE_KEY)


def score_phrases(counts: DataFrame) -> DataFrame:
    """Score each phrase by its lowest-scoring split, taking the first split on ties.

    ``counts`` is the materialized output of :func:`count_phrases`. A split whose parts occur ``l`` and ``r``
    times in ``n`` words scores floor(1000 a n / (l r)), using exact decimal arithmetic. ``extended`` is the
    highest count among the phrase's frequent one-word extensions.
    """
    splits = _split_phrases(counts)
    score_expr = f"(a::{_COUNT_DECIMAL_TYPE} * n::{_COUNT_DECIMAL_TYPE} * 1000) DIV (l::{_COUNT_DECIMAL_TYPE} * r::{_COUNT_DECIMAL_TYPE})"
    return (
        splits.join(
            counts.selectExpr("lang", "phrase AS head", "f AS l"), ["lang", "head"]
        )
        .join(counts.selectExpr("lang", "phrase AS tail", "f AS r"), ["lang", "tail"])
        .join(counts.filter("length = 0").selectExpr("lang", "f AS n"), "lang")
        .groupBy(*_PHRASE_KEY, "a", "n")
        .agg(F.expr(f"min(struct({score_expr} AS score, k, l, r)) AS weakest"))
        .select(*_PHRASE_KEY, "a", "weakest.l", "weakest.r", "n", "weakest.score")
        .join(_aggregate_extensions(splits), _PHRASE_KEY, "left")
        .fillna(0)
    )


def mine_collocations(
    docs: DataFrame,
    max_words: int = 5,
    min_count: int = 100,
    top: int = 2000,
    nested_percent: int = 100,
) -> DataFrame:
    """Return the ``top`` ranked phrases of 2 to ``max_words`` words for each language in ``docs`` (lang, text).

    A phrase must occur at least ``min_count`` times. It is dropped as a fragment if a longer qualifying phrase
    accounts for at least ``nested_percent`` percent of its occurrences. Score ties are broken by descending
    count, then by UTF-8 byte order.

    A null language is treated as 'und', and null or empty text has no words. Text is never truncated, and
    duplicate rows are counted each time. Empty input gives empty output, and other columns are ignored.
    """
    if max_words < 2 or min_count < 1:
        raise ValueError("A collocation has at least two words and one occurrence.")
    apply_session_defaults(docs.sparkSession, RANKING_DEFAULTS)
    scored = score_phrases(materialize(count_phrases(docs, max_words, min_count)))
    non_fragments = scored.filter(
        f"extended = 0 OR 100 * extended < {nested_percent} * a"
    ).drop("extended")
    ranked = top_k_per_key(
        non_fragments, ["lang"], [F.desc("score"), F.desc("a"), "phrase"], top, "rank"
    )
    return ranked.select("lang", F.col("rank").cast("long"), *non_fragments.columns[1:])


@job
def phrase_collocations(
    spark: SparkSession,
    source_dir: str,
    max_words: int = 5,
    min_count: int = 100,
    top: int = 2000,
) -> DataFrame:
    """Rank each language's collocations, such as names, terms and boilerplate, by association strength."""
    return mine_collocations(read_corpus(spark, source_dir), max_words, min_count, top)
