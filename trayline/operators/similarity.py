"""An exact Jaccard similarity join that avoids comparing all pairs.

It uses the prefix, length and position filters of Xiao et al., "Efficient Similarity Joins for
Near Duplicate Detection" (2008). With tokens sorted by ascending frequency, two sets can only be
similar if their prefixes share a token, so the most frequent tokens are rarely used as join keys.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trayline.operators.skew import as_lookup, salted_join
from trayline.session import materialize, materialize_all

# Filter tolerance, so that floating-point error never drops a valid pair.
_EPSILON = 1e-9


def jaccard_join(
    left: DataFrame,
    right: DataFrame,
    tokenize: Callable[[str], Column],
    threshold: float,
) -> DataFrame:
    """Return pairs of texts in the same block whose token sets have a Jaccard similarity of at least ``threshold``.

    Both inputs must have ``block`` and ``text`` columns, and ``tokenize`` maps a column name to an array of
    distinct tokens. The result has one row per ``block``, ``left_text`` and ``right_text``, with
    their ``similarity``.
    """
    if not 0 < threshold <= 1:
        raise ValueError(
            f"The threshold must be above 0 and at most 1, got {threshold}"
        )
    token_sets = materialize(_tokenize_rarest_first(left.unionByName(right), tokenize))

    def explode_prefixes(df: DataFrame, side: str) -> DataFrame:
        """Return one row per prefix token, with the token count from that position onward as ``<side>_rest``."""
        prefix_length = (
            f"size(tokens) - int(ceil({threshold}D * size(tokens) - {_EPSILON}D)) + 1"
        )
        return (
            df.distinct()
            .join(token_sets, "text")
            .selectExpr(
                "*",
                f"posexplode(slice(tokens, 1, {prefix_length})) AS (position, token)",
            )
            .selectExpr(
                "block",
                "token",
                f"text AS {side}_text",
                f"size(tokens) AS {side}_size",
                f"size(tokens) - position AS {side}_rest",
            )
        )

    min_overlap = (
        f"{threshold / (1 + threshold)}D * (left_size + right_size) - {_EPSILON}D"
    )
    # Materialize the prefixes for accurate size statistics; the optimizer assumes explode does not grow its input.
    # Salt the join because a frequent token in a large block causes many-to-many skew.
    candidates = (
        salted_join(
            *materialize_all(
                explode_prefixes(left, "left"), explode_prefixes(right, "right")
            ),
            ["token", "block"],
        )
        .filter(f"least(left_rest, right_rest) >= {min_overlap}")
        .select("block", "left_text", "right_text")
        .distinct()
    )
    overlap = "size(array_intersect(left_tokens, right_tokens))"
    return (
        candidates.join(token_sets.toDF("left_text", "left_tokens"), "left_text")
        .join(token_sets.toDF("right_text", "right_tokens"), "right_text")
        .selectExpr(
            *candidates.columns,
            f"{overlap} / (size(left_tokens) + size(right_tokens) - {overlap}) AS similarity",
        )
        .filter(F.col("similarity") >= threshold)
    )


def _tokenize_rarest_first(
    texts: DataFrame, tokenize: Callable[[str], Column]
) -> DataFrame:
    """Return each distinct ``text`` with its ``tokens`` sorted by ascending document frequency."""
    postings = (
        texts.groupBy("text").count().withColumn("token", F.explode(tokenize("text")))
    )
    frequencies = postings.groupBy("token").agg(F.sum("count").alias("frequency"))
    sorted_tokens = F.expr(
        "sort_array(collect_list(struct(frequency, token))).token AS tokens"
    )
    return (
        postings.join(as_lookup(frequencies, ["token"]), "token", "left")
        .groupBy("text")
        .agg(sorted_tokens)
    )
