"""Digests for verifying that formatted conversations contain every turn and have correct loss spans."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trayline.llm.chat import extract_loss_text, parse_turns
from trayline.operators.merge import semi_join, unseen
from trayline.operators.skew import broadcast_if_few
from trayline.session import materialize


def compute_parsed_digests(formatted: DataFrame) -> DataFrame:
    """Parse ``formatted`` and return counts and digests of each conversation's turns and loss text.

    Partial SHA-256 digests cannot be merged, so multi-segment conversations, and only those, are shuffled again.
    """
    multi_segment_ids = broadcast_if_few(
        materialize(
            formatted.groupBy("conv_id").count().filter("count > 1").select("conv_id")
        )
    )
    parsed = formatted.withColumn("turns", parse_turns(F.col("text"))).select(
        "conv_id",
        F.size("turns").alias("n_turns"),
        F.length("text").alias("chars"),
        F.struct(
            "segment",
            F.expr(
                r"array_join(transform(turns, one -> concat(one.role, '\n', one.text, '\n')), '') AS turns"
            ),
            extract_loss_text(F.col("text"), F.col("loss_spans")).alias("loss"),
        ).alias("part"),
    )
    single_segment = unseen(parsed, multi_segment_ids, ["conv_id"]).select(
        "conv_id", "n_turns", "chars", F.array("part")
    )
    multi_segment = (
        semi_join(parsed, multi_segment_ids, ["conv_id"])
        .groupBy("conv_id")
        .agg(
            F.sum("n_turns").alias("n_turns"),
            F.sum("chars").alias("formatted_chars"),
            F.sort_array(F.collect_list("part")).alias("parts"),
        )
    )
    return multi_segment.union(single_segment).selectExpr(
        "conv_id",
        "n_turns",
        "sha2(array_join(parts.turns, ''), 256) AS turns_sha256",
        "bigint(length(array_join(parts.loss, ''))) AS loss_chars",
        "sha2(array_join(parts.loss, ''), 256) AS loss_sha256",
        "formatted_chars",
    )
