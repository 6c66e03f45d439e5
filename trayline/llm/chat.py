"""Format conversations as training text with loss spans and attachment references.

Each turn is rendered as ``<|im_start|>role<|im_sep|>content<|im_end|>`` plus a newline. The content concatenates
the message parts: text is escaped and attachments become placeholders, so text cannot inject a marker or placeholder.
"""

import re
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trayline.jobs import job
from trayline.llm.content_parts import (
    ATTACHMENT_TYPES,
    PartVisitor,
    escape,
    piece,
    text_part,
    unescape,
)
from trayline.llm.corpus import read_corpus
from trayline.operators.numbering import number_rows
from trayline.operators.skew import as_lookup, broadcast_if_few
from trayline.session import materialize

TURN_START = "<|im_start|>"
ROLE_END = "<|im_sep|>"
TURN_END = "<|im_end|>\n"
_HEADER_TOKENS, _FOOTER_TOKENS = 3, 2


def to_text_messages(conversations: DataFrame) -> DataFrame:
    """Convert (conv_id, turn, role, text) rows to messages with a single text part."""
    return conversations.select(
        "conv_id", "turn", "role", F.array(text_part(F.col("text"))).alias("parts")
    )


def _merge_adjacent_text_parts(parts: Column) -> Column:
    """Merge adjacent text parts so that a control string split across them is still escaped."""

    def is_text(part: Column) -> Column:
        return ~part.type.isin(*ATTACHMENT_TYPES).eqNullSafe(True)

    def merge_part(acc: Column, part: Column) -> Column:
        last = F.try_element_at(acc, F.lit(-1))
        merged_last = F.array(
            last.withField("text", F.concat_ws("", last.text, part.text))
        )
        merged_parts = F.concat(F.slice(acc, 1, F.size(acc) - 1), merged_last)
        should_merge = last.isNotNull() & is_text(last) & is_text(part)
        return F.when(should_merge, merged_parts).otherwise(F.array_append(acc, part))

    empty_parts = F.slice(F.array(F.get(parts, 0)), 1, 0)
    return F.coalesce(
        F.aggregate(F.array_compact(parts), empty_parts, merge_part), empty_parts
    )


def _build_turn_pieces(visitor: PartVisitor, trained_role: str) -> Column:
    """Build a message's header, content and footer pieces, each with a ``trained`` flag."""
    header = piece(
        "marker",
        F.concat(F.lit(TURN_START), escape(F.col("role")), F.lit(ROLE_END)),
        F.lit(_HEADER_TOKENS),
    )
    footer = piece("marker", F.lit(TURN_END), F.lit(_FOOTER_TOKENS))
    pieces = F.concat(
        F.array(header),
        F.transform(_merge_adjacent_text_parts(F.col("parts")), visitor.visit),
        F.array(footer),
    )
    is_trained = F.col("role").eqNullSafe(trained_role)
    return F.transform(
        pieces, lambda p: p.withField("trained", is_trained & (p.type == "text"))
    )


def _piece_offsets(pieces: Column) -> Column:
    """Return the start offset of each piece and the end offset of the last, in code points."""
    initial = F.lit([0]).cast("array<int>")
    return F.aggregate(
        pieces,
        initial,
        lambda acc, p: F.array_append(acc, F.element_at(acc, -1) + F.length(p.text)),
    )


def _assign_segments(turns: DataFrame, max_turns: int) -> DataFrame:
    """Add a zero-based ``segment`` to ``turns`` (place, turn), incrementing every ``max_turns`` turns per ``place``.

    Only conversations with more than ``max_turns`` turns need row numbers, which come from a distributed sort.
    """
    oversized_keys = materialize(
        turns.groupBy("place")
        .count()
        .filter(F.col("count") > max_turns)
        .select("place")
    )
    if oversized_keys.isEmpty():
        return turns.selectExpr("*", "0L AS segment")
    oversized_keys = broadcast_if_few(oversized_keys)
    # Shuffle duplicate turns as one row with a count; otherwise they would all land in one range partition.
    turn_counts = (
        turns.join(oversized_keys, "place", "left_semi")
        .groupBy("place", "turn")
        .count()
    )
    runs = turn_counts.selectExpr(
        "*", f"explode(sequence(0, count - 1, {max_turns})) AS run"
    ).hint("rebalance")
    copies = runs.selectExpr(
        "place",
        "turn",
        f"explode(sequence(run, least(run + {max_turns}, count) - 1)) AS copy",
    )
    numbered = number_rows(copies, ["place", "turn", "copy"], "number")
    min_row_numbers = as_lookup(
        numbered.groupBy("place").agg(F.min("number").alias("first")), ["place"]
    )
    segmented = numbered.join(min_row_numbers, "place").selectExpr(
        "place", "turn", f"(number - first) DIV {max_turns} AS segment"
    )
    return (
        turns.join(oversized_keys, "place", "left_anti")
        .selectExpr("*", "0L AS segment")
        .unionByName(segmented)
    )


def format_chats(
    messages: DataFrame,
    visitor: PartVisitor = PartVisitor(),
    trained_role: str = "assistant",
    segment_turns: int = 128,
) -> DataFrame:
    """Format ``messages`` (conv_id, turn, role, parts) into rows of at most ``segment_turns`` turns.

    A conversation within the limit produces one row, regardless of how its turns are numbered. Longer ones are
    split by position to avoid collecting them in one task; concatenating ``text`` by ``segment`` restores them.
    ``loss_spans`` cover the text of ``trained_role``, and ``attachments`` lists each placeholder's type,
    uri and expanded token count. Both use zero-based code point offsets into the row's text.
    ``n_tokens`` is the attachment token count plus an estimate for the rest.

    Every row counts as a turn, including duplicates. Ties in turn number are ordered by role, then content, and
    null turn numbers sort last. A null role, text or parts array is treated as empty, text is never truncated, and
    rows with a null id form one conversation. Empty input gives empty output, and other columns are ignored.
    """
    turn = F.struct(
        F.isnull("turn"),
        "turn",
        "role",
        _build_turn_pieces(visitor, trained_role).alias("pieces"),
    )
    turns = _assign_segments(
        messages.select(F.struct("conv_id").alias("place"), turn.alias("turn")),
        segment_turns,
    )
    segments = turns.groupBy("place", "segment").agg(
        F.sort_array(F.collect_list("turn")).alias("turns")
    )
    with_offsets = segments.withColumn("pieces", F.flatten("turns.pieces")).withColumn(
        "offsets", _piece_offsets(F.col("pieces"))
    )

    def add_span(p: Column, index: Column) -> Column:
        return p.withField("start", F.get("offsets", index)).withField(
            "end", F.get("offsets", index + 1)
        )

    def select_pieces(condition: Callable[[Column], Column], *fields: str) -> Column:
        return F.transform(
            F.filter("pieces", condition),
            lambda p: F.struct(*(p[f].alias(f) for f in fields)),
        )

    loss_spans = select_pieces(lambda p: p.trained & (p.end > p.start), "start", "end")
    attachments = select_pieces(
        lambda p: p.type.isin(*ATTACHMENT_TYPES),
        "type",
        "uri",
        "start",
        "end",
        "tokens",
    )
    return with_offsets.withColumn("pieces", F.transform("pieces", add_span)).select(
        "place.*",
        "segment",
        F.array_join("pieces.text", "").alias("text"),
        loss_spans.alias("loss_spans"),
        attachments.alias("attachments"),
        F.aggregate(
            "pieces.tokens", F.lit(0).cast("long"), lambda total, tokens: total + tokens
        ).alias("n_tokens"),
    )


def parse_turns(text: Column) -> Column:
    """Parse formatted text into an array of unescaped (role, text) turns."""

    def parse_turn(turn: Column) -> Column:
        role = F.substring_index(turn, ROLE_END, 1)
        content = F.substring_index(F.substring_index(turn, TURN_END, 1), ROLE_END, -1)
        return F.struct(unescape(role).alias("role"), unescape(content).alias("text"))

    return F.transform(
        F.filter(F.split(text, re.escape(TURN_START)), lambda _, index: index > 0),
        parse_turn,
    )


def extract_loss_text(text: Column, spans: Column) -> Column:
    """Return the text covered by the loss spans, unescaped and concatenated."""
    return F.array_join(
        F.transform(
            spans,
            lambda span: unescape(
                F.substr(text, span.start + 1, span.end - span.start)
            ),
        ),
        "",
    )


@job
def format_conversations(
    spark: SparkSession, source_dir: str, segment_turns: int = 128
) -> DataFrame:
    """Format every conversation as training text, with loss spans covering the assistant's text."""
    return format_chats(
        to_text_messages(read_corpus(spark, source_dir, "conversations")),
        segment_turns=segment_turns,
    )
