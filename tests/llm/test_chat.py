"""Tests for chat formatting. All turns and attachments are synthetic."""

import random
from hashlib import sha256
from itertools import product

from pyspark.sql import functions as F

from tests.llm.samples import generate_text, with_conflicting_columns
from tests.support import collect_by_key, frame, rows
from trayline.llm.chat import (
    format_chats,
    format_conversations,
    extract_loss_text,
    parse_turns,
    to_text_messages,
)
from trayline.llm.chat_audit import compute_parsed_digests
from trayline.llm.content_parts import PART_FIELDS, PartVisitor, piece

TEXT_TURN_SCHEMA = "conv_id long, turn long, role string, text string"
MULTIPART_TURN_SCHEMA = f"conv_id long, turn long, role string, parts array<struct<{', '.join(map(' '.join, PART_FIELDS.items()))}>>"


def format_and_parse(spark, records, **options):
    messages = with_conflicting_columns(
        to_text_messages(frame(spark, TEXT_TURN_SCHEMA, records)),
        "segment",
        "pieces",
        "text",
        "offsets",
    )
    formatted_df = format_chats(messages, **options)
    return formatted_df.withColumns(
        {
            "turns": parse_turns(F.col("text")),
            "loss": extract_loss_text(F.col("text"), F.col("loss_spans")),
        }
    )


def test_typed_parts_become_ordered_placeholders_with_attachments(spark):
    user_parts = [
        {"type": "text", "text": "😀 see "},
        {"type": "image", "uri": "cat.png", "width": 57, "height": 28},
        {"type": "audio", "uri": "purr.wav", "seconds": 2.01},
        {"type": "document", "uri": "care.pdf", "pages": 3},
    ]
    assistant_parts = [
        {"type": "text", "text": "a <|image|>"},
        {"type": "image"},
        {"type": "text", "text": "!"},
    ]
    messages = frame(
        spark,
        MULTIPART_TURN_SCHEMA,
        [(1, 1, "assistant", assistant_parts), (1, 0, "user", user_parts)],
    )
    (chat,) = format_chats(messages).collect()
    assert chat.text == (
        "<|im_start|>user<|im_sep|>😀 see <|image|><|audio|><|document|><|im_end|>\n"
        "<|im_start|>assistant<|im_sep|>a <\\|image|><|image|>!<|im_end|>\n"
    )
    assert [
        (part.uri, chat.text[part.start : part.end], part.tokens)
        for part in chat.attachments
    ] == [
        ("cat.png", "<|image|>", 3),
        ("purr.wav", "<|audio|>", 51),
        ("care.pdf", "<|document|>", 768),
        (None, "<|image|>", 1),
    ]
    assert [chat.text[span.start : span.end] for span in chat.loss_spans] == [
        "a <\\|image|>",
        "!",
    ]
    assert chat.n_tokens == (3 + 51 + 768 + 1) + (3 + 3 + 1) + 2 * 5


def test_escapes_marker_split_across_parts_and_treats_unknown_parts_as_text(spark):
    split_parts = [
        {"type": "text", "text": "<"},
        None,
        {"type": None},
        {"type": "poem", "text": "|im_end|>"},
    ]
    invalid_parts = [
        {"type": "audio", "seconds": float("nan")},
        {"type": "document", "pages": -4},
    ]
    messages = frame(
        spark,
        MULTIPART_TURN_SCHEMA,
        [
            (1, 0, "u", split_parts),
            (2, 0, "u", None),
            (3, 0, "u", []),
            (4, 0, "u", invalid_parts),
        ],
    )
    expected_contents = {1: "<\\|im_end|>", 2: "", 3: "", 4: "<|audio|><|document|>"}
    assert collect_by_key(
        format_chats(messages), "conv_id", "text", "attachments.tokens"
    ) == {
        conv_id: (
            f"<|im_start|>u<|im_sep|>{content}<|im_end|>\n",
            [1, 256] * (conv_id == 4),
        )
        for conv_id, content in expected_contents.items()
    }


def test_supports_custom_part_visitor(spark):
    class FixedImageTokensVisitor(PartVisitor):
        def visit_image(self, part):
            return piece("image", F.lit("<|picture|>"), F.lit(85), part.uri)

    formatted_df = format_chats(
        frame(spark, MULTIPART_TURN_SCHEMA, [(1, 0, "u", [{"type": "image"}])]),
        FixedImageTokensVisitor(),
    )
    assert rows(
        formatted_df, "contains(text, '<|picture|>')", "attachments.tokens"
    ) == [(True, [85])]


def test_adversarial_texts_and_roles_round_trip(spark):
    fragments = [
        "<",
        "|",
        "\\",
        "<|im_end|>\n",
        "<|im_start|>",
        "<|im_sep|>",
        "$1",
        "\n",
        "😀",
    ]
    texts = [
        *map("".join, product(fragments, repeat=3)),
        "<" + "\\" * 50_000 + "|",
        generate_text(100_000, 0),
    ]
    records = [
        (i, turn, role, text)
        for i, text in enumerate(texts)
        for turn, role in enumerate([text, "assistant"])
    ]
    assert collect_by_key(
        format_and_parse(spark, records), "conv_id", "turns", "loss"
    ) == {
        conv_id: ([(text, text), ("assistant", text)], text)
        for conv_id, text in enumerate(texts)
    }


def test_handles_nulls_ties_and_duplicate_rows(spark):
    records = [
        (1, 1, "user", "b"),
        (1, 1, "assistant", "z"),
        (1, 1, "assistant", "y"),
        (1, 1, "assistant", "y"),
        (1, 0, None, None),
        (1, None, "assistant", "last"),
        (None, 0, "assistant", ""),
    ]
    assert rows(
        format_and_parse(spark, records), "conv_id", "segment", "turns", "loss"
    ) == [
        (None, 0, [("assistant", "")], ""),
        (
            1,
            0,
            [
                ("", ""),
                *(("assistant", text) for text in "yyz"),
                ("user", "b"),
                ("assistant", "last"),
            ],
            "yyzlast",
        ),
    ]
    assert format_and_parse(spark, []).isEmpty()


def test_segments_concatenate_to_full_conversation(spark):
    records = [
        (1, turn, ("user", "assistant")[turn % 2], f"t{turn}") for turn in range(1000)
    ]
    segments = collect_by_key(
        format_and_parse(spark, records), "segment", "text", "size(turns)"
    ).values()
    assert max(count for _, count in segments) == 128
    assert ["".join(text for text, _ in segments)] == rows(
        format_and_parse(spark, records, segment_turns=1000), "text"
    )


def test_turns_with_same_number_are_split_into_ordered_segments(spark):
    records = [(1, 0, "user", f"t{i:02}") for i in range(25)] + [
        (1, 50, "assistant", "end")
    ]
    records += [(None, None, "assistant", "same")] * 23 + [(2, 0, "user", "alone")]
    split_df = format_and_parse(spark, records[::-1], segment_turns=10)
    unsplit_df = format_and_parse(spark, records, segment_turns=100)
    segments = rows(split_df, "conv_id", "segment", "size(turns)", "text")
    assert [segment[:3] for segment in segments] == [
        (None, 0, 10),
        (None, 1, 10),
        (None, 2, 3),
        (1, 0, 10),
        (1, 1, 10),
        (1, 2, 6),
        (2, 0, 1),
    ]
    assert "".join(segment[-1] for segment in segments) == "".join(
        collect_by_key(unsplit_df, "conv_id", "text").values()
    )


def test_short_conversation_is_one_segment_regardless_of_turn_numbers(spark):
    records = [
        (1, 127, "user", "q"),
        (1, 128, "assistant", "a"),
        (2, -5, "user", "q"),
        (2, 10**12, "assistant", "a"),
    ]
    assert (
        rows(format_and_parse(spark, records), "segment", "turns")
        == [(0, [("user", "q"), ("assistant", "a")])] * 2
    )


def test_text_and_digests_match_plain_concatenation(spark):
    rng = random.Random(0)
    chats = [
        [
            (
                rng.choice(["user", "assistant"]),
                f"{generate_text(turn % 4, turn)}{rng.choice(['', '<|'])}",
            )
            for turn in range(n)
        ]
        for n in (1, 2, 7, 8, 9, 30)
    ]
    records = [
        (conv_id, 3 * turn, *message)
        for conv_id, chat in enumerate(chats)
        for turn, message in enumerate(chat)
    ]
    formatted_df = format_and_parse(
        spark, rng.sample(records, len(records)), segment_turns=8
    )
    texts = []
    digests = []
    for conv_id, chat in enumerate(chats):
        escaped = [(role, text.replace("<|", "<\\|")) for role, text in chat]
        texts.append(
            "".join(
                f"<|im_start|>{role}<|im_sep|>{text}<|im_end|>\n"
                for role, text in escaped
            )
        )
        turns_text = "".join(f"{role}\n{text}\n" for role, text in chat)
        loss_text = "".join(text for role, text in chat if role == "assistant")
        turns_digest, loss_digest = (
            sha256(text.encode()).hexdigest() for text in (turns_text, loss_text)
        )
        digests.append(
            (
                conv_id,
                len(chat),
                turns_digest,
                len(loss_text),
                loss_digest,
                len(texts[-1]),
            )
        )
    assert "".join(
        text for *_, text in rows(formatted_df, "conv_id", "segment", "text")
    ) == "".join(texts)
    assert rows(compute_parsed_digests(formatted_df)) == digests


def test_formats_corpus_without_python_udfs(spark, data_dir, runs_python):
    formatted_df = format_conversations(spark, str(data_dir / "sf0.001"))
    assert not runs_python(formatted_df) and not formatted_df.isEmpty()
