"""Read the vocabulary files of public tokenizers."""

import json
import os
from pathlib import Path

DEFAULT_TOKENIZER = "byte_bpe_50k.json"

# Byte-level vocabularies map these bytes to the same code point, and all others to 256, 257, ... in order.
_PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_REMAPPED_BYTES = dict(
    enumerate(sorted(set(range(256)) - set(_PRINTABLE_BYTES)), start=256)
)


def resolve_tokenizer_path(path: str | None) -> Path:
    """Return the given path, falling back to the default tokenizer file in ``TOKENIZER_DIR``."""
    return Path(path) if path else Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)


def read_tokenizer(path: str | None) -> dict:
    """The content of a ``tokenizer.json`` file."""
    return json.loads(resolve_tokenizer_path(path).read_text("utf-8"))


def token_bytes(token: str) -> bytes:
    """Decode a byte-level vocabulary token to its raw bytes."""
    return token.translate(_REMAPPED_BYTES).encode("latin-1")


def is_plain_byte_level(tokenizer: dict) -> bool:
    """Return whether this is byte-level BPE with standard pre-tokenization and no options that alter text or merges."""
    model = tokenizer["model"]
    pre_tokenizer = tokenizer.get("pre_tokenizer") or {}
    unsupported_options = [
        tokenizer.get("normalizer"),
        pre_tokenizer.get("add_prefix_space"),
        not pre_tokenizer.get("use_regex", True),
        *map(
            model.get,
            (
                "dropout",
                "continuing_subword_prefix",
                "end_of_word_suffix",
                "ignore_merges",
            ),
        ),
        *(
            token.get(name)
            for token in tokenizer["added_tokens"]
            for name in ("single_word", "lstrip", "rstrip")
        ),
    ]
    return (
        model["type"] == "BPE"
        and pre_tokenizer.get("type") == "ByteLevel"
        and not any(unsupported_options)
    )
