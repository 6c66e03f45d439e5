"""Vectorised pre-tokenization for byte-level BPE.

A word (pre-token) is a run of letters, digits or other symbols with an optional leading space; a run of
whitespace; an English contraction; or a special token.
"""

import re
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from tokenizers.pre_tokenizers import ByteLevel

from trayline.llm.batches import counts_to_offsets

_UNSEEN, _LETTER, _DIGIT, _SIGN, _SPACE = range(5)
_REPRESENTATIVE_CHARS = {_LETTER: "a", _DIGIT: "0", _SIGN: "!"}
_CONTRACTION = re.compile("'(?:s|t|re|ve|m|ll|d)")
_MATCHES_NOTHING = r"\A(?!)"


class WordSplitter:
    """Splits texts into pre-tokens, caching the character class of each code point it sees."""

    def __init__(self, special_tokens: Sequence[str]):
        longest_first = sorted(special_tokens, key=len, reverse=True)
        self._special = re.compile(
            "|".join(map(re.escape, longest_first)) or _MATCHES_NOTHING
        )
        self._kinds = np.full(0x110000, _UNSEEN, np.uint8)

    def _kinds_of(self, code_points: np.ndarray) -> np.ndarray:
        """Classify code points using ``tokenizers`` as the reference, since Unicode versions disagree on letters."""
        pre_tokenize = ByteLevel(add_prefix_space=False).pre_tokenize_str
        for code_point in np.unique(
            code_points[self._kinds[code_points] == _UNSEEN]
        ).tolist():
            matches = (
                char_class
                for char_class, char in _REPRESENTATIVE_CHARS.items()
                if len(pre_tokenize(char + chr(code_point))) == 1
            )
            self._kinds[code_point] = next(matches, _SPACE)
        return self._kinds[code_points]

    def split(self, texts: list[str]) -> tuple[pa.Array, np.ndarray]:
        """Return all words in order as UTF-8 bytes, and the word count of each text."""
        joined = "".join(texts)
        code_points = np.frombuffer(joined.encode("utf-32-le"), np.uint32)
        text_offsets = counts_to_offsets(np.fromiter(map(len, texts), np.int64))
        special_spans = [
            (offset + match.start(), offset + match.end())
            for text, offset in zip(texts, text_offsets.tolist())
            for match in self._special.finditer(text)
        ]

        # The edges of texts and special tokens are hard boundaries: no splitting rule applies across them.
        is_boundary = np.zeros(len(code_points) + 1, bool)
        is_boundary[text_offsets] = True
        is_boundary[np.array(special_spans, np.int64)] = True
        char_classes = self._kinds_of(code_points)
        is_word_start = is_boundary.copy()
        is_word_start[1:-1] |= char_classes[1:] != char_classes[:-1]

        last_spaces = np.flatnonzero(
            (char_classes[:-1] == _SPACE)
            & (char_classes[1:] != _SPACE)
            & ~is_boundary[1:-1]
        )
        is_word_start[last_spaces] = True
        is_word_start[last_spaces + 1] = code_points[last_spaces] != ord(" ")
        for start, end in (match.span() for match in _CONTRACTION.finditer(joined)):
            if is_word_start[start] and not (
                is_boundary[start + 1] or is_boundary[end - 1]
            ):
                is_word_start[start + 1], is_word_start[end] = False, True
        for start, end in special_spans:
            is_word_start[start + 1 : end] = False

        data = joined.encode()
        character_offsets = np.flatnonzero(
            np.frombuffer(data + b"\0", np.uint8) & 0xC0 != 0x80
        )
        word_offsets = np.flatnonzero(is_word_start)
        buffers = [
            None,
            pa.py_buffer(character_offsets[word_offsets]),
            pa.py_buffer(data),
        ]
        words = pa.Array.from_buffers(pa.large_binary(), len(word_offsets) - 1, buffers)
        return words, np.diff(np.searchsorted(word_offsets, text_offsets))
