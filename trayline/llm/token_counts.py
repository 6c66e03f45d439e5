"""Count greedy WordPiece tokens in linear time without materializing them.

Implements LinMaxMatch (Song et al., "Fast WordPiece Tokenization", 2021), storing only the length of each
node's failure pops list. The automaton runs once per distinct word in a batch. No shuffle is required.
"""

from collections import deque
from collections.abc import Iterable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trayline.jobs import job
from trayline.llm.batches import (
    to_struct_array,
    with_small_arrow_batches,
    row_sums,
    split_words,
)
from trayline.llm.corpus import read_corpus
from trayline.llm.vocabulary import (
    is_plain_byte_level,
    read_tokenizer,
    token_bytes,
    resolve_tokenizer_path,
)

_DEAD, _WORD_START, _CONTINUATION = range(3)


class WordPieceCounter:
    """Token counter backed by a trie of word-initial and continuation pieces.

    When a node has no edge for the next byte, longest-match tokenization would emit ``pops`` pieces from the
    bytes read so far. The node's failure link points to the remaining suffix, so no byte is read twice.
    """

    def __init__(
        self, initial_pieces: Iterable[bytes], continuation_pieces: Iterable[bytes]
    ):
        children: list[dict[int, int]] = [{}, {}, {}]
        terminal_nodes = set()
        for root, pieces in (
            (_WORD_START, initial_pieces),
            (_CONTINUATION, continuation_pieces),
        ):
            for piece in pieces:
                node = root
                for byte in piece:
                    node = children[node].setdefault(byte, len(children))
                    if node == len(children):
                        children.append({})
                terminal_nodes.add(node)

        links = [_DEAD] * len(children)
        pops = [0] * len(children)
        queue = deque([_WORD_START, _CONTINUATION])
        while queue:
            parent = queue.popleft()
            queue.extend(children[parent].values())
            for byte, node in children[parent].items():
                if node in terminal_nodes:
                    links[node], pops[node] = _CONTINUATION, 1
                    continue
                fallback, num_pops = links[parent], pops[parent]
                while fallback != _DEAD and byte not in children[fallback]:
                    fallback, num_pops = links[fallback], num_pops + pops[fallback]
                links[node], pops[node] = children[fallback].get(byte, _DEAD), num_pops
        self._children = children
        self._links = links
        self._pops = pops

    def count(self, word: bytes) -> int:
        """Return the number of greedily matched pieces in ``word``, or 0 if it cannot be tokenized."""
        children = self._children
        links = self._links
        pops = self._pops
        node, num_pieces = _WORD_START, 0
        for byte in word:
            while byte not in children[node]:
                if node == _DEAD:
                    return 0
                node, num_pieces = links[node], num_pieces + pops[node]
            node = children[node][byte]
        while node != _CONTINUATION:
            if node == _DEAD:
                return 0
            node, num_pieces = links[node], num_pieces + pops[node]
        return num_pieces


def _counter_from_word_pieces(tokens: list[str], prefix: str) -> WordPieceCounter:
    initial_pieces = (token.encode() for token in tokens)
    return WordPieceCounter(
        initial_pieces,
        (
            token.removeprefix(prefix).encode()
            for token in tokens
            if token.startswith(prefix)
        ),
    )


def load_counter(path: str | None = None) -> WordPieceCounter:
    """Read a WordPiece ``vocab.txt`` or ``tokenizer.json``, or take word pieces from a byte-level vocabulary.

    There, tokens that begin with a space open a word, as does any single byte, and the others continue one.
    """
    file = resolve_tokenizer_path(path)
    if file.suffix == ".txt":
        return _counter_from_word_pieces(file.read_text("utf-8").split("\n"), "##")
    tokenizer = read_tokenizer(path)
    model = tokenizer["model"]
    if model["type"] == "WordPiece":
        return _counter_from_word_pieces(
            list(model["vocab"]), model["continuing_subword_prefix"]
        )
    if not is_plain_byte_level(tokenizer):
        raise ValueError("Only WordPiece and byte-level vocabularies are supported.")
    pieces = [token_bytes(token) for token in model["vocab"]]
    initial_pieces = (
        piece.removeprefix(b" ")
        for piece in pieces
        if piece.startswith(b" ") or len(piece) == 1
    )
    return WordPieceCounter(
        initial_pieces, (piece for piece in pieces if not piece.startswith(b" "))
    )


def count_tokens(docs: DataFrame, counter: WordPieceCounter) -> DataFrame:
    """Add ``n_words``, ``n_tokens`` and ``n_unknown`` for the full ``text`` of every row, including duplicates.

    Words are split on ASCII whitespace, are not normalised and may have any length. A word that cannot
    be tokenized counts as one unknown token. Null and empty texts have counts of 0. Existing columns
    with the output names are overwritten.
    """

    @F.arrow_udf("n_words long, n_tokens long, n_unknown long")
    def count_batch(texts: pa.Array) -> pa.Array:
        words = split_words(texts)
        piece_counts = np.fromiter(map(counter.count, words.distinct), np.int64)[
            words.codes
        ]
        n_unknown = row_sums(piece_counts == 0, words.counts)
        return to_struct_array(
            n_words=words.counts,
            n_tokens=row_sums(piece_counts, words.counts) + n_unknown,
            n_unknown=n_unknown,
        )

    counts = count_batch("text")
    return with_small_arrow_batches(docs).withColumns(
        {name: counts[name] for name in ("n_words", "n_tokens", "n_unknown")}
    )


@job
def document_token_counts(
    spark: SparkSession, source_dir: str, tokenizer_file: str | None = None
) -> DataFrame:
    """Count the words and greedy WordPiece tokens in each document."""
    token_counts = count_tokens(
        read_corpus(spark, source_dir), load_counter(tokenizer_file)
    )
    return token_counts.select("doc_id", "n_words", "n_tokens", "n_unknown")
