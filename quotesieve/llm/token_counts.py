"""Count greedy longest-match WordPiece tokens in linear time, without materialising the tokens.

Uses a count-only version of the automaton from Song et al., "Fast WordPiece Tokenization" (2021).
"""

import base64
from collections import deque
from collections.abc import Iterable, Sequence
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import try_divide
from sentencepiece import SentencePieceProcessor

from quotesieve.llm.corpus import with_measures
from quotesieve.llm.words import split_words

UNKNOWN = 0

# The trie has two roots: one for word-initial pieces and one for continuation pieces.
_CONTINUING, _OPENING, _NO_LINK = 0, 1, -1


class PieceAutomaton:
    """A trie of UTF-8 pieces with failure links. Word-initial pieces are marked with a leading space.

    When a node has no edge for the next byte, greedy matching emits some pieces and continues with the remaining
    suffix. Both depend only on the node, so it stores its *failure pop* count and a *failure link* to the suffix node.
    """

    def __init__(self, pieces: Iterable[bytes]):
        children: list[dict[int, int]] = [{}, {}]
        terminal_nodes = set()
        for piece in pieces:
            node = _OPENING if piece.startswith(b" ") else _CONTINUING
            for byte in piece.removeprefix(b" "):
                node = children[node].setdefault(byte, len(children))
                if node == len(children):
                    children.append({})
            terminal_nodes.add(node)
        terminal_nodes.discard(_CONTINUING)

        self._edges = {
            node << 8 | byte: child
            for node, edges in enumerate(children)
            for byte, child in edges.items()
        }
        self._links = [
            _CONTINUING if node in terminal_nodes else _NO_LINK
            for node in range(len(children))
        ]
        self._popped = [int(node in terminal_nodes) for node in range(len(children))]
        queue = deque([_CONTINUING, _OPENING])
        while queue:
            parent = queue.popleft()
            for byte, node in children[parent].items():
                queue.append(node)
                if node not in terminal_nodes:
                    self._link(node, parent, byte)

    def _link(self, node: int, parent: int, byte: int) -> None:
        fail_node = self._links[parent]
        n_popped = self._popped[parent]
        while fail_node != _NO_LINK and fail_node << 8 | byte not in self._edges:
            fail_node, n_popped = (
                self._links[fail_node],
                n_popped + self._popped[fail_node],
            )
        if fail_node != _NO_LINK:
            self._links[node], self._popped[node] = (
                self._edges[fail_node << 8 | byte],
                n_popped,
            )

    def count(self, word: bytes) -> int:
        """Return the number of pieces in ``word``, or ``UNKNOWN`` if greedy matching fails."""
        get_child = self._edges.get
        failure_links = self._links
        pop_counts = self._popped
        node, total = _OPENING, 0
        for byte in word:
            while (child := get_child(node << 8 | byte)) is None:
                total += pop_counts[node]
                if (node := failure_links[node]) == _NO_LINK:
                    return UNKNOWN
            node = child
        while node != _CONTINUING:
            total += pop_counts[node]
            if (node := failure_links[node]) == _NO_LINK:
                return UNKNOWN
        return total


def read_pieces(path: str) -> list[bytes]:
    """Read the vocabulary from a tiktoken rank file, a SentencePiece ``.model``, or a WordPiece list using ``##``."""
    file = Path(path)
    if file.suffix == ".tiktoken":
        return [
            base64.b64decode(line.split()[0])
            for line in file.read_bytes().splitlines()
            if line
        ]
    if file.suffix == ".model":
        model = SentencePieceProcessor(model_file=str(file))
        non_special_ids = [
            n
            for n in range(len(model))
            if not (model.is_control(n) or model.is_unknown(n))
        ]
        return [
            (
                bytes.fromhex(piece[3:5])
                if model.is_byte(n)
                else piece.replace("▁", " ").encode()
            )
            for n, piece in zip(non_special_ids, model.id_to_piece(non_special_ids))
        ]
    return [
        line[2:] if line.startswith(b"##") else b" " + line
        for line in file.read_bytes().split()
    ]


def count_tokens(docs: DataFrame, pieces: Iterable[bytes]) -> DataFrame:
    """Add ``n_words``, ``n_tokens`` and ``n_unknown``. A word that cannot be tokenized counts as one unknown token.

    Words are split on ASCII whitespace, with no normalisation or length limit. All counts are 0 for null or empty
    text. Rows are processed independently, regardless of id, and without a shuffle. Other columns pass through
    unless an output column overwrites them. Empty input produces empty output.
    """
    automaton = PieceAutomaton(pieces)

    def count_batch(texts: pa.Array) -> dict[str, np.ndarray]:
        words = split_words(texts)
        piece_counts = np.fromiter(map(automaton.count, words.spellings()), np.int64)
        is_unknown = piece_counts == UNKNOWN
        return {
            "n_words": words.counts(),
            "n_tokens": words.totals(np.where(is_unknown, 1, piece_counts)),
            "n_unknown": words.totals(is_unknown),
        }

    return with_measures(
        docs, count_batch, "n_words bigint, n_tokens bigint, n_unknown bigint"
    )


def aggregate_token_counts(doc_counts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Sum the output of :func:`count_tokens` by ``keys`` (e.g. source), for planning a training mix.

    Null keys form their own group. ``tokens_per_word`` is null for groups with no words.
    """
    sums = [F.sum(name).alias(name) for name in ("n_words", "n_tokens", "n_unknown")]
    totals = doc_counts.groupBy(*keys).agg(F.count("*").alias("n_documents"), *sums)
    return totals.withColumn("tokens_per_word", try_divide("n_tokens", "n_words"))
