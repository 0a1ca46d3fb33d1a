"""Tokenizers that map each token to a byte range of the input text."""

import json
import re
from collections.abc import Callable
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from sentencepiece import SentencePieceProcessor

from quotesieve.llm.encoding import ID_TYPE, Encoder
from quotesieve.llm.word_cache import WordCache
from quotesieve.llm.words import lengths_to_bounds, from_binary, to_binary

# The boundary between a visible character and a space. Lead bytes C2 and E1 to E3 are excluded as possible whitespace.
WORD_END = re.compile(
    rb"(?= )(?:(?<=[!-~])|(?<=[\xc3-\xdf][\x80-\xbf])|(?<=[\xe0\xe4-\xef][\x80-\xbf]{2}))"
)

_CACHE_BYTES = 16 << 20
# A byte-level vocabulary maps these bytes to the same code points, and all others to code points starting at 256.
_PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
# Appending this protobuf field to a SentencePiece model sets ``normalizer_spec.add_dummy_prefix`` to false.
_NO_LEADING_SPACE = b"\x1a\x02\x18\x00"


class ByteTokenizer:
    """Wraps a byte-level ``tokenizers`` definition or a SentencePiece model. Adds no prefix space or special tokens.

    Special token strings are treated as plain text. No token may span a ``WORD_END``, so the segment between two
    such boundaries has the same tokens in isolation as in context.
    """

    def __init__(self, definition: bytes):
        load = (
            _load_byte_level
            if definition.lstrip().startswith(b"{")
            else _load_sentencepiece
        )
        vocab_bytes, self._ids_of = load(definition)
        if any(map(WORD_END.search, vocab_bytes)):
            raise ValueError("cannot align a vocabulary with tokens of several words")
        self._spellings = pa.array(vocab_bytes, pa.large_binary())

    def encode(
        self, texts: pa.Array
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Encode binary texts. Return flat ids, their byte lengths, each text's bounds, and whether it round-trips."""
        ids, bounds = self._ids_of(texts)
        decoded, token_bounds = from_binary(self._spellings.take(ids), np.uint8)
        is_lossless = pc.equal(to_binary(decoded, token_bounds[bounds]), texts)
        return (
            ids,
            np.diff(token_bounds),
            bounds,
            is_lossless.to_numpy(zero_copy_only=False),
        )


def broadcast_tokenizers(
    spark: SparkSession, *paths: str
) -> Callable[[], list[ByteTokenizer]]:
    """Broadcast the definitions and return a getter that caches tokenizers per worker. Executors need no files."""
    broadcast = spark.sparkContext.broadcast(
        {"definitions": [Path(path).read_bytes() for path in paths]}
    )

    def get_tokenizers() -> list[ByteTokenizer]:
        if "tokenizers" not in broadcast.value:
            broadcast.value["tokenizers"] = [
                ByteTokenizer(definition)
                for definition in broadcast.value["definitions"]
            ]
        return broadcast.value["tokenizers"]

    return get_tokenizers


class _PieceEncoder:
    """Encodes texts with a SentencePiece model, calling it only for words that are not cached.

    Words are split wherever two characters meet at a byte pair that no piece contains, since no token can span it.
    """

    def __init__(self, model: SentencePieceProcessor, vocab_bytes: list[bytes]):
        self._model = model
        self._known = WordCache(_CACHE_BYTES)
        can_split = np.ones((256, 256), bool)
        can_split[:, 0x80:0xC0] = False
        for token_bytes in vocab_bytes:
            can_split[list(token_bytes[:-1]), list(token_bytes[1:])] = False
        self._is_apart = can_split.ravel()

    def __call__(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        data, text_bounds = from_binary(texts, np.uint8)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[1 : len(data)] = self._is_apart[
            data[:-1].astype(np.uint16) << 8 | data[1:]
        ]
        is_boundary[text_bounds] = True
        word_bounds = np.flatnonzero(is_boundary)
        words = to_binary(data, word_bounds).dictionary_encode()
        ids, bounds = from_binary(
            self._word_ids(words.dictionary).take(words.indices), ID_TYPE
        )
        return ids, bounds[np.searchsorted(word_bounds, text_bounds)]

    def _word_ids(self, words: pa.Array) -> pa.Array:
        is_cached, cached_ids = self._known.find(words)
        new_words = words.filter(~is_cached)
        encoded = self._model.encode(
            [word.decode(errors="replace") for word in new_words.to_pylist()],
            num_threads=1,
        )
        lengths = np.fromiter(map(len, encoded), np.int64)
        new_ids = to_binary(
            np.fromiter(chain.from_iterable(encoded), ID_TYPE),
            lengths_to_bounds(lengths),
        )
        self._known.add(new_words, new_ids)
        order = (
            np.where(
                is_cached, np.cumsum(is_cached), len(cached_ids) + np.cumsum(~is_cached)
            )
            - 1
        )
        return pa.concat_arrays([cached_ids, new_ids]).take(order)


def _load_byte_level(definition: bytes) -> tuple[list[bytes], Callable]:
    config = json.loads(definition)
    if (config["decoder"] or {}).get("type") != "ByteLevel":
        raise ValueError("cannot align a tokenizer whose tokens are not bytes")
    config["added_tokens"] = [
        token for token in config["added_tokens"] if not token["special"]
    ]
    byte_decoder = dict(
        enumerate(
            (byte for byte in range(256) if byte not in _PRINTABLE_BYTES), start=256
        )
    )
    vocab = config["model"]["vocab"]
    vocab_bytes = {
        token_id: token.translate(byte_decoder).encode("latin-1", "replace")
        for token, token_id in vocab.items()
    }
    vocab_bytes |= {
        token["id"]: token["content"].encode() for token in config["added_tokens"]
    }
    encoder = Encoder(json.dumps(config), _CACHE_BYTES)
    return [
        vocab_bytes.get(token_id, b"") for token_id in range(max(vocab_bytes) + 1)
    ], encoder.bare_ids


def _load_sentencepiece(definition: bytes) -> tuple[list[bytes], Callable]:
    model = SentencePieceProcessor(model_proto=definition + _NO_LEADING_SPACE)

    def decode_token(token_id: int) -> bytes:
        piece = model.id_to_piece(token_id)
        if model.is_byte(token_id):
            return bytes.fromhex(piece[3:5])
        return (
            b""
            if model.is_control(token_id) or model.is_unknown(token_id)
            else piece.replace("▁", " ").encode()
        )

    vocab_bytes = [decode_token(token_id) for token_id in range(model.get_piece_size())]
    return vocab_bytes, _PieceEncoder(model, vocab_bytes)
