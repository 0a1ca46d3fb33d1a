"""Encode text to token ids with the ``tokenizers`` library, using a per-worker cache of recently seen words."""

import os
from collections.abc import Callable
from operator import attrgetter
from pathlib import Path
from string import ascii_letters, digits, punctuation

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from quotesieve.llm.word_cache import WordCache
from quotesieve.llm.words import from_binary, release_freed_memory, to_binary

# Token id columns are stored as binary: little-endian unsigned 32-bit integers.
ID_TYPE = "<u4"

# Texts are encoded in blocks of this size. Larger blocks benefit more from word deduplication.
ENCODING_BLOCK_BYTES = 4 << 20

_CACHE_BYTES = 96 << 20
_WORDS_PER_CALL = 2_000
# The Latin, Greek and Cyrillic letters lie below this code point. Normalization never combines two of them.
_SIMPLE_LETTERS_END = 0x530
_PROBE_TEXT = "It's one,  two.\n\nÉté 42  x\ty 三 <b>é,\nab 's.. end \n" + "".join(
    f"ab{mark}s {mark}" for mark in punctuation
)

# Byte class flags: letter, first byte of a non-whitespace character, punctuation mark, blank (space or newline),
# and newline.
_LETTER = 1
_VISIBLE = 2
_MARK = 4
_BLANK = 8
_LINE_END = 16


def resolve_tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a vocabulary file in ``directory``, which defaults to ``$TOKENIZER_DIR``."""
    return str(Path(directory or os.environ["TOKENIZER_DIR"]) / name)


class Encoder:
    """Produces the same ids as ``Tokenizer.encode(text, add_special_tokens=False)``, several times faster.

    A pre-tokenizer that splits on whitespace and punctuation creates boundaries that no token can span. Texts are
    split into words at those boundaries, and each word's ids are cached. If splitting changes the encoding of a
    probe text, the encoder falls back to encoding whole texts.
    """

    def __init__(self, definition: str, cache_bytes: int = _CACHE_BYTES):
        # Spark allocates only one core to this task.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        added_tokens = self._tokenizer.get_added_tokens_decoder().values()
        self._byte_kinds = _byte_kinds([token.content for token in added_tokens])
        self._wide_letters = _wide_letters(self._tokenizer)
        self._known = WordCache(cache_bytes)
        has_added_words = any(token.content.strip().isalpha() for token in added_tokens)
        self._spelling = {} if has_added_words else _infer_char_mapping(self._tokenizer)
        letters = "".join(filter(str.isalpha, map(chr, self._spelling)))
        self._plain_word = f"^ ?[{letters}]+$" if letters else "^$"
        self._cuts_words = np.array_equal(
            self._by_word(pa.array([_PROBE_TEXT]))[0],
            self._ask(pa.array([_PROBE_TEXT]))[0],
        )

    def encode(self, texts: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """Encode non-null texts, appending ``end_id`` to each. Return the flattened ids and per-text bounds."""
        ids, bounds = self.bare_ids(texts)
        return np.insert(ids, bounds[1:], end_id), bounds + np.arange(len(bounds))

    def bare_ids(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode texts like :meth:`encode`, without appending an end token."""
        return self._by_word(texts) if self._cuts_words else self._ask(texts)

    def _by_word(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        data, text_bounds = from_binary(texts, np.uint8)
        word_bounds = self._safe_cuts(data, text_bounds)
        words = to_binary(data, word_bounds).dictionary_encode()
        ids, bounds = from_binary(
            self._ids_of(words.dictionary).take(words.indices), ID_TYPE
        )
        return ids, bounds[np.searchsorted(word_bounds, text_bounds)]

    def _safe_cuts(self, data: np.ndarray, text_bounds: np.ndarray) -> np.ndarray:
        """Return byte offsets that no token spans.

        These fall before the last blank preceding a word, also after that blank if it is a newline, and between a
        letter and a punctuation mark.
        """
        flags = np.frombuffer(data.tobytes().translate(self._byte_kinds), np.uint8)
        current = flags[:-1]
        next_is_visible = flags[1:] & _VISIBLE != 0
        is_boundary = np.zeros(len(flags) + 1, bool)
        is_boundary[: len(current)] = (current & _BLANK != 0) & next_is_visible
        is_boundary[text_bounds[text_bounds > 0] - 1] = False
        is_boundary[1 : len(flags)] |= (current & _LINE_END != 0) & next_is_visible

        marks = np.flatnonzero(flags[2:] & _MARK != 0) + 2
        is_boundary[marks] |= (flags[marks - 1] & _LETTER != 0) | self._wide_letters[
            data[marks - 2], data[marks - 1]
        ]
        is_boundary[text_bounds] = True
        return np.flatnonzero(is_boundary)

    def _ids_of(self, words: pa.Array) -> pa.Array:
        """Return the token ids of distinct words as one binary value per word, tokenizing only cache misses."""
        is_cached, cached_ids = self._known.find(words)
        misses = np.flatnonzero(~is_cached)
        is_plain = np.asarray(
            pc.match_substring_regex(
                words.take(misses).view(pa.string()), self._plain_word
            )
        )
        plain = misses[is_plain]
        others = misses[~is_plain]
        results = [self._ask_model(words.take(plain)), self._ask(words.take(others))]
        misses = np.concatenate([plain, others])
        new_ids = pa.concat_arrays([to_binary(*result) for result in results])

        self._known.add(words.take(misses), new_ids)
        order = np.empty(len(words), np.int64)
        order[np.concatenate([np.flatnonzero(is_cached), misses])] = np.arange(
            len(words)
        )
        return pa.concat_arrays([cached_ids, new_ids]).take(order)

    def _ask_model(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Call the model directly: a fast path of :meth:`_ask` for alphabetic words the pre-tokenizer leaves intact."""
        joined = b"\0".join([*words.to_numpy(zero_copy_only=False), b""])
        ids, bounds, get_id = [], [0], attrgetter("id")
        for tokens in map(
            self._tokenizer.model.tokenize,
            joined.decode().translate(self._spelling).split("\0")[:-1],
        ):
            ids += map(get_id, tokens)
            bounds.append(len(ids))
        return np.array(ids, ID_TYPE), np.array(bounds)

    def _ask(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        ids, bounds = [], [0]
        strings = [
            text.decode(errors="replace")
            for text in texts.cast(pa.large_binary()).to_pylist()
        ]
        for start in range(0, len(strings), _WORDS_PER_CALL):
            batch = strings[start : start + _WORDS_PER_CALL]
            for encoding in self._tokenizer.encode_batch_fast(
                batch, add_special_tokens=False
            ):
                ids += encoding.ids
                bounds.append(len(ids))
        return np.array(ids, ID_TYPE), np.array(bounds)


def broadcast_encoder(
    spark: SparkSession, tokenizer_path: str, cache_bytes: int = _CACHE_BYTES
) -> Callable[[], Encoder]:
    """Return a function that gets or creates the worker's encoder. Executors do not need the tokenizer file."""
    # Workers reuse broadcast values across tasks, so the encoder's word cache is reused too.
    broadcast = spark.sparkContext.broadcast(
        {"definition": Path(tokenizer_path).read_text(encoding="utf-8")}
    )

    def get_encoder() -> Encoder:
        if "encoder" not in broadcast.value:
            broadcast.value["encoder"] = Encoder(
                broadcast.value["definition"], cache_bytes
            )
            release_freed_memory()
        return broadcast.value["encoder"]

    return get_encoder


def _normalise(tokenizer: Tokenizer, text: str) -> str:
    return (
        text
        if tokenizer.normalizer is None
        else tokenizer.normalizer.normalize_str(text)
    )


def _infer_char_mapping(tokenizer: Tokenizer) -> dict[int, str]:
    """Map a word's leading space, and each letter that does not split words, to the string the model receives.

    The mapping is inferred from the normalizer and pre-tokenizer, and is empty unless they work per character.
    """

    def pre_tokenize(text: str) -> list[str]:
        return [
            piece
            for piece, _ in tokenizer.pre_tokenizer.pre_tokenize_str(
                _normalise(tokenizer, text)
            )
        ]

    if tokenizer.pre_tokenizer is None or len(prefix_pieces := pre_tokenize(" a")) != 1:
        return {}
    mapping = {ord(" "): prefix_pieces[0].removesuffix("a")}
    for letter in filter(str.isalpha, map(chr, range(_SIMPLE_LETTERS_END))):
        if len(pieces := pre_tokenize(f" a{letter}a")) == 1:
            mapping[ord(letter)] = (
                pieces[0].removeprefix(prefix_pieces[0]).removesuffix("a")
            )
    word = "".join(map(chr, mapping))
    return (
        mapping
        if all(
            pre_tokenize(form) == [form.translate(mapping)] for form in (word, word[1:])
        )
        else {}
    )


def _byte_kinds(added_tokens: list[str]) -> bytes:
    """Build the per-byte flag table, clearing flags that would allow a split inside or just before an added token."""
    flags = np.zeros(256, np.uint8)
    flags[list((ascii_letters + digits + punctuation).encode())] = _VISIBLE
    # Skip the UTF-8 lead bytes C2 and E1 to E3, which can start a whitespace character.
    flags[0xC3:0xE1] = flags[0xE4:] = _VISIBLE
    flags[list(ascii_letters.encode())] |= _LETTER
    flags[list(punctuation.encode())] |= _MARK
    for token in map(str.encode, added_tokens):
        flags[list(token)] &= _LETTER | _VISIBLE
        flags[[word[0] for word in token.split()]] &= _LETTER
    flags[list(b" \n")] = _BLANK, _BLANK | _LINE_END
    return flags.tobytes()


def _wide_letters(tokenizer: Tokenizer) -> np.ndarray:
    """Build a lookup table, indexed by UTF-8 byte pair, that marks two-byte Latin, Greek and Cyrillic letters.

    Letters that gain a combining accent when normalized are excluded, as it would merge with following punctuation.
    """
    is_letter = np.zeros((256, 256), bool)
    for letter in filter(str.isalpha, map(chr, range(0x80, _SIMPLE_LETTERS_END))):
        is_letter[tuple(letter.encode())] = _normalise(tokenizer, letter).isalpha()
    return is_letter
